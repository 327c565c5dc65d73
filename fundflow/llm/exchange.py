"""Request/response shuffle that gives each block of a corpus corpus-wide data about its keys.

Joining one row per shingle to its corpus-wide count would shuffle several times the corpus size.
Instead, each block sends each distinct key once, as a few packed bytes, to the key's hash bucket.
The bucket responds in request order, so responses can omit the keys. A hot key that occurs in every
document costs one record per block, and both blocks and buckets are bounded in size.

With millions of buckets, a block averages less than one key per bucket, so batching has no effect.
In that case, blocks and buckets are assigned to routing groups of about ``sqrt(n_buckets)`` each,
and messages between two groups are rebatched in a relay stage. A relay holds as much data as a
block, and even at 100 TB each message carries dozens of keys.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fundflow.llm.arrays import to_binary_column, flatten_binary_column, run_offsets

# When relaying, one endpoint is a routing group and ``seats`` holds each record's index within it.
_MESSAGE_SCHEMA = "block long, bucket long, records binary, seats binary"
_LOCAL_INDEX_DTYPE = np.dtype("<u2")
# Above roughly this count, two shuffles of full messages are cheaper than one of nearly empty ones.
_MOST_DIRECT_BUCKETS = 1 << 16


class Block(Protocol):
    """A loaded block of rows. It is loaded twice, so must be deterministic regardless of row order."""

    keys: np.ndarray
    """Distinct, uniformly distributed unsigned 64-bit hashes in ascending order."""

    def records(self) -> np.ndarray:
        """Return the request record for each key."""

    def finish(self, responses: np.ndarray) -> pa.Table:
        """Build the block's result from the raw response bytes for each key."""


def _encode_local_indices(
    ids: np.ndarray, offsets: np.ndarray, group_size: int
) -> pa.Array:
    if group_size == 1:
        return pa.nulls(len(offsets) - 1, pa.binary())
    return to_binary_column((ids % group_size).astype(_LOCAL_INDEX_DTYPE), offsets)


def _route_messages(
    messages: DataFrame, sender_column: str, receiver_column: str, group_size: int
) -> DataFrame:
    """Rebatch sender-to-group messages into group-to-receiver messages.

    Each receiver's records are ordered by sender, preserving the original order within a sender.
    """
    if group_size == 1:
        return messages

    def rebatch(incoming: pa.Table) -> pa.Table:
        incoming = incoming.sort_by(sender_column)
        local_indices, offsets = flatten_binary_column(
            incoming["seats"], _LOCAL_INDEX_DTYPE
        )
        payload = flatten_binary_column(incoming["records"])[0]
        records = payload.view(f"V{len(payload) // len(local_indices)}")
        order = np.argsort(local_indices, kind="stable")
        senders = np.repeat(incoming[sender_column].to_numpy(), np.diff(offsets))[order]
        receivers = incoming[receiver_column][0].as_py() * group_size + local_indices[
            order
        ].astype(np.int64)
        receiver_offsets = run_offsets(receivers)
        return pa.table(
            {
                sender_column: senders[receiver_offsets[:-1]] // group_size,
                receiver_column: receivers[receiver_offsets[:-1]],
                "records": to_binary_column(records[order], receiver_offsets),
                "seats": _encode_local_indices(senders, receiver_offsets, group_size),
            }
        )

    relay_input = messages.withColumn(
        "origin", expr(f"{sender_column} DIV {group_size}")
    )
    return relay_input.groupBy("origin", receiver_column).applyInArrow(
        rebatch, _MESSAGE_SCHEMA
    )


def exchange_records(
    rows: DataFrame,
    n_buckets: int,
    load_block: Callable[[pa.Table], Block],
    record_type: np.dtype,
    compute_responses: Callable[[np.ndarray, np.ndarray], np.ndarray],
    schema: StructType | str,
) -> DataFrame:
    """Run the exchange on rows grouped by the zero-based ``block`` column and return block results.

    ``compute_responses`` takes a bucket's records and their source block ids, and returns one
    response per record. Responses are the same with direct and relayed routing.
    """
    group_size = (
        1 if n_buckets <= _MOST_DIRECT_BUCKETS else math.ceil(math.sqrt(n_buckets))
    )

    def build_requests(table: pa.Table) -> pa.Table:
        block = load_block(table)
        buckets = ((block.keys >> np.uint64(33)).astype(np.int64) * n_buckets) >> 31
        bucket_groups = buckets // group_size
        offsets = run_offsets(bucket_groups)
        return pa.table(
            {
                "block": pa.repeat(table["block"][0], len(offsets) - 1),
                "bucket": bucket_groups[offsets[:-1]],
                "records": to_binary_column(block.records(), offsets),
                "seats": _encode_local_indices(buckets, offsets, group_size),
            }
        )

    def handle_requests(messages: pa.Table) -> pa.Table:
        records, offsets = flatten_binary_column(messages["records"], record_type)
        block_ids = np.repeat(
            messages["block"].to_numpy() * group_size, np.diff(offsets)
        )
        if group_size > 1:
            block_ids += flatten_binary_column(messages["seats"], _LOCAL_INDEX_DTYPE)[0]
        return messages.set_column(
            2,
            "records",
            to_binary_column(compute_responses(records, block_ids), offsets),
        )

    def apply_responses(table: pa.Table, messages: pa.Table) -> pa.Table:
        return load_block(table).finish(
            flatten_binary_column(messages.sort_by("bucket")["records"])[0]
        )

    # Repartition once so that both sides of the cogroup reuse the same shuffle.
    blocks = rows.repartition("block")
    requests = blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA)
    routed_requests = _route_messages(requests, "block", "bucket", group_size)
    responses = routed_requests.groupBy("bucket").applyInArrow(
        handle_requests, _MESSAGE_SCHEMA
    )
    routed_responses = _route_messages(responses, "bucket", "block", group_size)
    return (
        blocks.groupBy("block")
        .cogroup(routed_responses.groupBy("block"))
        .applyInArrow(apply_responses, schema)
    )
