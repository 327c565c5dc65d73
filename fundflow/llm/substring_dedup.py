"""Exact substring deduplication across documents, using sharded run-length indexes.

A large corpus does not fit in one index, so text is routed to the shard that would contain its
earlier occurrence. Every *window* of the minimum length has an *anchor*, a hash that depends only
on its bytes. Windows whose anchor appears in no other document are skipped. For every other anchor,
the windows of its first document are indexed (see ``run_index``), and those of later documents are
queried against that index. Text is removed only on an exact match in the index, so hash collisions
cannot affect the result.

The first pass uses each window's minimizer as its anchor. Many adjacent windows share a minimizer,
so little data is shuffled. If the first document contains the minimizer but not the window, both
the window and its first occurrence remain unmatched. These few windows go through further passes,
anchored by a hash of the whole window, until each is matched or confirmed as the first occurrence.
"""

import math
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from fundflow.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    run_offsets,
)
from fundflow.llm.corpus import deduplicate_by_id, store, select_texts
from fundflow.llm.exchange import exchange_records
from fundflow.llm.hashing import hash_ngrams, mix_bits
from fundflow.llm.run_index import RunIndex
from fundflow.operators.skew import join_lookup

_PASSAGE_SCHEMA = "doc_id long, start long, end long, bytes binary"
_POSTING_DTYPE = np.dtype([("anchor", "<u8"), ("doc_id", "<i8")])
_NOT_SHARED = -1
_WINDOWS_PER_SPAN = 1 << 16
_WINDOWS_PER_CHUNK = 1 << 14
_BYTES_PER_ANCHOR = 12


class _MinimizerScheme(NamedTuple):
    """Defines a window's anchor as the minimum hash of its n-grams of ``gram`` bytes."""

    window: int
    gram: int
    seed: int

    @property
    def density(self) -> float:
        """The expected fraction of windows whose anchor differs from the previous window's."""
        return 2 / (self.window - self.gram + 2)

    def anchors(self, data: np.ndarray) -> np.ndarray:
        min_hashes = hash_ngrams(data, self.gram, self.seed)
        n_covered = 1
        while step := min(n_covered, self.window - self.gram + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes


class _PassageBatch:
    """Concatenated rows of ``doc_id``, ``start`` and ``bytes``, each at least one window long."""

    def __init__(self, table: pa.Table, window: int):
        self.data, self.bounds = flatten_binary_column(table["bytes"])
        self._doc_ids = table["doc_id"].to_numpy()
        self._starts = table["start"].to_numpy()
        self._window = window
        self.starts_window = np.ones(len(self.data), bool)
        self.starts_window[self.bounds[1:, None] - np.arange(1, window)] = False

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return self._doc_ids[np.searchsorted(self.bounds, positions, "right") - 1]

    def cut(self, first: np.ndarray, stop: np.ndarray) -> pa.Table:
        """Extract the passages covering the windows that start in ``[first, stop)``."""
        row = np.searchsorted(self.bounds, first, "right") - 1
        start = self._starts[row] + first - self.bounds[row]
        lengths = stop - first + self._window - 1
        parts = [
            self.data[offset : offset + size]
            for offset, size in zip(first.tolist(), lengths.tolist())
        ]
        content = to_binary_column(
            np.concatenate([self.data[:0], *parts]), lengths_to_offsets(lengths)
        )
        return pa.table(
            {
                "doc_id": self._doc_ids[row],
                "start": start,
                "end": start + lengths,
                "bytes": content,
            }
        )


class _AnchoredBlock:
    """Splits a block into *segments* (runs of windows with one anchor) and routes them to shards."""

    def __init__(self, scheme: _MinimizerScheme, table: pa.Table):
        self._number = table["block"][0].as_py()
        self._text = _PassageBatch(table.sort_by("doc_id"), scheme.window)
        self._first, self._stop, anchors = self._segments(scheme)
        self._docs = self._text.doc_at(self._first)
        self._by_anchor = np.argsort(anchors)
        self._bounds = run_offsets(anchors[self._by_anchor])
        self.keys = anchors[self._by_anchor[self._bounds[:-1]]]

    def _segments(
        self, scheme: _MinimizerScheme
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = self._text.data
        is_window_start = self._text.starts_window
        n_windows = len(data) - scheme.window + 1
        segment_starts = []
        segment_anchors = []
        for offset in range(0, n_windows, _WINDOWS_PER_CHUNK):
            anchors = scheme.anchors(
                data[offset : offset + _WINDOWS_PER_CHUNK + scheme.window - 1]
            )
            run_starts = run_offsets(
                anchors, is_window_start[offset : offset + len(anchors)]
            )[:-1]
            segment_starts.append(offset + run_starts)
            segment_anchors.append(mix_bits(anchors[run_starts]))
        boundaries = np.concatenate([*segment_starts, [n_windows]])
        is_valid = is_window_start[boundaries[:-1]]
        return (
            boundaries[:-1][is_valid],
            boundaries[1:][is_valid],
            np.concatenate(segment_anchors)[is_valid],
        )

    def _holder(self, reducer: np.ufunc) -> np.ndarray:
        return reducer.reduceat(self._docs[self._by_anchor], self._bounds[:-1])

    def records(self) -> np.ndarray:
        return np.rec.fromarrays(
            [self.keys, self._holder(np.minimum)], dtype=_POSTING_DTYPE
        )

    def finish(self, replies: np.ndarray) -> pa.Table:
        replies = replies.view(np.int32)
        min_doc_ids = self._holder(np.minimum)
        is_shared = (replies != _NOT_SHARED) | (min_doc_ids != self._holder(np.maximum))
        segment_to_key = np.empty_like(self._by_anchor)
        segment_to_key[self._by_anchor] = np.repeat(
            np.arange(len(self.keys)), np.diff(self._bounds)
        )
        shared = np.flatnonzero(is_shared[segment_to_key])
        first = self._first[shared]
        stop = self._stop[shared]
        key_indices = segment_to_key[shared]

        routes = np.where(
            replies[key_indices] == _NOT_SHARED,
            2 * self._number + 1,
            replies[key_indices],
        )
        shard = routes // 2
        is_source = (routes % 2 == 1) & (self._docs[shared] == min_doc_ids[key_indices])
        runs = run_offsets(shard, is_source, np.cumsum(first != np.roll(stop, 1)))
        run_first, run_last = runs[:-1], runs[1:] - 1
        passages = self._text.cut(first[run_first], stop[run_last]).append_column(
            "shard", [shard[run_first]]
        )
        return passages.append_column("is_source", [is_source[run_first]])


def _assign_shards(holders: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return ``2 * shard + is_first`` per posting, or ``_NOT_SHARED`` if its anchor occurs once.

    An anchor's shard is a block containing its first document. ``is_first`` is 1 for postings from
    that document.
    """
    order = np.argsort(holders["anchor"])
    counts = np.diff(run_offsets(holders["anchor"][order]))
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    starts = lengths_to_offsets(counts)[:-1]
    doc_ids = holders["doc_id"][order]
    is_first = doc_ids == np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    shards = np.maximum.reduceat(blocks[order] * is_first, starts)
    replies = np.full(len(holders), _NOT_SHARED, np.int32)
    replies[order] = 2 * np.repeat(shards, counts) + is_first
    return replies


def _match_passages(routed_df: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Match each shard's queries against its index. ``bytes`` is null for matched passages.

    To handle skew, a shard with too many queries for one task is salted across several replicas of
    its index.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        index = RunIndex(
            *flatten_binary_column(shard["bytes"].filter(shard["is_source"])), window
        )
        queries = _PassageBatch(shard.filter(pc.invert(shard["is_source"])), window)
        is_matched = index.matching_statistics(queries.data, queries.bounds) == window
        runs = run_offsets(is_matched, queries.starts_window)
        is_valid = queries.starts_window[runs[:-1]]
        first = runs[:-1][is_valid]
        stop = runs[1:][is_valid]
        passages = queries.cut(first, stop)
        return passages.set_column(
            3, "bytes", pc.if_else(is_matched[first], None, passages["bytes"])
        )

    query_load = F.sum(expr("if(is_source, 0, end - start)")) / block_bytes
    replica_counts_df = store(
        routed_df.groupBy("shard").agg(ceil(query_load).alias("copies")), "shard_loads"
    )
    salt_expr = "if(is_source, sequence(0, copies - 1), array(pmod(xxhash64(doc_id, start), copies)))"
    salted_df = join_lookup(routed_df, replica_counts_df, "shard").withColumn(
        "copy", explode(expr(salt_expr))
    )
    return (
        salted_df.drop("copies", "end")
        .groupBy("shard", "copy")
        .applyInArrow(match_shard, _PASSAGE_SCHEMA)
    )


def _find_repeated_ranges(
    contents_df: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for runs of windows found in an earlier document."""
    starts_expr = (
        f"explode(sequence(0L, length(bytes) - {window}, {_WINDOWS_PER_SPAN})) AS start"
    )
    span_bytes = substring("bytes", col("start") + 1, _WINDOWS_PER_SPAN + window - 1)
    pending_df = contents_df.filter(length("bytes") >= window).selectExpr(
        "*", starts_expr
    )
    pending_df = pending_df.withColumn("bytes", span_bytes)
    range_dfs = [pending_df.selectExpr("doc_id", "start", "start AS end").limit(0)]
    for seed in count():
        n_bytes, n_rows = pending_df.agg(F.sum(length("bytes")), F.count("*")).first()
        if not n_rows:
            return reduce(DataFrame.union, range_dfs)
        scheme = _MinimizerScheme(window, window if seed else min(window, 24), seed)
        n_anchors = (n_bytes - n_rows * (window - 1)) * scheme.density
        n_blocks = math.ceil(max(n_bytes, n_anchors * _BYTES_PER_ANCHOR) / block_bytes)
        block = pmod(xxhash64("doc_id", "start"), lit(n_blocks))
        routed_df = exchange_records(
            pending_df.select(block.alias("block"), "doc_id", "start", "bytes"),
            n_blocks,
            partial(_AnchoredBlock, scheme),
            _POSTING_DTYPE,
            _assign_shards,
            f"{_PASSAGE_SCHEMA}, shard int, is_source boolean",
        )
        results_df = store(
            _match_passages(store(routed_df, "routed_passages"), window, block_bytes),
            "matches",
        )
        range_dfs.append(results_df.filter("bytes IS NULL").drop("bytes"))
        pending_df = results_df.filter("bytes IS NOT NULL")


def remove_repeated_strings(
    docs: DataFrame,
    *,
    min_length: int = 50,
    block_bytes: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that occur in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes`` (in UTF-8), ``spans`` (the maximal
    removed ranges, as ``[start, end)``) and ``kept`` (the remaining bytes). A span boundary may
    split a multi-byte character. Matches are computed on the original input, and repeats within a
    single document are retained. ``block_bytes`` is the amount of text a task processes at once,
    using up to 60 times as much memory; it does not affect the result.

    Null texts are treated as empty, and long texts are split across tasks. Rows with a null id are
    dropped, and rows with the same id are deduplicated by keeping the greatest text. Empty input
    produces an empty result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts_df = deduplicate_by_id(select_texts(docs, id_column, text_column))
    contents_df = texts_df.selectExpr("doc_id", "binary(text) AS bytes")
    ranges_df = _find_repeated_ranges(contents_df, min_length, block_bytes)
    # Ranges are never nested, so merging only needs to compare adjacent ones.
    spans_df = (
        ranges_df.groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(start, end))) AS ranges"))
        .selectExpr(
            "doc_id",
            "filter(ranges, (r, i) -> i = 0 OR ranges[i - 1].end < r.start).start AS start",
            "filter(ranges, (r, i) -> ifnull(r.end < get(ranges, i + 1).start, true)).end AS end",
        )
    )
    kept_parts_expr = """zip_with(array_prepend(end, 0L), array_append(start, bigint(length(bytes))),
        (first, stop) -> string(substring(bytes, first + 1, stop - first)))"""
    return (
        contents_df.join(spans_df, "doc_id", "left")
        .withColumns({column: coalesce(column, array()) for column in ("start", "end")})
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "arrays_zip(start, end) AS spans",
            f"binary(concat_ws('', {kept_parts_expr})) AS kept",
        )
    )
