"""Tests that each block gets the correct reply per key in both direct and relayed exchanges."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fundflow.llm import exchange
from fundflow.llm.hashing import mix_bits
from tests.tables import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize("most_direct_buckets", [1000, 1])
@pytest.mark.parametrize("n_blocks", [2, 23])
def test_exchange_returns_sum_of_block_ids_per_key(
    spark, monkeypatch, n_blocks, most_direct_buckets
):
    class Block:
        def __init__(self, table):
            self.number = table["block"][0]
            values = np.unique(table["value"].drop_null().to_numpy())
            self.keys, order = np.unique(
                mix_bits(values.view(np.uint64)), return_index=True
            )
            self.values = values[order]

        def records(self):
            return self.values

        def finish(self, replies):
            columns = [
                pa.repeat(self.number, len(self.values)),
                self.values,
                replies.view("<i8"),
            ]
            return pa.table(columns, ["block", "value", "total"])

    def sum_block_ids(values, block_ids):
        return np.bincount(values, block_ids).astype(np.int64)[values]

    # Synthetic keys: key 0 appears in every block except one extra block that has no keys.
    rng = np.random.default_rng(n_blocks)
    rows = [
        (n, value)
        for n in range(n_blocks)
        for value in [0, *rng.integers(300, size=3 * n)]
    ]
    blocks_by_value = defaultdict(set)
    for block_id, value in rows:
        blocks_by_value[value].add(block_id)

    monkeypatch.setattr(exchange, "_MOST_DIRECT_BUCKETS", most_direct_buckets)
    actual = exchange.exchange_records(
        make_dataframe(spark, [*rows, (n_blocks, None)], "block long, value long"),
        n_blocks,
        Block,
        np.dtype("<i8"),
        sum_block_ids,
        "block long, value long, total long",
    )
    assert collect_sorted_rows(actual) == sorted(
        {(n, value, sum(blocks_by_value[value])) for n, value in rows}
    )
