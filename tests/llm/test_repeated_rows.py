"""Tests that duplicate and null ids cause neither data skew nor nondeterministic results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit

from fundflow.llm import mixing, packing
from fundflow.llm.corpus import deduplicate_by_id
from fundflow.llm.dealing import deal
from tests.tables import make_dataframe, collect_sorted_rows

# One third of the rows are exact duplicates, and another third have a null id.
IDS_AND_SIZES = [
    *[(7, 16)] * 1000,
    *((None, 1 + n % 100) for n in range(1000)),
    *((n, 1 + n % 100) for n in range(1000)),
]


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the row count per group from the latest ``deal`` call in packing or mixing."""
    sizes = []

    def deal_spy(counts_df):
        assigned_df = deal(counts_df)
        sizes[:] = [
            size for _, size in assigned_df.groupBy("group").sum("count").collect()
        ]
        return assigned_df

    for module in (mixing, packing):
        monkeypatch.setattr(module, "deal", deal_spy)
    return sizes


def test_duplicates_are_assigned_to_groups_round_robin(spark):
    counts_df = make_dataframe(
        spark, [(1, -1, 4), (2, 3, 4), (9, 2, 4)], "count long, lot long, n_groups int"
    )
    assert collect_sorted_rows(deal(counts_df), "lot", "group", "count") == [
        (-1, 3, 1),
        *[(2, 0, 2), (2, 1, 2), (2, 2, 3), (2, 3, 2)],
        *[(3, 0, 1), (3, 3, 1)],
    ]


def test_packing_balances_hot_key_and_ignores_input_order(spark, group_sizes):
    rows = [(*row, 0, 0 if row[0] else n) for n, row in enumerate(IDS_AND_SIZES)]

    def pack(rows):
        pieces = make_dataframe(
            spark, rows, "doc_id long, length long, piece int, note long"
        )
        pieces = pieces.withColumn("tags", create_map(lit("note"), "note"))
        packed = packing.pack_pieces(
            pieces, packing.SequenceCapacity(128), group_sequences=100
        )
        return Counter(map(tuple, packed.drop("tags").collect()))

    packed = pack(rows)
    assert Counter(row[:4] for row in packed.elements()) == Counter(rows)
    assert len(group_sizes) == 10 and max(group_sizes) < 1.2 * len(rows) / 10
    assert pack(rows[::-1]) == packed


def test_mixing_balances_hot_key(spark, group_sizes, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_DOCUMENTS", 300)
    docs = make_dataframe(spark, IDS_AND_SIZES, "doc_id long, size long")
    mix = mixing.mix_sources(
        docs, lit(["web"]), col("size"), {"web": 1}, budget_share=1.5
    )
    sampled = mix.selection.collect()
    assert Counter((row.doc_id, row.size) for row in sampled) == Counter(IDS_AND_SIZES)
    assert len(group_sizes) == 10 and max(group_sizes) < 1.2 * 300
    assert sum(row.taken for row in sampled) == pytest.approx(
        mix.quotas.first().target, rel=1e-3
    )


def test_deduplicate_by_id_breaks_text_ties_on_other_columns(spark):
    rows = [(1, "a", "web"), (1, "a", "books"), (2, "b", "books"), (2, None, "web")]
    for ordered_rows in (rows, rows[::-1]):
        docs = make_dataframe(
            spark, ordered_rows, "doc_id long, text string, row string"
        ).coalesce(1)
        assert collect_sorted_rows(deduplicate_by_id(docs)) == [
            (1, "a", "web"),
            (2, "b", "books"),
        ]
