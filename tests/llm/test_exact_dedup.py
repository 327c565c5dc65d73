"""Tests that radix-partitioned deduplication matches a brute-force comparison of full texts."""

from fundflow.llm import queries, sql
from fundflow.llm.exact_dedup import find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    folded,
    query_documents,
    with_bad_ids,
)
from tests.tables import collect_sorted_rows


def brute_force_dedup(keys):
    groups = [[i for i, other in enumerate(keys) if other == key] for key in keys]
    return [
        (i, max(group), len(group), i == max(group)) for i, group in enumerate(groups)
    ]


def test_texts_ending_or_differing_at_radix_digit_boundaries(spark):
    boundary_lengths = [
        length + offset for length in (64, 1088, 17_472) for offset in (-1, 0, 1)
    ]
    texts = [
        "é" * 20 + "x" * (length - 41) + suffix
        for length in boundary_lengths
        for suffix in "aAb"
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1].replace("a", "A"),
        *["a crowd of copies " * 9] * 30,
    ]
    actual = find_exact_duplicates(documents(spark, with_bad_ids(texts)))
    assert collect_sorted_rows(actual) == brute_force_dedup(list(map(folded, texts)))


def test_case_sensitive_dedup_with_custom_first_digit(spark):
    texts = [*EDGE_CASE_TEXTS[:8], "two words", "two wordz"]
    actual = find_exact_duplicates(
        documents(spark, texts), fold_case=False, first_digit=3
    )
    assert collect_sorted_rows(actual) == brute_force_dedup(
        [text or "" for text in texts]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = query_documents(small_dir, sql.EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, small_dir), expected)
