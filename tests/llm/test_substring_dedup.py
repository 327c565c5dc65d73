"""Tests that the run-length index and sharded substring deduplication match brute-force search."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundflow.llm import exchange
from fundflow.llm.arrays import lengths_to_offsets
from fundflow.llm.run_index import RunIndex
from fundflow.llm.substring_dedup import remove_repeated_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_bad_ids,
)
from tests.tables import collect_sorted_rows

PASSAGES = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff")).map(bytes), min_size=1, max_size=5
)


def concatenate_passages(passages):
    return np.frombuffer(b"".join(passages), np.uint8), lengths_to_offsets(
        list(map(len, passages))
    )


def longest_match_lengths(indexed, queries, limit):
    suffixes = {
        text[pos : pos + limit] for text in indexed for pos in range(len(text) + 1)
    }
    return [
        max(len(os.path.commonprefix([text[pos:], suffix])) for suffix in suffixes)
        for text in queries
        for pos in range(len(text))
    ]


@settings(deadline=None, database=None)
@given(PASSAGES, PASSAGES, st.integers(1, 12), st.sampled_from([1, 70]))
def test_matching_statistics(indexed, queries, limit, repeats):
    queries = [queries[0][:9] * repeats, *queries]
    actual = RunIndex(*concatenate_passages(indexed), limit).matching_statistics(
        *concatenate_passages(queries)
    )
    assert actual.tolist() == longest_match_lengths(indexed, queries, limit)


def test_duplicate_passages_add_at_most_two_runs():
    single, duplicated = (
        RunIndex(*concatenate_passages([generate_text(1, 200).encode()] * n), 50)
        for n in (1, 100)
    )
    assert duplicated.n_runs <= single.n_runs + 2


def brute_force_substring_dedup(texts, window):
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[pos : pos + window] for pos in range(len(data) - window + 1)]
        removed_mask = bytearray(len(data))
        for pos in (pos for pos, substring in enumerate(windows) if substring in seen):
            removed_mask[pos : pos + window] = b"\x01" * window
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"\x01+", removed_mask)]
        rows.append((doc_id, len(data), spans, deduplicated))
    return rows


def test_matches_brute_force_on_duplicates_edits_shared_passages_and_edge_cases(spark):
    base = generate_text(1, 300)
    passage = generate_text(2, 60)
    long_text = EDGE_CASE_TEXTS[-1]
    revised = replace_random_words(base, 1, 12)
    excerpts = [
        long_text.encode()[pos : pos + size]
        for pos, size in [(9, 49), (900, 50), (65_500, 90)]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        revised,
        replace_random_words(revised, 2, 5),
        *[revised] * 40,
        *(
            f"{generate_text(seed, 30)} {passage} {generate_text(100 + seed, 20)}"
            for seed in range(3, 20)
        ),
        *(f"#{excerpt.decode(errors='ignore')}#" for excerpt in excerpts),
        replace_random_words(long_text, 3, 30),
        "語" * 20 + "語",
        "語" * 20 + "誠",
        "x" * 70,
    ]
    actual = remove_repeated_strings(
        documents(spark, with_bad_ids(texts)), block_bytes=30_000
    )
    assert collect_sorted_rows(actual) == brute_force_substring_dedup(texts, 50)


@pytest.mark.parametrize("window", [7, 30])
def test_matches_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [12, 1], k=rng.randrange(300))) for _ in range(80)
    ]
    actual = remove_repeated_strings(
        documents(spark, texts), min_length=window, block_bytes=3000
    )
    assert collect_sorted_rows(actual) == brute_force_substring_dedup(texts, window)


def test_matches_brute_force_when_anchors_are_shuffled_via_relays(spark, monkeypatch):
    monkeypatch.setattr(exchange, "_MOST_DIRECT_BUCKETS", 1)
    texts = [
        replace_random_words(generate_text(seed % 7, 150), seed, 3)
        for seed in range(60)
    ]
    actual = remove_repeated_strings(documents(spark, texts), block_bytes=5000)
    assert collect_sorted_rows(actual) == brute_force_substring_dedup(texts, 50)


@pytest.mark.parametrize(
    "texts", [[], [None, "short"], [generate_text(1, 50), generate_text(2, 50)]]
)
def test_corpus_without_repeated_substrings(spark, texts):
    assert collect_sorted_rows(
        remove_repeated_strings(documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 50)
