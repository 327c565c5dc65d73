"""Tests that the token-group matrix join finds every link an all-pairs comparison finds."""

import random
from fractions import Fraction
from unittest.mock import patch

import pytest

from fundflow.llm import exchange, jaccard_join, queries, sql
from fundflow.llm.jaccard_join import find_jaccard_components
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.tables import collect_sorted_rows


def brute_force_jaccard_join(texts, shingle_words, threshold):
    tokenized = [corpora.split_words(corpora.folded(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }
        for words in tokenized
    ]

    def is_similar(left, right):
        overlap = len(left & right)
        return (
            overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
        )

    links = [
        [j for j, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    component_ids, previous_ids = list(range(len(shingle_sets))), None
    while component_ids != previous_ids:
        previous_ids = component_ids
        component_ids = [
            min(previous_ids[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(links)
        ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len({*links[i]} - {i}))
        for i in range(len(shingle_sets))
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_clusters_chains_exact_thresholds_and_edge_cases(spark, count_links):
    template = generate_text(1, 110)
    chain = [generate_text(2, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    words = generate_text(3, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 100),
        *(replace_random_words(template, seed, 1 + seed % 3) for seed in range(300)),
        *[replace_random_words(template, 999, 1)] * 30,
        *reversed(chain),
        *(" ".join(words[:count]) for count in (104, 84, 67)),
    ]
    docs = documents(spark, corpora.with_bad_ids(texts))
    actual = find_jaccard_components(
        docs, count_links=count_links, block_bytes=100_000, group_shingles=5000
    )
    expected = brute_force_jaccard_join(texts, 5, Fraction(4, 5))
    assert collect_sorted_rows(actual) == [
        row if count_links else row[:3] for row in expected
    ]


def test_dense_clusters_need_few_comparisons_per_group_and_preserve_bridges(
    spark, monkeypatch
):
    # Each edit appears in two texts, so no edit is unique. A chain connects the first two clusters.
    words = generate_text(5, 260).split()
    windows = [" ".join(words[start : start + 200]) for start in range(0, 61, 15)]
    templates = (windows[0], windows[-1], generate_text(6, 200))
    cluster_texts = [
        replace_random_words(template, seed, 1)
        for template in templates
        for seed in range(300)
    ]
    texts = [*cluster_texts, *windows[1:-1], generate_text(7, 200), *cluster_texts]

    monkeypatch.setattr(exchange, "_MOST_DIRECT_BUCKETS", 1)
    with patch.object(jaccard_join, "_links", wraps=jaccard_join._links) as links_spy:
        actual = find_jaccard_components(
            documents(spark, texts),
            count_links=False,
            block_bytes=200_000,
            group_shingles=1000,
        )
    component_ids = [0] * 600 + [600] * 300
    assert [row[2] for row in collect_sorted_rows(actual)] == [
        *component_ids,
        0,
        0,
        0,
        903,
        *component_ids,
    ]
    for groups, pairs, _ in (call.args for call in links_spy.call_args_list):
        assert (
            pairs.select("group_id", "other_id").distinct().count() < 6 * groups.count()
        )


def test_small_sets_of_common_words(spark):
    rng = random.Random(4)
    vocabulary = "abcdefghijklmnopqrstuvw"
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(150)]
    actual = find_jaccard_components(
        documents(spark, texts), shingle_words=1, threshold=0.6
    )
    assert collect_sorted_rows(actual) == brute_force_jaccard_join(
        texts, 1, Fraction(3, 5)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_empty_texts(spark, texts):
    assert collect_sorted_rows(
        find_jaccard_components(documents(spark, texts))
    ) == brute_force_jaccard_join(texts, 5, 1)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = corpora.query_documents(medium_dir, sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)
