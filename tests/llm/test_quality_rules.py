"""Tests for text metrics, the label model and its accuracy on held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from fundflow.llm import queries
from fundflow.llm.quality_rules import (
    BAD,
    fit_label_model,
    compute_text_metrics,
    score_quality,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.tables import collect_sorted_rows


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    metrics = (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
    )
    return *metrics, len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)


def test_base_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        "a b c x A b c",
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    classified = queries.classify_quality(documents(spark, rows))
    expected = [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows]
    assert collect_sorted_rows(classified.drop("kept", "quality")) == expected
    assert collect_sorted_rows(classified.where("kept"), "doc_id") == [
        (len(EDGE_CASE_TEXTS) - 1,)
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.95, 0.9, 0.7, 0.85, 0.6])
    bad_accuracy = np.array([0.8, 0.9, 0.85, 0.6, 0.7])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels > 0, good_accuracy, bad_accuracy
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.on_good, *model.on_bad] == pytest.approx(
        [*good_accuracy, *bad_accuracy], abs=0.02
    )


def test_clean_corpus_scores_high_despite_single_bad_vote(spark):
    foreign_text = re.sub(r"\b(the|of|and|to|in|is)\b", r"\1ka", generate_text(99, 200))
    texts = [foreign_text, *(generate_text(seed, 60 + 9 * seed) for seed in range(60))]
    scored, _ = score_quality(compute_text_metrics(documents(spark, texts)))
    rows = collect_sorted_rows(scored, "doc_id", "votes", "quality")
    assert rows[0][1].count(BAD) == 1
    assert min(quality for _, _, quality in rows) > 0.9


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    predictions = (
        queries.quality_verdicts(spark, medium_dir)
        .where("NOT base_failed")
        .drop("quality")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(predictions.join(labels, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_handles_empty_corpus_and_metrics_avoid_python_udfs_and_shuffles(
    spark, small_dir
):
    assert queries.classify_quality(documents(spark, [])).collect() == []
    plan = get_physical_plan(
        compute_text_metrics(queries.read_documents(spark, small_dir))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
