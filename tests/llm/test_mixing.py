"""Tests for source mixing: capped targets, min-cost flow allocation and document sampling."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from fundflow.llm import queries
from fundflow.llm.mixing import compute_capped_targets, mix_sources, allocate_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus, documents, split_words
from tests.tables import make_dataframe, collect_sorted_rows


def test_excess_over_cap_is_redistributed():
    caps = {"a": 30, "b": 40, "c": 900, "unweighted": 5}
    targets = compute_capped_targets(caps, {"a": 5, "b": 2, "c": 1}, budget=100)
    assert targets == {"a": 30, "b": 40, "c": 30, "unweighted": 0}


@pytest.mark.parametrize("seed", range(8))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = dict.fromkeys([("a", "b"), ("b", "c"), ("a",)], 8)
    quotas = {source: rng.randrange(16) for source in "abc"}

    def objective(*amounts):
        return sum(amounts), -sum(amount**2 for amount in amounts)

    optimum = max(
        objective(a1 + b1, b2 + min(quotas["c"], 16 - b2), min(quotas["a"] - a1, 16))
        for a1, b1, b2 in product(range(quotas["a"] + 1), *[range(quotas["b"] + 1)] * 2)
        if a1 + b1 <= 16 and b1 + b2 <= quotas["b"]
    )
    (a1, b1), (b2, c), (a2,) = allocate_tokens(sizes, quotas, max_passes=2).values()
    assert objective(a1 + b1, b2 + c, a2) == optimum
    assert a1 + a2 <= quotas["a"] and b1 + b2 <= quotas["b"] and c <= quotas["c"]


def test_shared_documents_are_allocated_to_minimize_repeats(spark):
    patterns = [["web"]] * 6000 + [["web", "books", "web"]] * 2000 + [["books"]] * 2000
    rows = [(i, sources, 1 + i % 19) for i, sources in enumerate(patterns)]
    docs = make_dataframe(spark, rows, "doc_id long, pattern array<string>, size long")

    def run_mix(docs, seed):
        weights = {"web": 1, "books": 1}
        return mix_sources(docs, col("pattern"), col("size"), weights, seed=seed)

    selection, quotas = run_mix(docs, seed=1)
    copies = selection.select("size", "sources", explode("credited").alias("source"))
    size_by_source = dict(
        collect_sorted_rows(copies.groupBy("source").agg(F.sum("size").alias("taken")))
    )
    assert size_by_source == pytest.approx(
        dict(collect_sorted_rows(quotas, "source", "target")), rel=1e-3
    )
    assert collect_sorted_rows(
        copies.filter("size(sources) = 2").select("source").distinct()
    ) == [("books",)]
    copy_counts = collect_sorted_rows(selection, "doc_id", "copies")
    assert {n for _, n in copy_counts[:6000]} == {0, 1} and {
        n for _, n in copy_counts[6000:]
    } == {1, 2}
    assert (
        collect_sorted_rows(
            run_mix(docs.repartition(5), 1).selection, "doc_id", "copies"
        )
        == copy_counts
    )
    assert (
        collect_sorted_rows(run_mix(docs, 2).selection, "doc_id", "copies")
        != copy_counts
    )


def test_query_weights_sources_in_code_point_order_with_nulls_last(spark, tmp_path):
    sources = ["Z"] * 10 + ["a"] * 100 + ["é"] * 100 + [None] * 100
    rows = [(i, "one two", source) for i, source in enumerate(sources)]
    docs = make_dataframe(spark, rows, "doc_id long, text string, source string")
    mixed = queries.source_mix(spark, write_corpus(docs, tmp_path))
    totals = mixed.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert collect_sorted_rows(totals) == [
        (None, 200, 350, 350),
        ("Z", 20, 60, 60),
        ("a", 200, 140, 140),
        ("é", 200, 70, 70),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""], EDGE_CASE_TEXTS])
def test_single_source_is_fully_selected_including_edge_cases(spark, tmp_path, texts):
    rows = [*enumerate(texts), *((None, text) for text in texts[:1] * 2)]
    docs = documents(spark, rows).withColumn("source", lit("only"))
    actual = collect_sorted_rows(
        queries.source_mix(spark, write_corpus(docs, tmp_path)), "size", "taken"
    )
    assert actual == sorted((len(split_words(text)),) * 2 for _, text in rows)


def test_raises_when_max_patterns_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3"):
        mix_sources(
            spark.range(9), array("id"), lit(1), {}, max_patterns=3, id_column="id"
        )
