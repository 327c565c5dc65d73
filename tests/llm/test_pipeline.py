"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from pyspark.sql.functions import col, lit, when

from fundflow.llm.corpus import store
from tests.llm.corpora import (
    write_corpus,
    documents,
    replace_random_words,
    generate_text,
    with_bad_ids,
)
from tests.tables import collect_sorted_rows


def test_each_stage_outputs_expected_documents(spark):
    clean = [
        *(generate_text(seed, 200) for seed in range(1, 40)),
        generate_text(0, 3000),
    ]
    low_quality = [None, "", "spam " * 100, generate_text(50, 200).replace(" ", "### ")]
    near_duplicates = [
        clean[0].replace(" the ", " THE ", 1),
        replace_random_words(clean[1], 0, 2),
    ]
    docs = documents(spark, with_bad_ids([*clean, *low_quality, *near_duplicates]))
    docs = input_docs = docs.withColumn("source", when(col("doc_id") % 4 == 0, "rare"))
    stage_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = store(stage(spark, docs, "unused"), name)
        doc_rows = docs.filter("piece = 0") if "sequence_id" in docs.columns else docs
        stage_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(doc_rows, "doc_id"))
        )

    assert stage_counts[0] == Counter([*range(40), 44, 45])
    assert stage_counts[1] == Counter([*range(1, 40), 44, 45])
    assert stage_counts[2] == Counter([*range(1, 40), 44])
    assert {count for doc_id, count in stage_counts[3].items() if doc_id % 4 == 0} == {
        3
    }
    assert stage_counts[3].keys() < stage_counts[2].keys()
    assert stage_counts[4] == stage_counts[3]


def test_empty_corpus(spark, tmp_path):
    docs = documents(spark, []).withColumn("source", lit("none"))
    assert corpus_pipeline.run(spark, write_corpus(docs, tmp_path)).collect() == []
