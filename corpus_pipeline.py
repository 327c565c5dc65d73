"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last return rows of ``docs`` unmodified.
Every stage handles null and empty texts, extra columns of any name, and empty input. Stages up to
and including mixing drop rows with a null id and deduplicate by id, keeping the maximum text.
Mixing intentionally duplicates rows, and every copy is packed.
"""

from pyspark.sql import DataFrame, SparkSession

from fundflow.llm import queries
from fundflow.llm.corpus import deduplicate_by_id, store
from fundflow.llm.exact_dedup import find_exact_duplicates
from fundflow.llm.jaccard_join import find_jaccard_components
from fundflow.llm.mixing import apply_selection


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on id. Materializing the ids gives Spark their size, so it can broadcast them."""
    excluded_ids = store(excluded_docs.select("doc_id"), "dropped_ids")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the accuracy-weighted quality rules."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, queries.classify_quality(docs).filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicate texts, ignoring ASCII case and keeping the largest id."""
    docs = deduplicate_by_id(docs)
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate component (Jaccard 0.8 on five-word shingles)."""
    docs = deduplicate_by_id(docs)
    components = find_jaccard_components(
        docs, shingle_words=5, threshold=0.8, count_links=False
    )
    return _exclude_documents(docs, components.filter("component_id != doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that sources match their target weights."""
    docs = deduplicate_by_id(docs)
    return apply_selection(docs, queries.mix_documents(docs).selection)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row to a position in a 4,096-token sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
