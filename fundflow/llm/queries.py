"""End-to-end corpus jobs: each runs one operator with production settings on a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
)

from fundflow.llm.corpus import lower_ascii, deduplicate_by_id, select_texts, word_count
from fundflow.llm.exact_dedup import find_exact_duplicates
from fundflow.llm.jaccard_join import find_jaccard_components
from fundflow.llm.license_templates import LICENSE_TEMPLATES, Template
from fundflow.llm.licenses import scan_licenses
from fundflow.llm.mixing import MixResult, mix_sources
from fundflow.llm.packing import tokenize_and_split, pack_pieces
from fundflow.llm.quality_rules import compute_text_metrics, score_quality
from fundflow.llm.substring_dedup import remove_repeated_strings
from fundflow.llm.token_files import read_token_files, write_token_files
from fundflow.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)

# Licence phrases for which every occurrence is reported.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, which has at least ``doc_id``, ``text`` and ``source``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences, replacing each piece's ids with a checksum."""
    pieces = tokenize_and_split(docs, "word_bpe_49k.json", end_id=1)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def mix_documents(docs: DataFrame) -> MixResult:
    """Sample a mix with the corpus's word count, cycling through source weights 5, 2 and 1."""
    return mix_sources(
        docs,
        array("source"),
        word_count(col("text")),
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
    )


def classify_quality(docs: DataFrame) -> DataFrame:
    """Mark documents as kept if they score at least 0.5 and have 50+ words, at most half repeated."""
    scored, _ = score_quality(compute_text_metrics(docs))
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document, or each piece of a long one."""
    return pack_documents(read_documents(spark, data_dir))


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token ids, then read them back with ids as checksums."""
    output_path = output_dir or new_scratch_path(spark, "token_files")
    write_token_files(
        read_documents(spark, data_dir), output_path, "byte_bpe_50k.json", end_id=2
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, joined with its source's size and target."""
    selection, quotas = mix_documents(read_documents(spark, data_dir))
    join_condition = selection["sources"][0].eqNullSafe(quotas["source"])
    return selection.join(broadcast(quotas), join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, quality probability and ``kept`` flag."""
    return classify_quality(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and SHA-256 digest, ignoring ASCII case."""
    texts = deduplicate_by_id(
        select_texts(read_documents(spark, data_dir), "doc_id", "text")
    )
    digests = texts.select(
        "doc_id", sha2(lower_ascii(col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(texts).join(digests, "doc_id")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents and return per-document stats."""
    return remove_repeated_strings(
        read_documents(spark, data_dir), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by connected components at 0.9 Jaccard on three-word shingles."""
    return find_jaccard_components(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scan_results = scan_licenses(
        read_documents(spark, data_dir), (*BASE_PHRASES, *LICENSE_TEMPLATES)
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_results.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
