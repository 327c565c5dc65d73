"""DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
    translate,
    when,
)

from fundflow.sources.scratch import materialize

WHITESPACE_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CLASS}]+"

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files.

    The result survives executor loss, and local disks hold only one step's shuffle data at a time.
    Text rows are large, so Arrow batches sent to Python workers are kept small.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            conf.set(name, value)
        return materialize(df, label)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        coalesce(text_column, lit("")).alias("text"),
    )


def has_duplicates(df: DataFrame, *keys: str) -> bool:
    """Return whether any two rows share the same ``keys``. Only the key columns are read."""
    duplicate_flags = df.groupBy(*keys).agg((count("*") > 1).alias("is_repeated"))
    return bool(duplicate_flags.agg(bool_or("is_repeated")).first()[0])


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the lexicographically greatest text.

    Ties are broken by the row's JSON representation, so the result is deterministic across task
    retries. The ids are checked first to avoid shuffling text when they are already unique.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if not has_duplicates(docs, "doc_id"):
        return docs
    keyed_rows = docs.select("doc_id", struct("*").alias("row"))
    selected_row = max_by("row", struct(coalesce("row.text", lit("")), to_json("row")))
    return keyed_rows.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
