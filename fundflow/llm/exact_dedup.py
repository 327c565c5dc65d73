"""Exact deduplication by most-significant-digit (MSD) radix partitioning, without content hashes.

A text is keyed by its length followed by its bytes. Each pass splits every unresolved group by the
next chunk of bytes (the radix *digit*). A group is resolved once it has one member or its texts are
fully consumed. The first chunk is short, so most documents are distinguished by a few bytes. Later
chunks grow 16x per pass up to a cap, so long duplicates need few passes and shuffle keys stay
bounded in size.

Each split is an aggregation with a map-side combine, followed by a join that Spark can distribute
over many tasks. A group's members are never collected in one place, regardless of its size.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, substring

from fundflow.llm.corpus import lower_ascii, deduplicate_by_id, store, select_texts
from fundflow.operators.skew import join_lookup

_CHUNK_GROWTH_FACTOR = 16
_MAX_CHUNK_WIDTH = 1 << 22


def _iter_remaining_chunks(
    first_digit: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and width of each chunk after the first."""
    offset = width = first_digit
    while offset < max_length:
        width = min(width * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_WIDTH)
        yield offset, width
        offset += width


def _refine_groups(members: DataFrame, group_column: str, chunk: Column) -> DataFrame:
    """Split groups by ``chunk`` and drop singletons. Each group is identified by its largest id."""
    chunks = members.select(
        "doc_id", "n_bytes", col(group_column).alias("parent"), chunk.alias("digit")
    )
    subgroups = chunks.groupBy("parent", "digit").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    candidates = join_lookup(
        chunks, subgroups.filter("group_size > 1"), ["parent", "digit"], "inner"
    )
    return store(candidates.drop("parent", "digit"), "radix_groups")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    first_digit: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Among identical texts, the document with the largest id is kept. ``fold_case`` ignores ASCII
    case. ``first_digit`` is the chunk width in bytes for the first pass; it does not affect results.

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated to the one with the greatest text. Empty input produces an empty result.
    """
    if first_digit < 1:
        raise ValueError("first_digit must be at least 1")

    def to_key_bytes(text: Column) -> Column:
        return (lower_ascii(text) if fold_case else text).cast("binary")

    texts = deduplicate_by_id(select_texts(docs, id_column, text_column))
    texts = texts.withColumn("n_bytes", octet_length("text"))
    prefix = substring(to_key_bytes(substring("text", 1, first_digit)), 1, first_digit)
    prefixes = store(
        texts.select("doc_id", "n_bytes", prefix.alias("head")), "radix_heads"
    )
    groups = _refine_groups(prefixes, "n_bytes", col("head"))
    duplicates = groups.filter(col("n_bytes") <= first_digit)

    unresolved = texts.join(
        groups.filter(col("n_bytes") > first_digit), "doc_id", "left_semi"
    )
    bodies = unresolved.select(
        "doc_id", "n_bytes", to_key_bytes(col("text")).alias("body")
    )
    bodies = store(bodies, "radix_bodies")
    max_length = groups.agg(F.max("n_bytes")).first()[0] or 0
    for offset, width in _iter_remaining_chunks(first_digit, max_length):
        chunks = bodies.filter(col("n_bytes") > offset).select(
            "doc_id", substring("body", offset + 1, width).alias("digit")
        )
        groups = _refine_groups(groups.join(chunks, "doc_id"), "keep_id", col("digit"))
        duplicates = duplicates.unionByName(
            groups.filter(col("n_bytes") <= offset + width)
        )

    return prefixes.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
    )
