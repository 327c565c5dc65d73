"""Exact Jaccard similarity self-join on word shingles using a token-group matrix.

Follows Li, Yu and Koudas, "LES3" (2021). Similar documents are partitioned into groups of bounded
size, and each group stores the union of its shingles. A document's overlap with that union gives an
upper bound on its similarity to every member, so members are compared only with documents whose
bound meets the threshold. Prefix filtering (see ``shingle_sets``) restricts candidate group pairs
to those that share a prefix shingle.

Duplicates, and texts that differ only in shingles unique to them, collapse into one weighted
equivalence class. Document pairs are never materialised: comparing two groups yields a link count
per member and a spanning forest of the links.

When link counts are not needed, large near-duplicate clusters that span many groups (the ``crowd``
column) are connected first, using a few comparisons per group. Group pairs within the same cluster
are then skipped.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fundflow.llm.arrays import run_offsets
from fundflow.llm.corpus import deduplicate_by_id, store, select_texts
from fundflow.llm.shingle_sets import shingle_sets
from fundflow.llm.task_rows import flat_map_rows
from fundflow.operators.components import connected_components
from fundflow.operators.skew import join_lookup

_MEMBERS_PER_GROUP = 256
_GROUPS_SCHEMA = pa.schema(
    {
        "group_id": pa.int64(),
        "hub": pa.int64(),
        "crowd": pa.int64(),
        "min_size": pa.int64(),
        "max_size": pa.int64(),
        "prefixes": pa.list_(pa.int64()),
        "content": pa.struct(
            {"members": pa.binary(), "union": pa.binary(), "bits": pa.binary()}
        ),
    }
)
_LINKS_SCHEMA = pa.schema(
    {"id": pa.int64(), "other_id": pa.int64(), "n_links": pa.int64()}
)


def _union(sets: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(sets))
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _pack_group(hub: int, crowd: int | None, members: list[dict]) -> list[tuple]:
    """Serialise a group as one row with its shingle union and a shingle-by-member bitmap."""
    sets = [np.frombuffer(member["shared"], np.int64) for member in members]
    union = _union(sets)
    bits = np.zeros((len(union), -(-len(members) // 8)), np.uint8)
    for index, shingles in enumerate(sets):
        bits[np.searchsorted(union, shingles), index // 8] |= 0x80 >> index % 8
    metadata = np.array(
        [[member[name] for member in members] for name in ("id", "size", "weight")]
    )
    prefixes = _union([np.frombuffer(member["prefix"], np.int64) for member in members])
    content = (metadata.tobytes(), union.tobytes(), bits.tobytes())
    return [
        (
            metadata[0].min(),
            hub,
            crowd,
            metadata[1].min(),
            metadata[1].max(),
            prefixes,
            content,
        )
    ]


class _PackedGroup:
    def __init__(self, members: bytes, union: bytes, bits: bytes):
        self.ids, self.sizes, self.weights = np.frombuffer(members, np.int64).reshape(
            3, -1
        )
        self.union = np.frombuffer(union, np.int64)
        self._bits = np.frombuffer(bits, np.uint8).reshape(len(self.union), -1)

    def holders(self, indices: np.ndarray) -> np.ndarray:
        """Return the 0/1 shingle-by-member incidence matrix for the given indices into the union."""
        return np.unpackbits(self._bits[indices], axis=1, count=len(self.ids))


def _compute_link_matrix(
    queries: _PackedGroup, group: _PackedGroup, threshold: Fraction
) -> np.ndarray:
    """Return a boolean query-by-member matrix of the pairs that meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    _, query_indices, group_indices = np.intersect1d(
        queries.union, group.union, True, return_indices=True
    )
    query_incidence = queries.holders(query_indices)
    max_overlap = query_incidence.sum(axis=0, dtype=np.int64)
    is_candidate = denominator * max_overlap >= numerator * np.maximum(
        queries.sizes, group.sizes.min()
    )
    overlap = np.zeros((len(queries.ids), len(group.ids)), np.int64)
    if is_candidate.any():
        for start in range(0, len(query_indices), 8192):
            chunk = slice(start, start + 8192)
            left = query_incidence[chunk, is_candidate].T
            right = group.holders(group_indices[chunk])
            overlap[is_candidate] += (
                left.astype(np.float32) @ right.astype(np.float32)
            ).astype(np.int64)
    return (denominator + numerator) * overlap >= numerator * (
        queries.sizes[:, None] + group.sizes
    )


def _min_connected_ids(is_linked: np.ndarray, left: np.ndarray, right: np.ndarray):
    """Return the minimum id in the connected component of each row and column of a link matrix."""
    while True:
        right = np.where(is_linked, np.minimum(left[:, None], right), right).min(axis=0)
        next_left = np.where(is_linked, right, left[:, None]).min(axis=1)
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _build_token_groups(
    classes: DataFrame, sets: DataFrame, group_shingles: int
) -> DataFrame:
    """Group classes by ``hub`` and ``crowd``, salting by id hash to bound each group's load."""
    keys = ["hub", "crowd"]
    salt_counts = classes.groupBy(keys).agg(
        ceil(F.sum("load") / group_shingles).alias("parts")
    )
    members = join_lookup(classes, salt_counts, keys).join(
        sets.filter("shared IS NOT NULL").selectExpr(
            "doc_id AS id", "shared", "prefix"
        ),
        "id",
    )
    grouped = members.groupBy(*keys, pmod(xxhash64("id"), "parts")).agg(
        collect_list(struct("id", "size", "weight", "shared", "prefix")).alias(
            "members"
        )
    )
    return store(
        flat_map_rows(grouped.select(*keys, "members"), _pack_group, _GROUPS_SCHEMA),
        "token_groups",
    )


def _find_candidate_group_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group pairs that pass the prefix and size filters and are not in the same cluster.

    Postings are first joined to one summary row per shingle and ``side``, which is the cluster id,
    or the group id for an unclustered group. This avoids generating intra-cluster pairs only to
    filter them out.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = groups.withColumn("side", coalesce("crowd", "group_id")).selectExpr(
        "group_id", "side", "min_size", "max_size", "explode(prefixes) AS token"
    )
    other_postings = postings.toDF(
        "other_id", "other_side", "other_min", "other_max", "token"
    )
    join_keys = ["token", "other_side"]
    size_ranges = other_postings.groupBy(join_keys).agg(
        F.min("other_min").alias("other_min"), F.max("other_max").alias("other_max")
    )
    size_filter = f"{denominator} * least(max_size, other_max) >= {numerator} * greatest(min_size, other_min)"
    candidates = join_lookup(
        postings, size_ranges, "token", "inner", f"side < other_side AND {size_filter}"
    )
    return join_lookup(
        candidates.drop("other_min", "other_max"),
        other_postings,
        join_keys,
        "inner",
        size_filter,
    )


def _links(groups: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links within each group and between each ``group_id`` and ``other_id`` in ``pairs``.

    Each row holds a class id, the id of a connected class, and a partial per-document link count.
    """

    def compare_groups(content: dict, other: dict | None) -> list[tuple]:
        queries = _PackedGroup(**content)
        group = _PackedGroup(**(other or content))
        is_linked = _compute_link_matrix(queries, group, threshold)
        left, right = _min_connected_ids(is_linked, queries.ids, group.ids)
        left_counts = is_linked @ group.weights
        right_counts = queries.weights @ is_linked
        if other:
            rows = [
                *zip(queries.ids, left, left_counts),
                *zip(group.ids, right, right_counts),
            ]
        else:
            rows = zip(
                queries.ids, np.minimum(left, right), left_counts - is_linked.diagonal()
            )
        return [row for row in rows if row[2]]

    contents = groups.select("group_id", "content")
    pair_contents = join_lookup(
        pairs.select("group_id", "other_id").distinct(), contents, "group_id"
    )
    pair_contents = join_lookup(
        pair_contents, contents.toDF("other_id", "other"), "other_id"
    )
    comparisons = pair_contents.unionByName(contents, allowMissingColumns=True).select(
        "content", "other"
    )
    return store(
        flat_map_rows(comparisons, compare_groups, _LINKS_SCHEMA), "class_links"
    )


def _find_large_clusters(
    classes: DataFrame, sets: DataFrame, threshold: Fraction, group_shingles: int
) -> DataFrame:
    """Return ``id`` and ``crowd`` for classes in known clusters too large to fit in one group.

    Each group is compared only with the first group of each oversized hub in its prefix. Any links
    missed here are found later, at the cost of more comparisons.
    """

    def filter_oversized(df: DataFrame, key: str) -> DataFrame:
        totals = df.groupBy(key).agg(F.sum("load").alias("total"))
        return join_lookup(
            df, totals.filter(col("total") > group_shingles), key, "left_semi"
        )

    groups = _build_token_groups(filter_oversized(classes, "hub"), sets, group_shingles)
    representatives = groups.groupBy("hub").agg(F.min("group_id").alias("other_id"))
    postings = groups.selectExpr("group_id", "explode(prefixes) AS hub")
    pairs = join_lookup(
        postings, representatives, "hub", "inner", "group_id != other_id"
    )
    components = classes.join(
        connected_components(_links(groups, pairs, threshold)), "id", "left"
    )
    clusters = filter_oversized(
        components.withColumn("crowd", coalesce("component", "id")), "crowd"
    )
    return store(clusters.select("id", "crowd"), "crowds")


def _find_class_links(
    classes: DataFrame, sets: DataFrame, threshold: Fraction, group_shingles: int
) -> DataFrame:
    groups = _build_token_groups(classes, sets, group_shingles)
    return _links(groups, _find_candidate_group_pairs(groups, threshold), threshold)


def _find_spanning_links(
    classes: DataFrame, sets: DataFrame, threshold: Fraction, group_shingles: int
) -> DataFrame:
    """Return links with the same connectivity as ``_find_class_links`` but incomplete counts."""
    clusters = _find_large_clusters(classes, sets, threshold, group_shingles)
    labelled_classes = classes.drop("crowd").join(clusters, "id", "left")
    return _find_class_links(
        labelled_classes, sets, threshold, group_shingles
    ).unionByName(
        clusters.withColumnRenamed("crowd", "other_id"), allowMissingColumns=True
    )


def find_jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_bytes: int = 1 << 22,
    group_shingles: int = 1 << 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lower-cased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words, compared by 64-bit hash; a shorter text forms a
    single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``,
    using exact arithmetic. ``component_id`` is the smallest id in the connected component.
    ``block_bytes`` and ``group_shingles`` bound per-task memory and do not affect results.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but the cost
    of a large near-duplicate cluster is linear in its size instead of quadratic in its group count.

    Texts are never truncated. Null, empty or blank text has an empty shingle set and no links.
    Rows with a null id are dropped, and rows that share an id are deduplicated to the one with the
    greatest text. Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_id(select_texts(docs, id_column, text_column))
    sets = store(
        shingle_sets(texts, shingle_words, min_similarity, block_bytes), "shingle_sets"
    )
    linkable = sets.filter("signature IS NOT NULL").drop("shared", "prefix")
    classes = linkable.groupBy("signature", "hub", col("n_shingles").alias("size")).agg(
        F.min("doc_id").alias("id"), count("*").alias("weight")
    )
    load = greatest("size", lit(-(-group_shingles // _MEMBERS_PER_GROUP)))
    classes = classes.withColumns({"load": load, "crowd": lit(None).cast("long")})
    classes = store(classes, "set_classes")
    find_links = _find_class_links if count_links else _find_spanning_links
    links = find_links(classes, sets, min_similarity, group_shingles)

    linked_classes = (
        links.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(links), "id", "left")
        .join(classes.select("id", "signature"), "id")
    )
    unlinkable = sets.filter("signature IS NULL").select("doc_id", "n_shingles")
    components = (
        join_lookup(linkable, linked_classes, "signature")
        .unionByName(unlinkable, allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    return components if count_links else components.drop("n_links")
