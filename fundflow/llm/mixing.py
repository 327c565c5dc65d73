"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A min-cost flow allocates
each pattern's tokens to the source quotas. The cost is the square of the number of passes over a
pattern, so unused text is taken before any is repeated and repeats are spread evenly. Documents
are then sampled in a seeded order until each pattern supplies its allocation.

Only per-pattern totals are collected to the driver, and their number is capped. Each pattern is
split into small random buckets that are sampled proportionally, so even the largest pattern needs
no full sort.
"""

import json
import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from fundflow.llm.arrays import lengths_to_offsets
from fundflow.llm.corpus import store
from fundflow.llm.dealing import deal, repeat_rows_by_count

Source = str | None
SourceSet = tuple[Source, ...]
Weights = Mapping[Source, float]

_COST_STEPS_PER_PASS = 8
_BUCKET_DOCUMENTS = 2048
_SELECTION_SCHEMA = (
    "doc_id long, sources array<string>, size long, credited array<string>"
)


class MixResult(NamedTuple):
    """The result of ``mix_sources``.

    ``selection`` has one row per input row: ``doc_id``, ``sources``, ``size``, ``credited`` (the
    source each copy is attributed to), ``copies`` and ``taken`` (their total size). ``quotas`` has
    one row per ``source``: ``source_size``, ``target`` and ``routed`` (the amount allocated).
    """

    selection: DataFrame
    quotas: DataFrame


def compute_capped_targets(
    caps: Mapping[Source, int], weights: Weights, budget: float
) -> Weights:
    """Split a budget by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(budget)
    total_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        share = min(remaining * active_weights[source] / total_weight, caps[source])
        targets[source] = float(share)
        remaining = remaining - share
        total_weight = total_weight - active_weights[source]
    return targets


class _FlowNetwork:
    """Tracks the flow from patterns to sources and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]):
        self._wanted = dict(quotas)
        self.inflow: dict[Source, Counter] = defaultdict(Counter)

    def _path(self, start: SourceSet) -> list[tuple[SourceSet, Source]]:
        """Find an augmenting path to an unmet quota; each pattern displaces the next in a source."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, prefix = queue.popleft()
            for source in pattern:
                if source not in visited:
                    visited.add(source)
                    path = [*prefix, (pattern, source)]
                    if self._wanted[source]:
                        return path
                    queue.extend((neighbor, path) for neighbor in +self.inflow[source])
        return []

    def push(self, pattern: SourceSet, n_tokens: int) -> bool:
        """Route as many tokens as the quotas allow, and return whether all were routed."""
        while n_tokens and (path := self._path(pattern)):
            reverse_edges = [
                (next_edge[0], edge[1]) for edge, next_edge in zip(path, path[1:])
            ]
            residuals = [
                self.inflow[source][edge_pattern]
                for edge_pattern, source in reverse_edges
            ]
            amount = min(n_tokens, self._wanted[path[-1][1]], *residuals)
            for edge_pattern, source in path:
                self.inflow[source][edge_pattern] += amount
            for edge_pattern, source in reverse_edges:
                self.inflow[source][edge_pattern] -= amount
            self._wanted[path[-1][1]] -= amount
            n_tokens -= amount
        return not n_tokens


def allocate_tokens(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[SourceSet, list[int]]:
    """Solve the min-cost max-flow problem and return each pattern's flow to each of its sources.

    The convex cost is approximated by arcs of increasing cost, each carrying an eighth of a pass.
    All other arcs have zero cost, so successive shortest paths use these arcs in order.
    """
    network, active_patterns = _FlowNetwork(quotas), list(sizes)
    for step in range(max_passes * _COST_STEPS_PER_PASS):
        step_in_pass = step % _COST_STEPS_PER_PASS
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.push(
                pattern, (sizes[pattern] + step_in_pass) // _COST_STEPS_PER_PASS
            )
        ]
    return {
        pattern: [network.inflow[source][pattern] for source in pattern]
        for pattern in sizes
    }


def _compute_copy_counts(sizes: np.ndarray, passes: Fraction) -> np.ndarray:
    """Return copies per document: one per full pass, then greedily fill the remainder in order."""
    full_passes, partial_pass = divmod(passes, 1)
    copies = np.full(len(sizes), full_passes)
    remaining = round(partial_pass * int(sizes.sum()))
    for index, size in enumerate(sizes.tolist()):
        if 0 < size <= remaining:
            copies[index] += 1
            remaining -= size
    round_up_candidates = np.flatnonzero(
        (copies == full_passes) & (sizes > 0) & (sizes < 2 * remaining)
    )
    if round_up_candidates.size:
        copies[round_up_candidates[sizes[round_up_candidates].argmin()]] += 1
    return copies


def _sample_bucket(bucket: pa.Table) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("lot", "doc_id", "size")]
    bucket = repeat_rows_by_count(bucket.sort_by(sort_keys))
    (plan,) = (
        bucket.select(["pattern", "pattern_size", "flows"]).slice(0, 1).to_pylist()
    )
    sources = json.loads(plan["pattern"])
    cumulative_flows = np.cumsum(plan["flows"])
    sizes = bucket["size"].to_numpy()
    copies = _compute_copy_counts(
        sizes, Fraction(int(cumulative_flows[-1]), plan["pattern_size"] or 1)
    )

    copy_sizes = np.repeat(sizes, copies)
    midpoints = (np.cumsum(copy_sizes) - copy_sizes / 2) / max(copy_sizes.sum(), 1)
    source_idx = np.searchsorted(
        cumulative_flows[:-1], midpoints * cumulative_flows[-1], "right"
    )
    return pa.table(
        {
            "doc_id": bucket["doc_id"],
            "sources": pa.array([sources] * len(bucket), pa.list_(pa.string())),
            "size": sizes,
            "credited": pa.ListArray.from_arrays(
                lengths_to_offsets(copies),
                pa.array(sources, pa.string()).take(source_idx),
            ),
        }
    )


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    max_patterns: int = 20_000,
    id_column: str = "doc_id",
) -> MixResult:
    """Compute how many copies of each whole document to sample to reach the source weights.

    ``sources`` is an array of names and ``size`` a token or word count. ``weights`` may be a
    function of all source names, sorted by code point with null last. The total budget is
    ``budget_share`` times the corpus size. Each target is capped at ``max_passes`` times its
    source's size, and no document is sampled more than ``max_passes`` times. The result is
    deterministic for a given ``seed``, regardless of input partitioning.

    A null name is treated as a regular source, and a null or empty array maps to it. A source
    without a weight gets no allocation. A null or negative size counts as 0. A document too long
    for its bucket's remaining allocation is skipped. Rows with null or duplicate ids are separate
    documents and are distributed across buckets like any others. Empty input returns no rows.

    Raises:
        ValueError: If there are more than ``max_patterns`` distinct sets of sources.
    """
    source_names = sources.cast("array<string>")
    source_names = when(F.size(source_names) > 0, source_names).otherwise(
        array(lit(None).cast("string"))
    )
    doc_patterns = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        to_json(sort_array(array_distinct(source_names))).alias("pattern"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    doc_patterns = store(doc_patterns, "mix_members")
    totals = doc_patterns.groupBy("pattern").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    totals = totals.orderBy("pattern").take(max_patterns + 1)
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} different sets of sources"
        )
    totals_by_pattern = {tuple(json.loads(total.pattern)): total for total in totals}

    source_sizes = Counter()
    for pattern, total in totals_by_pattern.items():
        source_sizes.update(dict.fromkeys(pattern, total.size))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        {source: max_passes * source_sizes[source] for source in sorted_sources},
        weights(sorted_sources) if callable(weights) else weights,
        budget_share * sum(total.size for total in totals),
    )
    flows = allocate_tokens(
        {pattern: total.size for pattern, total in totals_by_pattern.items()},
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )
    allocated = Counter()
    for pattern, amounts in flows.items():
        allocated.update(dict(zip(pattern, amounts)))

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [
            (
                total.pattern,
                total.size,
                math.ceil(total.rows / _BUCKET_DOCUMENTS),
                flows[pattern],
            )
            for pattern, total in totals_by_pattern.items()
        ],
        "pattern string, pattern_size long, n_groups long, flows array<long>",
    )
    row_counts = doc_patterns.groupBy("pattern", "doc_id", "size").count()
    row_counts = row_counts.withColumn("lot", xxhash64("doc_id", "size", lit(seed)))
    selection = (
        deal(row_counts.join(broadcast(plan), "pattern"))
        .groupBy("pattern", "group")
        .applyInArrow(_sample_bucket, _SELECTION_SCHEMA)
        .selectExpr("*", "size(credited) AS copies", "size * size(credited) AS taken")
    )
    quotas = spark.createDataFrame(
        [
            (source, source_sizes[source], targets[source], allocated[source])
            for source in sorted_sources
        ],
        "source string, source_size long, target double, routed long",
    )
    return MixResult(selection, quotas)


def apply_selection(
    docs: DataFrame, selection: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return each row of ``docs`` once per sampled copy. ``id_column`` must be a unique key."""
    copies = selection.select("doc_id", explode("credited"))
    return docs.join(copies, docs[id_column] == copies["doc_id"]).select(docs["*"])
