"""Pack documents into training sequences with best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are placed longest first, each in the best-fitting sequence that has
capacity left in every dimension. The two fit heuristics come from Panigrahy et al.,
"Heuristics for Vector Bin Packing" (2011).

Pieces are hash-partitioned into groups of bounded size that are packed in parallel. Each group has
the corpus's length distribution and fills thousands of sequences, so the efficiency loss is
negligible.
"""

import math
from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from fundflow.llm.arrays import to_binary_column, expand_indices, slice_batches
from fundflow.llm.corpus import has_duplicates, store, select_texts
from fundflow.llm.dealing import deal, repeat_rows_by_count
from fundflow.llm.tokens import SharedTokenizer

FitHeuristic = Literal["norm", "dot"]

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECES_PER_SEQUENCE = 16


class SequenceCapacity(NamedTuple):
    """Per-sequence limits. The attention limit defaults to the cost of one full-length piece."""

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None

    def as_vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    max_tokens: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only those longer than ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text
    yields only ``end_id``. Rows with null or duplicate ids are treated as separate documents.
    Empty input returns no rows.
    """
    encoder = SharedTokenizer(docs.sparkSession, tokenizer_path).encoder

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids, doc_offsets = encoder.value.encode(batch["text"], end_id)
            doc_idx, piece_idx = expand_indices(-(-np.diff(doc_offsets) // max_tokens))
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * max_tokens, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_column(token_ids, piece_offsets),
                }
            )

    return select_texts(docs, id_column, text_column).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    weights: tuple[float, float, float],
    fit: FitHeuristic,
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return each piece's sequence index and offset."""
    limits = capacity.as_vector()
    scaled_weights = np.array(weights) / capacity.as_vector() ** 2.0
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    demands = np.column_stack((lengths, np.ones_like(lengths), lengths**2))
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for index, demand in enumerate(demands):
        chosen = n_open
        candidates = np.flatnonzero(remaining[0, :n_open] >= demand[0])
        if candidates.size:
            residual = remaining[:, candidates] - demand[:, None]
            costs = (
                scaled_weights @ residual**2.0
                if fit == "norm"
                else (scaled_weights * demand) @ residual
            )
            costs[residual.min(axis=0) < 0] = np.inf
            if costs[best := costs.argmin()] < np.inf:
                chosen = candidates[best]
        sequences[index], offsets[index] = chosen, limits[0] - remaining[0, chosen]
        remaining[:, chosen] -= demand
        n_open = max(n_open, chosen + 1)
    return sequences, offsets


def _distribute_pieces(pieces: DataFrame, n_groups: int) -> DataFrame:
    """Assign pieces to groups as ``row`` structs, skipping the count shuffle if keys are unique."""
    rows = pieces.select(struct("*").alias("row"))
    if has_duplicates(pieces, "doc_id", "piece"):
        row_counts = rows.groupBy("row").count()
    else:
        row_counts = rows.withColumn("count", lit(1))
    row_hash = xxhash64(col("row").cast("string"))
    return deal(row_counts.withColumns({"lot": row_hash, "n_groups": lit(n_groups)}))


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    fit: FitHeuristic = "norm",
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
    group_sequences: int = 2048,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    ``fit="norm"`` picks the sequence that minimises the weighted squared residual capacity;
    ``"dot"`` minimises the weighted dot product of the piece's demand and the residual capacity.
    Both normalise by capacity. The default ``weights``, for tokens, documents and attention, favour
    fewer sequences. Each task packs about ``group_sequences`` sequences at a time.

    Ties are broken by smaller id and earlier sequence, so the result is independent of input order
    and partitioning. A piece that exceeds a capacity on its own gets its own sequence, and
    duplicate pieces are placed once per occurrence. Pieces with duplicate or null ids are
    distributed across tasks like any others. Existing ``sequence_id`` and ``offset`` columns are
    replaced; other columns pass through. Empty input returns no rows.
    """
    if fit not in ("norm", "dot"):
        raise ValueError(f"fit must be 'norm' or 'dot', not {fit!r}")
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    n_tokens, n_pieces = pieces.agg(F.sum("length"), count("*")).first()
    n_sequences = max(
        (n_tokens or 0) / capacity.tokens, n_pieces / _PIECES_PER_SEQUENCE, 1
    )
    n_groups = math.ceil(n_sequences / group_sequences)
    longest_first = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = repeat_rows_by_count(group.sort_by("lot"))
        rows = pa.Table.from_struct_array(group["row"]).sort_by(longest_first)
        lengths = rows["length"].to_numpy().astype(np.int64)
        sequences, offsets = pack_best_fit(lengths, capacity, weights, fit)
        sequence_ids = sequences * n_groups + group["group"][0].as_py()
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    output_template = pieces.selectExpr(
        "*", "bigint(null) AS sequence_id", "bigint(null) AS offset"
    )
    return (
        _distribute_pieces(pieces, n_groups)
        .groupBy("group")
        .applyInArrow(pack_group, output_template.schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "reduce(pieces.ids, binary(''), (whole, part) -> concat(whole, part)) AS ids",
        )
    )
