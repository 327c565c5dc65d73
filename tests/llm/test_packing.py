"""Tests that sequence packing preserves all tokens, respects capacity limits and wastes little space."""

import zlib

import numpy as np
import pytest

from fundflow.llm import queries
from fundflow.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    generate_text,
    encode_reference,
)
from tests.tables import make_dataframe, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
LENGTHS = np.random.default_rng(1).lognormal(3, 1.2, 3000).clip(1, 128).astype(np.int64)


def brute_force_packing(lengths, capacity, weights, fit):
    limits = np.array(capacity)
    free_capacity = []
    assignments = []
    for length in lengths:
        demand = np.array([length, 1, length**2]) / limits
        residuals = {
            n: free - demand
            for n, free in enumerate(free_capacity)
            if (free >= demand).all()
        }
        scores = {
            n: sum(weights * residuals[n] * (residuals[n] if fit == "norm" else demand))
            for n in residuals
        }
        assignments.append(min(scores, key=scores.get, default=len(free_capacity)))
        free_capacity[assignments[-1] : assignments[-1] + 1] = [
            residuals.get(assignments[-1], 1 - demand)
        ]
    return assignments


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_best_fit_matches_brute_force_and_respects_all_capacities(fit):
    lengths = np.sort(LENGTHS[:300])[::-1]
    capacity = SequenceCapacity(128, 4, 4096)
    weights = (1, 2, 0.5)
    sequences, _ = pack_best_fit(lengths, capacity, weights, fit)
    assert sequences.tolist() == brute_force_packing(lengths, capacity, weights, fit)
    tokens, counts, attention = (
        np.bincount(sequences, lengths**power) for power in (1, 0, 2)
    )
    assert (
        tokens.max() == 128
        and counts.max() == 4
        and attention[counts > 1].max() <= 4096
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rows = [(n, 0, length, "carried", "replaced") for n, length in enumerate(LENGTHS)]
    pieces = make_dataframe(
        spark, rows, "doc_id long, piece int, length long, group string, offset string"
    )
    packed, repartitioned = (
        collect_sorted_rows(pack_pieces(df, SequenceCapacity(128), group_sequences=200))
        for df in (pieces, pieces.repartition(5))
    )
    assert packed == repartitioned and [row[:4] for row in packed] == [
        row[:4] for row in rows
    ]
    assert (
        LENGTHS.sum() / 128
        <= len({row[4] for row in packed})
        <= 1.01 * LENGTHS.sum() / 128
    )


def test_job_splits_only_long_documents_and_assigns_contiguous_offsets(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096]),
        (3, "a"),
        (None, "no id"),
    ]
    packed = queries.packed_sequences(
        spark, write_corpus(documents(spark, rows), tmp_path)
    )
    expected = [
        (doc_id, piece, start, len(ids[start:][:4096]), zlib.crc32(ids[start:][:4096]))
        for doc_id, ids in (
            (doc_id, encode_reference(WORD_BPE, text, 1)) for doc_id, text in rows
        )
        for piece, start in enumerate(range(0, len(ids), 4096))
    ]
    assert sorted(
        collect_sorted_rows(packed.drop("sequence_id", "offset")), key=str
    ) == sorted(expected, key=str)
    next_offsets = {}
    for sequence, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == next_offsets.get(sequence, 0) <= 4096 - length
        next_offsets[sequence] = offset + length


def test_assembled_sequences_concatenate_document_token_ids(spark):
    texts = [generate_text(seed, seed) for seed in range(20)]
    pieces = tokenize_and_split(
        documents(spark, texts), WORD_BPE, end_id=1, max_tokens=128
    )
    sequences = assemble_sequences(pack_pieces(pieces, SequenceCapacity(128))).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(20)
    )
    for row in sequences:
        assert row.ids == b"".join(
            encode_reference(WORD_BPE, texts[n], 1).tobytes() for n in row.doc_ids
        )


def test_empty_corpus(spark):
    assert queries.pack_documents(documents(spark, [])).collect() == []
