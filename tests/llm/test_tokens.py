"""Tests that token ids match the reference tokenizer and round-trip through the range coder and token files."""

import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from fundflow.llm import queries
from fundflow.llm.range_coder import CorruptDataError, decode_block, encode_block
from fundflow.llm.token_files import read_token_files, write_token_files
from fundflow.llm.tokens import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    generate_text,
    encode_reference,
)
from tests.tables import collect_sorted_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t.,'#|-sA1é×ÿΣ語😀 \u0085́ \x1c", "the", "'ll", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def encoder(name):
    return TextEncoder(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@hypothesis.settings(deadline=None, database=None, max_examples=300)
@hypothesis.given(st.lists(TEXTS))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), end_id=2)
    actual = [ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        encode_reference(name, text, end_id=2).tobytes() for text in texts
    ]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = TextEncoder(tokenizer.to_str()).encode(
        pa.array([generate_text(1, 50)]), end_id=0
    )
    assert ids.tolist() == [*tokenizer.encode(generate_text(1, 50)).ids, 0]


@pytest.mark.parametrize("n_ids", [0, 1, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 1 << 19])
def test_blocks_round_trip(n_ids, vocabulary_size):
    ids = (np.random.default_rng(n_ids).zipf(1.2, n_ids) % vocabulary_size).astype(
        "<u4"
    )
    assert np.array_equal(
        decode_block(encode_block(ids, vocabulary_size), vocabulary_size), ids
    )


@pytest.mark.parametrize(("order", "most_bits"), [(0, 5.6), (1, 2.2), (2, 2.2)])
def test_each_context_order_meets_compression_target(order, most_bits):
    # Synthetic 5-bit ids. For order > 0, 90% are determined by the previous one or two ids.
    rng = np.random.default_rng(order)
    ids = rng.integers(32, size=100_000).tolist()
    successor = rng.permutation(32).tolist()
    for pos in np.flatnonzero(rng.random(len(ids)) < 0.9 * bool(order)).tolist():
        ids[pos] = successor[sum(ids[max(pos - order, 0) : pos]) % 32]
    assert 8 * len(encode_block(np.array(ids), 50_000)) / len(ids) < most_bits


def test_decode_detects_corruption_in_any_byte():
    block = encode_block(np.arange(40), 100)
    for pos in range(len(block)):
        with pytest.raises(CorruptDataError):
            decode_block(block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :], 100)


def test_token_files_store_all_documents_sorted_by_id(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(5 - 3 * n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2, ""),
        (2, "b"),
    ]
    docs = documents(spark, [(5, None), *rows[1:], (None, "no id")])
    manifest = write_token_files(
        docs, str(tmp_path), BYTE_BPE, end_id=2, block_ids=30_000
    )
    ids = [encode_reference(BYTE_BPE, text, end_id=2) for _, text in sorted(rows)]
    starts = accumulate(map(len, ids), initial=0)
    assert manifest.count() > 1
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for (doc_id, _), start, token_ids in zip(sorted(rows), starts, ids)
    ]

    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), BYTE_BPE, end_id=2)
    truncated_file = min(tmp_path.glob("*.cmr"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:8])
    with pytest.raises(PythonException, match="that the manifest counts"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("texts", [[], [None]])
def test_job_handles_empty_corpus_and_null_text(spark, tmp_path, texts):
    actual = queries.token_file_contents(
        spark, write_corpus(documents(spark, texts), tmp_path)
    )
    assert collect_sorted_rows(actual) == [(0, 0, 1, zlib.crc32(b"\x02\0\0\0"))] * len(
        texts
    )
