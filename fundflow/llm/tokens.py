"""Tokenization of whole texts, with a cache so that each distinct word is encoded once.

A tokenizer spends most of its time on repeated words. BPE tokenizers never merge across word
boundaries, so texts are split there and only uncached pieces are sent to the tokenizer. If splitting
changes the token ids of a probe text, the encoder falls back to tokenizing whole texts.
"""

import os
import re
import string
from array import array
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundflow.llm.arrays import to_bytes_list, to_binary_column, flatten_binary_column

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_CACHE_SIZE = 1_000_000
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = f" It's  3.14,\n\n{_LETTERS}. Maß..\na#b\u00a0 \tΟΔΟΣ. e\u0301 \u2003 x\r\n語 'll (y). "


def _find_piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, is_punct: np.ndarray
) -> np.ndarray:
    """Find splits between a letter and punctuation, before whitespace, and after a single newline."""
    is_ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    ends_letter = is_ascii_letter.copy()
    ends_visible = data - np.uint8(0x21) <= 0x7E - 0x21
    # U+00C0 to U+00FF are letters except for two symbols, and U+00C0 to U+07FF has no whitespace.
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    ends_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_letter[:-1] & is_punct[1:]
    is_boundary[1:-1] |= ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & is_newline[1:-1] & (is_ascii_letter | (data == 0xC3))[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._spelling = {
            ord(letter): self._as_model_reads(letter) for letter in _LETTERS
        }
        self._spelling[ord(" ")] = self._as_model_reads(" a").removesuffix("a")
        added_tokens = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        punctuation = set(string.punctuation) - set(added_tokens)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        self._by_word = True
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), end_id=0)[0][:-1].tolist()
        self._by_word = (
            probe_ids
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        self._known.clear()

    def _as_model_reads(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

    def _encode_new(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if len(piece) <= 32:
            self._known[piece] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each; return the token ids and offsets."""
        if len(self._known) > _PIECE_CACHE_SIZE:
            self._known = dict(islice(self._known.items(), _PIECE_CACHE_SIZE // 2))
        data, offsets = flatten_binary_column(texts)
        is_punct = np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        piece_offsets = (
            _find_piece_offsets(data, offsets, is_punct)
            if self._by_word
            else np.unique(offsets)
        )
        pieces = to_binary_column(data, piece_offsets).dictionary_encode()
        get_cached = self._known.get
        encode_new = self._encode_new
        encoded = [
            get_cached(piece) or encode_new(piece)
            for piece in to_bytes_list(pieces.dictionary)
        ]
        ids, id_offsets = flatten_binary_column(
            pa.array(encoded, pa.binary()).take(pieces.indices), TOKEN_ID_DTYPE
        )
        offsets = id_offsets[np.searchsorted(piece_offsets, offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class SharedTokenizer:
    """A ``tokenizers`` JSON file, read on the driver and loaded once per Python worker.

    A relative path is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            "utf-8"
        )

    @cached_property
    def vocabulary_size(self) -> int:
        """The largest token id plus one."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    @cached_property
    def encoder(self) -> Broadcast:
        """A broadcast ``TextEncoder``, which workers reuse across tasks."""
        payload = cloudpickle.dumps(_ConstructOnUnpickle(TextEncoder, self._definition))
        return self._context.broadcast(_ConstructOnUnpickle(cloudpickle.loads, payload))


class _ConstructOnUnpickle:
    """Unpickles as ``factory(arg)``. Broadcasts use plain pickle, which cannot serialize a class by value."""

    def __init__(self, factory, arg):
        self._call = factory, (arg,)

    def __reduce__(self):
        return self._call
