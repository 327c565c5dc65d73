"""Vectorised 64-bit hashing of words and byte n-grams."""

from collections.abc import Sequence

import numpy as np
import xxhash

from fundflow.llm.arrays import lengths_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so distinct inputs never collide."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values


def _sliding_uint64_view(padded: bytes) -> np.ndarray:
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_ngrams(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash every n-gram of ``width`` bytes in ``data``."""
    n_ngrams = len(data) - width + 1
    windows = (
        _sliding_uint64_view(data.tobytes() + bytes(8)) & _LOW_BYTE_MASKS[min(width, 8)]
    )
    hashes = mix_bits(np.array([seed + 1], np.uint64))
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes = mix_bits(hashes ^ windows[offset : offset + n_ngrams])
    return hashes


def hash_words(
    texts: Sequence[bytes], separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, ignoring ASCII case, and each text's offsets into the hashes.

    Words are delimited by spaces and by any byte in ``separators``.
    """
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    joined = b" ".join((b"", *texts, b" " * 8)).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    windows = _sliding_uint64_view(joined)
    hashes = mix_bits(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix_bits(mix_bits(hashes[pending]) ^ chunk)
        pending = pending[remaining > 8]
    for index, start in zip(pending, starts[pending]):
        hashes[index] = xxhash.xxh3_64_intdigest(joined[start : start + lengths[index]])
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
