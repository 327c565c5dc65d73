"""Convert documents to word shingle sets, pruned for a set similarity join.

Shingle document frequencies are computed over the whole corpus. A shingle unique to one document
cannot contribute to any intersection, so it only counts toward the set size, and a document with
too many unique shingles cannot match any other. The frequencies also define a global ordering,
rarest first, for prefix filtering: two similar sets must share a shingle within a short *prefix* of
each (Chaudhuri, Ganti and Kaushik, 2006).
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from fundflow.llm.arrays import to_bytes_list, lengths_to_offsets, run_offsets
from fundflow.llm.exchange import exchange_records
from fundflow.llm.hashing import WHITESPACE, mix_bits, hash_words

# Shingles that collide within a bucket are counted together. Overcounting is safe for filtering.
_COUNT_DTYPE = np.dtype([("low_bits", "<u4"), ("holders", "u1")])
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "signature": pa.binary(),
        "hub": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.binary(),
    }
)


def hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    word_hashes, word_offsets = hash_words(texts, WHITESPACE)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix_bits(hashes + padded[offset : offset + len(hashes)])
    sets = []
    for index, (start, end) in enumerate(pairwise(word_offsets.tolist())):
        padded_start = start + index * (width - 1)
        count = max(end - start - width + 1, end > start)
        shingles = np.sort(hashes[padded_start : padded_start + count])
        sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


class _ShingledBlock:
    def __init__(self, width: int, threshold: Fraction, table: pa.Table):
        table = table.sort_by("doc_id")
        self._threshold = threshold
        self._doc_ids = table["doc_id"].to_pylist()
        self._shingles, self._bounds = hash_shingles(
            to_bytes_list(table["text"]), width
        )
        sorted_shingles = np.sort(self._shingles)
        runs = run_offsets(sorted_shingles)
        self.keys = sorted_shingles[runs[:-1]]
        self._holders = np.diff(runs)

    def records(self) -> np.ndarray:
        return np.rec.fromarrays(
            [self.keys, np.minimum(self._holders, 255)], dtype=_COUNT_DTYPE
        )

    def finish(self, replies: np.ndarray) -> pa.Table:
        levels = np.empty(len(self._shingles), np.uint8)
        levels[np.argsort(self._shingles)] = np.repeat(replies, self._holders)
        rows, seen_signatures = [], set()
        for doc_id, (start, end) in zip(self._doc_ids, pairwise(self._bounds.tolist())):
            rows.append(row := {"doc_id": doc_id, "n_shingles": end - start})
            doc_levels = levels[start:end]
            overlap_slack = np.count_nonzero(doc_levels) - math.ceil(
                self._threshold * (end - start)
            )
            if overlap_slack < 0 or start == end:
                continue
            shared = self._shingles[start:end][doc_levels > 0].view(np.int64)
            doc_levels = doc_levels[doc_levels > 0]
            prefix = np.argsort(doc_levels, kind="stable")[: overlap_slack + 1]
            row["hub"] = shared[prefix[doc_levels[prefix].argmax()]]
            row["signature"] = xxhash.xxh3_128_digest(shared, seed=end - start)
            if row["signature"] not in seen_signatures:
                seen_signatures.add(row["signature"])
                row.update(shared=shared.tobytes(), prefix=shared[prefix].tobytes())
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def _frequency_levels(counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return floor(log2(document frequency)) for each shingle, which is 0 for unique shingles."""
    shift = np.uint64(32)
    indices = np.arange(len(blocks), dtype=np.uint64)
    packed = np.sort(counts["low_bits"].astype(np.uint64) << shift | indices)
    order = packed.astype(np.uint32).astype(np.intp)
    runs = run_offsets(packed >> shift)
    doc_freqs = np.diff(lengths_to_offsets(counts["holders"].take(order))[runs])
    levels = np.empty(len(counts), np.uint8)
    levels[order] = np.repeat(
        np.log2(doc_freqs.astype(np.float32)).astype(np.uint8), np.diff(runs)
    )
    return levels


def shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document with its ``n_shingles`` and similarity join columns.

    These columns are set only for documents with enough shared shingles to reach ``threshold``:

    - ``signature``: equal for sets of the same size that differ only in their unique shingles;
    - ``hub``: the most frequent shingle in the prefix, which most near-duplicates share;
    - ``shared`` and ``prefix``: 64-bit hashes, set for at least the smallest id of each signature.
    """
    n_bytes = texts.agg(F.sum(octet_length("text") + 100)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    return exchange_records(
        texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks))),
        n_blocks,
        partial(_ShingledBlock, width, threshold),
        _COUNT_DTYPE,
        _frequency_levels,
        from_arrow_schema(_SETS_SCHEMA),
    )
