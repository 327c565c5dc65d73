"""Read and write a corpus as compressed token ids, ordered by document id.

Each range of document ids is stored in one file, which a task writes and reads as a stream. A file
starts with the magic bytes ``CMR1`` and the vocabulary size, followed by length-prefixed *sections*
(32-bit little-endian lengths). Each document table section holds a CRC-32, then the id and token
count of a group of documents (64 bits each). It is followed by the ``range_coder`` blocks that
contain those documents' token ids.

The Parquet table ``manifest`` lists the files and the starting token offset of each. It is written
last, so a missing manifest indicates an incomplete run.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fundflow.llm.arrays import to_binary_column, lengths_to_offsets, slice_batches
from fundflow.llm.corpus import select_texts
from fundflow.llm.range_coder import (
    CorruptDataError,
    verify_and_strip_checksum,
    decode_block,
    encode_block,
    prepend_checksum,
)
from fundflow.llm.task_files import (
    create_file,
    create_output_folder,
    repartition_by_file,
    open_file,
)
from fundflow.llm.tokens import SharedTokenizer, TextEncoder
from fundflow.sources import files

_MAGIC = b"CMR1"
_FILES_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_bytes long"
)
_MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, start long"

# A table of (document id, token count) rows, and those documents' concatenated token ids.
Frame = tuple[np.ndarray, np.ndarray]


def _iter_frames(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, block_ids: int
) -> Iterator[Frame]:
    doc_tables, id_chunks = [], []
    for batch in slice_batches(batches, "text"):
        ids, offsets = encoder.encode(batch["text"], end_id)
        if id_chunks and sum(map(len, id_chunks)) + len(ids) > block_ids:
            yield np.concatenate(doc_tables), np.concatenate(id_chunks)
            doc_tables, id_chunks = [], []
        doc_tables.append(
            np.column_stack((batch["doc_id"].to_numpy(), np.diff(offsets)))
        )
        id_chunks.append(ids)
    if id_chunks:
        yield np.concatenate(doc_tables), np.concatenate(id_chunks)


def _write_file(
    uri: str, frames: Iterable[Frame], vocabulary_size: int, block_ids: int
) -> dict:
    n_documents = n_tokens = 0
    with create_file(uri) as stream:
        stream.write(_MAGIC + vocabulary_size.to_bytes(4, "little"))
        for doc_table, ids in frames:
            blocks = np.split(ids, range(block_ids, len(ids), block_ids))
            encoded_blocks = (encode_block(block, vocabulary_size) for block in blocks)
            for section in chain(
                [prepend_checksum(doc_table.astype("<i8").tobytes())], encoded_blocks
            ):
                stream.write(len(section).to_bytes(4, "little") + section)
            n_documents, n_tokens = n_documents + len(doc_table), n_tokens + len(ids)
        return {
            "n_documents": n_documents,
            "n_tokens": n_tokens,
            "n_bytes": stream.tell(),
        }


def _read_file(uri: str) -> Iterator[Frame]:
    with open_file(uri) as stream:

        def read_uint32() -> int:
            return int.from_bytes(stream.read(4), "little")

        if stream.read(len(_MAGIC)) != _MAGIC:
            raise CorruptDataError(f"{uri} is no file of token ids")
        vocabulary_size = read_uint32()
        while size := read_uint32():
            doc_table = np.frombuffer(
                verify_and_strip_checksum(stream.read(size)), "<i8"
            ).reshape(-1, 2)
            blocks, n_remaining = [], doc_table[:, 1].sum()
            while n_remaining > 0:
                blocks.append(decode_block(stream.read(read_uint32()), vocabulary_size))
                n_remaining -= len(blocks[-1])
            yield doc_table, np.concatenate(blocks)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_ids: int = 1 << 21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, write the ids to a new or empty folder, and return the manifest.

    Each text is tokenized in full and terminated with ``end_id``, so a null or empty text produces
    only ``end_id``. One file is written per shuffle partition. A block holds at most ``block_ids``
    ids, and longer documents span multiple blocks. Rows with a null id cannot be ordered and are
    dropped. Rows with the same id are all written, ordered by text. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    encoder = tokenizer.encoder
    vocabulary_size = max(tokenizer.vocabulary_size, end_id + 1)
    root = create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"ids-{TaskContext.get().partitionId():08d}.cmr"
        frames = _iter_frames(
            chain([first_batch], batches), encoder.value, end_id, block_ids
        )
        entry = {"file": file_name, "first_doc_id": first_batch["doc_id"][0].as_py()}
        entry |= _write_file(f"{root}/{file_name}", frames, vocabulary_size, block_ids)
        yield pa.RecordBatch.from_pylist([entry])

    texts_df = select_texts(docs, id_column, text_column).filter("doc_id IS NOT NULL")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    file_entries = sorted(
        sorted_df.mapInArrow(write_partition, _FILES_SCHEMA).collect()
    )
    starts = accumulate((entry.n_tokens for entry in file_entries), initial=0)
    manifest_rows = [(*entry, start) for entry, start in zip(file_entries, starts)]
    manifest_df = spark.createDataFrame(manifest_rows, _MANIFEST_SCHEMA)
    manifest_df.write.parquet(f"{folder}/manifest")
    return manifest_df


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt or truncated file fails the job.
    """
    root = files.to_uri(spark, folder).rstrip("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            for doc_table, ids in _read_file(f"{root}/{entry['file']}"):
                doc_ids, lengths = doc_table.T
                offsets = lengths_to_offsets(lengths)
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    lengths,
                    to_binary_column(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
                start += len(ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise CorruptDataError(
                    f"{entry['file']} does not hold the ids that the manifest counts"
                )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    entries_df = repartition_by_file(manifest_df, manifest_df.count())
    return entries_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
