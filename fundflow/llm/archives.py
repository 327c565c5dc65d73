"""Convert legacy ARC crawls to WARC, deduplicating payloads.

The first pass computes each capture's payload digest. Spark selects one original per payload and
groups the duplicate captures by archive. The second pass streams each archive into a WARC file.
Payloads are never shuffled, and each task holds only one record in memory at a time.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, map_from_entries, struct

from fundflow.llm.archive_records import (
    ArcReader,
    ArcRecord,
    parse_header_fields,
    record_id,
    sha1_digest,
    split_http_message,
    encode_warc_record,
    iter_warc_records,
)
from fundflow.llm.corpus import store
from fundflow.llm.task_files import (
    create_file,
    create_output_folder,
    repartition_by_file,
)
from fundflow.llm.task_rows import flat_map_rows
from fundflow.operators.skew import join_lookup

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_TEXT, _COUNT = pa.string(), pa.int64()
_RESPONSES_SCHEMA = pa.schema(
    {
        "payload_key": pa.binary(),
        "rank": _COUNT,
        "date": _TEXT,
        "path": _TEXT,
        "ordinal": _COUNT,
        "url": _TEXT,
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "path": _TEXT,
        "source": _TEXT,
        "n_responses": _COUNT,
        "n_revisits": _COUNT,
        "n_resources": _COUNT,
        "problem": _TEXT,
    }
)
_COLUMN_TO_WARC_FIELD = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(("path", *_COLUMN_TO_WARC_FIELD), _TEXT)
    | {"http_headers": pa.map_(_TEXT, _TEXT), "payload": pa.binary()}
)


def _get_distinct_paths(archives: DataFrame) -> tuple[DataFrame, int]:
    paths = store(archives.select("path").dropna().distinct(), "archive_paths")
    return paths, paths.count()


def _to_warc_record(
    archive_path: str, capture: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC capture to WARC header fields and a content block."""
    fields = {
        "WARC-Record-ID": record_id(archive_path, capture.ordinal),
        "WARC-Date": capture.date,
    }
    if capture.ordinal == 0:
        version_line = capture.block.splitlines()[0].decode(errors="replace")
        warcinfo = f"format: WARC File Format 1.1\r\ndescription: {capture.url}, ARC {version_line}\r\n"
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        return fields, warcinfo.encode()
    http_header, payload = split_http_message(capture.block)
    fields |= {
        "WARC-Type": (
            "response" if http_header or capture.url.startswith("dns:") else "resource"
        ),
        "WARC-Warcinfo-ID": record_id(archive_path, 0),
        "WARC-Target-URI": capture.url.replace(" ", "%20"),
        "WARC-IP-Address": capture.ip,
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": (
            "application/http; msgtype=response" if http_header else capture.mime
        ),
    }
    if not original:
        return fields, capture.block
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original["path"], original["ordinal"]),
        "WARC-Refers-To-Target-URI": original["url"].replace(" ", "%20"),
        "WARC-Refers-To-Date": original["date"],
    }
    return fields, http_header


def _parse_rank_header(http_header: bytes, rank_header: str | None) -> int | None:
    value = (
        parse_header_fields(http_header).get(rank_header.lower(), "")
        if rank_header
        else ""
    )
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_int64 else None


def _find_revisits(responses: DataFrame) -> DataFrame:
    """Build a map per archive from the ordinals of its duplicate captures to their originals."""
    precedence = expr(
        "struct(rank IS NULL AS is_unranked, rank, date, path, ordinal, url)"
    )
    duplicate_payloads = (
        responses.groupBy("payload_key")
        .agg(F.min(precedence).alias("original"), count("*").alias("captures"))
        .filter("captures > 1")
    )
    is_revisit = "path != original.path OR ordinal != original.ordinal"
    return (
        join_lookup(responses, duplicate_payloads, "payload_key", "inner", is_revisit)
        .groupBy("path")
        .agg(
            map_from_entries(collect_list(struct("ordinal", "original"))).alias(
                "revisits"
            )
        )
    )


def convert_archives(
    archives: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    rank_header: str | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ARC file in the ``path`` column to WARC, in a new or empty ``output_dir``.

    The version block becomes a warcinfo record, HTTP and DNS captures become responses, and all
    others become resources. HTTP captures with identical payloads of at least ``min_revisit_bytes``
    (including empty payloads) are deduplicated: one stays a response and the rest become revisits.
    The original is the capture with the lowest integer in the HTTP header ``rank_header``, if
    given; ties are broken by earliest date, then by path and ordinal.

    Returns the manifest, which is also written last as the Parquet table ``manifest``. It lists
    each file's ``path``, ``source``, record counts and ``problem``. A corrupt or empty archive
    yields its readable records and sets ``problem``. Null paths are dropped, and duplicate paths
    are converted once. Empty input produces an empty manifest.
    """
    spark = archives.sparkSession
    output_root = create_output_folder(spark, output_dir)

    def list_responses(path: str) -> Iterator[tuple]:
        for capture in ArcReader(path):
            http_header, payload = split_http_message(capture.block)
            if http_header and len(payload) >= min_revisit_bytes:
                payload_key = hashlib.sha256(payload).digest()
                rank = _parse_rank_header(http_header, rank_header)
                yield payload_key, rank, capture.date, path, capture.ordinal, capture.url

    def convert_archive(
        path: str, revisits: list[tuple[int, dict]] | None
    ) -> Iterator[tuple]:
        output_path = (
            f"{output_root}/{hashlib.sha256(path.encode()).hexdigest()[:32]}.warc.gz"
        )
        reader = ArcReader(path)
        originals = dict(revisits or ())
        type_counts = Counter()
        with create_file(output_path) as stream:
            for capture in reader:
                fields, block = _to_warc_record(
                    path, capture, originals.get(capture.ordinal)
                )
                stream.write(encode_warc_record(fields, block, compression_level))
                type_counts[fields["WARC-Type"]] += 1
        yield output_path, path, type_counts["response"], type_counts[
            "revisit"
        ], type_counts["resource"], reader.problem

    paths, n_files = _get_distinct_paths(archives)
    responses = flat_map_rows(
        repartition_by_file(paths, n_files), list_responses, _RESPONSES_SCHEMA
    )
    paths_with_revisits = paths.join(
        _find_revisits(store(responses, "archive_responses")), "path", "left"
    )
    manifest = flat_map_rows(
        repartition_by_file(paths_with_revisits, n_files),
        convert_archive,
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/manifest")


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the WARC files in the ``path`` column, one row per record. Corrupt files fail the job.

    The columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``payload_digest``,
    ``refers_to``, ``http_headers`` (keyed by lowercase name) and ``payload``, which is empty for
    revisits. Null paths are dropped, and duplicate paths are read once.
    """

    def read_records(path: str) -> Iterator[tuple]:
        for fields, block in iter_warc_records(path):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_header, payload = (
                split_http_message(block) if is_http else (b"", block)
            )
            yield path, *map(
                fields.get, _COLUMN_TO_WARC_FIELD.values()
            ), parse_header_fields(http_header), payload

    return flat_map_rows(
        repartition_by_file(*_get_distinct_paths(archives)),
        read_records,
        _RECORDS_SCHEMA,
    )
