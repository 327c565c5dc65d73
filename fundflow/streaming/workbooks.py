"""Exactly-once ingestion of workbooks from a folder, deduplicated by content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from fundflow.execution import run_concurrently
from fundflow.incremental.tables import AppendTable, MergeTable, Scope
from fundflow.sources import files
from fundflow.sources.scratch import materialize
from fundflow.sources.workbook_folder import WorkbookFolder
from fundflow.sources.workbooks import read_sheets, sheet_cells, unreadable_files
from fundflow.streaming.runner import StreamJob

_DIGEST_COLUMN = "content_sha256"


class WorkbookInbox(StreamJob):
    """Stores the cells of each new workbook and tracks all files in a ledger keyed by digest.

    Consumes the stream returned by ``arrivals``. Files are deduplicated using only digests and
    names, and only new workbooks are then opened, so file content is never shuffled. The ledger is
    committed last, so a batch retried after a restart identifies the same workbooks as new.
    """

    def __init__(self, spark: SparkSession, path: str, folder: WorkbookFolder):
        super().__init__(path)
        self._spark = spark
        self._folder = folder
        self._swept = f"{path}/swept_files"
        files.make_folder(spark, self._swept)
        self.cells = AppendTable(
            spark,
            f"{path}/cells",
            f"""{_DIGEST_COLUMN} string, sheet string, row_idx int, col_idx int,
                header string, value string""",
            cluster_by=_DIGEST_COLUMN,
        )
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            f"{_DIGEST_COLUMN} string, path string, reason string, detail string",
            cluster_by=_DIGEST_COLUMN,
        )
        self._ledger = MergeTable(
            spark,
            f"{path}/ledger",
            key=f"{_DIGEST_COLUMN} string",
            values="""first_file struct<received_at timestamp_ntz, path string>, n_files bigint,
                is_readable boolean, n_cells bigint""",
            cluster_by=_DIGEST_COLUMN,
        )

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return a stream of the folder's files, including empty and hidden files."""
        return self._folder.arrivals(files_per_batch, self._swept)

    def sweep(self) -> None:
        self._folder.sweep(self._swept)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._ledger.has_batch(batch_id):
            return
        digests = batch.withColumn(_DIGEST_COLUMN, sha2("content", 256)).drop("content")
        incoming = materialize(
            self._folder.identify(digests)
            .groupBy(_DIGEST_COLUMN)
            .agg(
                expr("min(struct(received_at, path)) AS first_file"),
                expr("count(*) AS n_files"),
                expr("min(file_name) AS file_name"),
            ),
            "arrived_workbooks",
        )
        digest_scope = Scope(incoming, _DIGEST_COLUMN)
        existing = self._ledger.read(digest_scope).drop("batch_id")
        new_workbooks = incoming.join(existing, _DIGEST_COLUMN, "left_anti")
        ledger_updates = (
            existing.unionByName(incoming.drop("file_name"), allowMissingColumns=True)
            .unionByName(self._load(new_workbooks, batch_id), allowMissingColumns=True)
            .groupBy(_DIGEST_COLUMN)
            .agg(
                expr("min(first_file) AS first_file"),
                expr("sum(n_files) AS n_files"),
                expr("bool_and(is_readable) AS is_readable"),
                expr("sum(n_cells) AS n_cells"),
            )
        )
        self._ledger.merge(ledger_updates, batch_id, digest_scope)

    def result(self) -> DataFrame:
        return self._ledger.read().selectExpr(
            _DIGEST_COLUMN,
            "first_file.path AS first_path",
            "n_files",
            "is_readable",
            "n_cells",
        )

    def _load(self, workbooks: DataFrame, batch_id: int) -> DataFrame:
        """Store cells, quarantine unreadable workbooks, and return read stats per sheet chunk."""
        file_refs = workbooks.select(_DIGEST_COLUMN, "first_file.path", "file_name")
        file_contents = self._folder.with_content(file_refs).drop("file_name")
        sheets = materialize(read_sheets(file_contents), "sheets")
        run_concurrently(
            self._spark,
            lambda: self.cells.append(sheet_cells(sheets, _DIGEST_COLUMN), batch_id),
            lambda: self.quarantine.append(unreadable_files(sheets), batch_id),
        )
        return sheets.selectExpr(
            _DIGEST_COLUMN,
            "error IS NULL is_readable",
            "size(array_compact(flatten(rows.cells))) n_cells",
        )
