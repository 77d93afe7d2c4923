"""Incremental loads that ingest each Avro file exactly once across reruns and interruptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from sluiceway.operators.lookup import Lookup
from sluiceway.operators.taps import EXECUTOR_LOG, MessageLog
from sluiceway.plans.avro_load import log_refused_files
from sluiceway.schemas.spark_types import stored_type
from sluiceway.schemas.table_schema import TableSchema
from sluiceway.sources.avro import NAME_AND_BODY
from sluiceway.sources.avro_bundles import OK
from sluiceway.sources.commits import BatchId
from sluiceway.sources.committed_table import LOAD_RUN, CommittedTable
from sluiceway.sources.landing import Scan, finished_avro_files, list_files, scan_files
from sluiceway.sources.tables import Table
from sluiceway.workspace import Workspace, closing_workspaces


class IncrementalLoad:
    """Appends records to ``table``, tagged with their ``file_path`` and ``load_run``.

    Each run commits its records and file manifest atomically under ``path``, so the data and load
    history stay consistent if a run is interrupted.
    """

    def __init__(
        self,
        table: Table,
        path: str,
        schema: TableSchema = NAME_AND_BODY,
        log: MessageLog = EXECUTOR_LOG,
    ):
        target_schema = stored_type(schema.fields).add("file_path", "string")
        self._target = CommittedTable(table, path, target_schema)
        self._runs = self._target.runs
        self._schema = schema
        self._log = log

    def load_new(self, files: DataFrame | str) -> int | None:
        """Load unprocessed ``*.avro`` files and return the run number, or None if no run is needed.

        ``files`` is a path, a glob or a DataFrame of files. A rejected file is retried once it has
        been modified.
        """
        is_path = isinstance(files, str)
        new_files = finished_avro_files(
            list_files(self._runs.spark, files) if is_path else files
        )
        if (
            self._runs.latest().number
            and (new_files := self._unseen(new_files)) is None
        ):
            return None
        with closing_workspaces():
            return self._commit(scan_files(new_files, self._schema))

    def load_batch(self, files: DataFrame, batch_id: BatchId) -> None:
        """Load a micro-batch of files as the next run, unless it is already committed."""
        if not self._runs.holds(batch_id):
            with closing_workspaces():
                self._commit(scan_files(files, self._schema), batch_id)

    def history(self) -> DataFrame:
        """Return every processed file with its validation result and ``load_run``."""
        return self._runs.read_all("files")

    def _commit(self, scan: Scan, batch_id: BatchId | None = None) -> int:
        with self._target.append(
            scan.records.select("record.*", "file_path"), batch_id
        ) as run:
            scan.verdicts.withColumn(LOAD_RUN, lit(run.number)).write.parquet(
                f"{run.path}/files"
            )
            log_refused_files(scan.verdicts, self._log)
        return run.number

    def _unseen(self, files: DataFrame) -> DataFrame | None:
        """Return the unprocessed files, or None if there are none, using only file metadata.

        The ``modified_at`` filter lets the source skip reading the contents of older files.
        """
        listing = files.select("file_path", "modified_at")
        history = self.history()
        is_processed = (listing.file_path == history.file_path) & (
            (history.status == OK) | (listing.modified_at == history.modified_at)
        )
        new_df = Workspace(files.sparkSession).keep(
            listing.join(history, is_processed, "left_anti")
        )
        (min_mtime,) = new_df.agg(F.min(unix_micros("modified_at"))).first()
        if min_mtime is None:
            return None
        recent_df = files.where(col("modified_at") >= timestamp_micros(lit(min_mtime)))
        return Lookup(new_df.select("file_path"), "file_path").matches(
            recent_df, col("file_path")
        )
