"""Catalog tables with crash-safe appends."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sluiceway.sources.commits import BatchId, Commit, CommitFolder
from sluiceway.sources.filesystem import Location
from sluiceway.sources.tables import Table

LOAD_RUN = "load_run"


class CommittedTable:
    """A table whose appends are committed under ``path`` and registered as ``load_run`` partitions.

    An interrupted plain append may leave files that the next one publishes by accident. Here the
    commit log is the source of truth, and opening the table syncs the catalog with it. If
    ``day_column`` is given, the table is partitioned by that date first.
    """

    def __init__(
        self, table: Table, path: str, schema: StructType, day_column: str | None = None
    ):
        self.table = table
        self.runs = CommitFolder(table.spark, path)
        self._by_day = [day_column] if day_column else []
        table_schema = StructType(list(schema)).add(LOAD_RUN, "integer")
        table.create_if_needed(table_schema, partition_by=[*self._by_day, LOAD_RUN])
        registered_runs = (
            int(partition.rpartition("=")[2]) for partition in table.partitions()
        )
        # Resume from the last run in the catalog, since it may be only partially registered.
        self._first_unshown = max(registered_runs, default=1)
        self._catch_up()

    @contextmanager
    def append(self, df: DataFrame, batch: BatchId | None = None) -> Iterator[Commit]:
        """Write ``df`` and commit it when the block succeeds, with any metadata the block adds."""
        with self.runs.commit(batch) as run:
            df.write.partitionBy(*self._by_day).parquet(f"{run.path}/rows")
            yield run
        self._catch_up()

    def _catch_up(self) -> None:
        for run in self.runs.commits(self._first_unshown):
            folder, run_partition = f"{run.path}/rows", f"{LOAD_RUN}={run.number}"
            locations = {run_partition: folder}
            if self._by_day:
                days = (
                    name
                    for name in Location(self.table.spark, folder).names()
                    if "=" in name
                )
                locations = {
                    f"{day}/{run_partition}": f"{folder}/{day}" for day in days
                }
            self.table.attach_partitions(locations)
            self._first_unshown = run.number + 1


def read_table_with_fallback(table: Table, runs_folder: str | None = None) -> DataFrame:
    """Read a table from the catalog, falling back to ``runs_folder`` or the table's location.

    The fallback covers tables that an earlier session loaded without a metastore.
    """
    if table.exists():
        return table.read()
    if runs_folder:
        return CommitFolder(table.spark, runs_folder).read_all(
            "rows", recursiveFileLookup="true"
        )
    if not table.location:
        raise FileNotFoundError(
            f"the catalog has no table {table.name}; name its folder"
        )
    return table.spark.read.parquet(table.location)
