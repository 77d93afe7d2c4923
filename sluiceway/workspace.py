"""Temporary storage that survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from sluiceway.operators.counters import Counters
from sluiceway.operators.taps import StoredLog
from sluiceway.sources.filesystem import Location
from sluiceway.sources.tables import Table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default, the Parquet writer buffers 100 rows before its first size check.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_workspaces_to_close: ContextVar[list["Workspace"] | None] = ContextVar(
    "to_close", default=None
)


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for the intermediate results of one run.

    Lazy results may still read from the folder, so it and its catalog dataset last until the
    application ends, or until the end of an enclosing :func:`closing_workspaces` block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"sluiceway_{uuid4().hex}"
        self.root = f"{get_shared_folder(spark)}/{self.name}"
        self._remove_folder = Location(spark, self.root).make_scratch_folder()
        self._has_dataset = False
        if (workspaces := _workspaces_to_close.get()) is not None:
            workspaces.append(self)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to a catalog table in this workspace's dataset, without creating it."""
        if not self._has_dataset:
            self._has_dataset = True
            atexit.register(self._drop_dataset)
        return Table(
            self.spark, f"{self.name}.{name}", dataset_location=self.path("tables")
        )

    def log(self) -> StoredLog:
        return StoredLog(self.spark, self.path("log"))

    def keep(
        self, df: DataFrame, *, large_rows: bool = False, compression: str | None = None
    ) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back.

        This truncates the lineage, survives executor loss and gives the planner accurate size
        statistics. Set ``large_rows`` if a single row can be megabytes in size.
        """
        path = self.path(f"kept-{uuid4().hex}")
        writer = df.write.options(**_SMALL_ROW_GROUPS if large_rows else {})
        writer.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_and_count(
        self, df: DataFrame, **conditions: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Materialize with :meth:`keep` and count rows matching each condition in the same pass."""
        counters = Counters(**conditions)
        return self.keep(counters.watch(df)), counters.values()

    def close(self) -> None:
        """Drop this workspace's dataset and delete its folder."""
        self._drop_dataset()
        self._remove_folder()

    def _drop_dataset(self) -> None:
        atexit.unregister(self._drop_dataset)
        if self._has_dataset and SparkSession.getActiveSession() is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")


@contextmanager
def closing_workspaces() -> Iterator[None]:
    """On exit, close all workspaces that this thread created inside the block."""
    workspaces: list[Workspace] = []
    token = _workspaces_to_close.set(workspaces)
    try:
        yield
    finally:
        _workspaces_to_close.reset(token)
        for workspace in workspaces:
            workspace.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the temp directory in local mode only."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
