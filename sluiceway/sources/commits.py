"""Atomic writes on plain files.

Each attempt writes to its own directory and becomes visible only once a commit marker points to it.
Incomplete attempts are never read, and nothing is overwritten or deleted.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from sluiceway.operators.lookup import Lookup
from sluiceway.sources.filesystem import Location


class BatchId(NamedTuple):
    """A micro-batch identifier that stays the same when the batch is replayed after a restart."""

    stream: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A single atomic write.

    Attributes:
        number: the sequence number, starting at 1; 0 is the state before the first write.
        folder: the data directory, relative to ``root``.
        note: writer-supplied metadata, initialized from the previous commit.
        batches: the last committed batch number for each stream.
    """

    root: str
    number: int = 0
    folder: str = ""
    note: dict = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.folder}"


class CommitFolder:
    """An append-only directory of numbered commits. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).uri()
        self._n_known = Location(spark, f"{self.root}/_commits/[0-9]*").count_matches()

    def commits(self, first: int = 1) -> list[Commit]:
        return [self._load(number) for number in range(first, self._count() + 1)]

    def read_all(
        self, subfolder: str = "", file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Read the rows of all commits, optionally from a subfolder. Executors read the markers."""
        markers = self.spark.read.json(f"{self.root}/_commits/[0-9]*", "folder string")
        df = self.spark.read.load(
            f"{self.root}/[0-9]*/{subfolder}", file_format, **options
        )
        folder = regexp_extract("_metadata.file_path", r".*/(\d{10}-[0-9a-f]{12})/", 1)
        return Lookup(markers, "folder").matches(df, folder)

    def latest(self) -> Commit:
        count = self._count()
        return self._load(count) if count else Commit(self.root)

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether this batch is already committed and must not be written again."""
        return batch is not None and batch.number <= self.latest().batches.get(
            batch.stream, -1
        )

    @contextmanager
    def commit(self, batch: BatchId | None = None) -> Iterator[Commit]:
        """Yield a pending commit, and publish it with its metadata if the block succeeds.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        previous = self.latest()
        number = previous.number + 1
        attempt = replace(
            previous, number=number, folder=f"{number:010d}-{uuid4().hex[:12]}"
        )
        if batch:
            attempt.batches[batch.stream] = batch.number
        yield attempt
        marker = {
            "folder": attempt.folder,
            "note": attempt.note,
            "batches": attempt.batches,
        }
        self._marker(number).publish_text(json.dumps(marker))

    def _count(self) -> int:
        """Count commits, checking only for new markers so long-running streams don't slow down."""
        while self._marker(self._n_known + 1).exists():
            self._n_known += 1
        return self._n_known

    def _marker(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{number:010d}")

    def _load(self, number: int) -> Commit:
        return Commit(self.root, number, **json.loads(self._marker(number).read_text()))
