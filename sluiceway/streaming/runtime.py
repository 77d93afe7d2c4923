"""Streaming query setup and shared sinks."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluiceway.operators.sharing import force_evaluation, shared
from sluiceway.sources.commits import BatchId
from sluiceway.sources.filesystem import Location
from sluiceway.sources.tables import Table

# These jobs have no watermark, so their state is unbounded and is stored on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    Attributes:
        checkpoint: the checkpoint location on shared storage. A restarted job resumes from it.
        interval: the trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available data and then stops.
        state_partitions: the number of state store partitions; defaults to the session's shuffle
            partitions. Fixed on the first run for the lifetime of the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def append_to(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append each row to ``table`` exactly once. This query must be the table's only writer."""
        table.create_if_needed(df.schema)
        with self._writer(df) as writer:
            return writer.format("parquet").toTable(table.name)

    def for_each_batch(
        self,
        df: DataFrame,
        sink: Callable[[DataFrame, BatchId], object],
        *,
        stateful: bool,
    ) -> StreamingQuery:
        """Pass each micro-batch's new and updated rows to ``sink``, with at-least-once delivery.

        A ``stateful`` query only updates its state when the batch is evaluated. The batch is
        therefore evaluated exactly once here, whether the sink reads it repeatedly or skips it.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            metadata = Location(
                batch_df.sparkSession, f"{self.checkpoint}/metadata"
            ).read_text()
            with shared(batch_df, cache=stateful):
                if stateful:
                    force_evaluation(batch_df)
                sink(batch_df, BatchId(json.loads(metadata)["id"], batch_number))

        with self._writer(df) as writer:
            return writer.outputMode("update").foreachBatch(process_batch).start()

    @contextmanager
    def _writer(self, df: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a writer under temporary session settings, which the query copies on start."""
        conf = df.sparkSession.conf
        settings = {
            name: conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        original_settings = {name: conf.get(name, None) for name in settings}
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        _apply_settings(conf, settings)
        try:
            yield df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
                **trigger
            )
        finally:
            _apply_settings(conf, original_settings)


def _apply_settings(conf: RuntimeConfig, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            conf.unset(name)
        else:
            conf.set(name, value)
