"""Routing, counting and enriching a stream of integers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, window
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.time import MINUTE, micros
from sluiceway.operators.counters import report_counters
from sluiceway.operators.lookup import Lookup
from sluiceway.plans.enrichment import SUFFIX_DIVISOR, append_suffix
from sluiceway.plans.parity import (
    COUNTER_NAMES,
    EVEN,
    ODD,
    parity_counters,
    split_by_parity,
)
from sluiceway.sources.commits import BatchId, CommitFolder
from sluiceway.sources.merge_table import MergeTable, partition_by_day
from sluiceway.sources.tables import Table
from sluiceway.sources.text import read_lines, write_lines
from sluiceway.streaming.runtime import StreamRun


class StreamingTextSink:
    """An idempotent text sink that writes each micro-batch once and tracks the line count.

    The running count is committed atomically with the lines, so the two stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = CommitFolder(spark, path)

    def add(self, df: DataFrame, batch_id: BatchId) -> None:
        if self._batches.holds(batch_id):
            return
        with self._batches.commit(batch_id) as commit:
            n_lines = write_lines(df, col("value"), commit.path)
            commit.note["lines"] = commit.note.get("lines", 0) + n_lines

    def count(self) -> int:
        return self._batches.latest().note.get("lines", 0)

    def read(self) -> DataFrame:
        if not self._batches.latest().number:
            return read_lines(self._batches.spark)
        return self._batches.read_all(file_format="text").toDF("line")


def route_stream_to_files(
    numbers: DataFrame,
    run: StreamRun,
    even_sink: StreamingTextSink,
    odd_sink: StreamingTextSink,
) -> StreamingQuery:
    """Write each element's ``value`` to the even or odd sink, dropping duplicates however late.

    Counters are reported after every micro-batch.
    """
    sinks = {EVEN: even_sink, ODD: odd_sink}

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        for tag, df in split_by_parity(batch_df).items():
            sinks[tag].add(df, batch_id)
        counters = {COUNTER_NAMES[tag]: sink.count() for tag, sink in sinks.items()}
        report_counters("route_stream_to_files", counters)

    routed_df = split_by_parity(numbers).tagged().select("element_id", "value")
    return run.for_each_batch(
        routed_df.dropDuplicates(["element_id"]), write_batch, stateful=True
    )


def window_counter_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table of counters by ``window_start``. They only increase, so max is the latest."""

    def get_latest_counts(counters: DataFrame) -> DataFrame:
        names = counters.drop("window_start").columns
        return counters.groupBy("window_start").agg(
            *(F.max(name).alias(name) for name in names)
        )

    return MergeTable(spark, path, get_latest_counts, partition_by_day("window_start"))


def count_per_window(
    numbers: DataFrame,
    run: StreamRun,
    table: MergeTable,
    window_duration: timedelta = MINUTE,
) -> StreamingQuery:
    """Upsert parity counts per tumbling window of ``emitted_at``. Late data is never dropped."""
    conditions = parity_counters(col("value"))
    counts_df = (
        numbers.groupBy(window("emitted_at", f"{micros(window_duration)} microseconds"))
        .agg(
            F.count("*").alias("n"),
            *(count_if(cond).alias(n) for n, cond in conditions.items()),
        )
        .select(
            col("window.start").alias("window_start"),
            *conditions,
            (col("n") - sum(map(col, conditions))).alias("dropped_count"),
        )
    )
    return run.for_each_batch(counts_df, table.merge, stateful=True)


def enrich_stream(
    numbers: DataFrame,
    run: StreamRun,
    suffixes: Lookup,
    table: Table,
    divisor: int = SUFFIX_DIVISOR,
) -> StreamingQuery:
    """Append every input row to a table, with its value and suffix in the ``enriched`` column."""
    enriched_df = append_suffix(numbers, suffixes, divisor)
    return run.append_to(
        enriched_df.select("element_id", "emitted_at", "enriched"), table
    )
