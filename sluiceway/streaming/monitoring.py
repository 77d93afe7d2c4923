"""Streaming jobs for logs, job listings and metrics. Late data is never dropped."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.time import MINUTE, micros, micros_between, period_end
from sluiceway.monitoring.log_search import CLUSTER_JOB, ERROR, SERVERLESS_BATCH
from sluiceway.monitoring.metrics import REVISION_ORDER, SERIES_KEYS, get_valid_points
from sluiceway.monitoring.runs import as_job_states, get_current_job_states
from sluiceway.operators.groups import Sequences, get_max_row_per_key
from sluiceway.operators.lookup import Lookup
from sluiceway.sources.merge_table import MergeTable, partition_by_day
from sluiceway.sources.tables import Table
from sluiceway.streaming.runtime import StreamRun
from sluiceway.workspace import Workspace


def build_job_label_lookup(listings: DataFrame) -> Lookup:
    """Build a ``job_id`` to ``job_name`` lookup, materialized once for all micro-batches."""
    labels_df = Workspace(listings.sparkSession).keep(
        get_current_job_states(listings, "job_name")
    )
    return Lookup(labels_df, "job_id")


def stream_matching_entries(
    entries: DataFrame, run: StreamRun, text: str, labels: Lookup, table: Table
) -> StreamingQuery:
    """Append deduplicated job log entries whose message contains ``text``, with their job label.

    Only the IDs of matching entries are kept in state.
    """
    matched_df = entries.where(
        col("resource_type").isin(CLUSTER_JOB, SERVERLESS_BATCH)
        & col("message").contains(text)
    ).select("entry_id", "ts", "job_id", "log_name", "message")
    deduplicated_df = matched_df.dropDuplicates(["entry_id"])
    return run.append_to(labels.enrich(deduplicated_df, col("job_id")), table)


def upsert_job_listings(
    listings: DataFrame, run: StreamRun, table: MergeTable
) -> StreamingQuery:
    """Upsert listings into a ``latest_job_table`` or ``job_state_table``, which holds all state."""
    return run.for_each_batch(as_job_states(listings), table.merge, stateful=False)


def period_value_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table of the latest point per series and period, partitioned by day."""

    def get_latest_points(points: DataFrame) -> DataFrame:
        return get_max_row_per_key(
            points, ["period_end", *SERIES_KEYS], ["end_time", *REVISION_ORDER]
        )

    return MergeTable(spark, path, get_latest_points, partition_by_day("period_end"))


def upsert_metrics(
    fetches: DataFrame, run: StreamRun, table: MergeTable, period: timedelta = MINUTE
) -> StreamingQuery:
    """Upsert fetched metrics into a :func:`period_value_table`. Late data has no extra cost."""
    points = get_valid_points(fetches).withColumn(
        "period_end", period_end(col("end_time"), period)
    )
    return run.for_each_batch(points, table.merge, stateful=False)


class ActivityBursts:
    """Sessionize each job's log into bursts, where consecutive entries are at most ``gap`` apart.

    The table stores one row per job and time slot of length ``gap``, since entries in one slot
    always belong to the same burst. A late entry updates only its slot but may merge two bursts.
    Keying by slot also limits skew from high-volume jobs.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = MINUTE):
        self._gap = gap
        self._slots = MergeTable(
            spark,
            path,
            partial(_merge_intervals, by="slot_end"),
            partition_by_day("slot_end"),
        )

    def follow(self, entries: DataFrame, run: StreamRun) -> StreamingQuery:
        ts = col("ts")
        is_error = col("severity") == ERROR
        updates_df = (
            entries.where(col("job_id").isNotNull())
            .select("entry_id", "job_id", ts, is_error.cast("long").alias("n_errors"))
            .dropDuplicates(["entry_id"])
            .select(
                "job_id",
                period_end(ts, self._gap).alias("slot_end"),
                ts.alias("first_ts"),
                ts.alias("last_ts"),
                lit(1).alias("n_entries"),
                "n_errors",
            )
        )
        return run.for_each_batch(updates_df, self._slots.merge, stateful=True)

    def read(self) -> DataFrame:
        """Return all bursts so far, including each job's latest, which may still be open."""
        job_window = Sequences(["job_id"], ["slot_end"], unix_micros("slot_end"))
        df = self._slots.read()
        df = job_window.running(
            df, "silent_since", F.max, col("last_ts"), include_own=False
        )
        within_gap = micros_between(col("silent_since"), col("first_ts")) <= micros(
            self._gap
        )
        start = when(~within_gap.eqNullSafe(True), col("first_ts"))
        return _merge_intervals(
            job_window.running(df, "start", F.max, start), by="start"
        ).drop("start")


def _merge_intervals(stretches: DataFrame, by: str) -> DataFrame:
    return stretches.groupBy("job_id", by).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_entries").alias("n_entries"),
        F.sum("n_errors").alias("n_errors"),
    )
