"""Build metric time series from overlapping fetches that contain duplicate and revised points.

A fetch has the ``SERIES_KEYS`` columns, ``fetched_at``, and ``points`` (``end_time``, ``value``).
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from sluiceway.functions.numbers import floor_div
from sluiceway.functions.time import (
    MINUTE,
    micros,
    micros_between,
    period_end,
    seconds_between,
)
from sluiceway.monitoring.log_search import ERROR, SERVERLESS_BATCH, WARNING
from sluiceway.operators.groups import Sequences, get_max_row_per_key
from sluiceway.operators.lookup import Lookup
from sluiceway.sources.merge_table import MergeTable, partition_by_day
from sluiceway.workspace import Workspace

SERIES_KEYS = ["metric_type", "resource_type", "batch_id", "location"]

# For points with the same timestamp, keep the latest fetch and break ties by the highest value.
REVISION_ORDER = ["fetched_at", "value"]

_QUANTILE_ACCURACY = 2000


def get_valid_points(fetches: DataFrame) -> DataFrame:
    """Return one row per fetched point with a non-null timestamp and a finite value."""
    points = fetches.select(*SERIES_KEYS, inline("points"), "fetched_at")
    return points.where(col("end_time").isNotNull() & (F.abs("value") < float("inf")))


def settle(points: DataFrame, placed_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate points, keeping the latest revision for each series and timestamp.

    ``placed_by`` lists the columns the input is already partitioned by, all determined by series
    and timestamp. Passing them avoids another shuffle, and the output is sorted by those columns.
    """
    other_keys = [key for key in ["end_time", *SERIES_KEYS] if key not in placed_by]
    return get_max_row_per_key(points, [*placed_by, *other_keys], REVISION_ORDER)


def deduplicate_points(
    fetches: DataFrame, period: timedelta | None = None
) -> DataFrame:
    """Return the latest revision of each valid point, adding ``period_end`` if ``period`` is set.

    With a period, points are range-partitioned by series and period, so grouping by those keys
    needs no further shuffle. Adjacent points are co-located, so the shuffle data compresses well.
    """
    points = get_valid_points(fetches)
    if period is None:
        return settle(points)
    keys = [*SERIES_KEYS, "period_end"]
    points = points.withColumn("period_end", period_end(col("end_time"), period))
    # Without an explicit count, AQE coalesces partitions by compressed size, making sorts much larger.
    n_partitions = int(fetches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return settle(points.repartitionByRange(n_partitions, *keys), placed_by=keys)


def point_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the day-partitioned, deduplicated merge target for :func:`get_valid_points` rows."""
    day_partition = partition_by_day("end_time")
    keys = [*SERIES_KEYS, "end_time"]
    deduplicate_within_partitions = partial(
        settle, placed_by=[day_partition.name, *keys]
    )
    return MergeTable(
        spark, path, deduplicate_within_partitions, day_partition, sort_keys=keys
    )


def is_running_total() -> Column:
    return col("metric_type").endswith("/count")


def resample_series(fetches: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Aggregate each series by period; ``n_missing_before`` is the preceding gap, in periods."""
    period_stats = (
        deduplicate_points(fetches, period)
        .groupBy(*SERIES_KEYS, "period_end")
        .agg(
            count("*").alias("n_points"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            # Unlike max_by, this uses a sort aggregate on the sorted input and needs no hash table.
            F.max(struct("end_time", "value"))["value"].alias("end_value"),
        )
    )
    current_end = col("period_end")
    with_previous = _build_time_sequences(SERIES_KEYS, "period_end").running(
        period_stats, "before", F.max, current_end, include_own=False
    )
    elapsed_periods = floor_div(
        micros_between(col("before"), current_end), micros(period)
    )
    return with_previous.withColumn(
        "n_missing_before", coalesce(elapsed_periods - 1, lit(0))
    ).drop("before")


def compute_counter_rates(fetches: DataFrame) -> DataFrame:
    """Compute the point-to-point ``increase`` and ``per_second`` rate of cumulative counters.

    A decrease is treated as a counter reset (``restarted``), so the full value is the increase.
    """
    points = deduplicate_points(fetches.where(is_running_total())).drop("fetched_at")
    with_previous = _build_time_sequences(SERIES_KEYS, "end_time").previous(
        points, "before", struct("end_time", "value")
    )
    value = col("value")
    previous_value = col("before.value")
    is_reset = value < previous_value
    increase = when(is_reset, value).otherwise(value - previous_value)
    elapsed_seconds = seconds_between(col("before.end_time"), col("end_time"))
    return with_previous.where(col("before").isNotNull()).select(
        *SERIES_KEYS,
        "end_time",
        is_reset.alias("restarted"),
        increase.alias("increase"),
        (increase / elapsed_seconds).alias("per_second"),
    )


def estimate_value_quantiles(
    fetches: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate value quantiles for each metric and location using a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        deduplicate_points(fetches)
        .groupBy("metric_type", "location")
        .agg(
            count("*").alias("n_points"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "approx_value"
            ),
        )
        .withColumn("level_percent", lit(list(percentiles)))
    )
    exploded_quantiles = inline(arrays_zip("level_percent", "approx_value"))
    return quantiles.select(
        "metric_type", "location", "n_points", exploded_quantiles
    ).select("metric_type", "location", "level_percent", "n_points", "approx_value")


def join_metrics_to_warnings_and_errors(
    entries: DataFrame, fetches: DataFrame
) -> DataFrame:
    """As-of join serverless batch warnings and errors to the batch's latest point for each metric.

    An entry that precedes all points of its batch yields one row with null metrics. Entries and
    points are unioned and ordered by time, which avoids joining each entry to all earlier points.
    """
    is_batch = col("resource_type") == SERVERLESS_BATCH
    warnings_and_errors = entries.where(is_batch & col("severity").isin(WARNING, ERROR))
    warnings_and_errors = warnings_and_errors.select(
        "entry_id", "job_id", "ts"
    ).distinct()
    points = get_valid_points(fetches.where(is_batch & col("batch_id").isNotNull()))

    start_times = points.groupBy("batch_id", "metric_type").agg(
        F.min("end_time").alias("start")
    )
    metric_list = collect_list(struct("metric_type", "start")).alias("metrics")
    batch_metrics = Workspace(entries.sparkSession).keep(
        start_times.groupBy("batch_id").agg(metric_list)
    )
    started_metrics = F.filter("metrics", lambda metric: metric["start"] <= col("ts"))
    entry_rows = (
        Lookup(batch_metrics, "batch_id")
        .enrich(warnings_and_errors, col("job_id"))
        .select(
            *warnings_and_errors.columns,
            explode_outer(started_metrics["metric_type"]).alias("metric_type"),
        )
    )
    point_rows = points.select(
        col("batch_id").alias("job_id"),
        "metric_type",
        col("end_time").alias("ts"),
        struct("end_time", *REVISION_ORDER).alias("point"),
    )
    # Points have a null entry id, so they sort before entries with the same timestamp.
    sequences = _build_time_sequences(["job_id", "metric_type"], "ts", "entry_id")
    combined = entry_rows.unionByName(point_rows, allowMissingColumns=True)
    return (
        sequences.running(combined, "point", F.max, col("point"))
        .where(col("entry_id").isNotNull())
        .select(
            "entry_id", "metric_type", "job_id", "ts", "point.end_time", "point.value"
        )
    )


def _build_time_sequences(
    keys: Sequence[str], time_column: str, *tiebreakers: str
) -> Sequences:
    return Sequences(keys, [time_column, *tiebreakers], unix_micros(time_column))
