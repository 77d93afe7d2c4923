"""Queries over ``metric_series`` and ``metric_responses``, the metrics of serverless batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.functions.time import HOUR, MINUTE
from sluiceway.models.metric_anomalies import (
    summarize_anomalous_batches,
    flag_batches,
    backtest_anomaly_scores,
)
from sluiceway.monitoring import metrics
from sluiceway.monitoring.metric_answers import (
    SCHEDULER_MESSAGES_METRIC,
    extract_response_points,
    rank_metric_points,
)
from sluiceway.queries.calendar import HISTORY_END, REPORT_TIME
from sluiceway.queries.datasets import read_dataset
from sluiceway.workspace import Workspace

SERIES_COLUMNS = ", ".join(metrics.SERIES_KEYS)
PERIOD_END = "make_timestamp((epoch_us(end_time) + 59999999) // 60000000 * 60000000)"


def job_metric_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the last hour's scheduler message counts within each response and batch."""
    responses = read_dataset(spark, sf_dir, "metric_responses", costly=True)
    return rank_metric_points(
        responses, SCHEDULER_MESSAGES_METRIC, REPORT_TIME - HOUR, REPORT_TIME - MINUTE
    )


RANKED_POINTS_SQL = f"""
WITH series AS (
    SELECT response_id, unnest(json_extract(
        if(json_valid(response_text), response_text, NULL), '$.timeSeries[*]')) AS s
    FROM metric_responses
), points AS (
    SELECT response_id, s ->> '$.resource.labels.batch_id' AS batch_id,
           s ->> '$.resource.labels.location' AS location,
           TRY_CAST(p ->> '$.interval.endTime' AS TIMESTAMPTZ) AS end_time,
           TRY_CAST(p ->> '$.value.doubleValue' AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_extract(s, '$.points[*]')) AS p FROM series)
    WHERE (s ->> '$.metric.type') = '{SCHEDULER_MESSAGES_METRIC}'
      AND (s ->> '$.resource.type') = 'cloud_dataproc_batch'
      AND json_type(p, '$.value.doubleValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT response_id, batch_id, location, CAST(row_number() OVER (
           PARTITION BY response_id, batch_id, location ORDER BY value, end_time) AS INT)
           AS value_rank, end_time, value
FROM points
WHERE end_time BETWEEN TIMESTAMPTZ '2025-03-07 23:00:00+00' AND TIMESTAMPTZ '2025-03-07 23:59:00+00'
"""


def job_metric_answer_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the values of each series in each saved response, ranked in ascending order."""
    return extract_response_points(
        read_dataset(spark, sf_dir, "metric_responses", costly=True)
    )


RESPONSE_VALUES_SQL = r"""
WITH answers AS (
    SELECT response_id,
           json_extract(if(json_valid(response_text), response_text, NULL), '$.timeSeries[*]') AS a
    FROM metric_responses
), series AS (
    SELECT response_id, generate_subscripts(a, 1) AS series_no,
           json_extract(unnest(a), '$.points[*]') AS s
    FROM answers
), points AS (
    SELECT response_id, series_no, place, p ->> '$.interval.endTime' AS end_text,
           if(json_type(p, '$.value.doubleValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              TRY_CAST(p ->> '$.value.doubleValue' AS DOUBLE), NULL) AS value
    FROM (SELECT *, generate_subscripts(s, 1) AS place, unnest(s) AS p FROM series)
)
SELECT response_id, CAST(series_no AS INT) AS series_no, CAST(row_number() OVER (
           PARTITION BY response_id, series_no ORDER BY coalesce(value, 0), place) AS INT)
           AS value_rank,
       if(regexp_full_match(upper(end_text), '[\d-]{10}[T ][\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)'),
          TRY_CAST(upper(end_text) AS TIMESTAMPTZ), NULL) AS end_time, value
FROM points
"""


def metric_points_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert even, odd, then even fetch IDs again and return one value per series and timestamp."""
    table = metrics.point_table(spark, Workspace(spark).path("points"))
    fetches = _read_metric_series(spark, sf_dir)
    is_even = col("fetch_id") % 2 == 0
    for batch_filter in (is_even, ~is_even, is_even):
        table.merge(metrics.get_valid_points(fetches.where(batch_filter)))
    return table.read()


DEDUPLICATED_POINTS_SQL = f"""
SELECT {SERIES_COLUMNS}, p.end_time AS end_time, p.value AS value, fetched_at
FROM (SELECT *, unnest(points) AS p FROM metric_series)
WHERE p.end_time IS NOT NULL AND isfinite(p.value)
QUALIFY row_number() OVER (
    PARTITION BY {SERIES_COLUMNS}, p.end_time ORDER BY fetched_at DESC, p.value DESC) = 1
"""


def metric_align(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each series to 60-second periods and count the missing periods before each one."""
    return metrics.resample_series(_read_metric_series(spark, sf_dir))


ALIGNED_PERIODS_SQL = f"""
SELECT *, coalesce(date_diff('minute', lag(period_end) OVER (
    PARTITION BY {SERIES_COLUMNS} ORDER BY period_end), period_end) - 1, 0) AS n_missing_before
FROM (
    SELECT {SERIES_COLUMNS}, {PERIOD_END} AS period_end, count(*) AS n_points,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           arg_max(value, end_time) AS end_value
    FROM ({DEDUPLICATED_POINTS_SQL}) GROUP BY ALL
)
"""


def metric_counter_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute deltas and rates for all cumulative counters, accounting for counter resets."""
    return metrics.compute_counter_rates(_read_metric_series(spark, sf_dir))


COUNTER_RATES_SQL = f"""
SELECT {SERIES_COLUMNS}, end_time, value < value_before AS restarted,
       if(restarted, value, value - value_before) AS increase,
       increase / ((epoch_us(end_time) - epoch_us(time_before)) / 1e6) AS per_second
FROM (
    SELECT *, lag(value) OVER series AS value_before, lag(end_time) OVER series AS time_before
    FROM ({DEDUPLICATED_POINTS_SQL}) WHERE ends_with(metric_type, '/count')
    WINDOW series AS (PARTITION BY {SERIES_COLUMNS} ORDER BY end_time)
)
WHERE time_before IS NOT NULL
"""


def metric_at_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest value of each metric as of every warning and error logged by a batch."""
    entries = read_dataset(spark, sf_dir, "log_entries")
    return metrics.join_metrics_to_warnings_and_errors(
        entries, _read_metric_series(spark, sf_dir)
    )


VALUES_AT_PROBLEMS_SQL = f"""
SELECT entry_id, metric_type, job_id, ts, end_time, value
FROM (
    FROM log_entries
    WHERE resource_type = 'cloud_dataproc_batch' AND severity IN ('WARNING', 'ERROR')
) entry LEFT JOIN ({DEDUPLICATED_POINTS_SQL}) point
    ON batch_id = job_id AND point.resource_type = entry.resource_type AND end_time <= ts
QUALIFY row_number() OVER (
    PARTITION BY entry_id, metric_type ORDER BY end_time DESC, fetched_at DESC, value DESC) = 1
"""


def approx_metric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles per metric and location."""
    return metrics.estimate_value_quantiles(_read_metric_series(spark, sf_dir))


def metric_anomaly_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score holdout points against each metric's baseline and flag anomalous points and batches."""
    return flag_batches(
        backtest_anomaly_scores(_read_metric_series(spark, sf_dir), HISTORY_END)
    )


def metric_anomalous_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return anomalous holdout batches with the metrics that deviated from their baselines."""
    return summarize_anomalous_batches(
        backtest_anomaly_scores(_read_metric_series(spark, sf_dir), HISTORY_END)
    )


def _read_metric_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "metric_series", costly=True)
