"""Queries over ``log_entries``, the records from the logging service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.functions.time import HOUR, MINUTE, timestamp_literal
from sluiceway.models.log_templates import count_templates_per_label
from sluiceway.monitoring import log_reports
from sluiceway.monitoring.log_archive import (
    archive_entries,
    summarize_delivery_delays,
    summarize_archive,
)
from sluiceway.monitoring.log_search import get_errors_with_context, search_latest_jobs
from sluiceway.queries.calendar import HISTORY_END, REPORT_TIME
from sluiceway.queries.datasets import read_dataset
from sluiceway.queries.runs import CURRENT_JOBS, LATEST_JOBS_SQL
from sluiceway.workspace import Workspace

JOB_ENTRIES = "(SELECT DISTINCT * FROM log_entries WHERE job_id IS NOT NULL)"

_LAST_REPORTS = r"""(
    SELECT job_id, ts AS reported_at,
           regexp_extract_all(regexp_extract(message, '\[[^\[]*$'), '[a-z0-9_]+=\d+') AS items
    FROM log_entries
    WHERE job_id IS NOT NULL
      AND regexp_matches(message, ': \[([a-z0-9_]+=\d{1,18}(, [a-z0-9_]+=\d{1,18})*)?\]$')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, entry_id DESC) = 1
)"""

_REPORTED_COUNTERS = f"""(
    SELECT job_id, split_part(item, '=', 1) AS counter_name,
           max(CAST(split_part(item, '=', 2) AS BIGINT)) AS counter_value, reported_at
    FROM (SELECT *, unnest(items) AS item FROM {_LAST_REPORTS}) GROUP BY ALL
)"""


def job_log_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find "processing" entries in the last two hours for the latest job per cluster and label."""
    since = REPORT_TIME - 2 * HOUR
    until = REPORT_TIME - MINUTE
    listings = _read_job_listings(spark, sf_dir)
    entries = _entries(spark, sf_dir)
    return search_latest_jobs(listings, entries, "processing", since, until)


LATEST_JOB_ENTRIES_SQL = f"""
SELECT cluster_name, job_name, entry_id, ts, job_id, log_name, message
FROM {JOB_ENTRIES} JOIN ({LATEST_JOBS_SQL}) USING (cluster_name, job_id)
WHERE job_name IS NOT NULL AND resource_type = 'cloud_dataproc_job'
  AND ts BETWEEN TIMESTAMPTZ '2025-03-07 22:00:00+00' AND TIMESTAMPTZ '2025-03-07 23:59:00+00'
  AND contains(message, 'processing')
"""


def log_search_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each error with the two preceding and two following entries from the same job."""
    return get_errors_with_context(_entries(spark, sf_dir))


ERRORS_IN_CONTEXT_SQL = f"""
SELECT entry_id, job_id, ts, message, row_number() OVER job AS entry_no,
       CASE WHEN severity = 'ERROR' THEN 0
            WHEN 'ERROR' IN (lag(severity, 1) OVER job, lead(severity, 1) OVER job) THEN 1
            WHEN 'ERROR' IN (lag(severity, 2) OVER job, lead(severity, 2) OVER job) THEN 2
       END AS distance
FROM {JOB_ENTRIES}
WINDOW job AS (PARTITION BY job_id ORDER BY ts, entry_id)
QUALIFY distance IS NOT NULL
"""


def log_task_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how each stage's log entries are distributed across tasks and attempts."""
    return log_reports.summarize_task_attempts(_entries(spark, sf_dir))


TASK_SPANS_SQL = rf"""
SELECT *, n_entries / sum(n_entries) OVER (PARTITION BY job_id, stage_no) AS stage_share
FROM (
    SELECT job_id, CAST(part.stage AS BIGINT) AS stage_no, CAST(part.task AS BIGINT) AS task_no,
           CAST(part.attempt AS BIGINT) AS attempt_no, count(*) AS n_entries, min(ts) AS first_ts,
           max(ts) AS last_ts, epoch_us(max(ts)) - epoch_us(min(ts)) AS span_micros
    FROM (
        SELECT *, regexp_extract(
            message,
            replace('\[Executor task launch worker for task (#)\.(#) in stage (#)\.# \(TID #\)\]',
                    '#', '\d{{1,18}}'),
            ['task', 'attempt', 'stage']) AS part
        FROM {JOB_ENTRIES}
    )
    WHERE part.task <> '' GROUP BY ALL
)
"""


def log_cache_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report shared-input recomputation and the cache setting for each job with a logging tap."""
    return log_reports.measure_cache_effect(
        _entries(spark, sf_dir), _read_job_listings(spark, sf_dir)
    )


CACHE_EFFECT_SQL = rf"""
SELECT job_id, CAST(sum(n) AS BIGINT) AS n_taps, count(*) AS n_stages,
       sum(n) / max(n) AS recompute_factor, cache_disabled
FROM (
    SELECT job_id, regexp_extract(message, ' in stage (\d+)', 1) AS stage, count(*) AS n
    FROM {JOB_ENTRIES} WHERE contains(message, '[LogAllLabel] processing ') GROUP BY ALL
) LEFT JOIN (
    SELECT job_id, coalesce(list_contains(args, '--cacheDisabled=true'), false) AS cache_disabled
    FROM {CURRENT_JOBS}
) USING (job_id)
WHERE stage <> '' GROUP BY ALL
"""


def log_counter_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each job's final counters with those of the previous run with the same label."""
    return log_reports.get_counter_history(
        _entries(spark, sf_dir), _read_job_listings(spark, sf_dir)
    )


COUNTER_HISTORY_SQL = f"""
SELECT job_id, counter_name, counter_value, reported_at, job_name,
       if(job_name IS NULL, NULL, lag(counter_value) OVER (
           PARTITION BY job_name, counter_name ORDER BY reported_at, job_id)) AS previous_value
FROM {_REPORTED_COUNTERS} LEFT JOIN {CURRENT_JOBS} USING (job_id)
"""


def log_counter_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each job's reported parity counters with its log message counts per branch."""
    return log_reports.reconcile_counters(_entries(spark, sf_dir))


RECONCILED_COUNTERS_SQL = f"""
SELECT job_id, counter_name, coalesce(counter_value, 0) AS reported, logged,
       reported - logged AS difference
FROM (
    SELECT job_id, unnest(['even_numbers_count', 'odd_numbers_count']) AS counter_name,
           unnest([count(*) FILTER (contains(message, '[LogEvenLabel] processing ')),
                   count(*) FILTER (contains(message, '[LogOddLabel] processing '))]) AS logged
    FROM {JOB_ENTRIES} SEMI JOIN {_LAST_REPORTS} USING (job_id)
    GROUP BY job_id HAVING bool_or(contains(message, '[LogAllLabel] processing '))
) LEFT JOIN {_REPORTED_COUNTERS} USING (job_id, counter_name)
"""


def run_log_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each job's state, log volume, warning and error counts, and first error message."""
    return log_reports.summarize_jobs(
        _read_job_listings(spark, sf_dir), _entries(spark, sf_dir)
    )


JOB_OVERVIEW_SQL = f"""
SELECT job_id, job_name, state, count(entry_id) AS n_entries,
       count(*) FILTER (severity = 'WARNING') AS n_warnings,
       count(*) FILTER (severity = 'ERROR') AS n_errors, min(ts) AS first_ts, max(ts) AS last_ts,
       first(message ORDER BY ts, entry_id) FILTER (severity = 'ERROR') AS first_error
FROM {CURRENT_JOBS} LEFT JOIN {JOB_ENTRIES} USING (job_id)
GROUP BY job_id, job_name, state
"""


def log_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge two exports that overlap by two hours and summarize the resulting archive."""
    workspace = Workspace(spark)
    archive = workspace.table("archive")
    received_at = col("received_at")
    export_filters = received_at < timestamp_literal(
        HISTORY_END
    ), received_at >= timestamp_literal(HISTORY_END - 2 * HOUR)
    for export_filter in export_filters:
        archive_entries(
            _entries(spark, sf_dir).where(export_filter),
            archive,
            workspace.path("archive"),
        )
    return summarize_archive(archive)


ARCHIVE_SUMMARY_SQL = """
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS log_day, resource_type, severity,
       count(*) AS n_entries, count(DISTINCT job_id) AS n_jobs, min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(*) FILTER (floor(epoch(received_at) / 86400) > floor(epoch(ts) / 86400)) AS n_late
FROM (SELECT DISTINCT * FROM log_entries) GROUP BY ALL
"""


def log_delivery_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative distribution of delivery latency in buckets of 1, 2, 4, ... seconds."""
    return summarize_delivery_delays(_entries(spark, sf_dir))


DELIVERY_DELAYS_SQL = """
SELECT resource_type, within_seconds, count(*) AS n_deliveries,
       sum(count(*)) OVER (PARTITION BY resource_type ORDER BY within_seconds)
           / sum(count(*)) OVER (PARTITION BY resource_type) AS share_so_far
FROM (
    SELECT *, greatest((epoch_us(received_at) - epoch_us(ts)) / 1e6, 1) AS delay,
           CAST(pow(2, ceil(log2(delay))) AS BIGINT) AS within_seconds
    FROM log_entries
)
GROUP BY resource_type, within_seconds
"""


def log_template_mining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine log templates from all messages and count their occurrences per job label."""
    return count_templates_per_label(
        _entries(spark, sf_dir), _read_job_listings(spark, sf_dir)
    )


def _entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "log_entries")


def _read_job_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "job_listings")
