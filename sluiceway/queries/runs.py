"""Queries over ``job_listings``, the snapshots collected by polling the job list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.functions.time import HOUR, timestamp_literal
from sluiceway.models.run_outcomes import backtest_durations, backtest_failures
from sluiceway.monitoring.runs import (
    CLUSTER_AND_LABEL,
    as_job_states,
    compute_peak_concurrency,
    compute_duration_stats,
    job_state_table,
    get_latest_jobs,
    trace_retry_chains,
)
from sluiceway.queries.calendar import HISTORY_END
from sluiceway.queries.datasets import read_dataset
from sluiceway.workspace import Workspace

CURRENT_JOBS = """(
    FROM job_listings
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY state_start DESC, listed_at DESC) = 1
)"""


def latest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest job per cluster and label, including batches and unlabeled jobs."""
    return get_latest_jobs(
        _listings(spark, sf_dir), CLUSTER_AND_LABEL, "state", "state_start"
    )


LATEST_JOBS_SQL = """
SELECT cluster_name, job_name, job_id, state, state_start FROM job_listings
QUALIFY row_number() OVER (
    PARTITION BY cluster_name, job_name ORDER BY state_start DESC, job_id DESC, listed_at DESC) = 1
"""


def run_state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert older, newer, then older snapshots again and return the state of each job."""
    table = job_state_table(spark, Workspace(spark).path("states"))
    states = as_job_states(_listings(spark, sf_dir))
    is_older = col("listed_at") < timestamp_literal(HISTORY_END - HOUR)
    for batch_filter in (is_older, ~is_older, is_older):
        table.merge(states.where(batch_filter))
    return table.read().select(*states.columns).drop("listed_at")


JOB_STATES_SQL = f"""
SELECT job_id, cluster_name, job_name, state, state_start, first_listed_at, last_listed_at
FROM {CURRENT_JOBS} JOIN (
    SELECT job_id, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at
    FROM job_listings GROUP BY job_id
) USING (job_id)
"""


def run_duration_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize failures and durations by label, cluster vs. serverless mode, and cache setting."""
    return compute_duration_stats(_listings(spark, sf_dir))


DURATION_STATS_SQL = f"""
SELECT job_name, cluster_name IS NULL AS serverless,
       coalesce(list_contains(args, '--cacheDisabled=true'), false) AS cache_disabled,
       count(*) AS n_jobs, count(seconds) AS n_done, count(*) FILTER (state = 'ERROR') AS n_failed,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (
    SELECT *, if(state = 'DONE', (epoch_us(state_start) - epoch_us(submitted_at)) / 1e6, NULL)
        AS seconds
    FROM {CURRENT_JOBS}
)
GROUP BY ALL
"""


def run_retry_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each job with its retry chain's root job and total and successful attempt counts."""
    return trace_retry_chains(_listings(spark, sf_dir))


RETRY_CHAINS_SQL = f"""
WITH RECURSIVE jobs AS {CURRENT_JOBS},
traced AS (
    SELECT job_id, state, job_id AS root_job_id, 1 AS attempt_no FROM jobs
    WHERE retry_of IS NULL OR retry_of NOT IN (SELECT job_id FROM jobs)
    UNION ALL
    SELECT jobs.job_id, jobs.state, root_job_id, attempt_no + 1
    FROM jobs JOIN traced ON jobs.retry_of = traced.job_id
)
SELECT job_id, root_job_id, attempt_no, n_attempts, n_done
FROM jobs LEFT JOIN traced USING (job_id) LEFT JOIN (
    SELECT root_job_id, count(*) AS n_attempts, count(*) FILTER (state = 'DONE') AS n_done
    FROM traced GROUP BY root_job_id
) USING (root_job_id)
"""


def run_cluster_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each cluster's daily peak job concurrency for capacity planning."""
    return compute_peak_concurrency(_listings(spark, sf_dir))


CLUSTER_PEAKS_SQL = f"""
WITH jobs AS {CURRENT_JOBS}
SELECT cluster_name, CAST(make_timestamp(epoch_us(moment)) AS DATE) AS submitted_day,
       count(*) AS n_submitted, CAST(max(n_open) AS BIGINT) AS peak_open_jobs
FROM (
    SELECT *, sum(step) OVER (PARTITION BY cluster_name ORDER BY moment) AS n_open
    FROM (
        SELECT cluster_name, submitted_at AS moment, 1 AS step FROM jobs
        UNION ALL SELECT cluster_name, greatest(state_start, submitted_at), -1 FROM jobs
        WHERE state IN ('DONE', 'ERROR', 'CANCELLED')
    )
)
WHERE step = 1 AND cluster_name IS NOT NULL GROUP BY ALL
"""


def run_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier jobs and return the actual and predicted duration of each holdout job."""
    return backtest_durations(_listings(spark, sf_dir), HISTORY_END)


def run_failure_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout job outcomes with the failure risk predicted from settings and early logs."""
    entries = read_dataset(spark, sf_dir, "log_entries")
    return backtest_failures(_listings(spark, sf_dir), entries, HISTORY_END)


def _listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "job_listings")
