"""Job run metrics derived from polled snapshots of the job list.

A job appears in many polls, and a later poll may report a stale state. A job's current record is
therefore the one with the latest ``state_start``, with ``listed_at`` used only to break ties.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_substr,
    stack,
    struct,
    unix_micros,
    when,
)

from sluiceway.functions.time import SECOND, micros, micros_between, utc_day
from sluiceway.operators.chains import find_roots
from sluiceway.operators.groups import (
    Sequences,
    exact_median,
    get_max_row_per_key,
    null_safe_join,
    with_group_aggregates,
)
from sluiceway.sources.merge_table import DEFAULT_BUCKETS, MergeTable, partition_by_hash

DONE, FAILED = "DONE", "ERROR"
CACHE_OFF_ARGUMENT = "--cacheDisabled=true"

CLUSTER_AND_LABEL = ["cluster_name", "job_name"]
_TERMINAL_STATES = [DONE, FAILED, "CANCELLED"]
_LATEST_STATE_ORDER = ["state_start", "listed_at"]
_LATEST_JOB_ORDER = ["state_start", "job_id", "listed_at"]


def get_current_job_states(listings_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``job_id`` and the given columns from each job's current record."""
    projected_df = listings_df.select(
        *dict.fromkeys(["job_id", *_LATEST_STATE_ORDER, *columns])
    )
    return get_max_row_per_key(projected_df, ["job_id"], _LATEST_STATE_ORDER).select(
        "job_id", *columns
    )


def get_latest_jobs(
    listings_df: DataFrame, keys: list[str], *columns: str
) -> DataFrame:
    """Return ``keys``, ``job_id`` and ``columns`` for the latest state change in each group."""
    projected_df = listings_df.select(
        *dict.fromkeys([*keys, *_LATEST_JOB_ORDER, *columns])
    )
    return get_max_row_per_key(projected_df, keys, _LATEST_JOB_ORDER).select(
        *keys, "job_id", *columns
    )


def cache_disabled(args: Column) -> Column:
    return array_contains(args, CACHE_OFF_ARGUMENT).eqNullSafe(True)


def application_id(tracking_url: Column) -> Column:
    return regexp_substr(tracking_url, lit("application_[0-9_]+"))


def as_job_states(listings_df: DataFrame) -> DataFrame:
    """Convert listings to the schema of :func:`job_state_table` and :func:`latest_job_table`."""
    listed_at = col("listed_at")
    return listings_df.select(
        "job_id",
        *CLUSTER_AND_LABEL,
        "state",
        *_LATEST_STATE_ORDER,
        listed_at.alias("first_listed_at"),
        listed_at.alias("last_listed_at"),
    )


def job_state_table(
    spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> MergeTable:
    """Return the table of each job's current state and its first and last listing times."""
    return _state_table(spark, path, ["job_id"], _LATEST_STATE_ORDER, num_buckets)


def latest_job_table(
    spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> MergeTable:
    """Return the table of the latest job and first and last listing times per cluster and label."""
    return _state_table(spark, path, CLUSTER_AND_LABEL, _LATEST_JOB_ORDER, num_buckets)


def compute_duration_stats(listings_df: DataFrame) -> DataFrame:
    """Aggregate job counts, failures and durations by label, serverless flag and cache setting."""
    keys = ["job_name", "serverless", "cache_disabled"]
    state = col("state")
    duration_micros = micros_between(col("submitted_at"), col("state_start"))
    jobs_df = get_current_job_states(
        listings_df, *CLUSTER_AND_LABEL, "args", "state", "state_start", "submitted_at"
    ).select(
        "job_name",
        col("cluster_name").isNull().alias("serverless"),
        cache_disabled(col("args")).alias("cache_disabled"),
        state,
        when(state == DONE, duration_micros).alias("duration"),
    )
    totals_df = jobs_df.groupBy(*keys).agg(
        count("*").alias("n_jobs"),
        count_if(state == DONE).alias("n_done"),
        count_if(state == FAILED).alias("n_failed"),
        F.max("duration").alias("longest"),
    )
    medians_df = exact_median(jobs_df, keys, "duration", bin_width=micros(SECOND))
    return null_safe_join(totals_df, medians_df, keys, "left").select(
        *keys,
        "n_jobs",
        "n_done",
        "n_failed",
        (col("median") / micros(SECOND)).alias("median_seconds"),
        (col("longest") / micros(SECOND)).alias("max_seconds"),
    )


def trace_retry_chains(listings_df: DataFrame) -> DataFrame:
    """Trace every job back to its first attempt, ``root_job_id``.

    ``n_done > 1`` means the same work completed more than once and may have appended duplicates.
    All columns except ``job_id`` are null for a job whose retry chain contains a cycle.
    """
    jobs_df = get_current_job_states(listings_df, "retry_of", "state")
    attempts_df = find_roots(jobs_df.toDF("node", "parent", "state")).select(
        col("node").alias("job_id"),
        col("root").alias("root_job_id"),
        (col("depth") + 1).cast("int").alias("attempt_no"),
        "state",
    )
    has_root = col("root_job_id").isNotNull()
    return with_group_aggregates(
        attempts_df,
        ["root_job_id"],
        ["job_id"],
        n_attempts=(F.sum, when(has_root, 1)),
        n_done=(F.sum, when(has_root, (col("state") == DONE).cast("int"))),
    ).drop("state")


def compute_peak_concurrency(listings_df: DataFrame) -> DataFrame:
    """Return the submission count and peak open jobs at submission time, per cluster and UTC day.

    A job is open from its submission until it ends. A running sum over submission (+1) and end (-1)
    events avoids a self-join of the jobs.
    """
    has_cluster = col("cluster_name").isNotNull()
    jobs_df = get_current_job_states(
        listings_df, "cluster_name", "state", "state_start", "submitted_at"
    )
    ended_at = when(
        col("state").isin(_TERMINAL_STATES), greatest("state_start", "submitted_at")
    )
    events = stack(lit(2), "submitted_at", lit(1), ended_at, lit(-1)).alias(
        "at", "step"
    )
    deltas_df = (
        jobs_df.where(has_cluster)
        .select("cluster_name", events)
        .where(col("at").isNotNull())
        .groupBy("cluster_name", "at")
        .agg(
            F.sum("step").alias("step"), count_if(col("step") > 0).alias("n_submitted")
        )
    )
    timeline = Sequences(["cluster_name"], ["at"], unix_micros("at"))
    return (
        timeline.running(deltas_df, "n_open", F.sum, col("step"))
        .where(col("n_submitted") > 0)
        .groupBy("cluster_name", utc_day(col("at")).alias("submitted_day"))
        .agg(
            F.sum("n_submitted").alias("n_submitted"),
            F.max("n_open").alias("peak_open_jobs"),
        )
    )


def _state_table(
    spark: SparkSession,
    path: str,
    keys: list[str],
    order_by: list[str],
    num_buckets: int,
) -> MergeTable:
    def merge_states(states_df: DataFrame) -> DataFrame:
        other_columns = states_df.drop(
            *keys, *order_by, "first_listed_at", "last_listed_at"
        ).columns
        merged_df = states_df.groupBy(*keys).agg(
            F.max(struct(*order_by, *other_columns)).alias("newest"),
            F.min("first_listed_at").alias("first_listed_at"),
            F.max("last_listed_at").alias("last_listed_at"),
        )
        return merged_df.select(*keys, "newest.*", "first_listed_at", "last_listed_at")

    return MergeTable(spark, path, merge_states, partition_by_hash(keys, num_buckets))
