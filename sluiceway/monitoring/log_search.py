"""Search log service entries. Entries may be redelivered, so results are deduplicated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, struct, xxhash64

from sluiceway.functions.time import timestamp_literal
from sluiceway.monitoring.runs import CLUSTER_AND_LABEL, get_latest_jobs
from sluiceway.operators.groups import add_global_row_number
from sluiceway.operators.lookup import Lookup
from sluiceway.workspace import Workspace

# Resource types for cluster jobs and serverless batches.
CLUSTER_JOB = "cloud_dataproc_job"
SERVERLESS_BATCH = "cloud_dataproc_batch"
WARNING, ERROR = "WARNING", "ERROR"


def search_latest_jobs(
    listings: DataFrame,
    entries: DataFrame,
    text: str,
    since: datetime,
    until: datetime,
    *,
    cluster: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Return entries whose message contains ``text``, from the latest job per cluster and label.

    ``text`` is matched literally, and both time bounds are inclusive. ``cluster`` and ``label`` are
    optional filters. There is no fallback to an older job if the latest one has no matches.
    """
    for column, filter_value in zip(CLUSTER_AND_LABEL, (cluster, label), strict=True):
        listings = listings.where(
            col(column).isNotNull()
            if filter_value is None
            else col(column) == filter_value
        )
    matches = entries.where(
        (col("resource_type") == CLUSTER_JOB)
        & col("ts").between(timestamp_literal(since), timestamp_literal(until))
        & col("message").contains(text)
    )
    entry_columns = ["entry_id", "ts", "job_id", "log_name", "message"]
    job_key = struct("cluster_name", "job_id")
    latest_jobs = get_latest_jobs(listings, CLUSTER_AND_LABEL).where(
        col("job_id").isNotNull()
    )
    job_labels = latest_jobs.groupBy(job_key.alias("job")).agg(
        collect_list("job_name").alias("labels")
    )
    return (
        Lookup(job_labels, "job")
        .matches(matches.select("cluster_name", *entry_columns), job_key)
        .distinct()
        .withColumn("job_name", explode("labels"))
        .select(*CLUSTER_AND_LABEL, *entry_columns)
    )


def get_errors_with_context(entries: DataFrame, context_size: int = 2) -> DataFrame:
    """Return each job's errors with up to ``context_size`` entries before and after each one.

    ``entry_no`` is the position within the job's entries and ``distance`` the absolute offset to
    the nearest error. Messages are dropped for numbering and joined back only for selected entries.
    """
    job_id = col("job_id")
    row_number = col("place")
    offset = col("offset")
    job_entries = entries.where(job_id.isNotNull())
    projected = job_entries.select(
        "entry_id", job_id, "ts", (col("severity") == ERROR).alias("is_hit")
    )
    # Number rows globally rather than per job, so even a high-volume job is spread across tasks.
    numbered = add_global_row_number(
        projected.distinct(), [xxhash64(job_id), job_id, "ts", "entry_id"], "place"
    )
    job_bounds = numbered.groupBy(job_id).agg(
        F.min(row_number).alias("first"), F.max(row_number).alias("last")
    )

    workspace = Workspace(entries.sparkSession)
    context_positions = workspace.keep(
        Lookup(job_bounds, "job_id")
        .matches(numbered.where("is_hit"), job_id)
        .withColumn(
            "offset", explode(lit(list(range(-context_size, context_size + 1))))
        )
        .withColumn("place", row_number + offset)
        .where(row_number.between(col("first"), col("last")))
        .groupBy(row_number, (row_number - col("first") + 1).alias("entry_no"))
        .agg(F.min(F.abs(offset)).alias("distance"))
    )
    context_entries = numbered.join(context_positions, "place").select(
        "entry_id", "entry_no", "distance"
    )
    messages = job_entries.select("entry_id", job_id, "ts", "message")
    return (
        Lookup(workspace.keep(context_entries), "entry_id")
        .matches(messages, col("entry_id"))
        .distinct()
    )
