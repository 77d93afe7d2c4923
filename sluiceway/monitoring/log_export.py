"""Export the container logs of each cluster's latest job as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from sluiceway.monitoring.log_lines import bracketed_lines
from sluiceway.monitoring.runs import application_id, get_latest_jobs
from sluiceway.operators.lookup import Lookup
from sluiceway.operators.sharing import shared
from sluiceway.sources.text import join_fields, read_lines, split_fields, write_lines
from sluiceway.workspace import Workspace

_SORT_COLUMNS = ["application_id", "container_id", "line_no"]
_EXPORT_COLUMNS = [*_SORT_COLUMNS, "line_text"]


def get_latest_applications(listings: DataFrame) -> DataFrame:
    """Return each cluster's latest ``job_id`` and the ``application_id`` in its first tracking URL."""
    cluster_jobs = listings.where(col("cluster_name").isNotNull())
    with_app_id = cluster_jobs.withColumn(
        "application_id", application_id(get("tracking_urls", 0))
    )
    latest_jobs = get_latest_jobs(with_app_id, ["cluster_name"], "application_id")
    return latest_jobs.where(col("application_id").isNotNull())


def export_container_logs(
    listings: DataFrame, lines: DataFrame, full_path: str, filtered_path: str
) -> DataFrame:
    """Export logs for the result of :func:`get_latest_applications` and return those applications.

    ``full_path`` receives every line and ``filtered_path`` only the bracketed log lines. Each line
    is prefixed with its tab-separated application id, container id and line number. The output is
    sorted by these columns when read in filename order; large logs span multiple files and tasks.
    """
    workspace = Workspace(lines.sparkSession)
    applications = workspace.keep(get_latest_applications(listings))
    app_lookup = Lookup(
        applications.select("application_id").distinct(), "application_id"
    )
    app_lines = app_lookup.matches(
        lines.select(*_EXPORT_COLUMNS), col("application_id")
    )
    # Range partitioning co-locates duplicates, so deduplication and sorting share one shuffle.
    sorted_lines = (
        app_lines.repartitionByRange(*_SORT_COLUMNS)
        .distinct()
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    with shared(sorted_lines) as output:
        for export_lines, path in (
            (output, full_path),
            (bracketed_lines(output), filtered_path),
        ):
            write_lines(export_lines, join_fields(_EXPORT_COLUMNS), path)
    return applications


def read_container_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read an export directory, restoring the original log lines exactly."""
    fields = read_lines(spark, path).select(*split_fields(col("line"), _EXPORT_COLUMNS))
    return fields.withColumn("line_no", col("line_no").cast("bigint"))
