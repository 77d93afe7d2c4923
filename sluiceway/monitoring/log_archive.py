"""A persistent, deduplicated archive of log entries, built from overlapping exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    ltrim,
)

from sluiceway.functions.time import seconds_between, utc_day
from sluiceway.operators.counters import Counters
from sluiceway.sources.committed_table import CommittedTable
from sluiceway.sources.tables import Table

LOG_DAY = "log_day"


def archive_entries(export: DataFrame, table: Table, path: str) -> int:
    """Append entries not yet in the table, partitioned by the UTC day they were logged.

    Only ids in the partitions covered by the export are read, and the files under ``path`` are
    never rewritten. Late-arriving entries therefore cannot corrupt a partition, and an interrupted
    merge is safe to retry. Returns the number of entries added.
    """
    entries = export.withColumn(LOG_DAY, utc_day(col("ts")))
    archive = CommittedTable(table, path, entries.schema, LOG_DAY)
    new_entries = entries.dropDuplicates(["entry_id"])
    if archive.runs.latest().number:
        days = [day for (day,) in entries.select(LOG_DAY).distinct().collect()]
        new_entries = new_entries.join(
            table.read().where(col(LOG_DAY).isin(days)), "entry_id", "left_anti"
        )
    counters = Counters(added=lit(True))
    with archive.append(counters.watch(new_entries)):
        return counters.values()["added"]


def summarize_delivery_delays(entries: DataFrame) -> DataFrame:
    """Return a delivery delay histogram per resource type, with buckets doubling from one second.

    ``share_so_far`` is the cumulative fraction delivered ``within_seconds``, which shows how long a
    report must wait for a period to be complete.
    """
    delay = seconds_between(col("ts"), col("received_at"))
    ceil_delay_minus_one = greatest(ceil(delay), lit(1)) - 1
    exponent = length(ltrim(F.bin(ceil_delay_minus_one), lit("0")))
    upper_bound = F.pow(2, exponent).cast("long").alias("within_seconds")
    buckets = entries.groupBy("resource_type", upper_bound)
    # Window partitions stay small: there are at most 64 buckets per resource type.
    type_window = Window.partitionBy("resource_type")
    delivery_count = F.sum("n_deliveries")
    cumulative_share = delivery_count.over(
        type_window.orderBy("within_seconds")
    ) / delivery_count.over(type_window)
    return buckets.agg(count("*").alias("n_deliveries")).withColumn(
        "share_so_far", cumulative_share
    )


def summarize_archive(table: Table) -> DataFrame:
    """Summarize entries, jobs, time span and late arrivals per day, resource type and severity."""
    return (
        table.read()
        .groupBy(LOG_DAY, "resource_type", "severity")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("job_id").alias("n_jobs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(utc_day(col("received_at")) > col(LOG_DAY)).alias("n_late"),
        )
    )
