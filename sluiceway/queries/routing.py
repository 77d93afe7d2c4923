"""Queries that route, count and log rows, mostly ``number_feed`` integers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from sluiceway.monitoring.log_search import ERROR, SERVERLESS_BATCH, WARNING
from sluiceway.operators.counters import count_conditions
from sluiceway.operators.routing import TAG, RoutedOutputs, route
from sluiceway.operators.taps import SampledLog
from sluiceway.plans.parity import (
    EVEN,
    ODD,
    dropped_counters,
    fan_out_and_log,
    parity_counters,
    route_and_log,
    route_to_files,
    split_by_parity,
)
from sluiceway.queries.datasets import read_dataset
from sluiceway.sources.text import read_lines
from sluiceway.workspace import Workspace

SAMPLE_FRACTION = 0.05


def union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a column with each row's source label."""
    labeled_dfs = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def job_route_to_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route integers to the even and odd text outputs and return the written lines."""
    workspace = Workspace(spark)
    numbers = read_dataset(spark, sf_dir, "number_feed")
    route_to_files(numbers, workspace.path(EVEN), workspace.path(ODD))
    return union_with_labels(
        TAG, {tag: read_lines(spark, workspace.path(tag)) for tag in (EVEN, ODD)}
    )


PARITY_LINES_SQL = """
SELECT if(value % 2 = 0, 'even', 'odd') AS tag, CAST(value AS VARCHAR) AS line
FROM number_feed WHERE value % 2 >= 0
"""


def job_fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages logged for a cached shared input and its even and odd branches."""
    log = Workspace(spark).log()
    fan_out_and_log(_read_numbers(spark, sf_dir), log)
    value = substring_index("message", " ", -1).try_cast("int")
    return log.read().select("label", "element_id", value.alias("value"), "message")


TAP_MESSAGES_SQL = """
SELECT label, element_id, value,
       '[' || label || '] processing ' || coalesce(CAST(value AS VARCHAR), 'null') AS message
FROM (
    SELECT 'LogAllLabel' AS label, * FROM number_feed
    UNION ALL SELECT 'LogEvenLabel', * FROM number_feed WHERE value % 2 = 0
    UNION ALL SELECT 'LogOddLabel', * FROM number_feed WHERE value % 2 = 1
)
"""


def counter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows routed to the even and odd outputs and the rows that are dropped."""
    conditions = parity_counters(col("value")) | dropped_counters(col("value"))
    return count_conditions(_read_numbers(spark, sf_dir), conditions)


PARITY_COUNTERS_SQL = """
SELECT counter_name, counter_value, counter_name || '=' || counter_value AS report
FROM (
    SELECT count(*) FILTER (value % 2 = 0) AS even_numbers_count,
           count(*) FILTER (value % 2 = 1) AS odd_numbers_count,
           count(*) FILTER (value % 2 = -1) AS unmatched_count,
           count(*) FILTER (value IS NULL) AS null_count
    FROM number_feed
) UNPIVOT (counter_value FOR counter_name IN (
    even_numbers_count, odd_numbers_count, unmatched_count, null_count))
"""


def job_route_and_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages logged for the input and each branch, plus both parity counters."""
    log = Workspace(spark).log()
    route_and_log(_read_numbers(spark, sf_dir), log)
    return log.read().select("label", "message")


MESSAGES_AND_COUNTERS_SQL = f"""
SELECT label, message FROM ({TAP_MESSAGES_SQL})
UNION ALL SELECT NULL, report FROM ({PARITY_COUNTERS_SQL}) WHERE counter_name LIKE '%numbers%'
"""


def sampled_log_tap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log messages for a 5% sample of elements, using the same sample at every tap."""
    log = Workspace(spark).log()
    fan_out_and_log(
        _read_numbers(spark, sf_dir), SampledLog(log, SAMPLE_FRACTION), cache=False
    )
    return log.read().select("label", "element_id", "message")


def composite_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the same parity split to two datasets and return the count and sum of each output."""
    totals = {
        name: split_by_parity(read_dataset(spark, sf_dir, name), column).totals(
            col(column)
        )
        for name, column in {
            "number_feed": "value",
            "typed_records": "quantity",
        }.items()
    }
    return union_with_labels("input_name", totals)


PARITY_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS input_name, '{tag}' AS tag, count(*) AS n_rows,
           CAST(coalesce(sum({column}), 0) AS DECIMAL(38, 0)) AS value_sum
    FROM {name} WHERE {column} % 2 = {remainder}
    """
    for name, column in [("number_feed", "value"), ("typed_records", "quantity")]
    for tag, remainder in [("even", 0), ("odd", 1)]
)


def route_log_entries(entries: DataFrame) -> RoutedOutputs:
    """Route each log entry to every category it matches, or to ``unmatched`` if none match."""
    conditions = {
        "problem": col("severity").isin(WARNING, ERROR),
        "driver": col("log_name") == "logs/job.driver",
        "tap": col("message").contains("] processing "),
        "batch": col("resource_type") == SERVERLESS_BATCH,
    }
    return route(entries, conditions, unmatched="unmatched")


def route_by_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per log entry and matching tag."""
    outputs = route_log_entries(read_dataset(spark, sf_dir, "log_entries"))
    return outputs.tagged().select(TAG, "entry_id")


ENTRY_TAGS_SQL = """
SELECT unnest(if(len(tags) = 0, ['unmatched'], tags)) AS tag, entry_id
FROM (
    SELECT entry_id, list_distinct([
        if(severity IN ('WARNING', 'ERROR'), 'problem', NULL),
        if(log_name = 'logs/job.driver', 'driver', NULL),
        if(contains(message, '] processing '), 'tap', NULL),
        if(resource_type = 'cloud_dataproc_batch', 'batch', NULL)]) AS tags
    FROM log_entries
)
"""


def _read_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "number_feed").select("element_id", "value")
