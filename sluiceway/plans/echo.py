"""Smoke test job that verifies a cluster runs tasks and delivers their log messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.operators.taps import EXECUTOR_LOG, MessageLog
from sluiceway.sources.literals import from_values


def log_values(
    spark: SparkSession,
    values: DataFrame | Iterable[str],
    log: MessageLog = EXECUTOR_LOG,
) -> None:
    """Log each string, or each row's ``value``, verbatim as a separate message."""
    df = (
        values
        if isinstance(values, DataFrame)
        else from_values(spark, values, "string")
    )
    log.write(df, col("value"))
