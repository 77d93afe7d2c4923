"""Named row counters."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from sluiceway.functions.text import concat_text

_logger = logging.getLogger(__name__)


class Counters:
    """Counts the rows matching each named condition during an action, without an extra scan.

    Call :meth:`watch` right before the sink. Spark records metrics from a result task only once, so
    retries do not inflate them. Each instance observes one action and never shares its counts.
    """

    def __init__(self, /, **conditions: Column):
        self._conditions = conditions
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        count_exprs = (
            count_if(condition).alias(name)
            for name, condition in self._conditions.items()
        )
        return df.observe(self._observation, *count_exprs)

    def values(self) -> dict[str, int]:
        """Return all counts, including zeros. Blocks until the observed action has finished."""
        return self._observation.get


def count_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return ``counter_name``, ``counter_value`` and ``report`` for each condition in one scan."""
    counters = [
        struct(
            lit(name).alias("counter_name"), count_if(condition).alias("counter_value")
        )
        for name, condition in conditions.items()
    ]
    return _with_report_column(
        df.agg(array(*counters).alias("counters")).select(inline("counters"))
    )


def count_by(df: DataFrame, counter_name: Column) -> DataFrame:
    """Count rows per ``counter_name`` value, with the output schema of :func:`count_conditions`."""
    counts_df = df.groupBy(counter_name.alias("counter_name")).agg(
        count("*").alias("counter_value")
    )
    return _with_report_column(counts_df)


def report_counters(job_name: str, counts: Mapping[str, int]) -> list[str]:
    """Log ``JOB: [name=value, ...]``, the format the log analyses parse, and return the items."""
    items = [f"{name}={value}" for name, value in counts.items()]
    _logger.info("%s: [%s]", job_name, ", ".join(items))
    return items


def _with_report_column(counts_df: DataFrame) -> DataFrame:
    report = concat_text(col("counter_name"), "=", col("counter_value"))
    return counts_df.withColumn("report", report)
