"""Jobs that split integers by parity.

The remainder has the sign of the dividend, so negative odd values match neither condition. Like
nulls, they are excluded from both the even and odd outputs and their counters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from sluiceway.functions.numbers import remainder
from sluiceway.operators.counters import Counters, report_counters
from sluiceway.operators.routing import RoutedOutputs, route
from sluiceway.operators.sharing import DEFAULT_STORAGE_LEVEL, fan_out, shared
from sluiceway.operators.taps import EXECUTOR_LOG, MessageLog, tap_message
from sluiceway.sources.literals import from_values
from sluiceway.sources.text import write_lines

EVEN, ODD = "even", "odd"

# Output names used in counter reports and log messages.
COUNTER_NAMES = {EVEN: "even_numbers_count", ODD: "odd_numbers_count"}
ALL_LABEL = "LogAllLabel"
BRANCH_LABELS = {EVEN: "LogEvenLabel", ODD: "LogOddLabel"}


def parity_conditions(value: Column) -> dict[str, Column]:
    return {EVEN: remainder(value, 2) == 0, ODD: remainder(value, 2) == 1}


def parity_counters(value: Column) -> dict[str, Column]:
    """Return the even and odd conditions, keyed by counter name."""
    return {
        COUNTER_NAMES[tag]: condition
        for tag, condition in parity_conditions(value).items()
    }


def dropped_counters(value: Column) -> dict[str, Column]:
    """Return counter conditions for the rows excluded from both outputs."""
    return {"unmatched_count": remainder(value, 2) == -1, "null_count": value.isNull()}


def split_by_parity(df: DataFrame, column: str = "value") -> RoutedOutputs:
    """Split a DataFrame into ``even`` and ``odd`` outputs on an integer column."""
    return route(df, parity_conditions(col(column)))


def route_to_files(
    numbers: DataFrame,
    even_path: str,
    odd_path: str,
    *,
    cache: bool = False,
    storage_level: str = DEFAULT_STORAGE_LEVEL,
) -> dict[str, int]:
    """Write even and odd values as text to separate directories, and report their counters.

    Scanning a stored column twice is cheaper than caching it; use ``cache`` for expensive inputs.
    """
    paths = {EVEN: even_path, ODD: odd_path}
    with shared(
        numbers.select("value"), cache=cache, storage_level=storage_level
    ) as values:
        counters = {
            COUNTER_NAMES[tag]: write_lines(branch_df, col("value"), paths[tag])
            for tag, branch_df in split_by_parity(values).items()
        }
    report_counters("route_to_files", counters)
    return counters


def route_and_log(
    numbers: DataFrame,
    log: MessageLog = EXECUTOR_LOG,
    *,
    cache: bool = False,
    storage_level: str = DEFAULT_STORAGE_LEVEL,
) -> dict[str, DataFrame]:
    """Log every ``value``, then each branch under its label, then the counters.

    Returns the branches by tag, with ``value`` as a string.
    """
    value = col("value")
    counters = Counters(**parity_counters(value))
    with shared(numbers, cache=cache, storage_level=storage_level):
        _log_values(counters.watch(numbers), ALL_LABEL, log)
        branches = {
            tag: branch_df.withColumn("value", value.cast("string"))
            for tag, branch_df in split_by_parity(numbers).items()
        }
        for tag, branch_df in branches.items():
            _log_values(branch_df, BRANCH_LABELS[tag], log)
    report = report_counters("route_and_log", counters.values())
    log.write(from_values(numbers.sparkSession, report, "string").select(value), value)
    return branches


def fan_out_and_log(
    numbers: DataFrame,
    log: MessageLog = EXECUTOR_LOG,
    *,
    cache: bool = True,
    storage_level: str = DEFAULT_STORAGE_LEVEL,
) -> DataFrame:
    """Log every ``value`` and two independently filtered branches; return the input unchanged."""

    def make_branch(label: str, condition: Column):
        return lambda df: _log_values(df.where(condition), label, log)

    branches = {"all": make_branch(ALL_LABEL, lit(True))} | {
        tag: make_branch(BRANCH_LABELS[tag], condition)
        for tag, condition in parity_conditions(col("value")).items()
    }
    fan_out(numbers, branches, cache=cache, storage_level=storage_level)
    return numbers


def _log_values(df: DataFrame, label: str, log: MessageLog) -> None:
    log.write(df, tap_message(label, col("value")), label)
