"""Jobs that enrich the integer column ``value`` from side inputs, keyed by its remainder."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, replace

from sluiceway.functions.numbers import remainder
from sluiceway.functions.text import as_text, concat_text
from sluiceway.operators.counters import count_by
from sluiceway.operators.lookup import Lookup
from sluiceway.operators.sharing import shared
from sluiceway.operators.taps import EXECUTOR_LOG, MessageLog
from sluiceway.sources.literals import from_pairs
from sluiceway.sources.text import write_lines_by

PARITY_SUFFIXES = {0: "a", 1: "b"}
SUFFIX_DIVISOR = 1000
ROUTE_DIVISOR = 16
UNMATCHED = "unmatched"


def load_lookup(pairs: DataFrame, view_name: str) -> Lookup:
    """Build one view's lookup from a table of ``view_name``, ``pair_key`` and ``pair_value``."""
    view_pairs = pairs.where(col("view_name") == view_name)
    return Lookup(view_pairs.select("pair_key", "pair_value"), "pair_key")


def append_suffix(numbers: DataFrame, suffixes: Lookup, divisor: int) -> DataFrame:
    """Add ``enriched``: the value followed by its suffix, or by the text ``null`` if it has none.

    A null value stays null.
    """
    value = col("value")
    enriched_col = concat(value.cast("string"), as_text(col("pair_value")))
    joined_df = suffixes.enrich(numbers, remainder(value, divisor))
    return joined_df.withColumn("enriched", enriched_col).drop("pair_value")


def enrich_and_log(
    numbers: DataFrame,
    suffixes: Mapping[int, str] | Iterable[tuple[int, str]] = PARITY_SUFFIXES,
    log: MessageLog = EXECUTOR_LOG,
    *,
    divisor: int = 2,
) -> DataFrame:
    """Append suffixes from literal pairs, logging every pair and every result."""
    pairs = from_pairs(numbers.sparkSession, suffixes, "int", "string")
    log.write(pairs, concat_text("view ", col("pair_key"), "=", col("pair_value")))
    enriched_df = append_suffix(numbers, Lookup(pairs, "pair_key"), divisor)
    log.write(enriched_df, concat_text("processing ", col("enriched")))
    return enriched_df


def enrich_and_route(
    numbers: DataFrame,
    suffixes: Lookup,
    routes: Lookup,
    root: str,
    log: MessageLog = EXECUTOR_LOG,
    *,
    suffix_divisor: int = SUFFIX_DIVISOR,
    route_divisor: int = ROUTE_DIVISOR,
) -> None:
    """Write each value and its suffix as text to the directory looked up in ``routes``.

    Values without a route go to ``unmatched`` and nulls are dropped. All directories are written
    in one pass. The row count for each is logged as ``name=value``.
    """
    value = col("value")
    routed_df = routes.enrich(
        numbers.where(value.isNotNull()), remainder(value, route_divisor)
    )
    destination = coalesce(nullif("pair_value", lit("")), lit(UNMATCHED))
    routed_df = routed_df.select(value, destination.alias("destination"))
    single_line = replace(replace("enriched", lit("\r"), lit(" ")), lit("\n"), lit(" "))
    with shared(routed_df):
        enriched_df = append_suffix(routed_df, suffixes, suffix_divisor)
        write_lines_by(enriched_df, "destination", single_line, root)
        log.write(count_by(routed_df, col("destination")), col("report"))
