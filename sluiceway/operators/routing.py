"""Conditional routing of rows to named outputs."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

TAG = "tag"

Conditions = Mapping[str, Column] | Iterable[tuple[str, Column]]


class RoutedOutputs(Mapping[str, DataFrame]):
    """Maps each tag to a DataFrame of the rows routed to it, with all input columns.

    Each output is a plain filter on the input, which allows predicate pushdown.
    """

    def __init__(self, rows: DataFrame, conditions: Conditions):
        self.rows = rows
        self.conditions: dict[str, Column] = {}
        for tag, condition in _pairs(conditions):
            if tag in self.conditions:
                raise ValueError(f"tag {tag!r} is given twice")
            self.conditions[tag] = condition

    def __getitem__(self, tag: str) -> DataFrame:
        return self.rows.where(self.conditions[tag])

    def __iter__(self) -> Iterator[str]:
        return iter(self.conditions)

    def __len__(self) -> int:
        return len(self.conditions)

    def tagged(self) -> DataFrame:
        """Return one row per input row and matching ``tag``, computed in a single scan."""
        tags = array(
            *(when(condition, tag) for tag, condition in self.conditions.items())
        )
        return self.rows.select(explode(tags).alias(TAG), "*").where(
            col(TAG).isNotNull()
        )

    def totals(self, value: Column) -> DataFrame:
        """Return ``n_rows`` and the exact integer ``value_sum`` per tag, including empty tags."""
        decimal_value = value.cast("decimal(38,0)")
        totals = [
            struct(
                lit(tag).alias(TAG),
                count_if(condition).alias("n_rows"),
                coalesce(F.sum(when(condition, decimal_value)), lit(0)).alias(
                    "value_sum"
                ),
            )
            for tag, condition in self.conditions.items()
        ]
        return self.rows.agg(array(*totals).alias("totals")).select(inline("totals"))


def route(
    rows: DataFrame, conditions: Conditions, *, unmatched: str | None = None
) -> RoutedOutputs:
    """Route each row to every tag whose condition is true. A null condition counts as false.

    Rows that match no condition go to the ``unmatched`` tag if given, and are dropped otherwise.
    """
    routes = _pairs(conditions)
    if unmatched is not None:
        routes.append((unmatched, _matches_no_condition(routes)))
    return RoutedOutputs(rows, routes)


def route_first(
    rows: DataFrame, conditions: Conditions, *, otherwise: str
) -> RoutedOutputs:
    """Route each row to the first matching tag only, falling back to ``otherwise``."""
    routes = [*_pairs(conditions), (otherwise, lit(True))]
    exclusive_routes = [
        (tag, _matches_no_condition(routes[:i]) & condition)
        for i, (tag, condition) in enumerate(routes)
    ]
    return RoutedOutputs(rows, exclusive_routes)


def outputs_by_tag(tagged_df: DataFrame, tags: Iterable[str]) -> RoutedOutputs:
    """Split a DataFrame into outputs by its existing ``tag`` column."""
    return RoutedOutputs(tagged_df, [(tag, col(TAG) == tag) for tag in tags])


def _pairs(conditions: Conditions) -> list[tuple[str, Column]]:
    return list(conditions.items() if isinstance(conditions, Mapping) else conditions)


def _matches_no_condition(routes: list[tuple[str, Column]]) -> Column:
    return ~reduce(or_, (condition for _, condition in routes), lit(False)).eqNullSafe(
        True
    )
