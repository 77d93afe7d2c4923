"""Skew-resistant group and window operations.

A standard window shuffles an entire group to one task. These operators split each group into
blocks, merge one partial aggregate per block, and propagate the result back to the blocks. All
results are exact, and null keys are grouped like any other value.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sluiceway.functions.numbers import floor_div, row_index_in_partition
from sluiceway.workspace import Workspace

# An aggregate that can also merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
AggregateFunction = Callable[[Column | str], Column]

_NUM_SALTS = 1024
_BLOCK = "_block"
_OWN = "_own_row"
_SALT = "_salt"


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, breaking ties on the remaining columns.

    Partial aggregation means only one row per key and task is shuffled. The aggregation sorts by
    ``keys``, so it is fastest with the highest-cardinality key first.
    """
    other_columns = [name for name in df.columns if name not in {*keys, *order_by}]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_greatest")
    )
    return max_df.select(*keys, "_greatest.*").select(*df.columns)


@dataclass(frozen=True)
class Sequences:
    """A skew-resistant window partitioned by ``keys`` and sorted by ``order``, which has no ties.

    ``position`` is an integer that is non-decreasing along ``order``, such as a line number or a
    timestamp in microseconds. Its quantiles split the rows into blocks that are processed
    independently, so blocks stay small even when the data is skewed toward one key or time range.
    """

    keys: Sequence[str]
    order: Sequence[str]
    position: Column

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value``, or null for the first row, like ``F.lag``."""
        ordered_value = struct(*self.order, value.alias("_value"))
        lagged_df = self.running(
            df, output_col, F.max, ordered_value, include_own=False
        )
        return lagged_df.withColumn(output_col, col(output_col)["_value"])

    def running(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: AggregateFunction,
        value: Column,
        include_own: bool = True,
    ) -> DataFrame:
        """Add a running aggregate of ``value`` from the start of the sequence up to each row.

        ``df`` is materialized once. The aggregate of all preceding blocks is carried into each
        block as one extra leading row.
        """
        materialized_df = Workspace(df.sparkSession).keep(df)
        blocks_df = _assign_range_blocks(materialized_df, self.position).withColumns(
            {output_col: value, _OWN: lit(True)}
        )
        frame_start = Window.unboundedPreceding
        preceding_window = (
            Window.partitionBy(*self.keys).orderBy(_BLOCK).rowsBetween(frame_start, -1)
        )
        carry_df = (
            blocks_df.groupBy(_BLOCK, *self.keys)
            .agg(agg_func(output_col).alias(output_col))
            .withColumns(
                {
                    output_col: agg_func(output_col).over(preceding_window),
                    _OWN: lit(False),
                }
            )
            .where(col(output_col).isNotNull())
        )
        # The hash does not affect grouping. It avoids most sort comparisons of long, similar keys.
        running_window = (
            Window.partitionBy(xxhash64(*self.keys, _BLOCK), *self.keys, _BLOCK)
            .orderBy(_OWN, *self.order)
            .rowsBetween(frame_start, 0 if include_own else -1)
        )
        return (
            blocks_df.unionByName(carry_df, allowMissingColumns=True)
            .withColumn(output_col, agg_func(output_col).over(running_window))
            .where(_OWN)
            .drop(_BLOCK, _OWN)
        )


def _assign_range_blocks(df: DataFrame, position: Column) -> DataFrame:
    """Assign each row a block number by binary search over the quantiles of ``position``."""
    num_steps = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    num_blocks = 1 << num_steps
    probabilities = expr(
        f"array({', '.join(f'{n / num_blocks}D' for n in range(1, num_blocks))})"
    )
    (quantiles,) = df.agg(
        percentile_approx(position, probabilities, 8 * num_blocks)
    ).first()
    bounds = from_json(lit(json.dumps(quantiles or [])), "array<bigint>")
    block = col(_BLOCK)
    df = df.withColumn(_BLOCK, lit(0))
    for step in (1 << n for n in reversed(range(num_steps))):
        exceeds_bound = position > get(bounds, block + (step - 1))
        df = df.withColumn(_BLOCK, block + when(exceeds_bound, step).otherwise(0))
    return df


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order_by``, which must have no ties.

    The sort produces range partitions of similar size regardless of the value distribution. They
    are materialized to fix their boundaries, and only one count per partition is collected.
    """
    partition_id = col("_task")
    sorted_df = Workspace(df.sparkSession).keep(
        df.orderBy(*order_by).withColumns(
            {"_task": spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(output_col, offset + col(output_col)).drop("_task")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    **aggregates: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Add group-level aggregates to each row. ``id_cols`` identify the rows within a group."""
    salted_df = df.withColumn(_SALT, pmod(xxhash64(*id_cols), lit(_NUM_SALTS)))
    group_window = Window.partitionBy(*keys)
    totals_df = (
        salted_df.groupBy(*keys, _SALT)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return null_safe_join(salted_df, totals_df, [*keys, _SALT]).drop(_SALT)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group.

    For an even count, the two middle values are averaged. A histogram locates the bins containing
    the median, and only their distinct values are sorted. Nulls are ignored, and an all-null group
    produces no row.
    """
    counts_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
        .withColumn("_bin", floor_div(col(value_col), bin_width))
    )
    # True if and only if the rank range (upto - n, upto] contains a median rank.
    contains_median = col("_total").between(
        2 * (col("_upto") - col("_n")), 2 * col("_upto")
    )
    group_window = Window.partitionBy(*keys)
    median_bins_df = (
        counts_df.groupBy(*keys, "_bin")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_upto", F.sum("_n").over(group_window.orderBy("_bin")))
        .withColumn("_total", F.sum("_n").over(group_window))
        .where(contains_median)
        .select(*keys, "_bin", "_total", (col("_upto") - col("_n")).alias("_below"))
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    return (
        null_safe_join(counts_df, median_bins_df, [*keys, "_bin"])
        .withColumn("_upto", col("_below") + F.sum("_n").over(bin_window))
        .where(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items())
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
