"""Approximate aggregations using fixed-size sketches. Only sketches are shuffled, never rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

# 2**14 registers give a standard error below one percent.
_HLL_LOG_REGISTERS = 14

# The frequent-items sketch has a maximum error of 3.5 * rows / size. This size keeps the error
# below a tenth of the frequency threshold.
_TRACKED_PER_REPORTABLE = 40
_MERGE_GROUPS = 256


def estimate_distinct(
    df: DataFrame, group_col: str, **column_sets: list[str]
) -> DataFrame:
    """Return ``n_rows`` and a HyperLogLog distinct count for each named list of columns.

    The result has one row per value of the non-null ``group_col``, plus a grand total row with a
    null group, computed by merging the per-group sketches.
    """
    sketches_df = df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(xxhash64(*columns), _HLL_LOG_REGISTERS).alias(name)
            for name, columns in column_sets.items()
        ),
    )
    total_df = sketches_df.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in column_sets),
    )
    return sketches_df.unionByName(total_df, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in column_sets}
    )


def estimate_frequent_values(
    df: DataFrame, value: Column, min_fraction: float
) -> DataFrame:
    """Find non-null values making up at least ``min_fraction`` of the ``n_total`` rows in one scan.

    The error in ``approx_count`` is less than a tenth of that threshold, and no value below half
    the threshold is reported.
    """
    top_k = round(2 / min_fraction)
    max_items_tracked = lit(round(_TRACKED_PER_REPORTABLE / min_fraction))
    sketches_df = (
        df.select(value.alias("value"))
        .where(col("value").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("n"),
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input, from which no sketch can be built, produces no row.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        F.sum("n").alias("n_total"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    estimates_df = merged_df.select(
        inline(top_items).alias("value", "approx_count"), "n_total"
    )
    return estimates_df.where(
        col("approx_count") >= col("n_total") * (0.75 * min_fraction)
    )
