"""Metric point deduplication tests. All time series are synthetic."""

import re

import pytest
from pyspark.sql.functions import (
    array,
    col,
    lit,
    spark_partition_id,
    struct,
    timestamp_millis,
)

from sluiceway.monitoring import metrics
from tests.support import START, at

DAY = 24 * 3600
LABELLED = ("heap", "batch", "b1", "inland")
UNLABELLED = ("heap", "batch", None, None)


def make_fetch(fetch_id, seconds, series, points):
    point_structs = points and [
        {"end_time": None if time is None else at(time), "value": value}
        for time, value in points
    ]
    return fetch_id, at(seconds), *series, point_structs


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffles(df):
    return re.findall(r"Exchange (\w+)", get_physical_plan(df))


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_crowded_hour(spark, workspace):
    """Build one series with all points in one hour, materialized so its labels aren't literals."""
    timestamp = timestamp_millis(int(START.timestamp()) * 1000 + col("id") * 100)
    fetches_df = spark.range(36_000).select(
        *(lit(label).alias(name) for name, label in zip(metrics.SERIES_KEYS, LABELLED)),
        timestamp.alias("fetched_at"),
        array(struct(timestamp.alias("end_time"), lit(1.0).alias("value"))).alias(
            "points"
        ),
    )
    return workspace.keep(fetches_df)


@pytest.fixture
def unmerged_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


class TestPointTable:
    settled = (
        (*LABELLED, at(20), 1.0, at(100)),
        (*LABELLED, at(40), 8.0, at(200)),
        (*LABELLED, at(60), 3.0, at(200)),
        (*LABELLED, at(DAY + 1), 9.0, at(100)),
        (*UNLABELLED, at(60), 4.0, at(150)),
        (*UNLABELLED, at(181), 6.0, at(100)),
    )

    @pytest.fixture
    def table(self, spark, workspace):
        return metrics.point_table(spark, workspace.path("points"))

    def test_distributes_hot_series_and_scales_read_parallelism(
        self, table, one_crowded_hour, unmerged_tasks, written
    ):
        for _ in range(3):
            table.merge(metrics.get_valid_points(one_crowded_hour))
        assert max_partition_fraction(written[0]) < 1 / 4
        assert max_partition_fraction(table.read()) < 1 / 12


class TestAlign:

    def test_distributes_hot_series_across_partitions(self, one_crowded_hour, written):
        metrics.resample_series(one_crowded_hour)
        assert max_partition_fraction(written[0]) < 1 / 4
