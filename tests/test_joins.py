from pyspark.sql.functions import col, spark_partition_id, when

from sluiceway.operators.joins import salted_skew_join
from tests.support import assert_same_rows, rows_of


def test_salted_join_distributes_hot_key_and_matches_regular_join(spark):
    id_col = col("id")
    skewed_df = spark.range(6000).withColumn(
        "k", when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col)
    )
    lookup_df = (
        spark.range(0, 6000, 7)
        .select(id_col.alias("k"), (-id_col).alias("v"))
        .hint("merge")
    )
    joined_df = salted_skew_join(skewed_df, lookup_df, "k", "id", "left")
    assert_same_rows(joined_df, rows_of(skewed_df.join(lookup_df, "k", "left")))
    conf_overrides = {"adaptive.enabled": "false", "autoBroadcastJoinThreshold": "-1"}
    for name, value in conf_overrides.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        sizes = [
            size for _, size in rows_of(joined_df.groupBy(spark_partition_id()).count())
        ]
    finally:
        for name in conf_overrides:
            spark.conf.unset(f"spark.sql.{name}")
    assert max(sizes) < 2000
