"""Test operators that split large groups against plain Python on skewed random data."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha2, when
from sluiceway.operators.groups import (
    _assign_range_blocks,
    add_global_row_number,
)
from tests.support import assert_same_rows

COLUMNS = "key string, place long, value long"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(7)
    groups = defaultdict(list)
    for position in sorted(rng.sample(range(-500, 500), 300)):
        key = rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"])
        groups[key].append(
            (key, position, rng.choice([None, 3, rng.randrange(-40, 40)]))
        )
    return groups


def test_range_blocks_are_balanced_on_skewed_data(spark):
    id_col = col("id")
    skewed_df = spark.range(30_000).withColumn(
        "micros", when(id_col % 3 == 0, id_col).otherwise(id_col * 10**7)
    )
    block_sizes_df = (
        _assign_range_blocks(skewed_df, col("micros")).groupBy("_block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 25


def test_row_numbers_are_consecutive_across_partitions(spark):
    input_df = spark.range(400_000).select(
        "id", sha2(F.hex("id"), 256).alias("ballast")
    )
    numbered_df = add_global_row_number(input_df, [desc("id")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df.groupBy(col("id") + col("place")).count(), [(400_000, 400_000)]
    )
