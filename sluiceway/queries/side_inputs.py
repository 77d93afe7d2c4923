"""Queries that build lookup tables and use them to enrich rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.functions.numbers import remainder
from sluiceway.operators.lookup import check_key_uniqueness
from sluiceway.plans.enrichment import (
    SUFFIX_DIVISOR,
    enrich_and_log,
    enrich_and_route,
    load_lookup,
)
from sluiceway.queries.datasets import read_dataset
from sluiceway.queries.landed_files import body_hex
from sluiceway.sources.text import read_lines_by
from sluiceway.workspace import Workspace

WITH_SUFFIXES = """number_feed
LEFT JOIN side_pairs suffix ON suffix.view_name = 'suffix' AND suffix.pair_key = value % 1000"""


def job_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append ``a`` to even integers, ``b`` to positive odd ones and ``null`` to negative odd ones."""
    numbers = read_dataset(spark, sf_dir, "number_feed").select("element_id", "value")
    return enrich_and_log(numbers, log=Workspace(spark).log())


PARITY_SUFFIXES_SQL = """
SELECT element_id, value,
       value || CASE value % 2 WHEN 0 THEN 'a' WHEN 1 THEN 'b' ELSE 'null' END AS enriched
FROM number_feed
"""


def side_input_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each integer to the ``suffix`` lookup table on its last three digits, keeping the sign."""
    suffix_lookup = load_lookup(read_dataset(spark, sf_dir, "side_pairs"), "suffix")
    numbers = read_dataset(spark, sf_dir, "number_feed")
    keyed_numbers = numbers.withColumn(
        "lookup_key", remainder(col("value"), SUFFIX_DIVISOR)
    )
    return suffix_lookup.enrich(keyed_numbers, col("lookup_key"), found="found").select(
        "element_id", "value", "lookup_key", "found", col("pair_value").alias("suffix")
    )


LOOKED_UP_SUFFIXES_SQL = f"""
SELECT element_id, value, value % 1000 AS lookup_key, pair_key IS NOT NULL AS found,
       pair_value AS suffix
FROM {WITH_SUFFIXES}
"""


def enrich_route_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append suffixes, route rows using the ``route`` lookup and return each destination's lines."""
    workspace = Workspace(spark)
    pairs = read_dataset(spark, sf_dir, "side_pairs")
    enrich_and_route(
        read_dataset(spark, sf_dir, "number_feed"),
        load_lookup(pairs, "suffix"),
        load_lookup(pairs, "route"),
        workspace.path("destinations"),
        workspace.log(),
    )
    return read_lines_by(spark, "destination", workspace.path("destinations"))


DESTINATION_LINES_SQL = rf"""
SELECT coalesce(nullif(route.pair_value, ''), 'unmatched') AS destination,
       regexp_replace(value || coalesce(suffix.pair_value, 'null'), '[\r\n]', ' ', 'g') AS line
FROM {WITH_SUFFIXES}
LEFT JOIN side_pairs route ON route.view_name = 'route' AND route.pair_key = value % 16
WHERE value IS NOT NULL
"""


def map_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records per ``name`` key and return the body where the key is unique."""
    key_stats = check_key_uniqueness(
        read_dataset(spark, sf_dir, "body_records"), "name", "body"
    )
    return key_stats.select("name", "n_pairs", "usable", body_hex())


MAP_KEYS_SQL = """
SELECT name, count(*) AS n_pairs, count(*) = 1 AS usable,
       if(count(*) = 1, hex(min(body)), NULL) AS body_hex
FROM body_records WHERE name IS NOT NULL GROUP BY name
"""
