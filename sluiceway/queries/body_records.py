"""Queries over ``body_records``: unvalidated name and body records, batched into deliveries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from sluiceway.functions.text import render_json, render_plain
from sluiceway.functions.time import timestamp_literal, utc_day
from sluiceway.operators.counters import report_counters
from sluiceway.operators.sketches import estimate_distinct
from sluiceway.plans.record_load import load_complete_rows, route_bodies
from sluiceway.plans.table_upkeep import (
    decode_bodies,
    head,
    latest_body_table,
    deduplicate_deliveries,
)
from sluiceway.queries.calendar import HISTORY_END
from sluiceway.queries.datasets import read_dataset
from sluiceway.queries.landed_files import body_hex
from sluiceway.sources.avro import NAME_AND_BODY, read_avro, write_avro
from sluiceway.sources.tables import Table
from sluiceway.workspace import Workspace

_COMPLETE_RECORDS = "body_records WHERE name IS NOT NULL AND body IS NOT NULL"


def job_table_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each name and body, decoding the body as text even if it is not valid UTF-8."""
    table = Table.view_of(read_dataset(spark, sf_dir, "body_records"))
    return decode_bodies(table)


def table_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 records, ordered by name and body."""
    top_df = head(
        _read_body_records(spark, sf_dir).select("name", "body"), ["name", "body"]
    )
    return top_df.select("row_no", "name", body_hex())


FIRST_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name NULLS LAST, body NULLS LAST) AS INT) AS row_no,
       name, hex(body) AS body_hex
FROM body_records ORDER BY row_no LIMIT 100
"""


def render_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each record in both log formats: ``name,body`` and a JSON object."""
    records = _read_body_records(spark, sf_dir)
    schema = records.select("name", "body").schema
    return records.select(
        "delivery_id",
        render_plain(schema).alias("plain_text"),
        render_json(schema).alias("json_text"),
    )


def avro_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage records with a non-null name and body as Snappy-compressed Avro, and read them back."""
    path = Workspace(spark).path("staged")
    report_counters(
        "avro_sink", write_avro(_read_body_records(spark, sf_dir), path, NAME_AND_BODY)
    )
    return read_avro(spark, path, NAME_AND_BODY).select("name", body_hex())


COMPLETE_RECORDS_SQL = f"SELECT name, hex(body) AS body_hex FROM {_COMPLETE_RECORDS}"


def table_append_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the copies of each record after appending older records once and newer ones twice."""
    table = Workspace(spark).table("records")
    records = _read_body_records(spark, sf_dir).dropna(subset=["name", "body"])
    is_historical = col("produced_at") < timestamp_literal(HISTORY_END)
    for batch_filter in (is_historical, ~is_historical, ~is_historical):
        table.append(records.where(batch_filter).select("name", "body"))
    copy_counts = table.read().groupBy("name", "body").agg(count("*").alias("copies"))
    return copy_counts.select("name", body_hex(), "copies")


COPIES_AFTER_RERUN_SQL = f"""
SELECT name, hex(body) AS body_hex,
       CAST(sum(if(produced_at < TIMESTAMPTZ '2025-03-06 00:00:00+00', 1, 2)) AS BIGINT) AS copies
FROM {_COMPLETE_RECORDS} GROUP BY name, body
"""


def table_upsert_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest body per name after upserting even, odd, then even deliveries again."""
    table = latest_body_table(spark, Workspace(spark).path("newest"))
    records = _read_body_records(spark, sf_dir)
    is_even = col("delivery_id") % 2 == 0
    for batch_filter in (is_even, ~is_even, is_even):
        table.merge(records.where(batch_filter))
    return table.read().select("name", body_hex(), "produced_at", "delivery_id")


LATEST_BODIES_SQL = f"""
SELECT name, hex(body) AS body_hex, produced_at, delivery_id FROM {_COMPLETE_RECORDS}
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY produced_at DESC, delivery_id DESC, body DESC) = 1
"""


def table_remove_reruns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate deliveries and return the retained id and remaining row count for each one."""
    target_table = Workspace(spark).table("repaired")
    deliveries = deduplicate_deliveries(_read_body_records(spark, sf_dir), target_table)
    row_counts = (
        target_table.read().groupBy("delivery_id").agg(count("*").alias("n_rows_left"))
    )
    return deliveries.join(row_counts, "delivery_id", "left").fillna(0, "n_rows_left")


DUPLICATE_DELIVERIES_SQL = """
WITH bags AS (
    SELECT delivery_id, count(*) AS n_rows,
           to_json(list([name, hex(body)] ORDER BY name, body)) AS bag
    FROM body_records GROUP BY delivery_id
)
SELECT delivery_id, n_rows, min(delivery_id) OVER equal AS kept_delivery_id,
       if(delivery_id = min(delivery_id) OVER equal, n_rows, 0) AS n_rows_left
FROM bags WINDOW equal AS (PARTITION BY bag)
"""


def load_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and reconcile each delivery: rows and bytes loaded, and rows quarantined per reason."""
    workspace = Workspace(spark)
    table = workspace.table("records")
    quarantine = workspace.table("quarantine")
    load_complete_rows(
        _read_body_records(spark, sf_dir), ["name", "body"], table, quarantine
    )
    loaded_df = table.read().select("delivery_id", length("body").alias("n_bytes"))
    return (
        loaded_df.unionByName(
            quarantine.read("delivery_id", "reason"), allowMissingColumns=True
        )
        .groupBy("delivery_id")
        .agg(
            count("n_bytes").alias("n_loaded"),
            count_if(col("reason") == "missing_name").alias("n_missing_name"),
            count_if(col("reason") == "missing_body").alias("n_missing_body"),
            coalesce(F.sum("n_bytes"), lit(0)).alias("loaded_bytes"),
        )
    )


DELIVERY_RECONCILIATION_SQL = """
SELECT delivery_id,
       count(body) FILTER (name IS NOT NULL) AS n_loaded,
       count(*) FILTER (name IS NULL) AS n_missing_name,
       count(name) FILTER (body IS NULL) AS n_missing_body,
       CAST(coalesce(sum(octet_length(body)) FILTER (name IS NOT NULL), 0) AS BIGINT)
           AS loaded_bytes
FROM body_records GROUP BY delivery_id
"""


def route_bodies_to_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route records to invalid, empty, text and binary tables, and return them with body sizes."""
    workspace = Workspace(spark)
    counts = route_bodies(
        _read_body_records(spark, sf_dir), lambda tag: workspace.table(f"{tag}_bodies")
    )
    body_size = length("body").cast("bigint").alias("body_size")
    tagged_dfs = (
        workspace.table(f"{tag}_bodies")
        .read()
        .select(lit(tag).alias("tag"), "delivery_id", "name", body_size)
        for tag in counts
    )
    return reduce(DataFrame.union, tagged_dfs)


def approx_distinct_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts and approximate distinct name and record counts, per day and overall."""
    records = _read_body_records(spark, sf_dir).dropna(subset=["name", "body"])
    return estimate_distinct(
        records.withColumn("produced_day", utc_day(col("produced_at"))),
        "produced_day",
        approx_names=["name"],
        approx_records=["name", "body"],
    )


def _read_body_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "body_records")
