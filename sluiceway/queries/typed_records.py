"""Queries over ``typed_records``: raw Avro values for the schema in ``typed_record.avsc``."""

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluiceway.operators.conform import conform, conformed_columns, other_branches
from sluiceway.plans.record_load import load_conformed
from sluiceway.queries.datasets import read_dataset
from sluiceway.schemas.table_schema import TableSchema
from sluiceway.workspace import Workspace


def declared_schema(*names: str) -> TableSchema:
    """Return the table schema for the named fields, or for all fields if none are given."""
    record = json.loads(files(__package__).joinpath("typed_record.avsc").read_text())
    fields = [
        field for field in record["fields"] if not names or field["name"] in names
    ]
    return TableSchema.from_avro(record | {"fields": fields})


def conform_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the plain scalar fields to their table types and flag rejected ``code`` values."""
    records = read_dataset(spark, sf_dir, "typed_records")
    schema = declared_schema(
        "record_id", "title", "quantity", "ratio", "active", "clock_millis", "code"
    )
    is_rejected = other_branches(records, schema)["code"]
    return records.select(
        *conformed_columns(records, schema), is_rejected.alias("code_refused")
    )


WIDENED_SCALARS_SQL = """
SELECT record_id, title, CAST(quantity AS BIGINT) AS quantity, CAST(ratio AS DOUBLE) AS ratio,
       active, CAST(clock_millis AS BIGINT) AS clock_millis,
       CAST(t.code.member0 AS BIGINT) AS code, t.code.member1 IS NOT NULL AS code_refused
FROM typed_records t
"""


def conform_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each record was accepted and, if quarantined, which fields were invalid."""
    workspace = Workspace(spark)
    table = workspace.table("records")
    quarantine = workspace.table("quarantine")
    records = read_dataset(spark, sf_dir, "typed_records", costly=True)
    load_conformed(records, declared_schema(), table, quarantine)
    accepted = table.read().select("record_id", lit(True), lit(""))
    rejected = quarantine.read().select("record_id", lit(False), "violations")
    return accepted.union(rejected).toDF("record_id", "accepted", "violations")


_NESTED_VIOLATIONS = """
    if(len(tags) > list_count(tags), 'tags', NULL),
    if(len(list_filter(grid, lambda g: g IS NULL OR len(g) > list_count(g))) > 0, 'grid', NULL),
    if(origin IS NOT NULL AND origin.site IS NULL, 'origin.site', NULL),
    if(origin.spot IS NOT NULL AND origin.spot.rack IS NULL, 'origin.spot.rack', NULL),
    if(len(readings) > list_count(readings), 'readings', NULL),
    if(len(list_filter(readings, lambda r: r IS NOT NULL AND r.sensor IS NULL)) > 0,
       'readings.sensor', NULL)
"""

MODE_VIOLATIONS_SQL = f"""
SELECT record_id, violations = '' AS accepted, violations
FROM (
    SELECT record_id, concat_ws(',',
        if(title IS NULL, 'title', NULL), if(quantity IS NULL, 'quantity', NULL),
        if(code.member1 IS NOT NULL, 'code', NULL), {_NESTED_VIOLATIONS}) AS violations
    FROM typed_records
)
"""


def conform_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform arrays and nested records to the schema, excluding rows with mode violations."""
    workspace = Workspace(spark)
    table = workspace.table("records")
    records = read_dataset(spark, sf_dir, "typed_records", costly=True)
    schema = declared_schema("record_id", "tags", "grid", "origin", "readings")
    load_conformed(records, schema, table, workspace.table("quarantine"))
    return table.read()


NESTED_TABLE_FORM_SQL = f"""
SELECT record_id, coalesce(tags, []) AS tags,
       CAST(coalesce(flatten(grid), []) AS BIGINT[]) AS grid,
       CAST(origin AS STRUCT(site VARCHAR, spot STRUCT(rack BIGINT, height DOUBLE))) AS origin,
       CAST(coalesce(readings, []) AS STRUCT(sensor VARCHAR, reading BIGINT)[]) AS readings
FROM (FROM typed_records WHERE concat_ws(',', {_NESTED_VIOLATIONS}) = '')
"""


def load_logical_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the logical-type fields into a table: a date, two timestamps, a time and a decimal."""
    column_mapping = {
        "record_id": "record_id",
        "day_number": "day_date",
        "created_millis": "created_at",
        "updated_micros": "updated_at",
        "clock_micros": "clock_micros",
        "amount_bytes": "amount",
    }
    records = read_dataset(spark, sf_dir, "typed_records", costly=True)
    table = Workspace(spark).table("records")
    table.append(
        conform(records, declared_schema(*column_mapping)).withColumnsRenamed(
            column_mapping
        )
    )
    return table.read()
