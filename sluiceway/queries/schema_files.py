"""Queries over ``schema_files``, a registry of Avro schemas by subject and revision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.plans.schema_export import export_table_schemas, read_table_schemas
from sluiceway.queries.datasets import read_dataset
from sluiceway.schemas.catalog import build_field_catalog, find_unsupported_fields
from sluiceway.schemas.history import (
    check_append_compatibility,
    find_subject_dependencies,
    diff_table_schemas,
)
from sluiceway.schemas.references import resolve_layouts
from sluiceway.workspace import Workspace


def job_schema_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each Avro schema as a table schema and return the result or the conversion error."""
    path = Workspace(spark).path("table_schemas")
    export_table_schemas(_read_registry(spark, sf_dir), path)
    return read_table_schemas(spark, path).withColumn(
        "schema_id", col("schema_id").cast("long")
    )


def schema_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a catalog of all table fields, searchable by path, type, mode or description."""
    return build_field_catalog(_read_registry(spark, sf_dir))


def schema_unsupported_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fields that prevent an Avro schema from being converted to a table schema."""
    return find_unsupported_fields(_read_registry(spark, sf_dir))


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the table fields added, dropped or changed in each revision."""
    return diff_table_schemas(_read_registry(spark, sf_dir))


def schema_append_safety(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the append-incompatible changes in each revision that alters its table schema."""
    return check_append_compatibility(_read_registry(spark, sf_dir))


def schema_reference_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transitive dependencies required to convert each subject, and any cycles."""
    return find_subject_dependencies(_read_registry(spark, sf_dir))


def schema_resolve_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each schema's table layout after resolving type references to other subjects."""
    return resolve_layouts(_read_registry(spark, sf_dir))


def _read_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "schema_files", costly=True)
