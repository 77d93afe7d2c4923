"""Bulk conversion of Avro schemas, given as ``schema_id`` and ``schema_text`` columns.

Schemas are processed independently, so these jobs need no shuffle. An invalid schema is reported in
the result and never fails the job.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.functions.text import decode_utf8
from sluiceway.operators.user_functions import flat_map
from sluiceway.schemas.avro_schema import AvroSchema, SchemaError
from sluiceway.schemas.table_schema import TableSchema, table_fields, walk_fields

_CATALOG_COLUMNS = (
    "field_path string, field_no int, field_type string, field_mode string, "
    "description string, error string"
)


def read_schema_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one schema per file, using the file path as ``schema_id``."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path", decode_utf8(col("content"))).toDF(
        "schema_id", "schema_text"
    )


def convert_schemas(schemas: DataFrame) -> DataFrame:
    """Convert each schema to a ``table_schema`` (a JSON array of fields) or report an ``error``."""
    columns = "table_schema string, error string"
    return flat_map(
        schemas, _convert_schema, columns, inputs=["schema_text"], keep=["schema_id"]
    )


def build_field_catalog(schemas: DataFrame) -> DataFrame:
    """Return one row per table field at any depth, or one ``error`` row for an invalid schema."""
    return flat_map(
        schemas, _fields, _CATALOG_COLUMNS, inputs=["schema_text"], keep=["schema_id"]
    )


def find_unsupported_fields(schemas: DataFrame) -> DataFrame:
    """Return every field that blocks schema conversion, so that all can be fixed at once.

    ``reason`` is ``enum``, ``map``, ``fixed``, ``null``, ``undefined`` or ``recursive``.
    """
    columns = "field_path string, reason string"
    return flat_map(
        schemas,
        _iter_unsupported_fields,
        columns,
        inputs=["schema_text"],
        keep=["schema_id"],
    )


def _convert_schema(text: str) -> Iterator[tuple]:
    try:
        yield TableSchema.from_avro(text).to_json(), None
    except SchemaError as error:
        yield None, str(error)


def _fields(text: str) -> Iterator[tuple]:
    try:
        for field in list(walk_fields(TableSchema.from_avro(text).fields)):
            yield field.path, field.position, field.type, field.mode, field.description, None
    except SchemaError as error:
        yield None, None, None, None, None, str(error)


def _iter_unsupported_fields(text: str) -> Iterator[tuple]:
    for field in walk_fields(table_fields(AvroSchema(text).root)):
        if field.unsupported:
            yield field.path, field.unsupported
