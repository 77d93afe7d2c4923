"""Convert Avro schemas to table schemas and export them as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, split, when

from sluiceway.functions.text import escape_field, unescape_field
from sluiceway.operators.counters import Counters, report_counters
from sluiceway.schemas.catalog import convert_schemas
from sluiceway.sources.text import read_lines_by, write_lines_by


def export_table_schemas(
    schemas: DataFrame, path: str, *, with_ids: bool = True
) -> dict[str, int]:
    """Write one tab-separated line per schema: its id and a bare JSON array of table fields.

    Converted schemas go to the ``converted=true`` partition; without ``with_ids``, only the array
    is written. The ``converted=false`` partition holds the id and error of each invalid schema.
    """
    is_converted = col("error").isNull()
    counters = Counters(schemas_converted=is_converted, schemas_refused=~is_converted)
    results = counters.watch(convert_schemas(schemas)).withColumn(
        "converted", is_converted
    )
    schema_id = when(~is_converted | lit(with_ids), col("schema_id").cast("string"))
    line = concat_ws(
        "\t", escape_field(schema_id), "table_schema", escape_field(col("error"))
    )
    write_lines_by(results, "converted", line, path)
    report_counters("export_table_schemas", counters.values())
    return counters.values()


def read_table_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written with ``with_ids``.

    Returns ``schema_id`` (as a string), ``converted``, ``table_schema`` and ``error``.
    """
    is_converted = col("converted") == "true"
    fields = split("line", "\t", 2)
    return read_lines_by(spark, "converted", path).select(
        unescape_field(fields[0]).alias("schema_id"),
        is_converted.alias("converted"),
        when(is_converted, fields[1]).alias("table_schema"),
        when(~is_converted, unescape_field(fields[1])).alias("error"),
    )
