"""Append-only catalog tables that are created on first use."""

import re
from collections.abc import Iterator, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from sluiceway.operators.counters import Counters
from sluiceway.schemas.table_schema import REQUIRED
from sluiceway.sources.filesystem import Location

_TABLE_NAME = re.compile(r"((?:\w+[.:])?\w+)\.(\w+)", re.ASCII)


class ColumnMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the target table's schema."""


class Table:
    """A table named ``dataset.table`` or ``catalog:dataset.table``.

    If ``dataset_location`` is set, a new table is created as an external table in a subfolder and
    picks up any existing files, so appends work across sessions even with an in-memory catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, dataset_location: str | None = None
    ):
        match = _TABLE_NAME.fullmatch(name)
        if not match:
            raise ValueError(f"expected a table name like dataset.table, got {name!r}")
        self.spark = spark
        self.dataset = match[1].replace(":", ".")
        self.name = f"{self.dataset}.{match[2]}"
        self.dataset_location = (
            dataset_location and Location(spark, dataset_location).uri()
        )
        self.location = dataset_location and f"{self.dataset_location}/{match[2]}"

    @classmethod
    def view_of(cls, df: DataFrame) -> "Table":
        """Register ``df`` as an application-scoped global temp view. No data is written."""
        name = f"sluiceway_{uuid4().hex}"
        df.createGlobalTempView(name)
        return cls(df.sparkSession, f"global_temp.{name}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, *columns: str) -> DataFrame:
        """Refresh the table and read the given columns, or all columns by default."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df.select(*columns) if columns else df

    def create_if_needed(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the dataset and the Parquet table. Do nothing if the table exists."""
        if self.exists():
            return
        self._create_dataset()
        if self.location:
            Location(self.spark, self.location).make_folder()
        if partition_by:
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(partition_by)}) {_location_clause(self.location)}"
            )
            self._describe_columns(
                StructType([f for f in schema if f.name not in partition_by])
            )
        else:
            self.spark.catalog.createTable(self.name, self.location, "parquet", schema)

    def append(self, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the row count. Not idempotent.

        A null in a required column fails the append, and no rows are added.
        """
        self.create_if_needed(df.schema)
        schema = self.spark.table(self.name).schema
        self._check_columns(df, schema)
        counters = Counters(rows=lit(True))
        counters.watch(df.select(*map(_enforce_nullability, schema))).write.insertInto(
            self.name
        )
        return counters.values()["rows"]

    def partitions(self) -> list[str]:
        """List the partitions registered in the catalog, e.g. ``day=2025-03-05/run=2``."""
        return [
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def attach_partitions(self, locations: Mapping[str, str]) -> None:
        """Register fully written folders as the named partitions, skipping existing ones."""
        clauses = []
        for name, path in locations.items():
            partition_spec = re.sub(r"=([^/]*)", r"='\1'", name).replace("/", ", ")
            clauses.append(f"PARTITION ({partition_spec}) {_location_clause(path)}")
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _describe_columns(self, schema: StructType) -> None:
        """Store column metadata, which DDL cannot express. Applies only to the session catalog."""
        *catalog, dataset, name = self.name.split(".")
        if catalog in ([], ["spark_catalog"]):
            state = self.spark._jsparkSession.sessionState()
            identifier = state.sqlParser().parseTableIdentifier(f"{dataset}.{name}")
            jvm_schema = self.spark._jsparkSession.parseDataType(schema.json())
            state.catalog().alterTableDataSchema(identifier, jvm_schema)

    def _create_dataset(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.dataset} {_location_clause(self.dataset_location)}"
        )

    def _check_columns(self, df: DataFrame, schema: StructType) -> None:
        expected = list(_field_paths(schema))
        actual = set(_field_paths(df.schema))
        if actual != set(expected):
            raise ColumnMismatchError(
                f"cannot append to {self.name}: missing columns {sorted(set(expected) - actual)}, "
                f"unknown columns {sorted(actual - set(expected))}"
            )
        if expected != list(
            _field_paths(StructType([df.schema[name] for name in schema.names]))
        ):
            raise ColumnMismatchError(
                f"cannot append to {self.name}: nested fields out of order"
            )


def _location_clause(location: str | None) -> str:
    if not location:
        return ""
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def _enforce_nullability(field: StructField) -> Column:
    """Return the column, with a not-null check if required. Parquet itself would accept nulls."""
    if field.metadata.get("mode") != REQUIRED:
        return col(field.name)
    return coalesce(
        col(field.name), raise_error(f"required column {field.name} is null")
    )


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from _field_paths(field.dataType, f"{prefix}{field.name}.")
