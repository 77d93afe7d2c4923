"""Operators that apply user-defined Python functions to rows via Arrow batches.

Prefer native column expressions where possible, since they run entirely in the JVM.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from sluiceway.operators.sharing import force_evaluation
from sluiceway.session import limit_arrow_batch_bytes

# Rows and their results use several times more memory as Python objects than in Arrow.
_MAX_SLICE_BYTES = 256 << 10


def map_elements(func: Callable, return_type: str, *inputs: Column | str) -> Column:
    """Apply ``func(*inputs)`` to each row. For struct types, ``func`` returns a tuple or a dict."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*args) for args in _iter_rows(columns)], arrow_type)

    return arrow_udf(apply, spark_type)(*inputs)


def for_each(df: DataFrame, func: Callable, inputs: Sequence[str]) -> None:
    """Eagerly call ``func`` on each row for its side effects. Task retries repeat the calls."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for args in _iter_rows(batch.columns):
                func(*args)
        return iter(())

    force_evaluation(df.select(*inputs).mapInArrow(process_batches, "unused int"))


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    result_ddl: str,
    *,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Return one row per tuple yielded by ``func(*inputs)``, prefixed with the ``keep`` columns.

    Output is streamed in batches, so one input row may yield any number of rows. Lower
    ``rows_per_batch`` if output rows can be much larger than their input. Input is deserialized in
    small slices. Also sets an Arrow batch byte limit on the session unless one is configured.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType([*(df.schema[name] for name in keep), *result_schema])
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            results = (
                (row_index, *result)
                for row_index, args in enumerate(
                    _iter_rows([batch[name] for name in inputs])
                )
                for result in func(*args)
            )
            while chunk := list(islice(results, rows_per_batch)):
                row_indices, *columns = zip(*chunk, strict=True)
                passthrough_arrays = (
                    batch.select(list(keep)).take(pa.array(row_indices)).columns
                )
                result_arrays = [
                    pa.array(*column)
                    for column in zip(columns, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    passthrough_arrays + result_arrays, names=output_schema.names
                )

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(
        process_batches, output_schema
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Halve batches until each fits ``_MAX_SLICE_BYTES`` or has one row, preserving row order."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _MAX_SLICE_BYTES:
            midpoint = len(batch) // 2
            yield from _split_batches([batch[:midpoint], batch[midpoint:]])
        else:
            yield batch


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))
