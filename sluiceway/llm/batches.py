"""Apply NumPy functions to a DataFrame in size-limited Arrow batches to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.llm.arrays import slice_by_weight
from sluiceway.session import limit_arrow_batch_bytes

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 64

Batches = Iterator[pa.RecordBatch]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy or Arrow arrays.

    Sets a byte limit for Arrow batches on the session unless one is already configured.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_batches(batches: Batches) -> Batches:
        for arrays in func(batches):
            yield pa.RecordBatch.from_arrays(
                list(map(to_arrow_array, arrays, arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, schema.toNullable())


def slice_batches(
    batches: Batches, *text_cols: int | str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into non-empty row slices, sized by the given text or list columns."""

    def get_lengths(values: pa.Array) -> np.ndarray:
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        return length_func(values).fill_null(0).to_numpy()

    for batch in batches:
        row_sizes = (
            sum(get_lengths(batch[name]) for name in text_cols) + _ROW_OVERHEAD_BYTES
        )
        for row_slice in slice_by_weight(row_sizes, max_bytes):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches.

    Groups are buffered in memory, so the caller must bound their size.
    """
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = pc.index(buffered[key], buffered[key][-1]).as_py()
        if last_group_start:
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def add_batch_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    added_schema: str,
    keep: Sequence[str] | None = None,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``added_schema``, computed by ``func`` from arrays of ``input_cols``.

    The first input is the text column used to size slices. Columns in ``keep`` (default: all)
    pass through, unless replaced by an added column of the same name. Does not shuffle.
    """
    new_fields = StructType.fromDDL(added_schema).fields
    new_names = {field.name.lower() for field in new_fields}
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in new_names
    ]
    selected_cols = [*map(column, passthrough_cols), *input_cols]
    n_passthrough = len(passthrough_cols)

    def append_columns(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, n_passthrough, max_bytes=max_bytes):
            yield [
                *batch.columns[:n_passthrough],
                *func(*batch.columns[n_passthrough:]),
            ]

    return map_batches(
        df.select(*(col.alias(f"c{i}") for i, col in enumerate(selected_cols))),
        append_columns,
        StructType([*(df.schema[name] for name in passthrough_cols), *new_fields]),
    )
