"""Read and write folders of UTF-8 text files with one value per line.

Writers fail if the output folder exists, so earlier output is never overwritten.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    replace,
    split,
    url_decode,
    url_encode,
    when,
)

from sluiceway.functions.numbers import row_index_in_partition
from sluiceway.functions.text import escape_field, unescape_field
from sluiceway.operators.counters import Counters
from sluiceway.sources.filesystem import Location
from sluiceway.sources.literals import from_rows

_BYTE_ORDER_MARK = "\ufeff"


def write_lines(
    df: DataFrame, line: Column, path: str, *, n_files: int | None = None
) -> int:
    """Write ``line`` for each row, unescaped, and return the number of rows written.

    A null becomes an empty line. Without ``n_files`` each task writes a file and nothing is
    shuffled.
    """
    lines_df = df.select(line.cast("string").alias("line"))
    if n_files is not None:
        lines_df = lines_df.repartition(n_files)
    counters = Counters(lines=lit(True))
    counters.watch(lines_df.select(_escape_leading_bom(col("line")))).write.text(path)
    return counters.values()["lines"]


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files into a ``line`` column, splitting on CRLF, LF or CR."""
    return spark.read.text(list(paths)).select(col("value").alias("line"))


def write_lines_by(df: DataFrame, key: str, line: Column, root: str) -> None:
    """Write lines in one pass, partitioned by the ``key`` column into ``KEY=value`` subfolders.

    Partition values are URL-encoded with ``~`` in place of ``%`` to be valid on any file system.
    """
    encoded_key = replace(url_encode(col(key).cast("string")), lit("%"), lit("~"))
    # Escape double underscores so that no value collides with Spark's null partition name.
    encoded_key = replace(encoded_key, lit("__"), lit("_~5F"))
    lines_df = df.select(encoded_key.alias(key), line.cast("string").alias("line"))
    lines_df.write.partitionBy(key).text(root)


def read_lines_by(spark: SparkSession, key: str, root: str) -> DataFrame:
    """Read the ``key`` and ``line`` columns from a folder written by :func:`write_lines_by`."""
    if not Location(spark, f"{root}/{key}=*").count_matches():
        return from_rows(spark, [], f"{key} string, line string")
    raw_df = spark.read.schema(f"value string, {key} string").text(root)
    decoded_key = url_decode(replace(key, lit("~"), lit("%")))
    return raw_df.select(decoded_key.alias(key), col("value").alias("line"))


def join_fields(names: Sequence[str]) -> Column:
    """Serialize non-null columns to a tab-separated line. Round-trips with :func:`split_fields`."""
    fields = [
        escape_field(col(name).cast("string"), keep_tabs=name == names[-1])
        for name in names
    ]
    return concat_ws("\t", *fields)


def split_fields(line: Column, names: Sequence[str]) -> list[Column]:
    fields = split(line, "\t", len(names))
    return [
        unescape_field(fields[index]).alias(name) for index, name in enumerate(names)
    ]


def _escape_leading_bom(line: Column) -> Column:
    """Prepend a BOM if a file's data starts with U+FEFF, since readers strip the first one."""
    is_first_line = row_index_in_partition() == 0
    with_bom = concat(lit(_BYTE_ORDER_MARK), line)
    return when(is_first_line & line.startswith(_BYTE_ORDER_MARK), with_bom).otherwise(
        line
    )
