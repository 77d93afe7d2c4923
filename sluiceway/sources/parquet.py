"""Read Parquet datasets with an explicit schema."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.sources.filesystem import Location

# Spark's default bounds on input split size, and the minimum input size that justifies a task.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str, *, costly: bool = False
) -> DataFrame:
    """Read a file or folder. Set ``costly`` when per-row work, such as parsing, is expensive.

    A scan cannot split a row group, so a small dataset may use only one core. With ``costly``, the
    data is repartitioned if that at least doubles parallelism. Large datasets are never shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    if not costly:
        return df
    n_bytes = Location(spark, path).size()
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES)

    def doubles_tasks(split_bytes: int) -> bool:
        return n_tasks >= 2 * max(1, n_bytes / split_bytes)

    if doubles_tasks(_MAX_SPLIT_BYTES) and (
        doubles_tasks(_MIN_SPLIT_BYTES) or doubles_tasks(_max_row_group_bytes(df))
    ):
        return df.repartition(n_tasks)
    return df


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(folder)


def _max_row_group_bytes(df: DataFrame) -> int:
    """Return the compressed size of the largest row group in the first input file."""
    spark = df.sparkSession
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    first_file = Location(spark, unquote(df.inputFiles()[0]))
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), first_file.hadoop_path)
    return max([1, *(group.getCompressedSize() for group in footer.getBlocks())])
