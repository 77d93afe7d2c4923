"""Rewrite landed Avro files as JSON lines for inspection, or compact them for storage."""

import json
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from sluiceway.functions.avro_json import avro_json
from sluiceway.functions.numbers import floor_div
from sluiceway.functions.time import utc_day
from sluiceway.operators.conform import Rules, first_fault
from sluiceway.operators.lookup import Lookup
from sluiceway.operators.sharing import shared
from sluiceway.operators.taps import EXECUTOR_LOG, MessageLog
from sluiceway.plans.avro_load import log_refused_files
from sluiceway.schemas.avro_schema import AvroSchema
from sluiceway.schemas.resolution import plain_schema
from sluiceway.sources.avro import AVRO_FORMAT, NAME_AND_BODY, write_avro
from sluiceway.sources.avro_bundles import OK, UNSUPPORTED, Reading
from sluiceway.sources.landing import CheckedFiles, Shape, scan_files
from sluiceway.sources.literals import from_rows
from sluiceway.sources.text import read_lines, write_lines

TARGET_FILE_BYTES = 128 << 20

# Text readers skip directories whose names start with an underscore.
_SOURCES = "_sources"


def dump_json(
    files: DataFrame,
    path: str,
    *,
    with_source: bool = True,
    log: MessageLog = EXECUTOR_LOG,
) -> int:
    """Write each record as a JSON line using its file's writer schema, and return the line count.

    Each line contains only the record, serialized by :func:`avro_json`; logical types stay raw.
    Many input files share an output file, so ``with_source`` adds a lineage table that counts each
    line per source file. Files that cannot be read in full are logged and skipped, as are files
    with recursive schemas, which Spark cannot represent.
    """
    checked_files = CheckedFiles(files, _plan_with_writer_schema, _to_writer_shape)
    log_refused_files(checked_files.verdicts, log)

    def build_json_lines(shape: str) -> DataFrame:
        records = checked_files.records(shape)
        avro_type = AvroSchema(shape).root
        line = avro_json(col("record"), records.schema["record"].dataType, avro_type)
        return records.select("file_path", line.alias("line"))

    empty_df = from_rows(files.sparkSession, [], "file_path string, line string")
    lines = reduce(
        DataFrame.union, map(build_json_lines, checked_files.shapes), empty_df
    )
    with shared(lines, cache=with_source):
        n_lines = write_lines(lines, col("line"), path)
        if with_source:
            lines.groupBy("file_path", _line_digest()).count().write.parquet(
                f"{path}/{_SOURCES}"
            )
    return n_lines


def read_json_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path`` and the raw ``json_line`` from a dump written with ``with_source``."""
    lines = read_lines(spark, path).distinct().select(_line_digest(), "line")
    schema = "file_path string, digest binary, count bigint"
    sources = spark.read.schema(schema).parquet(f"{path}/{_SOURCES}/part-*")
    return (
        Lookup(lines, "digest")
        .matches(sources, col("digest"))
        .select("file_path", "line", explode(sequence(lit(1), "count")))
        .select("file_path", col("line").alias("json_line"))
    )


def compact_files(
    files: DataFrame,
    path: str,
    *,
    target_bytes: int = TARGET_FILE_BYTES,
    log: MessageLog = EXECUTOR_LOG,
) -> int:
    """Compact name and body from the valid files into Snappy Avro, and return the record count.

    The output is partitioned by ``file_day``, the source file's UTC modification date. Each
    partition gets at most one file plus one per ``target_bytes`` of input, so large days are
    written in parallel and small days avoid many small files. Source files are not modified.
    """
    file_day = utc_day(col("modified_at")).alias("file_day")
    scan = scan_files(files, NAME_AND_BODY)
    log_refused_files(scan.verdicts, log)
    n_shards = (floor_div(F.sum("n_bytes"), target_bytes) + 1).alias("n_shards")
    shards_per_day = (
        scan.verdicts.where(col("status") == OK).groupBy(file_day).agg(n_shards)
    )
    (n_tasks,) = shards_per_day.agg(F.sum("n_shards")).first()
    shard = pmod(xxhash64("file_path", "record"), col("n_shards"))
    sharded_df = (
        Lookup(shards_per_day, "file_day")
        .enrich(scan.records, file_day)
        .select("record.*", file_day, shard.alias("shard"))
        .repartitionByRange(n_tasks or 1, "file_day", "shard")
    )
    return write_avro(sharded_df, path, NAME_AND_BODY, partition_by=["file_day"])[
        "rows_written"
    ]


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read ``name``, ``body`` and ``file_day`` from the output of :func:`compact_files`."""
    schema = "name string, body binary, file_day date"
    return spark.read.format(AVRO_FORMAT).schema(schema).load(path)


def _plan_with_writer_schema(header: AvroSchema) -> Reading:
    if header.recursive:
        return Reading(None, None, UNSUPPORTED, "a record contains itself")
    shape = json.dumps(plain_schema(header.root))
    return Reading(shape, plain_schema(header.root, distinct_names=True))


def _to_writer_shape(shape: str) -> Shape:
    avro_type = AvroSchema(shape).root
    find_violation = partial(first_fault, declared=avro_type, rules=Rules.TEXT)
    return Shape(plain_schema(avro_type, distinct_names=True), find_violation)


def _line_digest() -> Column:
    return unhex(sha2("line", 256)).alias("digest")
