"""Inspect loaded tables and remove duplicates introduced by reruns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    octet_length,
    row_number,
    sha2,
    substring,
)

from sluiceway.functions.text import decode_utf8, concat_text
from sluiceway.operators.groups import get_max_row_per_key, with_group_aggregates
from sluiceway.operators.lookup import Lookup
from sluiceway.sources.merge_table import DEFAULT_BUCKETS, MergeTable, partition_by_hash
from sluiceway.sources.tables import Table
from sluiceway.workspace import Workspace

# Four chunks of this many hex digits are taken from each row's SHA-256 and summed separately.
_DIGEST_CHUNK_DIGITS = 15
_DIGEST_CHUNKS = 4


def decode_bodies(table: Table) -> DataFrame:
    """Return ``name``, ``body_hex`` and ``body_as_string``, decoding invalid UTF-8 as U+FFFD."""
    body = col("body")
    return table.read("name", "body").select(
        "name", F.hex(body).alias("body_hex"), decode_utf8(body).alias("body_as_string")
    )


def head(df: DataFrame, order_by: Sequence[str], n_rows: int = 100) -> DataFrame:
    """Return the first ``n_rows`` rows sorted on ``order_by``, nulls last, numbered in ``row_no``.

    Each task keeps only its local top N rows, which avoids a full sort.
    """
    sort_cols = [col(name).asc_nulls_last() for name in order_by]
    top_df = df.orderBy(*sort_cols).limit(n_rows)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def latest_body_table(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> MergeTable:
    """Return a merge table that keeps the latest record per name.

    Records with a null name or body are ignored and do not delete existing rows.
    """

    def get_latest_records(records: DataFrame) -> DataFrame:
        valid_df = records.where(col("name").isNotNull() & col("body").isNotNull())
        return get_max_row_per_key(
            valid_df, ["name"], ["produced_at", "delivery_id", "body"]
        )

    return MergeTable(
        spark, path, get_latest_records, partition_by_hash(["name"], buckets)
    )


def find_duplicate_deliveries(
    records: DataFrame, columns: Sequence[str] = ("name", "body")
) -> DataFrame:
    """Return each delivery's ``n_rows`` and the lowest ``delivery_id`` with the same content.

    Deliveries are compared as multisets of rows over ``columns``, fingerprinted by row count and
    sums of the rows' SHA-256 digests. Sums require no sorting or collecting of rows, so deliveries
    of any size can be aggregated map-side. The compared columns must be string or binary.
    """
    digests = records.select("delivery_id", _row_digest(columns).alias("digest"))
    chunks = {
        f"lane_{i}": substring(
            "digest", 1 + i * _DIGEST_CHUNK_DIGITS, _DIGEST_CHUNK_DIGITS
        )
        for i in range(_DIGEST_CHUNKS)
    }
    chunk_sums = (
        F.sum(conv(digits, 16, 10).cast("long").cast("decimal(20,0)")).alias(name)
        for name, digits in chunks.items()
    )
    fingerprints = digests.groupBy("delivery_id").agg(
        count("*").alias("n_rows"), *chunk_sums
    )
    return with_group_aggregates(
        fingerprints,
        ["n_rows", *chunks],
        ["delivery_id"],
        kept_delivery_id=(F.min, col("delivery_id")),
    ).drop(*chunks)


def deduplicate_deliveries(records: DataFrame, target_table: Table) -> DataFrame:
    """Write deliveries to a new ``target_table``, dropping duplicates of earlier deliveries.

    Returns the result of :func:`find_duplicate_deliveries`. The source rows are not modified.
    """
    if target_table.exists():
        raise ValueError(f"table {target_table.name} exists already")
    deliveries = Workspace(records.sparkSession).keep(
        find_duplicate_deliveries(records)
    )
    delivery_id = col("delivery_id")
    duplicates = deliveries.where(col("kept_delivery_id") != delivery_id).select(
        delivery_id
    )
    flagged_df = Lookup(duplicates, "delivery_id").enrich(
        records, delivery_id, found="_repeated"
    )
    target_table.append(flagged_df.where(~col("_repeated")).drop("_repeated"))
    return deliveries


def _row_digest(columns: Sequence[str]) -> Column:
    """Hash ``columns`` with SHA-256, length-prefixing each value so the encoding is unambiguous."""
    parts = []
    for name in columns:
        parts.append(concat_text(octet_length(name), ":").cast("binary"))
        parts.append(coalesce(col(name).cast("binary"), lit(b"")))
    return sha2(concat(*parts), 256)
