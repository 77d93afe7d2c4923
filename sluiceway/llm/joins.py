"""Helpers for joining results back to documents with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from sluiceway.llm.batches import column
from sluiceway.operators.lookup import Lookup


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key from the document id and a hash of its text.

    The hash distinguishes documents with null or duplicate ids. Keys sort by id, with nulls last.
    """
    doc_id = column(id_col)
    text_hash = xxhash64(column(text_col))
    return struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), text_hash.alias("hash")
    )


def pack_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the join ``key`` and a ``row`` struct of all columns, avoiding name collisions."""
    row_struct = struct(*map(column, docs.columns))
    return docs.select(row_key(id_col, text_col).alias("key"), row_struct.alias("row"))


def join_and_deduplicate(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Join ``df`` to the materialized ``keys`` table and keep one row per ``key``.

    ``keys`` must have a ``repeated`` column that is true wherever multiple rows may share the key.
    Only those rows are shuffled for deduplication. Its other columns are included in the result.
    """
    matched = Lookup(keys, "key").matches(df, col("key"))
    if keys.where("repeated").count():
        deduplicated = matched.where("repeated").dropDuplicates(["key"])
        matched = matched.where("NOT repeated").unionByName(deduplicated)
    return matched.drop("repeated")
