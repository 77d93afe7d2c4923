"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from sluiceway.llm.batches import column
from sluiceway.llm.joins import pack_rows, row_key
from sluiceway.llm.positional_index import PositionalIndex
from sluiceway.operators.lookup import Lookup
from sluiceway.workspace import Workspace


def detect_contamination(
    index: PositionalIndex, benchmark: DataFrame, *, window: int = 10, slack: int = 0
) -> DataFrame:
    """Return ``id``, ``n_words``, ``n_hit``, ``item_ids`` and ``passages`` for each indexed row.

    A word counts as a hit if it is part of a ``window``-word n-gram that also occurs in an item of
    ``benchmark`` (``item_id``, ``text``); shorter items are matched in full. ``passages`` holds the
    start, exclusive end and item id of each matched span. Null or empty text, in a document or an
    item, has no words. Duplicate documents each produce a row, while duplicate items count once. An
    item with a null id produces hits but is omitted from ``item_ids``. Other columns are ignored.
    """
    hits = (
        index.search(benchmark, window=window, slack=slack)
        .groupBy("segment", "place")
        .agg(
            sort_array(collect_set(struct("start", "end", "item_id"))).alias("passages")
        )
    )
    passages = coalesce("passages", array())
    return index.documents.join(hits, ["segment", "place"], "left").select(
        "id",
        "n_words",
        _count_covered_words(passages).alias("n_hit"),
        sort_array(array_distinct(array_compact(passages["item_id"]))).alias(
            "item_ids"
        ),
        passages.alias("passages"),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slack: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all columns. Rows without text are kept."""
    workspace = Workspace(docs.sparkSession)
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("key"), column(text_col).alias("text")
    )
    index = PositionalIndex.build(keyed_docs, workspace.path("index"), id_col="key")
    matches = index.search(benchmark, window=window, slack=slack)
    contaminated = Lookup(workspace.keep(matches.select("id").distinct()), "id")
    flagged_docs = contaminated.enrich(
        pack_rows(docs, id_col, text_col), col("key"), found="hit"
    )
    return flagged_docs.where("NOT hit").select("row.*")


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. ``passages`` must be sorted by start."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["upto"], passage["end"])
        n_new_words = max_end - greatest(acc["upto"], passage["start"])
        return struct((acc["n"] + n_new_words).alias("n"), max_end.alias("upto"))

    zero = lit(0).cast("long")
    return aggregate(
        passages, struct(zero.alias("n"), zero.alias("upto")), merge_passage
    )["n"]
