"""Inputs for the built-in corpus queries: tokenizer files and these tables in one directory.

- ``documents``: ``doc_id``, ``text``, ``lang`` and ``n_chars``
- ``labels``: ``doc_id`` and ``toxic``, for a subset of the documents
- ``benchmark``: ``item_id`` and ``text``
- ``embeddings``: ``vec_id``, ``embedding`` and ``label``
- ``pages``: ``page_id``, ``url`` and ``html``
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from sluiceway.llm.byte_pairs import BytePairs
from sluiceway.llm.toxicity import ToxicityModel, fit_toxicity_model
from sluiceway.operators.lookup import Lookup
from sluiceway.queries.datasets import dataset_path
from sluiceway.sources.parquet import read_parquet

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_VOCAB_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, costly: bool = True
) -> DataFrame:
    """Read a single- or multi-file Parquet table. Set ``costly`` for expensive per-row work."""
    path = dataset_path(data_dir, name)
    return read_parquet(spark, path, spark.read.parquet(path).schema, costly=costly)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_bpe_tokenizer(tokenizer_dir: str | None = None) -> BytePairs:
    return BytePairs.load(resolve_tokenizer_path(BPE_VOCAB_FILE, tokenizer_dir))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds == fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def is_toxicity_holdout() -> Column:
    return in_fold(0, 5)


def fit_toxicity_on_train_split(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit on labelled documents outside the holdout set. Conflicting labels resolve to toxic."""
    labels = read_table(spark, data_dir, "labels", costly=False).where(
        ~is_toxicity_holdout()
    )
    targets = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity_model(Lookup(targets, "doc_id").matches(docs, col("doc_id")))
