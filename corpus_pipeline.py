"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from sluiceway.llm import datasets
from sluiceway.llm.decontamination import remove_contaminated
from sluiceway.llm.minhash import remove_near_duplicates
from sluiceway.llm.pieces import encode_pieces
from sluiceway.llm.secrets import SecretScanner
from sluiceway.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the ``sf_dir`` labels. Null text counts as empty."""
    return datasets.fit_toxicity_on_train_split(spark, sf_dir).without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ID. Documents with no words are kept."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null text is kept."""
    return remove_contaminated(
        docs, datasets.read_table(spark, sf_dir, "benchmark", costly=False)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = SecretScanner(datasets.load_bpe_tokenizer()).redact(docs)
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, sampled ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag."""
    return encode_pieces(
        docs, datasets.resolve_tokenizer_path(datasets.PIECE_MODEL_FILE), verify=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    workspace = Workspace(spark)
    docs = datasets.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.keep(stage(spark, docs, sf_dir))
    return docs
