"""Queries that run each corpus operator on a table directory and hash large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from sluiceway.llm import datasets
from sluiceway.llm.datasets import read_table
from sluiceway.llm.decontamination import detect_contamination
from sluiceway.llm.embedding_dedup import find_embedding_duplicates
from sluiceway.llm.language import fit_language_model
from sluiceway.llm.minhash import find_near_duplicates
from sluiceway.llm.pieces import encode_pieces
from sluiceway.llm.positional_index import PositionalIndex
from sluiceway.llm.repeats import remove_repeated_substrings
from sluiceway.llm.secrets import PATTERNS, RANDOM_SECRET_TYPE, SecretScanner
from sluiceway.llm.templates import extract_main_text
from sluiceway.llm.token_shards import write_token_shards
from sluiceway.workspace import Workspace


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and check that it round-trips."""
    model_path = datasets.resolve_tokenizer_path(datasets.PIECE_MODEL_FILE)
    return encode_pieces(
        read_table(spark, sf_dir, "documents"), model_path, verify=True
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language, holding out one third of the data from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", datasets.in_fold(1, 3)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return model.identify(docs, keep=["doc_id", "held_out"])


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count (same label, cosine >= 0.98) and connected component."""
    vectors = read_table(spark, sf_dir, "embeddings", costly=False)
    return find_embedding_duplicates(vectors).drop("audit_recall")


EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON links.other = reached.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the data from training."""
    held_out = datasets.is_toxicity_holdout()
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out)
    return datasets.fit_toxicity_on_train_split(spark, sf_dir).score(
        docs, keep=["doc_id", "held_out"]
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remainder."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document match counts by pattern, a hash of the matches, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_SECRET_TYPE)
    scanner = SecretScanner(datasets.load_bpe_tokenizer(), whole_matches=True)
    return scanner.scan(read_table(spark, sf_dir, "documents"), keep=["doc_id"]).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (five-word shingles, Jaccard similarity >= 0.75)."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DOCUMENT_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, n - 4)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT links.doc_id, reached.other FROM links JOIN reached ON links.other = reached.doc_id
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token shards and return each slot with a hash of its stored bytes."""
    docs = read_table(spark, sf_dir, "documents")
    shards_path = Workspace(spark).path("shards")
    shards = write_token_shards(
        docs, shards_path, datasets.load_bpe_tokenizer(), key="epoch-0"
    )
    digests = shards.read(spark).select(
        "slot", sha2("tokens", 256).alias("tokens_sha256")
    )
    return shards.index(spark).join(digests, "slot")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_table(spark, sf_dir, "documents")
    index_path = Workspace(spark).path("index")
    benchmark = read_table(spark, sf_dir, "benchmark", costly=False)
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return detect_contamination(
        PositionalIndex.build(docs, index_path), benchmark
    ).select(
        col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"coalesce(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

BENCHMARK_OVERLAP_SQL = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(10, len(words)) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM items WHERE width > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), runs AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (width, phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
"""
