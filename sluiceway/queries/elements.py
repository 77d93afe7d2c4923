"""Queries that log, write and transform individual elements, mostly ``word_feed`` strings."""

import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sluiceway.operators.routing import RoutedOutputs, outputs_by_tag
from sluiceway.operators.sketches import estimate_frequent_values
from sluiceway.operators.user_functions import flat_map, map_elements
from sluiceway.plans.echo import log_values
from sluiceway.queries.datasets import read_dataset
from sluiceway.sources.text import read_lines, write_lines
from sluiceway.workspace import Workspace

HEAVY_HITTER_THRESHOLD = 0.005

_TOKEN = re.compile(r"[^ \t\n\r]+")
_NUMBER = re.compile(r"-?[0-9]+")


def job_log_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log each string and return the logged messages."""
    log = Workspace(spark).log()
    log_values(spark, read_dataset(spark, sf_dir, "word_feed"), log)
    return log.read().select("element_id", "message")


LOGGED_VALUES_SQL = (
    "SELECT element_id, coalesce(value, 'null') AS message FROM word_feed"
)


def text_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the strings to a text sink and count the occurrences of each output line."""
    path = Workspace(spark).path("text")
    write_lines(read_dataset(spark, sf_dir, "word_feed"), col("value"), path)
    return read_lines(spark, path).groupBy("line").agg(count("*").alias("n_lines"))


LINE_COUNTS_SQL = r"""
SELECT line, count(*) AS n_lines
FROM (
    SELECT unnest(regexp_split_to_array(concat(value, chr(10)), '\r\n|\n|\r')[:-2]) AS line
    FROM word_feed
)
GROUP BY line
"""


def heavy_hitter_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the strings that make up at least 0.5% of the feed, with approximate counts."""
    return estimate_frequent_values(
        read_dataset(spark, sf_dir, "word_feed"), col("value"), HEAVY_HITTER_THRESHOLD
    )


def length_and_checksum(body: bytes | None) -> tuple[int | None, int | None]:
    return (None, None) if body is None else (len(body), zlib.adler32(body))


def body_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the length and Adler-32 checksum of each body with a Python UDF."""
    body_stats = map_elements(
        length_and_checksum, "n_bytes bigint, checksum bigint", "body"
    )
    records = read_dataset(spark, sf_dir, "body_records").withColumn(
        "measured", body_stats
    )
    return records.select("delivery_id", "name", "measured.*")


def split_tokens(value: str | None) -> Iterator[tuple[int, str, str]]:
    for position, token in enumerate(_TOKEN.findall(value or ""), 1):
        yield position, token, "number" if _NUMBER.fullmatch(token) else "word"


def route_tokens(words: DataFrame) -> RoutedOutputs:
    """Tokenize ``value`` and route each token to the ``number`` or ``word`` output."""
    output_schema = "token_no int, token string, tag string"
    tokens = flat_map(
        words, split_tokens, output_schema, inputs=["value"], keep=["element_id"]
    )
    return outputs_by_tag(tokens, ["number", "word"])


def tagged_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each string with a Python generator and return the tagged tokens."""
    return route_tokens(read_dataset(spark, sf_dir, "word_feed", costly=True)).rows


TAGGED_TOKENS_SQL = r"""
SELECT element_id, CAST(token_no AS INT) AS token_no, token,
       if(regexp_full_match(token, '-?[0-9]+'), 'number', 'word') AS tag
FROM (
    SELECT element_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (SELECT element_id, regexp_extract_all(value, '[^ \t\n\r]+') AS tokens FROM word_feed)
)
"""
