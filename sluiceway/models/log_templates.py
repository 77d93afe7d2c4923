"""Mine templates from log messages.

Messages are grouped by the statement that logged them. Numbers and stack traces are inherently
variable and are masked first. The rest is learned: a position in a statement's messages is literal
text if a few frequent words account for nearly all of its occurrences, and a variable slot
otherwise. This needs only frequency counts, with no pairwise comparison of messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    left,
    lit,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    unhex,
    when,
)

from sluiceway.functions.text import concat_text
from sluiceway.monitoring.log_lines import EXCEPTION_CLASS, parse_layout
from sluiceway.monitoring.runs import get_current_job_states
from sluiceway.operators.groups import with_group_aggregates
from sluiceway.operators.lookup import Lookup
from sluiceway.workspace import Workspace

SLOT, TRACE = "<*>", "<trace>"

_STACK_TRACE_PATTERN = rf"(?:\r?\n(?:\s+at |\s+\.\.\. \d|\s*Suppressed: |Caused by: |{EXCEPTION_CLASS}\b)[^\n]*+)++"
_NUMBER_PATTERN = r"(?:(?<![\w>])-)?\b\d++(?:\.\d++)?\b"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for treating a word as literal template text.

    Attributes:
        min_count: Minimum number of messages with the word at a given position.
        min_share: Minimum share of the messages reaching that position that have the word there.
        min_coverage: Minimum share of those messages covered by all qualifying words combined.
    """

    min_count: int = 3
    min_share: float = 0.03
    min_coverage: float = 0.9


DEFAULT_THRESHOLDS = Thresholds()


def extract_message_shapes(messages: DataFrame) -> DataFrame:
    """Replace ``message`` with its ``source`` and its masked text, ``shape``.

    The source is the log level, logger and line number. For messages that do not match the log
    layout, it falls back to the first word.
    """
    text = col("log_text")
    without_traces = when(
        text.contains("\n"), regexp_replace(text, _STACK_TRACE_PATTERN, f" {TRACE}")
    )
    masked = regexp_replace(without_traces.otherwise(text), _NUMBER_PATTERN, SLOT)
    statement = concat_text(
        col("log_level"), " ", col("logger"), ":", col("source_line")
    )
    source = when(col("parsed"), statement).otherwise(substring_index("shape", " ", 1))
    return (
        parse_layout(messages, "message")
        .withColumn("shape", masked)
        .select(*messages.drop("message").columns, source.alias("source"), "shape")
    )


def learn_templates(
    shapes: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Infer the ``template`` for each ``shape_id`` from distinct shapes and their ``n_entries``.

    Adjacent slots are merged so that payloads of any length share a template.
    """
    exploded_words = posexplode(split(trim("shape"), r"\s+")).alias("place", "word")
    words = shapes.select("shape_id", "source", "n_entries", exploded_words)
    count = col("n_entries")
    total = col("n_at_place")
    counts = words.groupBy("source", "place", "word").agg(
        F.sum(count).alias("n_entries")
    )
    counts = with_group_aggregates(
        counts, ["source", "place"], ["word"], n_at_place=(F.sum, count)
    )
    literal_words = (
        counts.where(
            (count >= thresholds.min_count) & (count >= total * thresholds.min_share)
        )
        # At most 1 / min_share words remain per position.
        .withColumn(
            "covered", F.sum(count).over(Window.partitionBy("source", "place"))
        ).where(col("covered") >= total * thresholds.min_coverage)
    )
    join_key = struct("source", "place", "word")
    lookup_df = literal_words.select(join_key.alias("key"), col("word").alias("kept"))
    joined_df = Lookup(Workspace(lookup_df.sparkSession).keep(lookup_df), "key").enrich(
        words, join_key
    )
    indexed_word = struct("place", coalesce("kept", lit(SLOT)).alias("word"))
    raw_template = array_join(sort_array(collect_list(indexed_word))["word"], " ")
    template = regexp_replace(raw_template, r"(?<!\S)<\*>(?: <\*>(?!\S))++", SLOT)
    return joined_df.groupBy("shape_id").agg(template.alias("template"))


def count_templates_per_label(
    entries: DataFrame, listings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return entry counts, job counts and first and last timestamps per job label and template.

    Every distinct entry with a message counts towards exactly one template. ``job_name`` is null
    for entries with no job, or whose job is unlisted or unlabelled.
    """
    workspace = Workspace(entries.sparkSession)
    messages = entries.select("entry_id", "job_id", "ts", "message").dropna(
        subset="message"
    )
    job_shape_counts = workspace.keep(
        extract_message_shapes(messages.distinct())
        .groupBy("source", "shape", "job_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("shape_id", unhex(_digest("source", "shape")))
    )
    n_entries = F.sum("n_entries").alias("n_entries")
    time_range = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    shapes = job_shape_counts.groupBy("shape_id", "source", "shape").agg(n_entries)
    return (
        Lookup(workspace.keep(learn_templates(shapes, thresholds)), "shape_id")
        .matches(job_shape_counts, col("shape_id"))
        .groupBy("job_id", "source", "template")
        .agg(n_entries, *time_range)
        .join(get_current_job_states(listings, "job_name"), "job_id", "left")
        .groupBy("job_name", "source", "template")
        .agg(n_entries, F.count("job_id").alias("n_jobs"), *time_range)
        .select(
            "job_name",
            left(_digest("source", "template"), lit(16)).alias("template_id"),
            "source",
            "template",
            regexp_count("template", lit(r"<\*>")).alias("n_slots"),
            "n_entries",
            "n_jobs",
            "first_ts",
            "last_ts",
        )
    )


def _digest(source_col: str, text_col: str) -> Column:
    return md5(concat_ws("\n", source_col, text_col))
