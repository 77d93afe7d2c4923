"""Per-job reports built from log service entries.

Each report first projects messages down to the fields it needs and deduplicates redelivered entries
by entry id, which is evenly distributed. Only then does it aggregate by job, so jobs with a high
log volume do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    unix_micros,
    when,
)

from sluiceway.functions.time import micros_between
from sluiceway.monitoring.log_search import ERROR, WARNING
from sluiceway.monitoring.runs import cache_disabled, get_current_job_states
from sluiceway.operators.groups import (
    Sequences,
    get_max_row_per_key,
    with_group_aggregates,
)
from sluiceway.operators.taps import tap_prefix
from sluiceway.plans.parity import ALL_LABEL, BRANCH_LABELS, COUNTER_NAMES
from sluiceway.workspace import Workspace

_NUMBER_PATTERN = r"\d{1,18}"
_TASK_THREAD_PATTERN = (
    rf"\[Executor task launch worker for task "
    rf"({_NUMBER_PATTERN}\.{_NUMBER_PATTERN} in stage {_NUMBER_PATTERN})\.{_NUMBER_PATTERN} \(TID {_NUMBER_PATTERN}\)\]"
)
_COUNTER_PATTERN = rf"[a-z0-9_]++={_NUMBER_PATTERN}"
_COUNTER_REPORT_PATTERN = (
    rf": \[((?:{_COUNTER_PATTERN}(?:, {_COUNTER_PATTERN})*+)?)\]\z"
)


def summarize_jobs(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each listed job's state, log volume, warning and error counts, and first error."""
    severity = col("severity")
    log_stats = (
        _select_distinct_job_entries(entries, col("ts"), severity)
        .groupBy("job_id")
        .agg(
            count("*").alias("n_entries"),
            count_if(severity == WARNING).alias("n_warnings"),
            count_if(severity == ERROR).alias("n_errors"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    first_errors = (
        entries.where(severity == ERROR)
        .groupBy("job_id")
        .agg(min_by("message", struct("ts", "entry_id")).alias("first_error"))
    )
    return (
        get_current_job_states(listings, "job_name", "state")
        .join(log_stats, "job_id", "left")
        .join(first_errors, "job_id", "left")
        .fillna(0, ["n_entries", "n_warnings", "n_errors"])
    )


def summarize_task_attempts(entries: DataFrame) -> DataFrame:
    """Return each task attempt's entry count, time span and share of its stage's entries."""
    # Exploding the first match, if any, evaluates the regex once; a filter would evaluate it again.
    task = explode(
        F.slice(regexp_extract_all("message", lit(_TASK_THREAD_PATTERN), 1), 1, 1)
    )
    task_and_attempt = substring_index("task", " ", 1)
    attempts = Workspace(entries.sparkSession).keep(
        _select_distinct_job_entries(entries, col("ts"), task.alias("task"))
        .groupBy(
            "job_id",
            substring_index("task", " ", -1).cast("bigint").alias("stage_no"),
            substring_index(task_and_attempt, ".", 1).cast("bigint").alias("task_no"),
            substring_index(task_and_attempt, ".", -1)
            .cast("bigint")
            .alias("attempt_no"),
        )
        .agg(
            count("*").alias("n_entries"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            micros_between(F.min("ts"), F.max("ts")).alias("span_micros"),
        )
    )
    n_entries = col("n_entries")
    with_totals = with_group_aggregates(
        attempts,
        ["job_id", "stage_no"],
        ["task_no", "attempt_no"],
        n_in_stage=(F.sum, n_entries),
    )
    return with_totals.withColumn("stage_share", n_entries / col("n_in_stage")).drop(
        "n_in_stage"
    )


def measure_cache_effect(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Return how many times each job computed its shared input, along with its cache setting.

    The tap on that input logs in every stage that computes it. ``recompute_factor`` is the total
    number of tap entries divided by the highest count in any one stage.
    """
    tap_entries = entries.where(col("message").contains(tap_prefix(ALL_LABEL)))
    stage = regexp_extract("message", r" in stage (\d+)", 1).alias("stage")
    job_stats = (
        _select_distinct_job_entries(tap_entries, stage)
        .where(col("stage") != "")
        .groupBy("job_id", "stage")
        .count()
        .groupBy("job_id")
        .agg(
            F.sum("count").alias("n_taps"),
            count("*").alias("n_stages"),
            (F.sum("count") / F.max("count")).alias("recompute_factor"),
        )
    )
    cache_settings = listings.withColumn("cache_disabled", cache_disabled(col("args")))
    return job_stats.join(
        get_current_job_states(cache_settings, "cache_disabled"), "job_id", "left"
    )


def get_latest_counter_reports(entries: DataFrame) -> DataFrame:
    """Return each job's latest counter report: ``reported_at`` and name/value ``counters``."""
    message = col("message")
    items = regexp_extract(message, _COUNTER_REPORT_PATTERN, 1).alias("items")
    reports = entries.where(
        col("job_id").isNotNull()
        & message.endswith("]")
        & message.rlike(_COUNTER_REPORT_PATTERN)
    ).select("job_id", "ts", "entry_id", items)

    def parse_counter(item: Column) -> Column:
        return struct(
            substring_index(item, "=", 1).alias("counter_name"),
            substring_index(item, "=", -1).cast("bigint").alias("counter_value"),
        )

    return get_max_row_per_key(reports, ["job_id"], ["ts", "entry_id"]).select(
        "job_id",
        col("ts").alias("reported_at"),
        transform(array_remove(split("items", ", "), ""), parse_counter).alias(
            "counters"
        ),
    )


def get_counter_history(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each job's final counters and the ``previous_value`` reported under the same label."""
    counters = (
        get_latest_counter_reports(entries)
        .select("job_id", "reported_at", inline("counters"))
        .groupBy("job_id", "counter_name", "reported_at")
        .agg(F.max("counter_value").alias("counter_value"))
        .select("job_id", "counter_name", "counter_value", "reported_at")
        .join(get_current_job_states(listings, "job_name"), "job_id", "left")
    )
    # Key unlabeled jobs by job id so that each gets its own sequence.
    keyed_counters = counters.withColumn(
        "alone", when(col("job_name").isNull(), col("job_id"))
    )
    keys = ["job_name", "alone", "counter_name"]
    order_by = ["reported_at", "job_id"]
    sequences = Sequences(keys, order_by, unix_micros("reported_at"))
    return sequences.previous(
        keyed_counters, "previous_value", col("counter_value")
    ).drop("alone")


def reconcile_counters(entries: DataFrame) -> DataFrame:
    """Compare each tapped job's ``reported`` parity counters with its ``logged`` branch counts.

    A positive ``difference`` suggests lost entries; a negative one suggests retried tasks.
    """
    labels = {"all": ALL_LABEL, **BRANCH_LABELS}
    tap_conditions = {
        tag: col("message").contains(tap_prefix(label)) for tag, label in labels.items()
    }
    tap_entries = entries.where(greatest(*tap_conditions.values()))
    logged_counts = (
        _select_distinct_job_entries(
            tap_entries,
            *(condition.alias(tag) for tag, condition in tap_conditions.items()),
        )
        .groupBy("job_id")
        .agg(*(count_if(tag).alias(tag) for tag in labels))
        .where(col("all") > 0)
    )

    def build_comparison(tag: str, name: str) -> Column:
        matching_counters = F.filter(
            "counters", lambda counter: counter["counter_name"] == name
        )
        reported = coalesce(array_max(matching_counters["counter_value"]), lit(0))
        return struct(
            lit(name).alias("counter_name"),
            reported.alias("reported"),
            col(tag).alias("logged"),
        )

    comparisons = array(
        *(build_comparison(tag, name) for tag, name in COUNTER_NAMES.items())
    )
    return (
        get_latest_counter_reports(entries)
        .join(logged_counts, "job_id")
        .select("job_id", inline(comparisons))
        .withColumn("difference", col("reported") - col("logged"))
    )


def _select_distinct_job_entries(entries: DataFrame, *columns: Column) -> DataFrame:
    job_entries = entries.where(col("job_id").isNotNull())
    return job_entries.select("entry_id", "job_id", *columns).distinct()
