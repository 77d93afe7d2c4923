"""Queries that replay a dataset through a streaming job, restarting the job mid-stream."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.monitoring.metrics import SERIES_KEYS
from sluiceway.monitoring.runs import CLUSTER_AND_LABEL, latest_job_table
from sluiceway.operators.routing import TAG
from sluiceway.plans.enrichment import load_lookup
from sluiceway.plans.incremental_load import IncrementalLoad
from sluiceway.plans.parity import EVEN, ODD
from sluiceway.queries.datasets import read_dataset
from sluiceway.queries.landed_files import body_hex
from sluiceway.queries.log_entries import JOB_ENTRIES
from sluiceway.queries.metrics import (
    PERIOD_END,
    SERIES_COLUMNS,
    DEDUPLICATED_POINTS_SQL,
)
from sluiceway.queries.routing import union_with_labels
from sluiceway.queries.runs import CURRENT_JOBS
from sluiceway.queries.side_inputs import WITH_SUFFIXES
from sluiceway.streaming import monitoring, numbers
from sluiceway.streaming.loading import load_arriving_files
from sluiceway.streaming.replay import replay
from sluiceway.workspace import Workspace


def stream_avro_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all loadable Avro files into a table and return each record with its source file."""
    workspace = Workspace(spark)
    table = workspace.table("records")
    log = workspace.log()
    loader = IncrementalLoad(table, workspace.path("runs"), log=log)
    replay(
        read_dataset(spark, sf_dir, "avro_files", costly=True),
        lambda files, run: load_arriving_files(files, run, loader),
    )
    return table.read().select("file_path", "name", body_hex())


def stream_route_to_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route deduplicated elements to the even and odd text sinks and return the written lines."""
    workspace = Workspace(spark)
    even_sink, odd_sink = (
        numbers.StreamingTextSink(spark, workspace.path(tag)) for tag in (EVEN, ODD)
    )
    replay(
        read_dataset(spark, sf_dir, "number_feed"),
        lambda stream, run: numbers.route_stream_to_files(
            stream, run, even_sink, odd_sink
        ),
    )
    return union_with_labels(TAG, {EVEN: even_sink.read(), ODD: odd_sink.read()})


DEDUPLICATED_LINES_SQL = """
SELECT if(value % 2 = 0, 'even', 'odd') AS tag, CAST(value AS VARCHAR) AS line
FROM (SELECT DISTINCT element_id, value FROM number_feed) WHERE value % 2 >= 0
"""


def stream_window_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final routing counters for each one-minute event-time window."""
    table = numbers.window_counter_table(spark, Workspace(spark).path("counters"))
    replay(
        read_dataset(spark, sf_dir, "number_feed"),
        lambda stream, run: numbers.count_per_window(stream, run, table),
    )
    return table.read()


COUNTERS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', emitted_at) AS window_start,
       count(*) FILTER (value % 2 = 0) AS even_numbers_count,
       count(*) FILTER (value % 2 = 1) AS odd_numbers_count,
       count(*) FILTER (value % 2 = -1 OR value IS NULL) AS dropped_count
FROM number_feed GROUP BY ALL
"""


def stream_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every streamed integer from the ``suffix`` lookup and return the output table."""
    table = Workspace(spark).table("enriched")
    suffix_lookup = load_lookup(read_dataset(spark, sf_dir, "side_pairs"), "suffix")
    replay(
        read_dataset(spark, sf_dir, "number_feed"),
        lambda stream, run: numbers.enrich_stream(stream, run, suffix_lookup, table),
    )
    return table.read()


ENRICHED_NUMBERS_SQL = f"""
SELECT element_id, emitted_at, value || coalesce(pair_value, 'null') AS enriched
FROM {WITH_SUFFIXES}
"""


def stream_log_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated job log entries that contain "Exception", with their job labels."""
    table = Workspace(spark).table("matches")
    label_lookup = monitoring.build_job_label_lookup(
        read_dataset(spark, sf_dir, "job_listings")
    )
    replay(
        read_dataset(spark, sf_dir, "log_entries").drop(
            "received_at", "cluster_name", "severity"
        ),
        lambda entries, run: monitoring.stream_matching_entries(
            entries, run, "Exception", label_lookup, table
        ),
    )
    return table.read()


EXCEPTION_ENTRIES_SQL = f"""
SELECT DISTINCT entry_id, ts, job_id, log_name, message, job_name
FROM log_entries LEFT JOIN {CURRENT_JOBS} USING (job_id)
WHERE resource_type IN ('cloud_dataproc_job', 'cloud_dataproc_batch')
  AND contains(message, 'Exception')
"""


def stream_log_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each job's log entries into bursts separated by gaps of more than one minute."""
    bursts = monitoring.ActivityBursts(spark, Workspace(spark).path("bursts"))
    entries = read_dataset(spark, sf_dir, "log_entries")
    replay(entries.select("entry_id", "ts", "job_id", "severity"), bursts.follow)
    return bursts.read()


ACTIVITY_BURSTS_SQL = f"""
SELECT job_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_entries,
       count(*) FILTER (severity = 'ERROR') AS n_errors
FROM (
    SELECT *, count(*) FILTER (silence > 60000000) OVER (PARTITION BY job_id ORDER BY ts) AS burst
    FROM (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY job_id ORDER BY ts) AS silence
        FROM {JOB_ENTRIES}
    )
)
GROUP BY job_id, burst
"""


def stream_latest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all job listings and return the latest job per cluster and label."""
    table = latest_job_table(spark, Workspace(spark).path("latest"))
    replay(
        read_dataset(spark, sf_dir, "job_listings"),
        lambda listings, run: monitoring.upsert_job_listings(listings, run, table),
    )
    return table.read().select(
        *CLUSTER_AND_LABEL, "job_id", "state", "state_start", "last_listed_at"
    )


LATEST_JOBS_AND_POLLS_SQL = """
SELECT cluster_name, job_name, job_id, state, state_start,
       max(listed_at) OVER pair AS last_listed_at
FROM job_listings
WINDOW pair AS (PARTITION BY cluster_name, job_name)
QUALIFY row_number() OVER (pair ORDER BY state_start DESC, job_id DESC, listed_at DESC) = 1
"""


def stream_metric_align(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all metric fetches and return the latest point per series and 60-second period."""
    table = monitoring.period_value_table(spark, Workspace(spark).path("periods"))
    replay(
        read_dataset(spark, sf_dir, "metric_series", costly=True),
        lambda fetches, run: monitoring.upsert_metrics(fetches, run, table),
    )
    return table.read().select(*SERIES_KEYS, "period_end", "end_time", "value")


LAST_POINT_PER_PERIOD_SQL = f"""
SELECT {SERIES_COLUMNS}, {PERIOD_END} AS period_end, end_time, value FROM ({DEDUPLICATED_POINTS_SQL})
QUALIFY end_time = max(end_time) OVER (PARTITION BY {SERIES_COLUMNS}, period_end)
"""
