"""Small queries that each demonstrate a single source, sink, operator or function."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from sluiceway.functions.numbers import remainder
from sluiceway.functions.text import (
    as_text,
    decode_utf8,
    decode_utf8_or_null,
    concat_text,
    render_plain,
)
from sluiceway.functions.time import EPOCH
from sluiceway.monitoring.log_lines import parse_lines
from sluiceway.monitoring.log_search import search_latest_jobs
from sluiceway.monitoring.metric_answers import (
    SCHEDULER_MESSAGES_METRIC,
    rank_metric_points,
)
from sluiceway.operators.counters import Counters
from sluiceway.operators.lookup import Lookup
from sluiceway.operators.routing import TAG
from sluiceway.operators.sharing import fan_out
from sluiceway.operators.taps import log_tap, tap_message
from sluiceway.plans.avro_rewrite import dump_json
from sluiceway.plans.parity import ALL_LABEL, dropped_counters, split_by_parity
from sluiceway.plans.record_load import load_conformed
from sluiceway.queries.calendar import REPORT_TIME
from sluiceway.queries.container_lines import PARSED_LINES_SQL
from sluiceway.queries.datasets import read_dataset
from sluiceway.queries.log_entries import JOB_ENTRIES
from sluiceway.queries.metrics import RANKED_POINTS_SQL
from sluiceway.queries.routing import (
    ENTRY_TAGS_SQL,
    union_with_labels,
    route_log_entries,
)
from sluiceway.queries.runs import LATEST_JOBS_SQL
from sluiceway.queries.typed_records import declared_schema
from sluiceway.schemas.catalog import convert_schemas
from sluiceway.sources.landing import finished_avro_files
from sluiceway.sources.literals import from_pairs, from_rows, from_values
from sluiceway.sources.tables import Table
from sluiceway.sources.text import read_lines, read_lines_by, write_lines_by
from sluiceway.workspace import Workspace

# Strings that usually indicate a formatting bug in the producer.
SUSPICIOUS_VALUES = ["", "null", "{}", "%s"]
SEVERITY_RANKS = {"DEFAULT": 0, "DEBUG": 1, "INFO": 2, "WARNING": 3, "ERROR": 4}
HEAP_USED = "spark/driver/heap/usedMb"


def suspicious_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each suspicious value in ``word_feed``."""
    suspicious_df = from_values(spark, SUSPICIOUS_VALUES, "string").select("value")
    words = read_dataset(spark, sf_dir, "word_feed")
    matches = Lookup(suspicious_df, "value").matches(words, col("value"))
    return matches.groupBy("value").agg(count("*").alias("n_rows"))


SUSPICIOUS_VALUES_SQL = """
SELECT value, count(*) AS n_rows FROM word_feed WHERE value IN ('', 'null', '{}', '%s') GROUP BY ALL
"""


def worst_severity_per_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest log severity rank per job, using a literal lookup of ranks."""
    ranks = Lookup(from_pairs(spark, SEVERITY_RANKS, "string", "int"), "pair_key")
    ranked_df = ranks.enrich(
        read_dataset(spark, sf_dir, "log_entries"), col("severity")
    )
    return ranked_df.groupBy("job_id").agg(F.max("pair_value").alias("worst_rank"))


MAX_SEVERITY_SQL = """
SELECT job_id, max(list_position(['DEFAULT', 'DEBUG', 'INFO', 'WARNING', 'ERROR'], severity)) - 1
    AS worst_rank
FROM log_entries GROUP BY job_id
"""


def parity_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``id,value`` lines partitioned by parity in a single pass, and read them back."""
    root = Workspace(spark).path("parity")
    tagged_df = split_by_parity(read_dataset(spark, sf_dir, "number_feed")).tagged()
    write_lines_by(
        tagged_df, TAG, concat_text(col("element_id"), ",", col("value")), root
    )
    return read_lines_by(spark, TAG, root)


PARITY_FOLDERS_SQL = """
SELECT if(value % 2 = 0, 'even', 'odd') AS tag, element_id || ',' || value AS line
FROM number_feed WHERE value % 2 >= 0
"""


def created_table_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's type, mode and non-null count for a table created on first load."""
    workspace = Workspace(spark)
    table = workspace.table("records")
    records = read_dataset(spark, sf_dir, "typed_records")
    load_conformed(records, declared_schema(), table, workspace.table("quarantine"))
    loaded_df = table.read()
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.metadata["type"]).alias("column_type"),
            lit(field.metadata["mode"]).alias("column_mode"),
            count(field.name).alias("n_filled"),
        )
        for field in loaded_df.schema
    ]
    return loaded_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def appended_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append ``word_feed`` twice, swapping the column order the second time, and read it back."""
    table = Workspace(spark).table("words")
    words = read_dataset(spark, sf_dir, "word_feed")
    table.append(words.select("element_id", "value"))
    table.append(words.select("value", "element_id"))
    return table.read()


APPENDED_WORDS_SQL = "SELECT * FROM word_feed UNION ALL SELECT * FROM word_feed"


def scanned_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read two columns from a named table; column pruning skips ``body``."""
    table = Table.view_of(read_dataset(spark, sf_dir, "body_records"))
    return table.read("delivery_id", "name")


SCANNED_DELIVERIES_SQL = "SELECT delivery_id, name FROM body_records"


def json_lines_without_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dump the landed Avro files as JSON lines without a lineage table, and read them back."""
    workspace = Workspace(spark)
    files = finished_avro_files(read_dataset(spark, sf_dir, "avro_files", costly=True))
    dump_json(files, workspace.path("json"), with_source=False, log=workspace.log())
    return read_lines(spark, workspace.path("json"))


def record_origins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select nested fields by name. Schema pruning limits the scan to these leaf fields."""
    records = read_dataset(spark, sf_dir, "typed_records")
    return records.select("record_id", "origin.site", "origin.spot.rack")


RECORD_ORIGINS_SQL = """
SELECT record_id, origin.site AS site, origin.spot.rack AS rack FROM typed_records
"""


def unrouted_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the negative odd integers, which the parity split drops."""
    is_unmatched = dropped_counters(col("value"))["unmatched_count"]
    return read_dataset(spark, sf_dir, "number_feed").where(is_unmatched)


UNROUTED_NUMBERS_SQL = "SELECT * FROM number_feed WHERE value < 0 AND value % 2 <> 0"


def tapped_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all integers through a tap that writes each one to the executor logs."""
    numbers = read_dataset(spark, sf_dir, "number_feed").select("element_id", "value")
    return log_tap(numbers, tap_message(ALL_LABEL, col("value")))


TAPPED_NUMBERS_SQL = "SELECT element_id, value FROM number_feed"


def problem_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full rows routed to ``problem``. The predicate is pushed down to the scan."""
    return route_log_entries(read_dataset(spark, sf_dir, "log_entries"))["problem"]


PROBLEM_ENTRIES_SQL = "SELECT * FROM log_entries WHERE severity IN ('WARNING', 'ERROR')"


def entry_breakdowns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count entries by severity and by log name, in uncached branches that each scan one column."""
    entries = read_dataset(spark, sf_dir, "log_entries")
    return _count_by_columns(entries, ["severity", "log_name"], cache=False)


ENTRY_BREAKDOWNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS branch, {name} AS value, count(*) AS n_rows FROM log_entries GROUP BY ALL"
    for name in ["severity", "log_name"]
)


def parsed_line_breakdowns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count log lines by level and by logger, caching the parsed lines for both branches."""
    parsed_df = parse_lines(read_dataset(spark, sf_dir, "container_lines"))
    return _count_by_columns(parsed_df, ["log_level", "logger"], cache=True)


PARSED_LINE_BREAKDOWNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS branch, {name} AS value, count(*) AS n_rows "
    f"FROM ({PARSED_LINES_SQL}) GROUP BY ALL"
    for name in ["log_level", "logger"]
)


def observed_tag_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count per tag, observed while writing the ids of routed entries."""
    entries = read_dataset(spark, sf_dir, "log_entries")
    counters = Counters(**{tag: col(TAG) == tag for tag in route_log_entries(entries)})
    tagged_df = counters.watch(
        route_log_entries(entries).tagged().select(TAG, "entry_id")
    )
    write_lines_by(tagged_df, TAG, col("entry_id"), Workspace(spark).path("ids"))
    return from_rows(
        spark, counters.values().items(), "counter_name string, counter_value bigint"
    )


TAG_COUNTERS_SQL = f"""
SELECT tag AS counter_name, count(entry_id) AS counter_value
FROM (SELECT unnest(['problem', 'driver', 'tap', 'batch', 'unmatched']) AS tag)
LEFT JOIN ({ENTRY_TAGS_SQL}) USING (tag) GROUP BY tag
"""


def signed_remainders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count integers by ``value % 16``. The remainder has the sign of the dividend."""
    remainder_col = remainder(col("value"), 16).alias("remainder")
    numbers = read_dataset(spark, sf_dir, "number_feed")
    return numbers.groupBy(remainder_col).agg(count("*").alias("n_rows"))


SIGNED_REMAINDERS_SQL = """
SELECT value % 16 AS remainder, count(*) AS n_rows FROM number_feed GROUP BY ALL
"""


def numbers_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each integer as a decimal string, and each null as ``null``."""
    numbers = read_dataset(spark, sf_dir, "number_feed")
    return numbers.select("element_id", as_text(col("value")).alias("text"))


NUMBERS_AS_TEXT_SQL = """
SELECT element_id, coalesce(CAST(value AS VARCHAR), 'null') AS text FROM number_feed
"""


def numbered_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each id and word. A null word does not make the result null."""
    text = concat_text(col("element_id"), ": ", col("value"))
    return read_dataset(spark, sf_dir, "word_feed").select(text.alias("text"))


NUMBERED_WORDS_SQL = (
    "SELECT element_id || ': ' || coalesce(value, 'null') AS text FROM word_feed"
)


def decoded_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each body as UTF-8, replacing invalid bytes with U+FFFD."""
    records = read_dataset(spark, sf_dir, "body_records")
    return records.select("delivery_id", decode_utf8(col("body")).alias("text"))


def well_formed_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each body as UTF-8, returning null if it is invalid."""
    records = read_dataset(spark, sf_dir, "body_records")
    return records.select("delivery_id", decode_utf8_or_null(col("body")).alias("text"))


VALID_UTF8_BODIES_SQL = (
    "SELECT delivery_id, try(decode(body)) AS text FROM body_records"
)


def rendered_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render four columns of each polled job listing as a single log line."""
    listings = read_dataset(spark, sf_dir, "job_listings")
    selected_df = listings.select("job_id", "cluster_name", "job_name", "state")
    return selected_df.select(render_plain(selected_df.schema).alias("text"))


RENDERED_LISTINGS_SQL = """
SELECT concat_ws(',', job_id, coalesce(cluster_name, 'null'), coalesce(job_name, 'null'), state)
    AS text
FROM job_listings
"""


def latest_job_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all warnings up to ``REPORT_TIME`` for the latest job per cluster and label."""
    listings = read_dataset(spark, sf_dir, "job_listings")
    entries = read_dataset(spark, sf_dir, "log_entries")
    return search_latest_jobs(listings, entries, "] WARN ", EPOCH, REPORT_TIME)


LATEST_JOB_WARNINGS_SQL = f"""
SELECT cluster_name, job_name, entry_id, ts, job_id, log_name, message
FROM {JOB_ENTRIES} JOIN ({LATEST_JOBS_SQL}) USING (cluster_name, job_id)
WHERE job_name IS NOT NULL AND resource_type = 'cloud_dataproc_job' AND contains(message, '] WARN ')
  AND ts BETWEEN TIMESTAMPTZ '1970-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-08 00:00:00+00'
"""


def heap_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return heap usage points up to ``REPORT_TIME``, ranked within each response and batch."""
    responses = read_dataset(spark, sf_dir, "metric_responses", costly=True)
    return rank_metric_points(responses, HEAP_USED, EPOCH, REPORT_TIME)


HEAP_POINTS_SQL = (
    RANKED_POINTS_SQL.replace(SCHEDULER_MESSAGES_METRIC, HEAP_USED)
    .replace("2025-03-07 23:00:00", "1970-01-01 00:00:00")
    .replace("2025-03-07 23:59:00", "2025-03-08 00:00:00")
)


def converted_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the JSON array of table fields for each Avro schema that converts successfully."""
    results = convert_schemas(read_dataset(spark, sf_dir, "schema_files", costly=True))
    return results.where(col("error").isNull()).drop("error")


def _count_by_columns(df: DataFrame, columns: list[str], cache: bool) -> DataFrame:
    workspace = Workspace(df.sparkSession)

    def count_by(column: str, source_df: DataFrame) -> DataFrame:
        groups = source_df.groupBy(col(column).alias("value"))
        return workspace.keep(groups.agg(count("*").alias("n_rows")))

    branches = {column: partial(count_by, column) for column in columns}
    return union_with_labels(
        "branch", fan_out(df.select(*columns), branches, cache=cache)
    )
