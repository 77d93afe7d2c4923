"""CLI: ``python -m sluiceway JOB [OPTIONS]``. Inputs are Parquet unless stated otherwise."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sluiceway import queries
from sluiceway.functions.time import HOUR, MINUTE
from sluiceway.monitoring.application_logs import export_application_logs
from sluiceway.monitoring.log_archive import archive_entries
from sluiceway.monitoring.log_export import export_container_logs
from sluiceway.monitoring.log_search import search_latest_jobs
from sluiceway.monitoring.metric_answers import (
    SCHEDULER_MESSAGES_METRIC,
    extract_response_points,
    rank_metric_points,
)
from sluiceway.operators.counters import report_counters
from sluiceway.operators.sharing import DEFAULT_STORAGE_LEVEL
from sluiceway.operators.taps import EXECUTOR_LOG, LOG_FORMAT, MessageLog, StoredLog
from sluiceway.plans import (
    avro_load,
    avro_rewrite,
    echo,
    enrichment,
    parity,
    table_upkeep,
)
from sluiceway.plans.incremental_load import IncrementalLoad
from sluiceway.plans.layout_load import load_by_layout
from sluiceway.plans.schema_export import export_table_schemas
from sluiceway.schemas.catalog import read_schema_files
from sluiceway.schemas.table_schema import TableSchema
from sluiceway.session import build_session
from sluiceway.sources.avro import NAME_AND_BODY
from sluiceway.sources.committed_table import read_table_with_fallback
from sluiceway.sources.filesystem import Location
from sluiceway.sources.landing import list_files, watch_files
from sluiceway.sources.literals import from_values
from sluiceway.sources.tables import Table
from sluiceway.streaming.loading import load_arriving_files
from sluiceway.streaming.runtime import StreamRun
from sluiceway.workspace import closing_workspaces

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], None]
Option = tuple[str, dict]

_REGISTERED_JOBS: list[tuple[Job, Sequence[Option]]] = []


def _register_job(*options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _REGISTERED_JOBS.append((job, options))
        return job

    return register


def _option(name: str, help_text: str, **kwargs: object) -> Option:
    return name, {"help": help_text, **kwargs}


def _required_option(name: str, help_text: str) -> Option:
    return _option(name, help_text, required=True)


def _pair(text: str) -> tuple[int, str]:
    key, value = text.split("=", 1)
    return int(key), value


_LOG_FOLDER_OPTION = _option(
    "--log-folder", "keep messages in this folder instead of the executors' logs"
)
_VALUES_OPTIONS = (
    _option("--values", "literal values", nargs="+"),
    _option("--input", "or a dataset with the column value"),
)
_AVRO_INPUT_OPTION = _required_option("--input", "Avro files: a path or a glob")
_SCHEMA_OPTION = _option(
    "--schema", "a file with the declared Avro schema; by default name and body"
)
_DATASET_LOCATION_OPTION = _option(
    "--dataset-location", "the dataset's folder, if there is no metastore"
)
_TABLE_OPTIONS = (
    _required_option("--table", "dataset.table or catalog:dataset.table"),
    _DATASET_LOCATION_OPTION,
)
_RUNS_FOLDER_OPTION = _required_option(
    "--runs-folder", "where the rows and the history of all runs are kept"
)
_PREVIOUS_RUNS_OPTION = _option(
    "--runs-folder", "that of the loads, if the table was filled run by run"
)
_RESPONSES_OPTION = _required_option(
    "--responses", "saved answers of the metrics service"
)
_STORAGE_LEVEL_OPTION = _option(
    "--storage-level", "how to cache", default=DEFAULT_STORAGE_LEVEL
)
_LISTINGS_OPTION = _required_option("--listings", "polls of the job list")
_OUTPUT_OPTION = _option(
    "--output", "write all rows to this new folder instead of showing the first"
)
_UNTIL_OPTION = _option(
    "--until", "ISO time; by default a minute ago", type=datetime.fromisoformat
)


def _cache_option(default: bool) -> Option:
    action = argparse.BooleanOptionalAction
    return _option("--cache", "keep the shared input", action=action, default=default)


@_register_job(*_VALUES_OPTIONS, _LOG_FOLDER_OPTION)
def log_values(spark: SparkSession, options: Options) -> None:
    """Log each string as one message."""
    echo.log_values(spark, _load_values(spark, options, str), _log(spark, options))


@_register_job(
    *_VALUES_OPTIONS,
    _LOG_FOLDER_OPTION,
    _option("--pairs", "the map, such as 0=a 1=b", nargs="+", type=_pair),
)
def enrich(spark: SparkSession, options: Options) -> None:
    """Append a suffix to each integer, looked up by its signed remainder mod 2, and log it."""
    suffixes = options.pairs or enrichment.PARITY_SUFFIXES
    enrichment.enrich_and_log(
        _load_values(spark, options, int), suffixes, _log(spark, options)
    )


@_register_job(
    *_VALUES_OPTIONS,
    _required_option("--even-output", "a new folder for the even values"),
    _required_option("--odd-output", "a new folder for the odd values"),
    _cache_option(default=False),
    _STORAGE_LEVEL_OPTION,
)
def route_to_files(spark: SparkSession, options: Options) -> None:
    """Write even and odd integers as text to separate directories and report the counters."""
    numbers_df = _load_values(spark, options, int)
    parity.route_to_files(
        numbers_df,
        options.even_output,
        options.odd_output,
        **_get_cache_kwargs(options),
    )


@_register_job(
    *_VALUES_OPTIONS,
    _LOG_FOLDER_OPTION,
    _cache_option(default=False),
    _STORAGE_LEVEL_OPTION,
)
def route_and_log(spark: SparkSession, options: Options) -> None:
    """Log all integers, then the even and odd branches, then the counters."""
    parity.route_and_log(
        _load_values(spark, options, int),
        _log(spark, options),
        **_get_cache_kwargs(options),
    )


@_register_job(
    *_VALUES_OPTIONS,
    _LOG_FOLDER_OPTION,
    _cache_option(default=True),
    _STORAGE_LEVEL_OPTION,
)
def fan_out(spark: SparkSession, options: Options) -> None:
    """Log a shared integer input and its two filtered branches."""
    parity.fan_out_and_log(
        _load_values(spark, options, int),
        _log(spark, options),
        **_get_cache_kwargs(options),
    )


@_register_job(
    _AVRO_INPUT_OPTION,
    *_TABLE_OPTIONS,
    _SCHEMA_OPTION,
    _LOG_FOLDER_OPTION,
    _option(
        "--strict",
        "fail, adding nothing, if a file is not loadable",
        action="store_true",
    ),
    _option("--quiet", "do not log each record", action="store_true"),
)
def load_avro(spark: SparkSession, options: Options) -> None:
    """Append Avro files to a table, creating it if it does not exist."""
    avro_load.load_avro(
        spark,
        options.input,
        _build_table(spark, options),
        schema=_schema(spark, options),
        strict=options.strict,
        log=_log(spark, options),
        log_records=not options.quiet,
    )


@_register_job(
    _AVRO_INPUT_OPTION,
    *_TABLE_OPTIONS,
    _required_option("--staging", "a folder for the staged Avro files"),
    _LOG_FOLDER_OPTION,
)
def load_staged_avro(spark: SparkSession, options: Options) -> None:
    """Append name/body records via staged Avro files, logging each record with its schema."""
    files = list_files(spark, options.input)
    table = _build_table(spark, options)
    avro_load.load_through_staging(files, table, options.staging, _log(spark, options))


@_register_job(
    _AVRO_INPUT_OPTION,
    *_TABLE_OPTIONS,
    _RUNS_FOLDER_OPTION,
    _SCHEMA_OPTION,
    _LOG_FOLDER_OPTION,
)
def load_new_avro(spark: SparkSession, options: Options) -> None:
    """Load Avro files incrementally, skipping those loaded by previous runs."""
    _build_incremental_load(spark, options).load_new(options.input)


@_register_job(
    _AVRO_INPUT_OPTION,
    *_TABLE_OPTIONS,
    _RUNS_FOLDER_OPTION,
    _required_option("--checkpoint", "the stream's checkpoint folder"),
    _option(
        "--interval", "keep running, with batches this far apart, such as '1 minute'"
    ),
    _SCHEMA_OPTION,
    _LOG_FOLDER_OPTION,
)
def watch_avro(spark: SparkSession, options: Options) -> None:
    """Stream incoming Avro files into a table, loading each exactly once."""
    stream_run = StreamRun(options.checkpoint, options.interval)
    loader = _build_incremental_load(spark, options)
    load_arriving_files(
        watch_files(spark, options.input), stream_run, loader
    ).awaitTermination()


@_register_job(
    _AVRO_INPUT_OPTION,
    _required_option("--dataset", "where the tables are created"),
    _DATASET_LOCATION_OPTION,
    _LOG_FOLDER_OPTION,
)
def load_any_avro(spark: SparkSession, options: Options) -> None:
    """Append Avro files with arbitrary record schemas to one table per schema layout."""

    def build_table(name: str) -> Table:
        return Table(spark, f"{options.dataset}.{name}", options.dataset_location)

    tables_df = load_by_layout(
        list_files(spark, options.input), build_table, _log(spark, options)
    )
    tables_df.show(tables_df.count(), truncate=False, vertical=True)


@_register_job(_AVRO_INPUT_OPTION, _SCHEMA_OPTION, _OUTPUT_OPTION)
def audit_avro(spark: SparkSession, options: Options) -> None:
    """Report whether each file is readable, matches the schema or is a duplicate."""
    audit_df = avro_load.audit_files(
        list_files(spark, options.input), _schema(spark, options)
    )
    _write_or_show(audit_df, options, "file_path")


@_register_job(
    _AVRO_INPUT_OPTION,
    _required_option("--output", "a new folder"),
    _option("--with-source", "add a table of each line's files", action="store_true"),
    _LOG_FOLDER_OPTION,
)
def avro_to_json(spark: SparkSession, options: Options) -> None:
    """Dump Avro files as JSON lines."""
    files = list_files(spark, options.input)
    log = _log(spark, options)
    avro_rewrite.dump_json(
        files, options.output, with_source=options.with_source, log=log
    )


@_register_job(
    _AVRO_INPUT_OPTION, _required_option("--output", "a new folder"), _LOG_FOLDER_OPTION
)
def compact_avro(spark: SparkSession, options: Options) -> None:
    """Compact small Avro files into a few files per day."""
    files = list_files(spark, options.input)
    avro_rewrite.compact_files(files, options.output, log=_log(spark, options))


@_register_job(
    _required_option("--input", "Avro schema files: a path or a glob"),
    _option(
        "--registry", "or a dataset of schema_id and schema_text", action="store_true"
    ),
    _option(
        "--bare",
        "write each array of fields without its schema's id",
        action="store_true",
    ),
    _required_option("--output", "a new folder"),
)
def export_schemas(spark: SparkSession, options: Options) -> None:
    """Convert Avro schemas to table schemas."""
    if options.registry:
        schemas_df = spark.read.parquet(options.input)
    else:
        schemas_df = read_schema_files(spark, options.input)
    export_table_schemas(schemas_df, options.output, with_ids=not options.bare)


@_register_job(*_TABLE_OPTIONS, _PREVIOUS_RUNS_OPTION, _OUTPUT_OPTION)
def show_table(spark: SparkSession, options: Options) -> None:
    """Show the name of each record in a loaded table, with its body as hex and as text."""
    table = Table.view_of(
        read_table_with_fallback(_build_table(spark, options), options.runs_folder)
    )
    _write_or_show(table_upkeep.decode_bodies(table), options, "name", "body_hex")


@_register_job(
    *_TABLE_OPTIONS,
    _PREVIOUS_RUNS_OPTION,
    _option("--rows", "how many; by default 100", type=int, default=100),
    _option("--order-by", "columns; without them any rows will do", nargs="+"),
    _OUTPUT_OPTION,
)
def head(spark: SparkSession, options: Options) -> None:
    """Show the first rows of a table with any schema."""
    df = read_table_with_fallback(_build_table(spark, options), options.runs_folder)
    sort_cols = options.order_by
    head_df = (
        table_upkeep.head(df, sort_cols, options.rows)
        if sort_cols
        else df.limit(options.rows)
    )
    _write_or_show(head_df, options, n_shown=options.rows)


@_register_job(
    _required_option("--lines", "raw container output"),
    _required_option("--output", "a new folder"),
    _option("--application", "export only the application with this id"),
)
def export_application_log_files(spark: SparkSession, options: Options) -> None:
    """Export two files per application: a plain log and one with only the bracketed lines."""
    lines_df = spark.read.parquet(options.lines)
    export_application_logs(
        lines_df, options.output, application_id=options.application
    )


@_register_job(
    _LISTINGS_OPTION,
    _required_option("--lines", "raw container output"),
    _required_option("--full-output", "a new folder for all lines"),
    _required_option("--filtered-output", "a new folder for the bracketed log lines"),
)
def export_logs(spark: SparkSession, options: Options) -> None:
    """Export the container logs of each cluster's latest job."""
    listings_df = spark.read.parquet(options.listings)
    lines_df = spark.read.parquet(options.lines)
    export_container_logs(
        listings_df, lines_df, options.full_output, options.filtered_output
    )


@_register_job(
    _LISTINGS_OPTION,
    _required_option("--entries", "entries of the log service"),
    _required_option("--text", "what a message must contain"),
    _option(
        "--since", "ISO time; by default two hours ago", type=datetime.fromisoformat
    ),
    _UNTIL_OPTION,
    _option("--cluster", "search only this cluster"),
    _option("--label", "search only jobs with this label"),
    _OUTPUT_OPTION,
)
def search_logs(spark: SparkSession, options: Options) -> None:
    """Search the log entries of the latest job for each cluster and label."""
    matches_df = search_latest_jobs(
        spark.read.parquet(options.listings),
        spark.read.parquet(options.entries),
        options.text,
        *_resolve_time_range(options, 2 * HOUR),
        cluster=options.cluster,
        label=options.label,
    )
    _write_or_show(matches_df, options, "ts")


@_register_job(
    _required_option("--entries", "an export of the log service"),
    *_TABLE_OPTIONS,
    _RUNS_FOLDER_OPTION,
)
def archive_logs(spark: SparkSession, options: Options) -> None:
    """Append log entries to a table partitioned by day, skipping those already archived."""
    entries_df = spark.read.parquet(options.entries)
    table = _build_table(spark, options)
    n_added = archive_entries(entries_df, table, options.runs_folder)
    report_counters("archive_logs", {"entries_added": n_added})


@_register_job(
    _RESPONSES_OPTION,
    _option(
        "--metric-type",
        "by default the scheduler's messages",
        default=SCHEDULER_MESSAGES_METRIC,
    ),
    _option("--since", "ISO time; by default an hour ago", type=datetime.fromisoformat),
    _UNTIL_OPTION,
    _option("--batch", "list only this batch"),
    _option("--location", "list only this location"),
    _OUTPUT_OPTION,
)
def metric_points(spark: SparkSession, options: Options) -> None:
    """List the values of a metric in ascending order."""
    points_df = rank_metric_points(
        spark.read.parquet(options.responses),
        options.metric_type,
        *_resolve_time_range(options, HOUR),
        batch_id=options.batch,
        location=options.location,
    )
    _write_or_show(
        points_df, options, "response_id", "batch_id", "location", "value_rank"
    )


@_register_job(_RESPONSES_OPTION, _OUTPUT_OPTION)
def metric_values(spark: SparkSession, options: Options) -> None:
    """List metric values in ascending order from responses already filtered by the service."""
    values_df = extract_response_points(spark.read.parquet(options.responses))
    _write_or_show(values_df, options, "response_id", "series_no", "value_rank")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, sf_dir)`` functions in :mod:`sluiceway.queries`, by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "sf_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


@_register_job(
    _option(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    _required_option("--data", "the folder of Parquet datasets"),
    _OUTPUT_OPTION,
)
def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("sluiceway", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job, job_options in _REGISTERED_JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in job_options:
            subparser.add_argument(flag, **kwargs)
    options = parser.parse_args(argv)
    if "values" in options and (options.values is None) == (options.input is None):
        parser.error("give either --values or --input")
    logging.basicConfig(format=LOG_FORMAT)
    logging.getLogger("sluiceway").setLevel(logging.INFO)
    with closing_workspaces():
        options.job(build_session(f"sluiceway {options.job.__name__}"), options)


def _load_values(spark: SparkSession, options: Options, value_type: type) -> DataFrame:
    if options.input:
        return spark.read.parquet(options.input)
    return from_values(
        spark,
        map(value_type, options.values),
        "bigint" if value_type is int else "string",
    )


def _log(spark: SparkSession, options: Options) -> MessageLog:
    return StoredLog(spark, options.log_folder) if options.log_folder else EXECUTOR_LOG


def _get_cache_kwargs(options: Options) -> dict:
    return {"cache": options.cache, "storage_level": options.storage_level}


def _build_table(spark: SparkSession, options: Options) -> Table:
    return Table(spark, options.table, options.dataset_location)


def _schema(spark: SparkSession, options: Options) -> TableSchema:
    if options.schema is None:
        return NAME_AND_BODY
    return TableSchema.from_avro(Location(spark, options.schema).read_text())


def _build_incremental_load(spark: SparkSession, options: Options) -> IncrementalLoad:
    table = _build_table(spark, options)
    schema = _schema(spark, options)
    return IncrementalLoad(table, options.runs_folder, schema, _log(spark, options))


def _resolve_time_range(
    options: Options, lookback: timedelta
) -> tuple[datetime, datetime]:
    now = datetime.now(UTC)
    return options.since or now - lookback, options.until or now - MINUTE


def _write_or_show(
    df: DataFrame, options: Options, *sort_cols: str, n_shown: int = 100
) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        (df.orderBy(*sort_cols) if sort_cols else df).show(n_shown, truncate=200)
