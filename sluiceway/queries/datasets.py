"""Input datasets for the built-in queries, each stored as ``NAME.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.parquet import read_parquet

DATASET_SCHEMAS = {
    "word_feed": "element_id bigint, value string",
    "number_feed": "element_id bigint, value int, emitted_at timestamp",
    "side_pairs": "view_name string, pair_key int, pair_value string",
    "avro_files": "file_path string, modified_at timestamp, content binary",
    "body_records": "delivery_id bigint, produced_at timestamp, name string, body binary",
    "typed_records": """
        record_id bigint, title string, quantity int, ratio float, active boolean, day_number int,
        created_millis bigint, updated_micros bigint, clock_millis int, clock_micros bigint,
        amount_bytes binary, code struct<member0: int, member1: string>, tags array<string>,
        grid array<array<int>>, origin struct<site: string, spot: struct<rack: int, height: float>>,
        readings array<struct<sensor: string, reading: int>>""",
    "schema_files": "schema_id bigint, subject string, revision int, schema_text string",
    "job_listings": """
        job_id string, listed_at timestamp, cluster_name string, job_name string, state string,
        state_start timestamp, submitted_at timestamp, args array<string>,
        tracking_urls array<string>, retry_of string""",
    "log_entries": """
        entry_id bigint, ts timestamp, received_at timestamp, resource_type string,
        cluster_name string, job_id string, log_name string, severity string, message string""",
    "container_lines": """
        application_id string, container_id string, line_no bigint, line_text string""",
    "metric_series": """
        fetch_id bigint, fetched_at timestamp, metric_type string, resource_type string,
        batch_id string, location string,
        points array<struct<end_time: timestamp, value: double>>""",
    "metric_responses": "response_id bigint, fetched_at timestamp, response_text string",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, *, costly: bool = False
) -> DataFrame:
    """Read a single- or multi-file dataset. Set ``costly`` if per-row processing is expensive."""
    return read_parquet(
        spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name], costly=costly
    )
