import json

import pytest
from pyspark.errors import AnalysisException

from sluiceway.cli import main
from sluiceway.monitoring.log_export import read_container_logs
from sluiceway.queries import log_entries, metrics
from tests.support import assert_matches_sql, assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    main(command.split())


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(output_dir.rglob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    "command",
    [
        "load-avro --input x",
        "route-to-files --values 1 --even-output x",
        "log-values",
        "query x --data x",
    ],
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit):
        run(command)


@pytest.mark.parametrize(
    "command, message",
    [
        ("log-values --values hello there", "there"),
        ("enrich --values -4 --pairs 0=x=y", "processing -4x=y"),
        (
            "route-and-log --values 1 --cache --storage-level MEMORY_AND_DISK_SER",
            "odd_numbers_count=1",
        ),
        ("fan-out --values 1 2 --no-cache", "[LogEvenLabel] processing 2"),
    ],
)
def test_jobs_log_expected_messages(spark, tmp_path, command, message):
    run(f"{command} --log-folder {tmp_path}")
    assert message in {
        row.message for row in spark.read.parquet(str(tmp_path)).collect()
    }


def test_route_to_files_splits_even_and_odd_values(tmp_path):
    run(
        f"route-to-files --values 1 -1 2 --even-output {tmp_path}/e --odd-output {tmp_path}/o"
    )
    assert (read_output_lines(tmp_path / "e"), read_output_lines(tmp_path / "o")) == (
        ["2"],
        ["1"],
    )


def test_archive_logs_is_idempotent(spark, small_data, tmp_path):
    options = f"--table archived.entries --runs-folder {tmp_path}"
    for _ in range(2):
        run(f"archive-logs --entries {small_data}/log_entries.parquet {options}")
    archived_df = spark.table("archived.entries").drop("log_day", "load_run")
    assert_matches_sql(archived_df, small_data, "SELECT DISTINCT * FROM log_entries")


@pytest.mark.parametrize("kind", ["", "--registry"])
def test_export_schemas_fails_on_missing_input(tmp_path, kind):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(f"export-schemas --input {tmp_path}/missing {kind} --output {tmp_path}/out")


def test_export_logs_sorts_by_container_and_line(spark, small_data, tmp_path):
    run(
        f"export-logs --listings {small_data}/job_listings.parquet"
        f" --lines {small_data}/container_lines.parquet"
        f" --full-output {tmp_path}/full --filtered-output {tmp_path}/filtered"
    )
    for name in ("filtered", "full"):
        fields = (line.split("\t") for line in read_output_lines(tmp_path / name))
        sort_keys = [
            (application, container, int(n)) for application, container, n, *_ in fields
        ]
        assert sort_keys and sort_keys == sorted(sort_keys)
    _, lines = run_sql(small_data, "SELECT DISTINCT * FROM container_lines")
    exported_app_ids = {sort_key[0] for sort_key in sort_keys}
    expected = [line for line in lines if line[0] in exported_app_ids]
    assert_same_rows(read_container_logs(spark, f"{tmp_path}/full"), expected)


def test_search_logs_filters_by_cluster_and_label(spark, small_data, tmp_path):
    cluster, label, *_ = min(run_sql(small_data, log_entries.LATEST_JOB_ENTRIES_SQL)[1])
    run(
        f"search-logs --listings {small_data}/job_listings.parquet --text processing"
        f" --entries {small_data}/log_entries.parquet --cluster {cluster} --label {label}"
        f" --since 2025-03-07T22:00 --until 2025-03-08T00:59+01:00 --output {tmp_path}/found"
    )
    sql = (
        f"FROM ({log_entries.LATEST_JOB_ENTRIES_SQL}) WHERE cluster_name = '{cluster}'"
    )
    result_df = spark.read.parquet(f"{tmp_path}/found")
    assert_matches_sql(result_df, small_data, f"{sql} AND job_name = '{label}'")


def test_metric_points_filters_by_batch(spark, small_data, tmp_path):
    batch = max(
        row[1] or "" for row in run_sql(small_data, metrics.RANKED_POINTS_SQL)[1]
    )
    run(
        f"metric-points --responses {small_data}/metric_responses.parquet --batch {batch}"
        f" --since 2025-03-07T23:00Z --until 2025-03-07T23:59Z --output {tmp_path}/points"
    )
    sql = f"FROM ({metrics.RANKED_POINTS_SQL}) WHERE batch_id = '{batch}'"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/points"), small_data, sql)


def test_runs_builtin_query(small_data, capsys):
    run(f"query counter_report --data {small_data}")
    assert "even_numbers_count=" in capsys.readouterr().out


def test_exports_application_logs_and_metric_values(spark, small_data, tmp_path):
    ((application,),) = run_sql(
        small_data, "SELECT min(application_id) FROM container_lines"
    )[1]
    run(
        f"export-application-log-files --lines {small_data}/container_lines.parquet"
        f" --application {application} --output {tmp_path}/logs"
    )
    suffixes = {
        path.name.removeprefix(application) for path in (tmp_path / "logs").iterdir()
    }
    assert suffixes == {".log.txt", "-filtered.log.txt"}
    run(
        f"metric-values --responses {small_data}/metric_responses.parquet --output {tmp_path}/v"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/v"), small_data, metrics.RESPONSE_VALUES_SQL
    )
