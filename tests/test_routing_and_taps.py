import logging
import math
import tempfile

import pyarrow as pa
import pytest
from pyspark import StorageLevel, TaskContext
from pyspark.sql.functions import col, lit

from sluiceway.operators import taps
from sluiceway.operators.routing import route
from sluiceway.operators.sharing import parse_storage_level
from sluiceway.operators.user_functions import flat_map
from sluiceway.plans import parity
from sluiceway.plans.echo import log_values
from sluiceway.queries import basics, routing
from sluiceway.sources.text import read_lines
from tests.support import assert_same_rows, rows_of, run_sql


def values_by_tag(outputs):
    return {tag: {row.value for row in df.collect()} for tag, df in outputs.items()}


def test_route_rejects_duplicate_tags(spark):
    numbers_df = spark.range(1)
    always_true = lit(True)
    with pytest.raises(ValueError, match="'a' is given twice"):
        route(numbers_df, [("a", always_true), ("a", always_true)])
    with pytest.raises(ValueError, match="'a' is given twice"):
        route(numbers_df, {"a": always_true}, unmatched="a")


def test_task_retries_do_not_duplicate_lines_or_inflate_counters(spark, workspace):
    def fail_on_first_attempt(value):
        if value == 29_999 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        yield (value,)

    ids_df = spark.range(0, 30_000, numPartitions=1)
    numbers_df = flat_map(ids_df, fail_on_first_attempt, "value bigint", inputs=["id"])
    counters = parity.route_to_files(
        numbers_df, workspace.path("even"), workspace.path("odd")
    )
    assert counters == {"even_numbers_count": 15_000, "odd_numbers_count": 15_000}
    assert read_lines(spark, workspace.path("odd")).count() == 15_000


def test_parse_storage_level_uses_jvm_names():
    assert parse_storage_level("MEMORY_AND_DISK_SER") == StorageLevel.MEMORY_AND_DISK
    with pytest.raises(ValueError):
        parse_storage_level("SOMEWHERE")


def test_literal_values_are_logged_at_info_level(spark, workspace):
    log_values(spark, ["hello", "%s"], workspace.log())
    assert_same_rows(
        workspace.log().read().select("level", "message"),
        [("INFO", "hello"), ("INFO", "%s")],
    )


def test_tap_logs_one_line_per_non_null_message(capfd):
    batch = pa.record_batch({"value": [1, 2, 3], "message": ["%s {}", None, ""]})
    (output_batch,) = taps._log_message_batches(iter([batch]))
    lines = [
        line for line in capfd.readouterr().err.splitlines() if taps.TAP_LOGGER in line
    ]
    assert [line.partition(" - ")[2] for line in lines] == ["%s {}", ""]
    assert all("] INFO  " in line for line in lines)
    assert output_batch == batch.select(["value"])


def test_tasks_log_every_row(spark, small_data, tmp_path, monkeypatch):
    def write_to_file(lines):
        with tempfile.NamedTemporaryFile(dir=tmp_path, delete=False) as file:
            file.write(lines)

    monkeypatch.setattr(taps, "_write_to_log", write_to_file)
    numbers = rows_of(basics.tapped_numbers(spark, small_data))
    taps.EXECUTOR_LOG.write(spark.range(2), col("id"))
    lines = [
        line for path in tmp_path.iterdir() for line in path.read_text().splitlines()
    ]
    tap_messages = [
        f"[LogAllLabel] processing {'null' if n is None else n}" for _, n in numbers
    ]
    assert sorted(line.partition(" - ")[2] for line in lines) == sorted(
        [*tap_messages, "0", "1"]
    )


def test_sampled_tap_logs_same_elements_in_all_branches(spark, small_data):
    sampled_rows = rows_of(routing.sampled_log_tap(spark, small_data))
    _, all_rows = run_sql(small_data, routing.TAP_MESSAGES_SQL)
    sampled_ids = {row[1] for row in sampled_rows}
    n_ids = len({row[1] for row in all_rows})
    assert abs(len(sampled_ids) - routing.SAMPLE_FRACTION * n_ids) <= 1 + math.sqrt(
        n_ids
    )
    assert_same_rows(
        sampled_rows,
        {(label, n, text) for label, n, _, text in all_rows if n in sampled_ids},
    )


def test_sampling_is_independent_of_partitioning(spark):
    ids_df = spark.range(1000)
    is_sampled = taps.in_sample(col("id"), 0.1)
    assert_same_rows(
        ids_df.where(is_sampled), rows_of(ids_df.repartition(7).where(is_sampled))
    )
