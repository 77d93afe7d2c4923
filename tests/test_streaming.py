"""Test streaming query restarts and recovery from mid-batch failures."""

import pytest
from sluiceway.sources.parquet import read_parquet_stream
from sluiceway.sources.tables import Table
from sluiceway.streaming.replay import replay
from sluiceway.streaming.runtime import STATE_SETTINGS, StreamRun
from tests.support import assert_same_rows, at


def test_table_append_is_idempotent_on_batch_retry(spark, workspace, tmp_path):
    table = Table(spark, f"{workspace.name}.t", f"{tmp_path}/dataset")

    def process_available_data():
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", "id bigint")
        StreamRun(f"{tmp_path}/checkpoint").append_to(
            stream_df, table
        ).awaitTermination()

    spark.range(5).write.parquet(f"{tmp_path}/inbox")
    process_available_data()
    # Simulate a crash: a missing checkpoint commit marker and orphan files from a failed attempt.
    for marker in tmp_path.glob("checkpoint/commits/*0*"):
        marker.unlink()
    spark.range(5).write.mode("append").parquet(table.location)
    process_available_data()
    assert table.read().count() == 5


def test_stream_with_trigger_interval_stays_active(spark, workspace):
    input_path = workspace.path("inbox")
    table = workspace.table("t")
    spark.range(2).write.parquet(input_path)
    run = StreamRun(workspace.path("checkpoint"), interval="200 milliseconds")
    query = run.append_to(read_parquet_stream(spark, input_path, "id bigint"), table)
    try:
        query.processAllAvailable()
        spark.range(2, 5).write.mode("append").parquet(input_path)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    stream_df = read_parquet_stream(spark, input_path, "id bigint")
    StreamRun(run.checkpoint).append_to(stream_df, table).awaitTermination()
    assert_same_rows(table.read(), [(number,) for number in range(5)])


def test_replay_runs_multiple_batches_and_restores_session_config(spark):
    batch_sizes = {}

    def record_batch_size(batch_df, batch_id):
        batch_sizes[batch_id.number] = batch_df.count()

    ids_df = spark.range(0, 30, numPartitions=2)
    replay(
        ids_df,
        lambda df, run: run.for_each_batch(df, record_batch_size, stateful=False),
    )
    assert batch_sizes == {0: 10, 1: 10, 2: 10}
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
