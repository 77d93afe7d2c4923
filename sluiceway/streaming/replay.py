"""Replay stored rows through a streaming job to backfill its output or test restart recovery."""

from collections.abc import Callable, Sequence
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from sluiceway.sources.filesystem import Location
from sluiceway.sources.parquet import read_parquet_stream
from sluiceway.streaming.runtime import StreamRun
from sluiceway.workspace import Workspace

StreamJob = Callable[[DataFrame, StreamRun], StreamingQuery]


def replay(
    df: DataFrame, job: StreamJob, batches_per_run: Sequence[int] = (2, 1)
) -> None:
    """Stream every row of ``df``, unchanged, to ``job`` in several micro-batches.

    The job stops after each run and restarts from its checkpoint for the next. Rows are assigned
    to batches round-robin, so the job sees out-of-order data and duplicates across batches.
    """
    spark = df.sparkSession
    workspace = Workspace(spark)
    staging_dir = workspace.path("dealt")
    input_dir = workspace.path("inbox")
    batch_col = monotonically_increasing_id() % sum(batches_per_run)
    df.withColumn("turn", batch_col).write.partitionBy("turn").parquet(staging_dir)
    Location(spark, input_dir).make_folder()

    def publish_batch(index: int) -> int:
        batch_dir = f"{staging_dir}/turn={index}"
        if n_files := Location(spark, f"{batch_dir}/part-*").count_matches():
            Location(spark, batch_dir).move_to(f"{input_dir}/{index}")
        else:
            df.limit(0).write.parquet(f"{input_dir}/{index}")
        return max(n_files, 1)

    run = StreamRun(
        workspace.path("run"), state_partitions=spark.sparkContext.defaultParallelism
    )
    batch_indices = count()
    for n_batches in batches_per_run:
        files_per_batch = max(
            publish_batch(index) for index in islice(batch_indices, n_batches)
        )
        job(
            read_parquet_stream(spark, input_dir, df.schema, files_per_batch), run
        ).awaitTermination()
