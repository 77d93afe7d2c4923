"""Streaming ingestion of Avro files from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluiceway.plans.incremental_load import IncrementalLoad
from sluiceway.sources.landing import finished_avro_files
from sluiceway.streaming.runtime import StreamRun


def load_arriving_files(
    files: DataFrame, run: StreamRun, load: IncrementalLoad
) -> StreamingQuery:
    """Append each new ``*.avro`` file exactly once, running ``load`` once per micro-batch.

    Unloadable files are logged and recorded in the load history without failing the stream.
    """
    return run.for_each_batch(
        finished_avro_files(files), load.load_batch, stateful=False
    )
