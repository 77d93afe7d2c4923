"""Row-level logging to executor logs or to a queryable dataset."""

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, pmod, when, xxhash64

from sluiceway.functions.text import as_text, concat_text
from sluiceway.operators.sharing import force_evaluation

ELEMENT_ID = "element_id"
TAP_LOGGER = "sluiceway.tap"

LOG_FORMAT = (
    "%(asctime)s [%(threadName)s] %(levelname)-5s %(name)s:%(lineno)d - %(message)s"
)
_STORED_LOG_SCHEMA = (
    "logged_at timestamp, level string, label string, element_id long, message string"
)
_SAMPLE_SLOTS = 1 << 40


class MessageLog(Protocol):
    """A sink for a job's log messages."""

    def write(self, rows: DataFrame, message: Column, label: str | None = None) -> None:
        """Eagerly log one INFO message per row. A null message is logged as ``null``."""


class ExecutorLog:
    """Logs each message on the executor processing the row. Task retries produce duplicates."""

    def write(self, rows: DataFrame, message: Column, label: str | None = None) -> None:
        messages_df = rows.select(message.alias("message"))
        force_evaluation(log_tap(messages_df, col("message")))


@dataclass(frozen=True)
class StoredLog:
    """Appends messages to a Parquet dataset, with the row's ``element_id`` if present.

    Suited to large inputs: it runs entirely in the JVM, and task retries do not duplicate messages.
    """

    spark: SparkSession
    path: str

    def write(self, rows: DataFrame, message: Column, label: str | None = None) -> None:
        element_id = col(ELEMENT_ID) if ELEMENT_ID in rows.columns else lit(None)
        entries_df = rows.select(
            current_timestamp().alias("logged_at"),
            lit("INFO").alias("level"),
            lit(label).cast("string").alias("label"),
            element_id.cast("bigint").alias(ELEMENT_ID),
            as_text(message).alias("message"),
        )
        entries_df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_STORED_LOG_SCHEMA).parquet(self.path)


EXECUTOR_LOG = ExecutorLog()


def tap_message(label: str, value: Column) -> Column:
    return concat_text(tap_prefix(label), value)


def tap_prefix(label: str) -> str:
    """Return the message prefix for a tap with the given label."""
    return f"[{label}] processing "


def log_tap(
    rows: DataFrame, message: Column, *, only: Column | None = None
) -> DataFrame:
    """Return the rows unchanged, logging ``message`` on the executors on every evaluation.

    A tap blocks predicate pushdown, so it sees every row even if most are filtered out downstream.
    If ``only`` is given, all rows are returned but only those matching the condition are logged.
    """
    text = as_text(message) if only is None else when(only, as_text(message))
    return rows.select("*", text.alias("_message")).mapInArrow(
        _log_message_batches, rows.schema
    )


def in_sample(element_id: Column, fraction: float, seed: int = 0) -> Column:
    """Return whether an element belongs to a deterministic, hash-based sample.

    Membership depends only on the ID and seed, so every tap and run selects the same elements.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    bucket = pmod(xxhash64(lit(seed), element_id), lit(_SAMPLE_SLOTS))
    return bucket < round(fraction * _SAMPLE_SLOTS)


@dataclass(frozen=True)
class SampledLog:
    """Forwards messages for sampled elements to ``log``, deduplicating repeated deliveries."""

    log: MessageLog
    fraction: float
    seed: int = 0

    def write(self, rows: DataFrame, message: Column, label: str | None = None) -> None:
        sampled_df = rows.where(in_sample(col(ELEMENT_ID), self.fraction, self.seed))
        messages_df = sampled_df.select(ELEMENT_ID, message.alias("message")).distinct()
        self.log.write(messages_df, col("message"), label)


def _log_message_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log and drop the trailing message column, using one log prefix and one write per batch."""
    formatter = logging.Formatter(LOG_FORMAT)
    for batch in batches:
        message_index = batch.num_columns - 1
        prefix = formatter.format(
            logging.LogRecord(TAP_LOGGER, logging.INFO, "", 0, "", (), None)
        )
        messages = batch.column(message_index).drop_null().cast(pa.binary())
        lines = pc.binary_join_element_wise(prefix.encode(), messages, b"\n", b"")
        _write_to_log(b"".join(lines.to_numpy(zero_copy_only=False)))
        yield batch.remove_column(message_index)


def _write_to_log(lines: bytes) -> None:
    sys.stderr.buffer.write(lines)
    sys.stderr.buffer.flush()
