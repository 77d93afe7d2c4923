"""Load unvalidated rows, quarantining invalid ones instead of dropping them."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, when

from sluiceway.functions.text import is_utf8
from sluiceway.operators.conform import conform, enforce_modes, violations
from sluiceway.operators.counters import report_counters
from sluiceway.operators.routing import route_first
from sluiceway.operators.sharing import shared
from sluiceway.schemas.table_schema import TableSchema
from sluiceway.sources.tables import Table

TEXT_BODIES = "text"


def load_complete_rows(
    df: DataFrame, required: Sequence[str], table: Table, quarantine: Table
) -> dict[str, int]:
    """Append rows whose ``required`` columns are all non-null, and quarantine the rest unchanged.

    Quarantined rows get a ``reason`` of ``missing_<column>``, for the first null required column.
    """
    is_complete = reduce(and_, (col(name).isNotNull() for name in required))
    reason = coalesce(
        *(when(col(name).isNull(), f"missing_{name}") for name in required)
    )
    counters = {
        "rows_refused": quarantine.append(
            df.where(~is_complete).withColumn("reason", reason)
        ),
        "rows_loaded": table.append(df.where(is_complete)),
    }
    report_counters("load_complete_rows", counters)
    return counters


def load_conformed(
    df: DataFrame, schema: TableSchema, table: Table, quarantine: Table | None = None
) -> dict[str, int]:
    """Conform and append the rows that satisfy the schema's field modes.

    Invalid rows go to ``quarantine`` unchanged, with the failing field paths in ``violations``.
    Without a quarantine table, any invalid row fails the load and nothing is appended.
    """
    if quarantine is None:
        valid_df = enforce_modes(df, schema)
        n_rejected = 0
    else:
        checked_df = df.withColumn("violations", violations(df, schema))
        valid_df = checked_df.where(col("violations") == "")
        n_rejected = quarantine.append(checked_df.where(col("violations") != ""))
    counters = {
        "rows_refused": n_rejected,
        "rows_loaded": table.append(conform(valid_df, schema)),
    }
    report_counters("load_conformed", counters)
    return counters


def route_bodies(
    records: DataFrame, get_table: Callable[[str], Table], *, cache: bool = True
) -> dict[str, int]:
    """Append each record to the table for its ``body`` category, and return row counts per table.

    The categories are ``invalid`` (null name or body), ``empty``, ``text`` (valid UTF-8, stored as
    a string) and ``binary``. Without ``cache``, the input is read once per category.
    """
    name, body = col("name"), col("body")
    conditions = {
        "invalid": name.isNull() | body.isNull(),
        "empty": length(body) == 0,
        TEXT_BODIES: is_utf8(body),
    }
    with shared(records, cache=cache):
        outputs = dict(route_first(records, conditions, otherwise="binary"))
        outputs[TEXT_BODIES] = outputs[TEXT_BODIES].withColumn(
            "body", body.cast("string")
        )
        counters = {tag: get_table(tag).append(df) for tag, df in outputs.items()}
    report_counters("route_bodies", counters)
    return counters
