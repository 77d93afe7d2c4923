from datetime import date, timedelta
from decimal import Decimal

import pytest

from sluiceway.functions.time import EPOCH
from sluiceway.queries import basics, typed_records
from tests.support import assert_same_rows, read_dataset_rows, rows_of, run_sql

CODES_TYPE = "array<struct<member0: int, member1: string>>"
NESTED_COLUMNS = f"rows array<array<struct<day: int, codes: {CODES_TYPE}>>>"


def test_logical_type_conversions_match_python_reference(spark, small_data):
    def to_timestamp(**epoch_offset):
        try:
            return EPOCH + timedelta(**epoch_offset)
        except (TypeError, OverflowError):
            return None

    def build_expected_row(row):
        day = to_timestamp(days=row["day_number"])
        unscaled = row["amount_bytes"] or None
        unscaled = unscaled and int.from_bytes(unscaled, signed=True)
        return (
            row["record_id"],
            day and day.date(),
            to_timestamp(milliseconds=row["created_millis"]),
            to_timestamp(microseconds=row["updated_micros"]),
            row["clock_micros"],
            (
                None
                if unscaled is None or abs(unscaled) >= 10**12
                else Decimal(unscaled) / 100
            ),
        )

    loaded_df = typed_records.load_logical_types(spark, small_data)
    assert_same_rows(
        loaded_df,
        map(build_expected_row, read_dataset_rows(small_data, "typed_records")),
    )
    assert loaded_df.schema["clock_micros"].metadata["type"] == "TIME"


def test_created_table_uses_schema_types_and_modes(spark, small_data):
    columns = {
        name: rest
        for name, *rest in rows_of(basics.created_table_columns(spark, small_data))
    }
    _, validation_results = run_sql(small_data, typed_records.MODE_VIOLATIONS_SQL)
    n_accepted = sum(accepted for _, accepted, _ in validation_results)
    assert columns["quantity"] == ["INTEGER", "REQUIRED", n_accepted]
    assert columns["readings"] == ["RECORD", "REPEATED", n_accepted]
    assert columns["amount_bytes"][:2] == ["NUMERIC", "NULLABLE"]
