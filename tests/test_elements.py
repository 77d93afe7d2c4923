"""Test row-level functions and approximate aggregates against plain Python on the same rows."""

import json
import tracemalloc
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from sluiceway.operators.sketches import estimate_distinct, estimate_frequent_values
from sluiceway.operators.user_functions import flat_map, for_each
from sluiceway.queries import basics, body_records, elements, metrics
from tests.support import assert_same_rows, read_dataset_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def records(small_data):
    """Return a (delivery_id, name, body, decoded body) tuple for each record."""
    return [
        (
            row["delivery_id"],
            row["name"],
            body,
            None if body is None else body.decode(errors="replace"),
        )
        for row in read_dataset_rows(small_data, "body_records")
        for body in [row["body"]]
    ]


def test_decodes_bodies_as_text(spark, small_data, records):
    expected = [
        (n, None if b is None else b.hex().upper(), text) for _, n, b, text in records
    ]
    assert_same_rows(body_records.job_table_query(spark, small_data), expected)
    assert_same_rows(
        basics.decoded_bodies(spark, small_data), [(r[0], r[3]) for r in records]
    )


def test_rendered_records_round_trip(spark, small_data, records):
    def join_fields(*fields):
        return ",".join("null" if field is None else field for field in fields)

    rendered = rows_of(body_records.render_records(spark, small_data))
    assert_same_rows(
        [(delivery_id, text, json.loads(line)) for delivery_id, text, line in rendered],
        [
            (delivery_id, join_fields(name, text), (name, text))
            for delivery_id, name, _, text in records
        ],
    )


def test_routes_bodies_to_tables_by_content_type(spark, small_data, records):
    def build_expected_row(delivery_id, name, body, text):
        if name is None or body is None:
            return "invalid", delivery_id, name, None if body is None else len(body)
        content_type = (
            "empty" if not body else "text" if text.encode() == body else "binary"
        )
        return (
            content_type,
            delivery_id,
            name,
            len(text if content_type == "text" else body),
        )

    expected = [build_expected_row(*record) for record in records]
    assert_same_rows(body_records.route_bodies_to_tables(spark, small_data), expected)


def test_body_checksums_match_adler32(spark, small_data, records):
    expected = [
        (
            delivery_id,
            name,
            *((None, None) if body is None else (len(body), zlib.adler32(body))),
        )
        for delivery_id, name, body, _ in records
    ]
    assert_same_rows(elements.body_checksums(spark, small_data), expected)


def test_for_each_processes_every_row(spark):
    total = spark.sparkContext.accumulator(0)
    for_each(spark.range(101), lambda row_id: total.add(row_id), ["id"])
    assert total.value == 5050


def test_flat_map_uses_bounded_memory_for_large_rows(spark):
    n_rows = 2000

    def uppercase_and_trace_memory(row_id, text):
        if row_id == 0:
            # Trigger Arrow's lazy imports first to exclude them from the memory measurement.
            pa.array([text]).take([0])
            tracemalloc.start()
        yield text.upper(), tracemalloc.get_traced_memory()[1]
        if row_id == n_rows - 1:
            tracemalloc.stop()

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id", "rpad(string(id), if(id = 777, 1000000, 50000), 'x') AS text"
    )
    columns = ["id", "text"]
    result_df = flat_map(
        texts_df,
        uppercase_and_trace_memory,
        "loud string, peak long",
        inputs=columns,
        keep=columns,
    )
    rows = rows_of(result_df.selectExpr("id", "loud = upper(text)", "peak"))
    assert [row[:2] for row in rows] == [(row_id, True) for row_id in range(n_rows)]
    assert max(peak for *_, peak in rows) < 16 << 20


def test_distinct_estimates_are_within_tolerance(spark, small_data):
    rows_by_day = defaultdict(list)
    for row in read_dataset_rows(small_data, "body_records"):
        if row["name"] is not None and row["body"] is not None:
            for day in (row["produced_at"].date(), None):
                rows_by_day[day].append((row["name"], row["body"]))
    estimates = rows_of(body_records.approx_distinct_names(spark, small_data))
    assert len(estimates) == len(rows_by_day)
    for day, n_rows, *approx_counts in estimates:
        assert n_rows == len(rows_by_day[day])
        assert approx_counts == pytest.approx(
            [len(dict(rows_by_day[day])), len(set(rows_by_day[day]))], rel=0.05, abs=2
        )


def test_overall_distinct_estimate_deduplicates_across_groups(spark):
    df = (
        spark.range(600_000)
        .select(col("id") % 7, col("id") % 200_000)
        .toDF("day", "name")
    )
    overall = estimate_distinct(df, "day", names=["name"]).where("day IS NULL").first()
    assert overall.names == pytest.approx(200_000, rel=0.05)


def test_detects_heavy_hitters(spark, small_data):
    counts = Counter(row["value"] for row in read_dataset_rows(small_data, "word_feed"))
    del counts[None]
    total = counts.total()
    reported = rows_of(elements.heavy_hitter_values(spark, small_data))
    assert {value for value, n in counts.items() if n >= 0.005 * total} <= {
        r[0] for r in reported
    }
    for value, estimate, n_total in reported:
        assert n_total == total
        assert counts[value] >= 0.0025 * total >= abs(estimate - counts[value])


def test_detects_heavy_hitter_at_threshold_in_long_tailed_data(spark):
    id_col = col("id")
    value = (
        when(id_col % 200 == 0, "żółć")
        .when(id_col % 500 == 1, "")
        .otherwise(F.hex(id_col))
    )
    ((heavy_hitter, estimate, n_total),) = rows_of(
        estimate_frequent_values(spark.range(400_000), value, 0.005)
    )
    assert (heavy_hitter, n_total) == ("żółć", 400_000)
    assert estimate == pytest.approx(2000, abs=200)


def test_quantile_ranks_are_within_one_percent(spark, small_data):
    groups = defaultdict(list)
    for metric, _, _, location, _, value, _ in run_sql(
        small_data, metrics.DEDUPLICATED_POINTS_SQL
    )[1]:
        groups[metric, location].append(value)
    quantiles = rows_of(metrics.approx_metric_quantiles(spark, small_data))
    assert len(quantiles) == 3 * len(groups)
    for metric, location, percentile, n_points, value in quantiles:
        values = sorted(groups[metric, location])
        assert n_points == len(values) and value in values
        assert 100 * bisect_left(values, value) <= (percentile + 1) * n_points
        assert 100 * bisect_right(values, value) >= (percentile - 1) * n_points
