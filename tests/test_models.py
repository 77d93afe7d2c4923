"""Test model accuracy on held-out data and detection of injected patterns.

The log messages and metrics built here are synthetic test data.
"""

import math
import random
import statistics
import string

import pytest
from pyspark.sql.functions import col, when

from sluiceway.functions.time import HOUR, timestamp_literal
from sluiceway.models import run_outcomes
from sluiceway.queries import log_entries, metrics, runs
from sluiceway.queries.calendar import HISTORY_END
from sluiceway.queries.datasets import read_dataset
from tests.support import assert_same_rows, at, data_folder, rows_of, run_sql


def test_duration_model_beats_median_baseline(spark, small_data):
    def mean_log_error(pairs):
        return statistics.mean(
            abs(math.log(predicted / actual)) for actual, predicted in pairs
        )

    jobs_df = run_outcomes.get_successful_jobs(
        read_dataset(spark, small_data, "job_listings")
    )
    train_rows = rows_of(
        jobs_df.where(col("submitted_at") < timestamp_literal(HISTORY_END)).select(
            "actual_seconds"
        )
    )
    median = statistics.median(seconds for (seconds,) in train_rows)
    predictions = [
        row[1:] for row in rows_of(runs.run_duration_model(spark, small_data))
    ]
    assert len(predictions) == jobs_df.count() - len(train_rows)
    assert mean_log_error(predictions) <= 0.7 * mean_log_error(
        (actual, median) for actual, _ in predictions
    )


def test_failure_model_meets_auc_threshold(spark):
    predictions = rows_of(runs.run_failure_model(spark, data_folder("sf0.1")))
    assert all(0 <= risk <= 1 for _, _, risk in predictions)
    failed_risks, done_risks = (
        [risk for _, outcome, risk in predictions if outcome == label]
        for label in (True, False)
    )
    auc = statistics.mean(
        (a > b) + (a == b) / 2 for a in failed_risks for b in done_risks
    )
    assert auc >= 0.75


def test_future_outcomes_do_not_leak_into_risk_scores(spark, small_data):
    listings_df, entries_df = (
        read_dataset(spark, small_data, name)
        for name in ("job_listings", "log_entries")
    )
    is_future_success = (col("submitted_at") >= timestamp_literal(HISTORY_END)) & (
        col("state") == "DONE"
    )
    relabeled_df = listings_df.withColumn(
        "state", when(is_future_success, "ERROR").otherwise(col("state"))
    )
    baseline_risks, relabeled_risks = (
        dict(
            rows_of(
                run_outcomes.backtest_failures(df, entries_df, HISTORY_END).drop(
                    "failed"
                )
            )
        )
        for df in (listings_df, relabeled_df)
    )
    assert relabeled_risks == pytest.approx(baseline_risks, abs=1e-9)


def test_future_durations_do_not_leak_into_predictions(spark, small_data):
    listings_df = read_dataset(spark, small_data, "job_listings")
    start = col("state_start")
    is_future = col("submitted_at") >= timestamp_literal(HISTORY_END)
    delayed_df = listings_df.withColumn(
        "state_start", when(is_future, start + HOUR).otherwise(start)
    )
    baseline, perturbed = (
        dict(
            rows_of(
                run_outcomes.backtest_durations(df, HISTORY_END).drop("actual_seconds")
            )
        )
        for df in (listings_df, delayed_df)
    )
    assert {job_id: perturbed[job_id] for job_id in baseline} == pytest.approx(baseline)


def test_anomaly_queries_are_consistent_and_flag_few_points(spark, small_data):
    points = metrics.metric_anomaly_model(spark, small_data).collect()
    flagged = [row for row in points if row.point_flagged or row.level_flagged]
    assert 0 < sum(row.point_flagged for row in points) < 0.05 * len(points)
    assert {row.batch_id for row in points if row.batch_flagged} == {
        r.batch_id for r in flagged
    }
    batches = metrics.metric_anomalous_batches(spark, small_data).collect()
    assert {row[:2] for row in batches} == {
        (row.batch_id, row.metric_type) for row in flagged
    }
    assert sum(row.n_flagged for row in batches) == sum(
        row.point_flagged for row in points
    )


def test_template_mining_counts_each_entry_once_per_job_name(spark, small_data):
    templates_df = log_entries.log_template_mining(spark, small_data)
    _, expected = run_sql(
        small_data,
        f"""SELECT job_name, count(DISTINCT entry_id) FROM log_entries
        LEFT JOIN {runs.CURRENT_JOBS} USING (job_id) WHERE message IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(templates_df.groupBy("job_name").sum("n_entries"), expected)
    assert 10 < templates_df.select("template_id").distinct().count() < 100
