"""Anomaly detection for metrics, using per-metric baselines fitted on historical batches.

Batches differ in size, so each point is normalized against its own series: its deviation from the
series median is divided by the series level (its typical magnitude). Historical batches provide the
expected range of these deviations in each phase of a run, and the expected range of levels. The
baselines use quantiles, so outliers in the training data do not widen the normal range.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    map_from_entries,
    nullifzero,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from sluiceway.functions.time import timestamp_literal, seconds_between
from sluiceway.monitoring.metrics import (
    SERIES_KEYS,
    compute_counter_rates,
    is_running_total,
    deduplicate_points,
)
from sluiceway.operators.groups import with_group_aggregates
from sluiceway.operators.lookup import Lookup
from sluiceway.workspace import Workspace

# Scores are robust z-scores: standard deviations of a normal distribution with the same quantiles.
POINT_THRESHOLD = 6.0
LEVEL_THRESHOLD = 4.0

_QUANTILES = [0.05, 0.5, 0.95]
_Z_SCORE_P95 = 1.645
_QUANTILE_ACCURACY = 2000

# Lower bound on the spread, as a fraction of the level, for metrics with near-constant history.
_MIN_SPREAD = 0.01
_ALL_PHASES = -1


def compute_series_features(fetches: DataFrame) -> DataFrame:
    """Return each point's ``signal`` and ``phase``, with its series' ``median`` and ``level``.

    The signal is a gauge's value or a cumulative counter's rate per second. Phases double in
    length: the first minute of a series, the next two, the next four and so on.
    """
    workspace = Workspace(fetches.sparkSession)
    gauges = deduplicate_points(fetches.where(~is_running_total())).select(
        *SERIES_KEYS, "end_time", "value"
    )
    rates = compute_counter_rates(fetches).select(
        *SERIES_KEYS, "end_time", "per_second"
    )
    signals = workspace.keep(gauges.union(rates).withColumnRenamed("value", "signal"))
    series_key = struct(*SERIES_KEYS)
    upper_quartile = percentile_approx(F.abs("signal"), 0.75, _QUANTILE_ACCURACY)
    level = coalesce(
        nullifzero(upper_quartile), nullifzero(F.max(F.abs("signal"))), lit(1)
    )
    series_stats = workspace.keep(
        signals.groupBy(series_key.alias("series")).agg(
            F.min("end_time").alias("started_at"),
            percentile_approx("signal", 0.5, _QUANTILE_ACCURACY).alias("median"),
            level.alias("level"),
        )
    )
    elapsed_minutes = seconds_between(col("started_at"), col("end_time")) / 60
    features = Lookup(series_stats, "series").matches(signals, series_key)
    return features.withColumn("phase", floor(log2(1 + elapsed_minutes)))


@dataclass(frozen=True)
class NormalCourse:
    """A baseline with one row per metric: quantiles of log ``levels`` and per-phase ``distances``."""

    metrics: DataFrame

    @staticmethod
    def fit(
        features: DataFrame, min_points: int = 200, min_series: int = 10
    ) -> "NormalCourse":
        """Fit the baseline on the output of :func:`compute_series_features`.

        A phase with fewer than ``min_points`` falls back to the metric's overall baseline. Levels
        are not scored for a metric with fewer than ``min_series``.
        """
        log_series_level = when(col("end_time") == col("started_at"), log("level"))
        is_overall = col("phase") == _ALL_PHASES
        has_enough_series = is_overall & (col("n_series") >= min_series)
        baselines = (
            features.withColumn("phase", explode(array("phase", lit(_ALL_PHASES))))
            .groupBy("metric_type", "phase")
            .agg(
                count("*").alias("n_points"),
                percentile_approx(
                    _relative_deviation(), _QUANTILES, _QUANTILE_ACCURACY
                ).alias("distances"),
                count(log_series_level).alias("n_series"),
                percentile_approx(
                    log_series_level, _QUANTILES, _QUANTILE_ACCURACY
                ).alias("levels"),
            )
            .where(is_overall | (col("n_points") >= min_points))
            .groupBy("metric_type")
            .agg(
                F.max(when(has_enough_series, col("levels"))).alias("levels"),
                collect_list(struct("phase", "distances")).alias("distances"),
            )
            .withColumn("distances", map_from_entries("distances"))
        )
        return NormalCourse(Workspace(features.sparkSession).keep(baselines))

    def score(self, features: DataFrame) -> DataFrame:
        """Return each point's ``expected`` value and ``score``, and its series' ``level_score``.

        A phase with too little training data falls back to the metric's overall baseline. Scores
        are null for a metric without history.
        """
        quantiles_by_phase = col("distances")
        quantiles = coalesce(
            try_element_at(quantiles_by_phase, col("phase")),
            quantiles_by_phase[_ALL_PHASES],
        )
        with_baseline = Lookup(self.metrics, "metric_type").enrich(
            features, col("metric_type")
        )
        return with_baseline.withColumn("usual", quantiles).select(
            *SERIES_KEYS,
            "end_time",
            "signal",
            (col("median") + col("usual")[1] * col("level")).alias("expected"),
            _anomaly_score(_relative_deviation(), col("usual")).alias("score"),
            _anomaly_score(log("level"), col("levels")).alias("level_score"),
        )


def backtest_anomaly_scores(
    fetches: DataFrame, train_cutoff: datetime, **fit_kwargs: int
) -> DataFrame:
    """Fit on points before ``train_cutoff`` and score the rest; ``point_flagged`` marks spikes.

    ``fit_kwargs`` (``min_points``, ``min_series``) are passed to :meth:`NormalCourse.fit`.
    """
    features = compute_series_features(fetches)
    is_train = col("end_time") < timestamp_literal(train_cutoff)
    scored = NormalCourse.fit(features.where(is_train), **fit_kwargs).score(
        features.where(~is_train)
    )
    return scored.withColumns(
        {
            "point_flagged": (F.abs("score") > POINT_THRESHOLD).eqNullSafe(True),
            "level_flagged": (F.abs("level_score") > LEVEL_THRESHOLD).eqNullSafe(True),
        }
    )


def flag_batches(scored: DataFrame) -> DataFrame:
    """Add ``batch_flagged``: whether any point or level of the point's batch is flagged."""
    is_anomalous = col("point_flagged") | col("level_flagged")
    return with_group_aggregates(
        scored, ["batch_id"], ["end_time"], batch_flagged=(F.max, is_anomalous)
    )


def summarize_anomalous_batches(scored: DataFrame) -> DataFrame:
    """Return one summary row for each batch and metric with a flagged point or level."""
    return (
        scored.groupBy("batch_id", "metric_type")
        .agg(
            count("*").alias("n_points"),
            count_if("point_flagged").alias("n_flagged"),
            F.min(when(col("point_flagged"), col("end_time"))).alias(
                "first_flagged_at"
            ),
            F.max(F.abs("score")).alias("max_score"),
            F.max("level_flagged").alias("level_flagged"),
        )
        .where((col("n_flagged") > 0) | col("level_flagged"))
    )


def _relative_deviation() -> Column:
    return (col("signal") - col("median")) / col("level")


def _anomaly_score(value: Column, quantiles: Column) -> Column:
    """Return the robust z-score of ``value``, using the spread on its side of the median."""
    lower, median, upper = (quantiles[index] for index in range(len(_QUANTILES)))
    spread = when(value >= median, upper - median).otherwise(median - lower)
    return (value - median) / greatest(spread / _Z_SCORE_P95, lit(_MIN_SPREAD))
