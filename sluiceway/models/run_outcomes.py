"""Predict job duration and failure risk from historical runs.

Both models are fitted with MLlib on sparse feature vectors of the job settings. The result is a
table of named weights that can be inspected, stored, and applied with a join.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    log,
    log1p,
    zeroifnull,
)

from sluiceway.functions.text import concat_text
from sluiceway.functions.time import (
    MINUTE,
    timestamp_literal,
    micros,
    micros_between,
    seconds_between,
)
from sluiceway.monitoring.log_search import ERROR, WARNING
from sluiceway.monitoring.runs import (
    CLUSTER_AND_LABEL,
    DONE,
    FAILED,
    get_current_job_states,
)
from sluiceway.operators.lookup import Lookup
from sluiceway.sources.literals import from_rows
from sluiceway.workspace import Workspace

EARLY_LOG_WINDOW = 5 * MINUTE

# L2 regularization strength. It is divided by the job count, so it weakens with more training data.
_DURATION_L2_PENALTY = 2.0
_FAILURE_L2_PENALTY = 5.0

_SOLVER_PARAMS = {"standardization": False, "maxIter": 100, "tol": 1e-5}
_WEIGHT_DIGITS = 6
_JOB_COLUMNS = [*CLUSTER_AND_LABEL, "args", "state", "state_start", "submitted_at"]
EARLY_LOG_FEATURES = ["is_retry", "log_entries", "log_warnings", "warning_share"]

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModelWeights:
    """Linear model weights for setting tokens (``settings``) and numeric features (``signs``)."""

    intercept: float
    settings: DataFrame
    signs: dict[str, float]

    def applied_to(self, jobs: DataFrame) -> DataFrame:
        """Add ``total``, the linear predictor per ``job_id``. Unseen settings have zero weight."""
        tokens = jobs.select("job_id", explode("settings").alias("word"))
        # Sum as decimals so the result does not depend on row order.
        weight_sum = F.sum(col("weight").cast(f"decimal(18, {_WEIGHT_DIGITS})")).cast(
            "double"
        )
        weighted_tokens = Lookup(self.settings, "word").matches(tokens, col("word"))
        setting_totals = weighted_tokens.groupBy("job_id").agg(
            weight_sum.alias("total")
        )
        numeric_total = sum(col(name) * weight for name, weight in self.signs.items())
        total = zeroifnull("total") + self.intercept + numeric_total
        return jobs.join(setting_totals, "job_id", "left").withColumn("total", total)


def settings() -> Column:
    """Return a job's submit-time settings (cluster, label and arguments) as distinct tokens."""
    prefixed_tokens = array(
        concat_text("cluster=", col("cluster_name")),
        concat_text("label=", col("job_name")),
    )
    return array_compact(array_union(prefixed_tokens, coalesce("args", array())))


def get_successful_jobs(listings: DataFrame) -> DataFrame:
    """Return the ``settings`` and ``actual_seconds`` of successful jobs with a positive duration."""
    duration = seconds_between(col("submitted_at"), col("state_start"))
    return (
        get_current_job_states(listings, *_JOB_COLUMNS)
        .where((col("state") == DONE) & (duration > 0))
        .select(
            "job_id",
            "submitted_at",
            settings().alias("settings"),
            duration.alias("actual_seconds"),
        )
    )


def fit_duration_model(jobs: DataFrame) -> LinearModelWeights:
    """Fit a ridge regression on log duration, so each setting has a multiplicative effect."""
    regression = LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS)
    return _fit_linear_model(
        regression, _DURATION_L2_PENALTY, jobs, log("actual_seconds"), signs=[]
    )


def predict_durations(jobs: DataFrame, weights: LinearModelWeights) -> DataFrame:
    """Add ``predicted_seconds``, the predicted duration of each job."""
    return (
        weights.applied_to(jobs)
        .withColumn("predicted_seconds", exp("total"))
        .drop("total")
    )


def backtest_durations(listings: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on jobs submitted before ``train_cutoff`` and predict durations for the rest."""
    train_jobs, test_jobs = _split_by_submit_time(
        get_successful_jobs(listings), train_cutoff
    )
    predictions = predict_durations(test_jobs, fit_duration_model(train_jobs))
    return predictions.select("job_id", "actual_seconds", "predicted_seconds")


def build_failure_features(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``failed`` label, settings and early log features of successful and failed jobs.

    Error entries are excluded to avoid target leakage.
    """
    state = col("state")
    severity = col("severity")
    jobs = Workspace(listings.sparkSession).keep(
        get_current_job_states(listings, *_JOB_COLUMNS, "retry_of")
        .where(state.isin(DONE, FAILED))
        .select(
            "job_id",
            "submitted_at",
            (state == FAILED).alias("failed"),
            settings().alias("settings"),
            col("retry_of").isNotNull().cast("double").alias("is_retry"),
        )
    )
    non_error_entries = entries.where(severity != ERROR).select(
        "entry_id", "job_id", "ts", severity
    )
    early_entries = (
        Lookup(jobs.select("job_id", "submitted_at"), "job_id")
        .matches(non_error_entries, col("job_id"))
        .where(
            micros_between(col("submitted_at"), col("ts")) <= micros(EARLY_LOG_WINDOW)
        )
        .select("entry_id", "job_id", (severity == WARNING).alias("is_warning"))
        .distinct()
    )
    log_features = early_entries.groupBy("job_id").agg(
        log1p(count("*")).alias("log_entries"),
        log1p(count_if("is_warning")).alias("log_warnings"),
        (count_if("is_warning") / count("*")).alias("warning_share"),
    )
    return jobs.join(log_features, "job_id", "left").fillna(0.0)


def fit_failure_model(jobs: DataFrame) -> LinearModelWeights:
    """Fit a logistic regression on job settings and early log features."""
    regression = LogisticRegression(family="binomial", **_SOLVER_PARAMS)
    return _fit_linear_model(
        regression, _FAILURE_L2_PENALTY, jobs, col("failed"), EARLY_LOG_FEATURES
    )


def predict_failures(jobs: DataFrame, weights: LinearModelWeights) -> DataFrame:
    """Add ``risk``, the predicted failure probability of each job."""
    risk = 1 / (1 + exp(-col("total")))
    return weights.applied_to(jobs).withColumn("risk", risk).drop("total")


def backtest_failures(
    listings: DataFrame, entries: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Train on jobs submitted before ``train_cutoff`` and predict failure risk for the rest."""
    train_jobs, test_jobs = _split_by_submit_time(
        build_failure_features(listings, entries), train_cutoff
    )
    return predict_failures(test_jobs, fit_failure_model(train_jobs)).select(
        "job_id", "failed", "risk"
    )


def _split_by_submit_time(
    jobs: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    jobs = Workspace(jobs.sparkSession).keep(jobs)
    is_before_cutoff = col("submitted_at") < timestamp_literal(cutoff)
    return jobs.where(is_before_cutoff), jobs.where(~is_before_cutoff)


def _fit_linear_model(
    regression: LinearRegression | LogisticRegression,
    l2_penalty: float,
    jobs: DataFrame,
    label: Column,
    signs: Sequence[str],
) -> LinearModelWeights:
    def build_weights_table(
        tokens: Sequence[str], weights: Sequence[float]
    ) -> DataFrame:
        return from_rows(
            jobs.sparkSession, zip(tokens, weights), "word string, weight double"
        )

    if not (n_jobs := jobs.count()):
        _logger.warning(
            "there are no past jobs to learn from, so all jobs will be rated alike"
        )
        return LinearModelWeights(0.0, build_weights_table([], []), {})
    vectorizer = CountVectorizer(
        inputCol="settings", outputCol="flags", vocabSize=2**31 - 1
    ).fit(jobs)
    vocabulary = vectorizer.vocabulary
    training_data = jobs.withColumn("label", label.cast("double"))
    for transformer in (
        vectorizer,
        VectorSizeHint(
            inputCol="flags", size=len(vocabulary), handleInvalid="optimistic"
        ),
        VectorAssembler(inputCols=["flags", *signs], outputCol="features"),
    ):
        training_data = transformer.transform(training_data)
    model = regression.setRegParam(l2_penalty / n_jobs).fit(training_data)
    # Round off floating-point noise from task summation order, so the weights are reproducible.
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    return LinearModelWeights(
        round(model.intercept, _WEIGHT_DIGITS),
        build_weights_table(vocabulary, weights),
        dict(zip(signs, weights[len(vocabulary) :], strict=True)),
    )
