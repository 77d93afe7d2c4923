"""Parse points from saved metrics service JSON responses (``response_id``, ``response_text``)."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    inline,
    inline_outer,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from sluiceway.functions.json_values import json_number, parse_json_strict
from sluiceway.functions.time import timestamp_literal
from sluiceway.monitoring.log_search import SERVERLESS_BATCH

SCHEDULER_MESSAGES_METRIC = "spark/driver/DAGScheduler/messageProcessingTime/count"

RESPONSE_SCHEMA = """struct<timeSeries: array<struct<
    metric: struct<type: string>,
    resource: struct<type: string, labels: struct<batch_id: string, location: string>>,
    points: array<struct<interval: struct<endTime: string>, value: struct<doubleValue: variant>>>
>>>"""

_RFC_3339_PATTERN = (
    r"(?i)\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def rank_metric_points(
    responses: DataFrame,
    metric_type: str,
    since: datetime,
    until: datetime,
    *,
    batch_id: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Rank a serverless batch metric's points that end between ``since`` and ``until``, inclusive.

    ``value_rank`` orders them by ascending value within each response, batch and location.
    Malformed responses and points without a numeric value are skipped.
    """
    # Prefilter before parsing: a matching response must contain the metric name or a JSON escape.
    text = col("response_text")
    candidates = responses.where(text.contains(metric_type) | text.contains("\\"))
    all_series = inline_outer(parse_json_strict(text, RESPONSE_SCHEMA)["timeSeries"])
    series = candidates.select("response_id", all_series).where(
        (col("metric.type") == metric_type) & (col("resource.type") == SERVERLESS_BATCH)
    )
    for label, filter_value in {"batch_id": batch_id, "location": location}.items():
        if filter_value is not None:
            series = series.where(col("resource.labels")[label] == filter_value)
    points = (
        series.select("response_id", "resource.labels.*", inline("points"))
        .withColumns(_parse_end_time_and_value())
        .where(
            col("end_time").between(timestamp_literal(since), timestamp_literal(until))
        )
        .where(col("value").isNotNull())
    )
    # Each window partition comes from one response, so its size is bounded by one input row.
    partition_keys = ["response_id", "batch_id", "location"]
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy("value", "end_time")
    )
    return points.select(*partition_keys, rank.alias("value_rank"), "end_time", "value")


def extract_response_points(responses: DataFrame) -> DataFrame:
    """Extract all points from responses filtered server-side, which may omit metric and resource.

    ``series_no`` is the 1-based series index within a response. ``value_rank`` orders a series'
    points by ascending value, treating nulls as 0 and keeping ties in input order. Unparseable
    timestamps and values become null. Malformed responses are skipped. No shuffle is required.
    """

    def to_sortable_struct(point: Column, index: Column) -> Column:
        parsed = _parse_end_time_and_value(point.getField)
        columns = (value.alias(name) for name, value in parsed.items())
        return struct(zeroifnull(parsed["value"]), index, *columns)

    all_points = parse_json_strict(col("response_text"), RESPONSE_SCHEMA)["timeSeries"][
        "points"
    ]
    ranked = posexplode(sort_array(transform("points", to_sortable_struct)))
    return (
        responses.select(
            "response_id", posexplode_outer(all_points).alias("series", "points")
        )
        .select("response_id", "series", ranked.alias("rank", "point"))
        .withColumns({"series_no": col("series") + 1, "value_rank": col("rank") + 1})
        .select(
            "response_id", "series_no", "value_rank", "point.end_time", "point.value"
        )
    )


def _parse_end_time_and_value(
    get_field: Callable[[str], Column] = col,
) -> dict[str, Column]:
    raw_end_time = get_field("interval")["endTime"]
    return {
        "end_time": when(
            raw_end_time.rlike(_RFC_3339_PATTERN),
            upper(raw_end_time).try_cast("timestamp"),
        ),
        "value": json_number(get_field("value")["doubleValue"]),
    }
