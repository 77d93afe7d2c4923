"""Check physical plans for the optimizations that keep jobs fast at scale."""

import re

import pytest

from sluiceway.queries import (
    basics,
    body_records,
    log_entries,
    metrics,
    routing,
    runs,
    side_inputs,
    typed_records,
)
from sluiceway.workspace import Workspace


@pytest.fixture
def plan_of(spark, small_data, capsys, monkeypatch):
    """Return a function that explains a query, including steps it would normally materialize."""
    monkeypatch.setattr(Workspace, "keep", lambda self, df: df)

    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        routing.route_by_tag,
        typed_records.conform_types,
        body_records.render_records,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


def test_small_lookup_uses_broadcast_join_without_shuffle(plan_of):
    plan = plan_of(side_inputs.side_input_lookup)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_table_head_avoids_global_sort(plan_of):
    plan = plan_of(body_records.table_head)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(ts", plan_of(log_entries.job_log_search)
    )
    assert re.search(r"PushedFilters:.*In\(severity", plan_of(basics.problem_entries))
    assert "height" not in plan_of(basics.record_origins)
    assert "tracking_urls" not in plan_of(runs.latest_job)


@pytest.mark.parametrize(
    "query",
    [
        log_entries.log_counter_history,
        metrics.metric_align,
        metrics.metric_counter_rates,
        metrics.metric_at_errors,
    ],
)
def test_queries_use_block_windows_and_avoid_cross_joins(plan_of, query):
    plan = plan_of(query)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)


@pytest.mark.parametrize("query", [metrics.metric_align])
def test_sequence_query_scans_source_once(spark, small_data, monkeypatch, query):
    dfs, original_keep = [], Workspace.keep
    monkeypatch.setattr(
        Workspace, "keep", lambda self, df: dfs.append(df) or original_keep(self, df)
    )
    dfs.append(query(spark, small_data))
    (scan_df,) = [
        df for df in dfs if any(small_data in path for path in df.inputFiles())
    ]
    assert (
        scan_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )


def test_entry_numbering_uses_range_partitioning_instead_of_window(plan_of):
    plan = plan_of(log_entries.log_search_context)
    assert "rangepartitioning" in plan and "Window" not in plan


def test_json_response_is_parsed_once(plan_of):
    assert plan_of(metrics.job_metric_points).count("parseJson") == 1
