"""Compare every query expressible in SQL against reference results from DuckDB."""

import pytest

from sluiceway.queries import (
    basics,
    body_records,
    elements,
    log_entries,
    metrics,
    routing,
    runs,
    side_inputs,
    streams,
    typed_records,
)
from tests.awkward_data import write_edge_case_data
from tests.support import assert_matches_sql

QUERIES_AND_SQL = {
    body_records.table_head: body_records.FIRST_RECORDS_SQL,
    body_records.avro_sink: body_records.COMPLETE_RECORDS_SQL,
    body_records.table_append_rerun: body_records.COPIES_AFTER_RERUN_SQL,
    body_records.table_upsert_by_name: body_records.LATEST_BODIES_SQL,
    body_records.table_remove_reruns: body_records.DUPLICATE_DELIVERIES_SQL,
    body_records.load_with_quarantine: body_records.DELIVERY_RECONCILIATION_SQL,
    typed_records.conform_types: typed_records.WIDENED_SCALARS_SQL,
    typed_records.conform_modes: typed_records.MODE_VIOLATIONS_SQL,
    typed_records.conform_nested: typed_records.NESTED_TABLE_FORM_SQL,
    routing.job_route_to_files: routing.PARITY_LINES_SQL,
    routing.job_fan_out: routing.TAP_MESSAGES_SQL,
    routing.counter_report: routing.PARITY_COUNTERS_SQL,
    routing.job_route_and_log: routing.MESSAGES_AND_COUNTERS_SQL,
    routing.composite_transform: routing.PARITY_TOTALS_SQL,
    routing.route_by_tag: routing.ENTRY_TAGS_SQL,
    side_inputs.job_enrich: side_inputs.PARITY_SUFFIXES_SQL,
    side_inputs.side_input_lookup: side_inputs.LOOKED_UP_SUFFIXES_SQL,
    side_inputs.enrich_route_write: side_inputs.DESTINATION_LINES_SQL,
    side_inputs.map_view: side_inputs.MAP_KEYS_SQL,
    elements.job_log_values: elements.LOGGED_VALUES_SQL,
    elements.text_sink: elements.LINE_COUNTS_SQL,
    elements.tagged_tokens: elements.TAGGED_TOKENS_SQL,
    runs.latest_job: runs.LATEST_JOBS_SQL,
    runs.run_state_upsert: runs.JOB_STATES_SQL,
    runs.run_duration_stats: runs.DURATION_STATS_SQL,
    runs.run_retry_chains: runs.RETRY_CHAINS_SQL,
    runs.run_cluster_peaks: runs.CLUSTER_PEAKS_SQL,
    log_entries.job_log_search: log_entries.LATEST_JOB_ENTRIES_SQL,
    log_entries.log_search_context: log_entries.ERRORS_IN_CONTEXT_SQL,
    log_entries.log_task_spans: log_entries.TASK_SPANS_SQL,
    log_entries.log_cache_effect: log_entries.CACHE_EFFECT_SQL,
    log_entries.log_counter_history: log_entries.COUNTER_HISTORY_SQL,
    log_entries.log_counter_reconcile: log_entries.RECONCILED_COUNTERS_SQL,
    log_entries.run_log_report: log_entries.JOB_OVERVIEW_SQL,
    log_entries.log_archive: log_entries.ARCHIVE_SUMMARY_SQL,
    log_entries.log_delivery_delays: log_entries.DELIVERY_DELAYS_SQL,
    metrics.job_metric_points: metrics.RANKED_POINTS_SQL,
    metrics.job_metric_answer_values: metrics.RESPONSE_VALUES_SQL,
    metrics.metric_points_upsert: metrics.DEDUPLICATED_POINTS_SQL,
    metrics.metric_align: metrics.ALIGNED_PERIODS_SQL,
    metrics.metric_counter_rates: metrics.COUNTER_RATES_SQL,
    metrics.metric_at_errors: metrics.VALUES_AT_PROBLEMS_SQL,
    streams.stream_route_to_files: streams.DEDUPLICATED_LINES_SQL,
    streams.stream_window_counters: streams.COUNTERS_PER_MINUTE_SQL,
    streams.stream_enrich: streams.ENRICHED_NUMBERS_SQL,
    streams.stream_log_search: streams.EXCEPTION_ENTRIES_SQL,
    streams.stream_log_bursts: streams.ACTIVITY_BURSTS_SQL,
    streams.stream_latest_job: streams.LATEST_JOBS_AND_POLLS_SQL,
    streams.stream_metric_align: streams.LAST_POINT_PER_PERIOD_SQL,
    basics.suspicious_values: basics.SUSPICIOUS_VALUES_SQL,
    basics.worst_severity_per_job: basics.MAX_SEVERITY_SQL,
    basics.parity_folders: basics.PARITY_FOLDERS_SQL,
    basics.appended_words: basics.APPENDED_WORDS_SQL,
    basics.scanned_deliveries: basics.SCANNED_DELIVERIES_SQL,
    basics.record_origins: basics.RECORD_ORIGINS_SQL,
    basics.unrouted_numbers: basics.UNROUTED_NUMBERS_SQL,
    basics.tapped_numbers: basics.TAPPED_NUMBERS_SQL,
    basics.problem_entries: basics.PROBLEM_ENTRIES_SQL,
    basics.entry_breakdowns: basics.ENTRY_BREAKDOWNS_SQL,
    basics.parsed_line_breakdowns: basics.PARSED_LINE_BREAKDOWNS_SQL,
    basics.observed_tag_counters: basics.TAG_COUNTERS_SQL,
    basics.signed_remainders: basics.SIGNED_REMAINDERS_SQL,
    basics.numbers_as_text: basics.NUMBERS_AS_TEXT_SQL,
    basics.numbered_words: basics.NUMBERED_WORDS_SQL,
    basics.well_formed_bodies: basics.VALID_UTF8_BODIES_SQL,
    basics.rendered_listings: basics.RENDERED_LISTINGS_SQL,
    basics.latest_job_warnings: basics.LATEST_JOB_WARNINGS_SQL,
    basics.heap_points: basics.HEAP_POINTS_SQL,
}
JOBS = [query for query in QUERIES_AND_SQL if query.__module__ != basics.__name__]


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory, small_data):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), like=small_data)


@pytest.mark.parametrize("query", QUERIES_AND_SQL)
def test_matches_sql_on_typical_data(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), small_data, QUERIES_AND_SQL[query])


@pytest.mark.parametrize("query", JOBS)
def test_matches_sql_on_edge_case_data(spark, awkward_data, query):
    assert_matches_sql(query(spark, awkward_data), awkward_data, QUERIES_AND_SQL[query])
