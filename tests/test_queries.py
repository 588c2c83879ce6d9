"""Test every query that can be expressed in plain SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.shapes import EXPECTED_SCHEMAS
from tests.support import assert_same_rows, get_data_dir, rows_of, run_sql
from tickline.__main__ import discover_queries
from tickline.queries import (
    exports,
    exports_sql,
    failures,
    failures_sql,
    flow,
    flow_sql,
    lake,
    lake_sql,
    sensors,
    sensors_sql,
    sequences,
    sequences_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    exports.check_export_files: exports_sql.DELIVERY_STATUS,
    exports.column_catalog: exports_sql.COLUMN_CATALOG,
    exports.csv_bad_lines: exports_sql.BAD_LINES,
    exports.csv_parse_losses: exports_sql.PARSE_FAILURES,
    exports.decimal_tick_events: exports_sql.EVENTS_IN_HUNDREDTHS,
    lake.product_keys: lake_sql.PRODUCT_KEYS,
    lake.merge_product_keys: lake_sql.MERGED_PRODUCT_KEYS,
    lake.fill_categorical: lake_sql.FILLED_CODES,
    lake.dedup_labels: lake_sql.PRODUCT_LABELS,
    lake.null_map: lake_sql.NULL_MAP,
    lake.lake_partition_summary: lake_sql.PARTITION_SUMMARY,
    lake.ingest_run_metrics: lake_sql.RUN_METRICS,
    lake.id_integrity: lake_sql.INCONSISTENT_IDS,
    lake.duplicate_columns: lake_sql.DUPLICATE_COLUMNS,
    lake.compact_event_table: lake_sql.COMPACTED_DAYS,
    lake.upsert_date_corrections: lake_sql.CORRECTED_DATES,
    sequences.melt_events: sequences_sql.MELTED_EVENTS,
    sequences.enrich_events: sequences_sql.ENRICHED_EVENTS,
    sequences.pack_sequences: sequences_sql.PACKED_SEQUENCES,
    sequences.enrich_event_log: sequences_sql.ENRICHED_FEED,
    sequences.pack_event_log: sequences_sql.PACKED_FEED,
    sequences.refresh_sequences: sequences_sql.REFRESHED_SEQUENCES,
    sequences.event_reconciliation: sequences_sql.EVENT_RECONCILIATION,
    sequences.negative_deltas: sequences_sql.OUT_OF_ORDER_EVENTS,
    sequences.sequence_quality: sequences_sql.SEQUENCE_QUALITY,
    sequences.truncation_sweep: sequences_sql.TRUNCATION_SWEEP,
    flow.station_visits: flow_sql.STATION_VISITS,
    flow.station_transitions: flow_sql.STATION_TRANSITIONS,
    flow.rework_by_station: flow_sql.REWORK_BY_STATION,
    flow.weekly_bottlenecks: flow_sql.WEEKLY_BOTTLENECKS,
    flow.approx_wait_quantiles: flow_sql.WAIT_QUANTILES,
    flow.losses_by_station: flow_sql.LOSSES_BY_STATION,
    flow.time_to_verdict: flow_sql.TIME_TO_VERDICT,
    flow.product_cycle_times: flow_sql.CYCLE_TIMES,
    flow.route_deviation: flow_sql.ROUTE_DEVIATION,
    flow.frequent_route_patterns: flow_sql.ROUTE_PATTERNS,
    flow.station_hourly_load: flow_sql.HOURLY_LOAD,
    flow.work_in_progress: flow_sql.WORK_IN_PROGRESS,
    flow.station_idle_gaps: flow_sql.IDLE_GAPS,
    flow.load_autocorrelation: flow_sql.LOAD_AUTOCORRELATION,
    flow.arrival_lateness: flow_sql.ARRIVAL_LATENESS,
    failures.path_failure_rates: failures_sql.RATES_BY_PATH,
    failures.station_failure_rates: failures_sql.RATES_BY_STATION,
    failures.shift_failure_rates: failures_sql.RATES_BY_SHIFT,
    failures.category_failure_rates: failures_sql.RATES_BY_CATEGORY,
    failures.daily_failure_trend: failures_sql.DAILY_TREND,
    failures.previous_failure_gaps: failures_sql.PREVIOUS_FAILURES,
    failures.suspect_products: failures_sql.SUSPECT_PRODUCTS,
    failures.failure_station_sets: failures_sql.STATION_SETS,
    failures.failure_outbreaks: failures_sql.OUTBREAKS,
    sensors.measurement_series: sensors_sql.MEASUREMENT_SERIES,
    sensors.measurement_profile: sensors_sql.MEASUREMENT_PROFILE,
    sensors.measurement_failure_signal: sensors_sql.FAILURE_SIGNAL,
    sensors.daily_null_map: sensors_sql.DAILY_OUTAGES,
    sensors.measurement_drift: sensors_sql.WEEKLY_DRIFT,
    sensors.sensor_level_shifts: sensors_sql.LEVEL_SHIFTS,
    sensors.control_chart_alarms: sensors_sql.CONTROL_CHART_ALARMS,
    sensors.sensor_correlations: sensors_sql.SENSOR_CORRELATIONS,
    sensors.correlated_sensor_groups: sensors_sql.SENSOR_GROUPS,
    streams.stream_land_events: streams_sql.LANDED_MESSAGES,
    streams.stream_wide_to_events: streams_sql.ENRICHED_DEDUPLICATED_EVENTS,
    streams.stream_product_keys: streams_sql.LIVE_PRODUCT_KEYS,
    streams.stream_sequences: streams_sql.LIVE_SEQUENCES,
    streams.stream_stalled_products: streams_sql.STALLED_PRODUCTS,
    streams.stream_shift_load: streams_sql.SHIFT_LOAD,
    streams.stream_station_yield: streams_sql.STATION_YIELD,
}

# Queries with one row per column, station, metric or candidate length return those rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "duplicate_columns": 47,
    "null_map": 63,
    "inspection_tradeoff": 101,
    "ingest_run_metrics": 8,
    "event_reconciliation": 9,
    "sequence_quality": 1,
    "truncation_sweep": 4,
    "measurement_profile": 18,
    "measurement_failure_signal": 18,
    "correlated_sensor_groups": 18,
}


@pytest.fixture(scope="module")
def folders(odd_plant, empty_plant):
    return {
        "odd": odd_plant,
        "empty": empty_plant,
        "full_width": get_data_dir("sf0.001"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected tests. Planning time dominates small queries, so they run concurrently."""

    def run_query(query, dataset: str) -> tuple[dict[str, str], list[tuple]]:
        result_df = query(spark, folders[dataset])
        return dict(result_df.dtypes), rows_of(result_df)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["query"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["odd", "full_width"])
def test_matches_reference_sql(results, folders, query, tables):
    expected_columns, expected_rows = run_sql(REFERENCE_SQL[query], folders[tables])
    dtypes, rows = results[query, tables].result()
    assert list(dtypes) == expected_columns
    assert_same_rows(rows, expected_rows)
    assert (
        rows or tables != "odd"
    ), "the made-up plant must give every query something to find"


@pytest.mark.parametrize(
    "query", discover_queries().values(), ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["empty"])
def test_handles_empty_input(results, query, tables):
    _, rows = results[query, tables].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)


@pytest.mark.parametrize(
    "query", discover_queries().values(), ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["empty"])
def test_docstring_lists_output_columns(results, query, tables):
    dtypes, _ = results[query, tables].result()
    assert f"`{', '.join(dtypes)}`" in " ".join(query.__doc__.split())


@pytest.mark.parametrize(
    "query",
    [discover_queries()[name] for name in EXPECTED_SCHEMAS],
    ids=list(EXPECTED_SCHEMAS),
)
@pytest.mark.parametrize("tables", ["odd"])
def test_column_types_and_key_uniqueness(results, query, tables):
    expected_types, key_columns = (
        text.split() for text in EXPECTED_SCHEMAS[query.__name__]
    )
    dtypes, rows = results[query, tables].result()
    assert list(dtypes.values()) == expected_types
    key_indices = [list(dtypes).index(name) for name in key_columns]
    assert not key_columns or len(
        {repr([row[index] for index in key_indices]) for row in rows}
    ) == len(rows)
