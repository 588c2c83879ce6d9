"""Expected column types and unique key columns of the built-in queries."""

EXPECTED_SCHEMAS = {
    "approx_distinct_products": (
        "int int bigint bigint bigint bigint",
        "line station day_index",
    ),
    "approx_frequent_paths": ("string bigint bigint", "path_id"),
    "approx_measurement_quantiles": (
        "string bigint double double double double double",
        "column_name",
    ),
    "approx_wait_quantiles": (
        "int bigint bigint double double double",
        "token week_index",
    ),
    "arrival_lateness": (
        "int bigint bigint bigint bigint double bigint bigint",
        "line day_index",
    ),
    "backtest_failure_model": ("bigint bigint bigint int double", "id"),
    "build_feature_table": (
        "bigint boolean int array<double> array<double> array<double>",
        "id",
    ),
    "category_failure_rates": (
        "string string bigint bigint bigint double",
        "column_name code",
    ),
    "check_export_files": (
        "int string bigint bigint string array<string> array<string>",
        "delivery dataset",
    ),
    "cluster_routes": ("bigint int int double", "id"),
    "column_catalog": ("string boolean boolean int int bigint", "column_name"),
    "compact_event_table": ("bigint bigint bigint bigint bigint bigint", "day_index"),
    "control_chart_alarms": (
        "string bigint bigint double double double",
        "column_name id",
    ),
    "correlated_sensor_groups": ("string string int int", "column_name"),
    "csv_bad_lines": ("bigint bigint string int int", "line_id"),
    "csv_parse_losses": (
        "string string bigint bigint bigint double",
        "dataset column_name",
    ),
    "daily_failure_trend": ("bigint bigint bigint bigint double double", "day_index"),
    "daily_null_map": ("string bigint bigint bigint double", "column_name day_index"),
    "decimal_tick_events": ("bigint int int bigint int", "id rank"),
    "dedup_labels": ("bigint int bigint boolean", "id"),
    "duplicate_columns": ("string string string int", "dataset column_name"),
    "enrich_event_log": (
        "bigint bigint int int bigint bigint double int int string int",
        "id rank",
    ),
    "enrich_events": ("bigint int int bigint int double int int string int", "id rank"),
    "event_reconciliation": ("int int bigint bigint bigint boolean", "line station"),
    "expected_remaining_time": ("int bigint double double double", "token"),
    "export_sequence_shards": ("bigint int int bigint bigint string int", "id"),
    "failure_outbreaks": ("bigint bigint bigint bigint bigint", "id"),
    "failure_station_sets": ("string int bigint bigint double", "stations"),
    "fill_categorical": ("bigint array<string> int", ""),
    "forecast_station_load": ("int int bigint bigint double", "line station day_index"),
    "frequent_route_patterns": ("string int bigint double", "pattern"),
    "id_integrity": ("bigint bigint bigint bigint int", "id"),
    "ingest_run_metrics": ("string bigint", "metric"),
    "lake_partition_summary": (
        "string int int bigint bigint double",
        "dataset line_key station_last",
    ),
    "load_autocorrelation": ("int int bigint double", "line lag_hours"),
    "match_failed_products": ("bigint int bigint double", "id place"),
    "measurement_anomaly_scores": ("bigint int double", "id"),
    "measurement_drift": (
        "string bigint bigint double double double",
        "column_name week_index",
    ),
    "measurement_failure_signal": (
        "string bigint bigint double double double",
        "column_name",
    ),
    "measurement_profile": (
        "string bigint bigint bigint bigint double double double double",
        "column_name",
    ),
    "measurement_series": ("bigint string int int bigint double", "id column_name"),
    "merge_product_keys": ("bigint int int int int boolean boolean", "id"),
    "negative_deltas": ("bigint bigint int bigint bigint bigint", "event_id"),
    "null_map": ("string string bigint double bigint bigint", "dataset column_name"),
    "pack_event_log": (
        "bigint bigint int int array<int> array<double> array<int> array<int> string int",
        "id",
    ),
    "pack_sequences": (
        "bigint bigint int int array<int> array<double> array<int> array<int> string int",
        "id",
    ),
    "path_failure_rates": ("string int bigint bigint bigint double double", "path_id"),
    "predict_cycle_time": ("bigint double double", "id"),
    "predict_failure_from_measurements": ("bigint int double", "id"),
    "predict_failure_from_sequences": ("bigint int double", "id"),
    "predict_next_station": ("bigint int int int int", "id move_no"),
    "previous_failure_gaps": (
        "bigint int int bigint bigint double bigint",
        "id line station",
    ),
    "product_cycle_times": (
        "bigint bigint bigint int int double double int array<int>",
        "id",
    ),
    "product_keys": ("bigint int int int int", "id"),
    "propagate_date_corrections": (
        "bigint string string bigint int int array<int> array<double> array<int> array<int> string int",
        "id",
    ),
    "refresh_sequences": (
        "bigint bigint int int array<int> array<double> array<int> array<int> string int string",
        "id",
    ),
    "rework_by_station": (
        "int int bigint bigint bigint bigint bigint double",
        "line station",
    ),
    "route_deviation": ("bigint int array<int> int array<int> array<int>", "id"),
    "sensor_correlations": ("string string bigint double", "column_a column_b"),
    "sequence_quality": ("bigint bigint double double bigint bigint", ""),
    "shift_failure_rates": (
        "int int string bigint bigint bigint double",
        "line dow shift",
    ),
    "station_failure_rates": (
        "int int bigint bigint bigint double double",
        "line station",
    ),
    "station_hourly_load": (
        "int int bigint bigint bigint bigint",
        "line station hour_index",
    ),
    "station_idle_gaps": (
        "int int bigint bigint double bigint",
        "line station from_tick",
    ),
    "station_shortest_routes": ("int int int double", "from_token to_token"),
    "station_transitions": (
        "int int bigint bigint double double double double",
        "from_token to_token",
    ),
    "station_visits": (
        "bigint int int int bigint bigint bigint double double",
        "id visit_no",
    ),
    "stream_land_events": ("bigint bigint int int bigint bigint string", "event_id"),
    "stream_product_keys": ("bigint int int int bigint bigint int", "id"),
    "stream_sequences": (
        "bigint bigint int int array<int> array<double> array<int> array<int> string",
        "id",
    ),
    "stream_shift_load": (
        "int int bigint string bigint bigint",
        "line station shift_start",
    ),
    "stream_stalled_products": ("bigint int int bigint double", "id"),
    "stream_station_yield": ("int int bigint bigint bigint double", "line station"),
    "stream_wide_to_events": (
        "bigint int int bigint int double int int string int",
        "id rank",
    ),
    "truncation_sweep": ("int bigint bigint bigint double bigint", "max_length"),
    "upsert_date_corrections": ("bigint int int int int bigint boolean", "id"),
    "weekly_bottlenecks": ("bigint int int bigint double double", "week_index place"),
    "work_in_progress": ("int bigint bigint bigint bigint", "line hour_index"),
}
