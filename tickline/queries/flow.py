"""Queries that analyze product flow and plant workload."""

from pyspark.sql import DataFrame, SparkSession

from tickline.analytics import flow, network, routes, workload
from tickline.sources.tables import DATE, FEED, LABELS, load


def station_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each product's events into station visits with dwell and wait times.

    One row per visit: `id, visit_no, line, station, first_tick, last_tick, n_events, dwell_min, wait_min`. Wait time
    is measured from the end of the previous visit, so it is null for the first visit.
    """
    return flow.build_visits(load(spark, data_dir, FEED))


def station_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of transitions between stations.

    One row per station pair: `from_token, to_token, moves, products, move_share, mean_min, median_min, max_min`.
    `move_share` is the fraction of all transitions from the same source station.
    """
    return flow.summarize_transitions(load(spark, data_dir, FEED))


def rework_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reworked products at each station, and how many of them fail.

    One row per station: `line, station, products, reworked, extra_visits, max_visits, reworked_failed,
    first_pass_rate`. A product counts as reworked at any station it visits more than once.
    """
    return flow.summarize_rework(
        load(spark, data_dir, FEED), load(spark, data_dir, LABELS)
    )


def weekly_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three stations by total wait time for each week.

    One row per week and rank: `week_index, place, token, moves, wait_min, wait_share`. A wait is assigned to the week
    in which it ends, and `wait_share` is the fraction of that week's plant-wide wait time.
    """
    return flow.find_bottlenecks(load(spark, data_dir, FEED))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly percentiles of the wait time before each station.

    One row per station and week: `token, week_index, moves, p50_min, p90_min, p99_min`. Percentiles are observed
    values, not interpolated.
    """
    return flow.compute_wait_quantiles(load(spark, data_dir, FEED))


def losses_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that drop out at each station without a label, and sum their time in production.

    One row per station: `line, station, products, lost, loss_rate, lost_min`. A product counts as lost at its last
    station after three days of inactivity.
    """
    return flow.count_lost_products(
        load(spark, data_dir, FEED), load(spark, data_dir, LABELS)
    )


def time_to_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of hours from entry to label, treating unlabelled products as right-censored.

    One row per entry line and hour in which a product is labelled or censored: `line, hours, judged, still_open,
    waiting, share_waiting`.
    """
    return flow.compute_time_to_label(
        load(spark, data_dir, FEED), load(spark, data_dir, LABELS)
    )


def station_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between stations, by hop count and by travel time.

    One row per connected pair: `from_token, to_token, hops, fastest_min`. Each edge is weighted by its mean observed
    transition time. The fastest path is not necessarily the one with the fewest hops.
    """
    return network.compute_shortest_paths(
        network.build_station_edges(load(spark, data_dir, FEED))
    )


def expected_remaining_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining transitions and minutes of travel from each station.

    One row per station: `token, departures, exit_rate, expected_moves, expected_min`. The plant is modelled as a
    Markov chain whose probabilities are the observed transition and exit frequencies.
    """
    return network.estimate_remaining_travel(
        network.build_station_edges(load(spark, data_dir, FEED))
    )


def product_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's entry, exit, cycle time, longest wait and sequence of lines.

    One row per product with events: `id, first_tick, last_tick, entry_token, exit_token, cycle_min, longest_gap_min,
    n_stations, line_route`.
    """
    return routes.compute_cycle_times(load(spark, data_dir, DATE))


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each product's route deviates from the most common route for its line.

    One row per product with events: `id, line_key, route, edits, skipped, extra`. `edits` is the edit distance between
    the two station sequences.
    """
    return routes.route_deviation(load(spark, data_dir, DATE))


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths taken by at least 1% of products, with approximate counts.

    One row per path: `path_id, products, all_products`. Paths slightly below 1% may also be included, but none below
    0.5%.
    """
    return routes.find_frequent_paths(load(spark, data_dir, DATE))


def frequent_route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine station subsequences, not necessarily contiguous, that at least 30% of products follow.

    One row per pattern, of any length: `pattern, n_tokens, products, support`. A pattern is formatted as its tokens
    joined by `-`.
    """
    return routes.mine_route_patterns(load(spark, data_dir, FEED))


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of event and product counts per station, with a rolling 24-hour event count.

    One row per station and hour between its first and last event: `line, station, hour_index, n_events, products,
    events_24h`.
    """
    return workload.compute_hourly_load(load(spark, data_dir, FEED))


def work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in progress on each line per hour.

    One row per line and hour: `line, hour_index, entered, finished, in_progress`. A product is in progress from the
    hour of its first event on the line through the hour of its last, inclusive.
    """
    return workload.work_in_progress(load(spark, data_dir, FEED))


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which a station recorded no events.

    One row per gap: `line, station, from_tick, to_tick, idle_min, line_events`. If `line_events` is zero, the whole
    line was idle.
    """
    return workload.find_idle_gaps(load(spark, data_dir, FEED))


def load_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each line's daily and weekly seasonality as the autocorrelation of its load at lags of up to two weeks.

    One row per line and lag: `line, lag_hours, pairs, autocorrelation`. Peaks at lags other than 24 and 168 hours
    would indicate that the assumed tick duration is wrong.
    """
    return workload.autocorrelation(load(spark, data_dir, FEED))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event arrival delays per line and day, to show when a day's sequences can be considered complete.

    One row per line and day: `line, day_index, n_events, late, ahead, mean_delay, p99_delay, max_delay`. Delays are in
    ticks. `late` counts events delayed by over an hour; `ahead` counts those that arrived before their event time.
    """
    return workload.arrival_lateness(load(spark, data_dir, FEED))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct product counts per station.

    One row per station and day with events: `line, station, day_index, products, products_7d, products_to_date`. The
    standard error is below 1%.
    """
    return workload.estimate_distinct_products(load(spark, data_dir, FEED))
