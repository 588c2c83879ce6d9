"""Tests for the error bounds of approximate queries and the numerical stability of sensor statistics."""

import random
from bisect import bisect_left, bisect_right
from statistics import correlation, stdev

import pytest

from tests.support import assert_same_rows, get_data_dir, run_sql
from tickline.analytics import correlations, sensors
from tickline.operators.measurements import Measurements
from tickline.queries import flow
from tickline.queries.failures_sql import RATES_BY_PATH
from tickline.queries.sensors import approx_measurement_quantiles, control_chart_alarms
from tickline.queries.sensors_sql import MEASUREMENT_SERIES
from tickline.queries.shared_sql import FEED_EVENTS, MOVES
from tickline.sources.tables import DATE, NUMERIC, load


@pytest.fixture(params=["odd rows", "sf0.01"])
def folder(request, odd_plant):
    return odd_plant if request.param == "odd rows" else get_data_dir(request.param)


def assert_quantiles(
    estimates_df, sql: str, data_dir: str, quantiles: list[float], rank_error: float
) -> None:
    exact = {tuple(key): sorted(values) for *key, values in run_sql(sql, data_dir)[1]}
    approx = {
        tuple(row[: -len(quantiles) - 1]): row[-len(quantiles) - 1 :]
        for row in estimates_df.collect()
    }
    assert approx.keys() == exact.keys()
    for key, (count, *estimates) in approx.items():
        assert count == len(exact[key]) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            left = bisect_left(exact[key], estimate)
            right = bisect_right(exact[key], estimate)
            assert (
                left < right
                and left / count <= quantile + rank_error
                and right / count >= quantile - rank_error
            )


def test_approx_measurement_quantiles(spark, folder):
    sql = f"SELECT column_name, list(reading) FROM ({MEASUREMENT_SERIES}) GROUP BY ALL"
    estimates_df = approx_measurement_quantiles(spark, folder)
    assert_quantiles(estimates_df, sql, folder, [0.01, 0.25, 0.5, 0.75, 0.99], 0.002)


def test_approx_wait_quantiles(spark, folder):
    sql = f"WITH {MOVES} SELECT to_token, floor(tick / 1680)::BIGINT, list(minutes) FROM moves GROUP BY ALL"
    assert_quantiles(
        flow.approx_wait_quantiles(spark, folder), sql, folder, [0.5, 0.9, 0.99], 0.005
    )


def test_approx_distinct_products(spark, folder):
    sql = f"""
        WITH {FEED_EVENTS}, seen AS (SELECT DISTINCT line, station, floor(tick / 240)::BIGINT AS day, id FROM feed)
        SELECT line, station, today, count(DISTINCT id) FILTER (day = today),
               count(DISTINCT id) FILTER (day > today - 7), count(DISTINCT id)
        FROM (SELECT DISTINCT line, station, day AS today FROM seen) JOIN seen USING (line, station)
        WHERE day <= today GROUP BY line, station, today"""
    exact = {row[:3]: row[3:] for row in run_sql(sql, folder)[1]}
    approx = {
        row[:3]: row[3:]
        for row in flow.approx_distinct_products(spark, folder).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        approx[key] == pytest.approx(counts, rel=0.05, abs=2)
        for key, counts in exact.items()
    )


def test_approx_frequent_paths(spark, folder):
    exact = dict(run_sql(f"SELECT path_id, products FROM ({RATES_BY_PATH})", folder)[1])
    total = sum(exact.values())
    approx = flow.approx_frequent_paths(spark, folder).collect()
    assert (
        {row.path_id for row in approx}
        >= {path for path, count in exact.items() if count >= total / 100}
        != set()
    )
    for path, products, all_products in approx:
        assert all_products == total and exact[path] >= total / 200 >= abs(
            products - exact[path]
        )


def test_sensor_statistics_handle_large_offsets_and_zero_variance(table):
    rng = random.Random(3)
    a = [rng.randrange(1000) / 1024 for _ in range(200)]
    b = [value + rng.randrange(500) / 1024 for value in a]
    # Sensor c varies overall but is constant on the rows where sensor d is non-null.
    rows = [
        (n, 1e12 + a[n], b[n] - 1e9, 0.1 if n < 50 else a[n], b[n] if n < 50 else None)
        for n in range(200)
    ]
    products_df = Measurements.of(
        table("id bigint, a double, b double, c double, d double", *rows)
    ).products
    measurements = Measurements(products_df.repartition(5), list("abcd"))

    corr_by_pair = {
        row[:2]: row.correlation
        for row in correlations.sensor_correlations(measurements).collect()
    }
    assert corr_by_pair["a", "b"] == pytest.approx(correlation(a, b), rel=1e-12)
    assert corr_by_pair["c", "d"] is None
    profile = sensors.profile_sensors(measurements).filter("column_name = 'a'").first()
    assert profile.std_value == pytest.approx(stdev(a), rel=1e-12)


@pytest.mark.parametrize("block_rows", [7, 50, 64])
def test_alarms_are_independent_of_block_boundaries(spark, odd_plant, block_rows):
    measurements = Measurements.of(load(spark, odd_plant, NUMERIC))
    date_df = load(spark, odd_plant, DATE)
    alarms_df = sensors.control_chart_alarms(
        measurements, date_df, block_rows=block_rows
    )
    assert_same_rows(alarms_df, control_chart_alarms(spark, odd_plant))
