"""Tests for small cases with hand-computed results, and for the reports that jobs must write."""

import json
import math

import numpy as np
import pytest

from tests import plant
from tests.support import assert_same_rows
from tickline.analytics import failures, flow, sensors
from tickline.operators.checks import find_decreasing_ticks
from tickline.operators.measurements import Measurements
from tickline.queries import exports, models, sequences

FEED_SCHEMA = "id bigint, line int, station int, tick bigint, arrival_tick bigint"
LABELS_SCHEMA = "id bigint, response int, arrival_tick bigint"


def test_only_unlabelled_inactive_products_count_as_lost(table):
    scrapped = [(1, 0, 1, 0, 0), (1, 0, 2, 10, 10)]
    labelled = [(2, 0, 2, 5, 5)]
    recent = [(3, 0, 1, 900, 1000)]
    losses = flow.count_lost_products(
        table(FEED_SCHEMA, *scrapped, *labelled, *recent),
        table(LABELS_SCHEMA, (2, 0, 20), (1, None, 20)),
    )
    assert_same_rows(losses, [(0, 1, 2, 0, 0.0, 0.0), (0, 2, 2, 1, 0.5, 60.0)])


def test_time_to_label_censors_unfinished_products(table):
    feed = table(
        FEED_SCHEMA,
        *((product, 0, 1, 0, 0) for product in (1, 2, 3)),
        (4, 0, 1, 30, 30),
    )
    curve = flow.compute_time_to_label(
        feed, table(LABELS_SCHEMA, (1, 0, 10), (2, 1, 30), (3, 0, 50), (1, 1, 50))
    )
    # One of four products is labelled in hour 1. Product 4 is censored after hour 2, so survival halves in hour 3.
    expected = [
        (0, 1, 1, 0, 4, 0.75),
        (0, 2, 0, 1, 3, 0.75),
        (0, 3, 1, 0, 2, 0.375),
        (0, 5, 1, 0, 1, 0.0),
    ]
    assert_same_rows(curve, expected)


def test_non_failed_products_from_high_failure_shift_are_at_risk(table):
    # Four of the five labelled products in the early shift fail, and none of the 95 in the late one.
    date = table(
        "id bigint, l0_s1_d1 bigint", *((n, 60 if n < 6 else 140) for n in range(101))
    )
    labels = table(
        "id bigint, response int", *((n, int(n < 4)) for n in range(101) if n != 5)
    )
    shift_stats = (0, 1, 60, 5, 4, (4 - 5 * 0.04) / math.sqrt(5 * 0.04 * 0.96))
    assert_same_rows(
        failures.find_at_risk_products(date, labels),
        [(4, 0, *shift_stats), (5, None, *shift_stats)],
    )


def test_detects_level_shift_day_and_magnitude(table):
    readings = [0.0, 2.0, 0.0, 2.0, 6.0, 8.0]
    numeric = table("id bigint, l0_s1_f1 double", *enumerate(readings))
    date = table("id bigint, l0_s1_d1 bigint", *((n, n // 2 * 240) for n in range(6)))
    # The mean rises from 1 to 7 on day 2. The variance across all six readings is 54 / 5.
    expected = ("l0_s1_f1", 2, 4, 2, 6.0, 6 / math.sqrt(54 / 5 * (1 / 4 + 1 / 2)))
    assert_same_rows(
        sensors.detect_level_shifts(Measurements.of(numeric), date, min_readings=2),
        [expected],
    )


@pytest.fixture
def with_report(spark, odd_plant, tmp_path):
    def run_query(query, report_name: str) -> tuple[list, dict]:
        rows = query(spark, odd_plant, str(tmp_path)).collect()
        return rows, json.loads(next(tmp_path.rglob(f"{report_name}.json")).read_text())

    return run_query


def test_feed_reports_account_for_every_row(with_report):
    feed = plant.make_edge_case_tables()["event_log"].to_pandas()
    n_complete = len(feed.dropna())
    events = feed.dropna().drop_duplicates()
    _, enrich_report = with_report(sequences.enrich_event_log, "enrich_feed")
    dropped_counts = {
        "incomplete": len(feed) - n_complete,
        "repeated": n_complete - len(events),
    }
    assert enrich_report == {
        "read": len(feed),
        **dropped_counts,
        "written": len(events),
    }
    _, pack_report = with_report(sequences.pack_event_log, "pack_feed")
    lengths = events.groupby("id").size()
    assert (
        pack_report.items()
        >= {
            "sequences": len(lengths),
            "truncated": sum(lengths > 64),
            "wrong_length": 0,
        }.items()
    )
    violations, delta_report = with_report(sequences.negative_deltas, "negative_deltas")
    assert violations and delta_report == {"any_violation": True}


def test_reconciliation_report_counts_all_date_cells(with_report):
    n_cells = (
        plant.make_edge_case_tables()["train_date"]
        .to_pandas()
        .drop(columns="id")
        .count()
        .sum()
    )
    _, totals = with_report(sequences.event_reconciliation, "reconciliation")
    assert totals == dict.fromkeys(
        ["wide_cells", "long_events", "enriched_events"], n_cells
    )


def test_forecast_reports_mean_absolute_error(with_report):
    rows, metrics = with_report(models.forecast_station_load, "forecast_error")
    assert (
        pytest.approx(np.mean([abs(row.n_events - row.forecast) for row in rows]))
        in metrics.values()
    )


def test_bad_lines_are_quarantined_with_their_text(spark, odd_plant, tmp_path):
    bad_line_ids = {
        row.line_id
        for row in exports.csv_bad_lines(spark, odd_plant, str(tmp_path)).collect()
    }
    lines = plant.make_edge_case_tables()["export_lines"].to_pylist()
    stored = spark.read.parquet(str(tmp_path / "quarantine" / "bad_lines")).select(
        "line_id", "line_text"
    )
    assert_same_rows(
        stored,
        [
            (line["line_id"], line["line_text"])
            for line in lines
            if line["line_id"] in bad_line_ids
        ],
    )


def test_stored_principal_components_are_orthonormal(spark, odd_plant, tmp_path):
    models.measurement_anomaly_scores(spark, odd_plant, str(tmp_path))
    components = np.array(
        [
            row.loadings
            for row in spark.read.parquet(str(tmp_path / "components")).collect()
        ]
    )
    assert components @ components.T == pytest.approx(np.eye(5), abs=1e-9)


@pytest.mark.parametrize("order", [1, -1])
def test_finds_decreasing_ticks_within_and_across_runs(table, order):
    rows = [
        (product, rank, tick)
        for product in (1, 2)
        for rank, tick in enumerate([5, 6, 7, 3, 4, 9, 9, 8], 1)
    ]
    ranked = table("id bigint, rank int, tick bigint", *rows[::order]).coalesce(2)
    expected = [
        (product, *violation)
        for product in (1, 2)
        for violation in ((4, 3, 7), (8, 8, 9))
    ]
    assert_same_rows(find_decreasing_ticks(ranked), expected)
