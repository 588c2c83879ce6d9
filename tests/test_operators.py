"""Test key, event, feature and packing operators on small inputs, and check that alternative implementations agree."""

import hashlib
import math

import pytest

from tests import plant
from tests.support import assert_matches_sql, assert_same_rows
from tickline.analytics.table_audit import identical_columns
from tickline.functions.clock import Clock
from tickline.operators import checks, keys, missing
from tickline.operators.events import (
    fold_dates,
    melt_events,
    rank_date_rows,
    rank_events,
)
from tickline.operators.features import enrich_date_rows, enrich_ranked
from tickline.operators.feed import deduplicate_feed_events
from tickline.operators.packing import (
    build_heads_from_events,
    pack_date_rows,
    pack_enriched,
)
from tickline.operators.wide import KEY_COLUMNS, Folded
from tickline.queries import failures, failures_sql, flow, flow_sql
from tickline.queries.lake import merge_product_keys
from tickline.sources.tables import DATE, FEED, load


@pytest.fixture
def date(table):
    schema = "id bigint, l3_s24_d1 bigint, l0_s0_d2 bigint, l2_s24_d3 bigint"
    return table(
        schema,
        (1, 140, -700, 140),
        (2, None, None, None),
        (3, None, 60, None),
        (3, None, 60, None),
    )


def test_computes_event_features(date):
    expected = [
        (1, 0, 0, -700, 1, 0.0, -22, -2, "night", None),
        (1, 2, 24, 140, 2, 5040.0, 14, 0, "late", 1),
        (1, 3, 24, 140, 3, 0.0, 14, 0, "late", 0),
        (3, 0, 0, 60, 1, 0.0, 6, 0, "early", None),
        (3, 0, 0, 60, 2, 0.0, 6, 0, "early", 0),
    ]
    assert_same_rows(enrich_date_rows(date), expected)
    assert_same_rows(enrich_ranked(rank_date_rows(date)), expected)


def test_minutes_per_tick_is_configurable(date):
    event_df = (
        enrich_date_rows(date, Clock(1))
        .filter("id = 1 AND rank = 2")
        .select("dt_min", "hour", "shift")
    )
    assert_same_rows(event_df, [(840.0, 2, "night")])


def test_sequences_are_truncated_padded_and_masked(date):
    truncated = (
        1,
        3,
        2,
        1,
        [0, 2024],
        [0.0, 5040.0],
        [-22, 14],
        [1, 1],
        hashlib.sha256(b"0-2024").hexdigest(),
    )
    padded = (
        3,
        2,
        2,
        0,
        [0, 0, 0],
        [0.0, 0.0, 0.0],
        [6, 6, 0],
        [1, 1, 0],
        hashlib.sha256(b"0-0").hexdigest(),
    )
    assert_same_rows(pack_date_rows(date, 2).filter("id < 3"), [truncated])
    assert_same_rows(pack_date_rows(date, 3).filter("id > 1"), [padded])
    with pytest.raises(ValueError, match="at least 1"):
        pack_date_rows(date, 0)


def test_long_and_wide_ranking_and_packing_match_across_block_boundaries(
    spark, odd_plant
):
    wide_df = load(spark, odd_plant, DATE)
    ranked_df = rank_events(melt_events(fold_dates(wide_df)), block_events=5)
    assert_same_rows(ranked_df, rank_date_rows(wide_df, block_events=7))
    assert_same_rows(
        pack_enriched(enrich_ranked(ranked_df), 6), pack_date_rows(wide_df, 6)
    )


def test_salting_and_window_group_limit_produce_same_heads(
    spark, spark_conf, odd_plant
):
    events_df = deduplicate_feed_events(load(spark, odd_plant, FEED))
    expected = list(map(tuple, build_heads_from_events(events_df, 3).collect()))
    spark_conf({"spark.sql.optimizer.windowGroupLimitThreshold": 2})
    assert_same_rows(build_heads_from_events(events_df, 3), expected)


def test_product_keys_deduplicate_or_aggregate_duplicate_rows(date):
    deduplicated = [(1, 0, 0, 24, 3), (2, None, None, None, 0), (3, 0, 0, 0, 1)]
    assert_same_rows(keys.product_keys(date), deduplicated)
    assert_same_rows(
        keys.with_row_keys(Folded.of(date).once_per_id()).rows.select(
            "id", *KEY_COLUMNS
        ),
        deduplicated,
    )
    assert_same_rows(
        keys.aggregate_product_keys(Folded.of(date)),
        [*deduplicated[:2], (3, 0, 0, 0, 2)],
    )


def test_merged_batch_keys_match_full_table_keys(spark, odd_plant):
    merged_df = merge_product_keys(spark, odd_plant, first_columns=2)
    assert_same_rows(
        merged_df.drop("in_a", "in_b"),
        keys.product_keys(load(spark, odd_plant, DATE)).filter("n_events > 0"),
    )


def test_merge_keys_flags_presence_in_each_input(table):
    schema = (
        "id bigint, line_key int, station_first int, station_last int, n_events int"
    )
    a = table(schema, (1, 2, 5, 9, 2), (2, None, None, None, 0))
    b = table(schema, (2, 1, 3, 4, 1), (3, 0, 0, 0, 1))
    expected = [
        (1, 2, 5, 9, 2, True, False),
        (2, 1, 3, 4, 1, True, True),
        (3, 0, 0, 0, 1, False, True),
    ]
    assert_same_rows(keys.merge_keys(a, b), expected)


def test_fill_categorical_fills_only_null_strings_and_handles_special_characters(table):
    df = table("id bigint, `a.b` string, n int", (1, None, None), (2, "", 1))
    filled_df = missing.fill_categorical(df, "it's \\")
    assert filled_df.columns == df.columns
    assert_same_rows(filled_df, [(1, "it's \\", None), (2, "", 1)])


def test_null_map_counts_nan_but_not_infinity_or_empty_strings(table):
    df = table(
        "a double, b string",
        (math.nan, ""),
        (math.inf, "NaN"),
        (None, None),
        (1.0, "x"),
    )
    assert_same_rows(
        missing.null_map({"t": df}), [("t", "a", 2, 0.5, 4), ("t", "b", 1, 0.25, 4)]
    )


@pytest.mark.parametrize("fingerprint_bits", [1, 22])
def test_identical_columns_are_exact_even_if_fingerprints_collide(
    table, fingerprint_bits
):
    columns = {
        "a": (0.0, math.nan),
        "b": (1.0, 2.0),
        "c": (-0.0, math.nan),
        "d": (2.0, 1.0),
        "e": (0.0, None),
    }
    columns |= {"f": (None, None), "g": (2.0, 1.0), "h": (None, None)}
    schema = ", ".join(["id bigint", *(f"{name} double" for name in columns)])
    df = table(schema, *zip((1, 2), *columns.values(), strict=True))
    assert sorted(identical_columns(df, fingerprint_bits)) == [
        ["a", "c"],
        ["b"],
        ["d", "g"],
        ["e"],
        ["f", "h"],
    ]


def test_quality_checks_detect_invalid_data(table, date):
    ranked_df = table(
        "id bigint, line int, station int, tick bigint, rank int",
        (1, 0, 0, 9, 1),
        (1, 0, 1000, 8, 2),
    )
    assert_same_rows(checks.find_decreasing_ticks(ranked_df).select("rank"), [(2,)])
    assert_same_rows(checks.colliding_stations(ranked_df), [(0, 1000)])
    assert (
        checks.reconcile_events(date, {"events": ranked_df})
        .filter("balanced")
        .isEmpty()
    )

    valid_df = pack_date_rows(date, 2)
    invalid_df = valid_df.selectExpr(
        "* EXCEPT (dt, mask)", "if(id = 1, NULL, dt) AS dt", "array(1, 0) AS mask"
    )
    assert_same_rows(checks.sequence_quality(invalid_df, 2), [(2, 1, 50.0, 2.5, 1, 2)])


def test_stations_with_colliding_tokens_count_as_one_route_step_but_two_visits(
    spark, tmp_path, monkeypatch
):
    routes = [[(0, 1005), (1, 5), (3, 30)], [(1, 5), (0, 1005), (3, 24), (3, 30)]]
    monkeypatch.setattr(plant, "ROUTES", routes)
    monkeypatch.setattr(plant, "STATIONS", sorted(routes[1]))
    data_dir = plant.write(plant.make_edge_case_tables(), tmp_path)
    reference_sql = {
        flow.route_deviation: flow_sql.ROUTE_DEVIATION,
        flow.frequent_route_patterns: flow_sql.ROUTE_PATTERNS,
        flow.station_visits: flow_sql.STATION_VISITS,
        failures.failure_station_sets: failures_sql.STATION_SETS,
    }
    for query, sql in reference_sql.items():
        assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0
