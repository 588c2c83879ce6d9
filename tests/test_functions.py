"""Tests for cell value formats, the plant clock and column name parsing."""

import csv
import hashlib
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickline.functions.clock import PLANT_CLOCK, Clock, shift_name
from tickline.functions.expressions import floor_div
from tickline.functions.stations import (
    LAX_DATE_COLUMN_PATTERN,
    STRICT_DATE_COLUMN_PATTERN,
    NoDateColumns,
    parse_date_column_stations,
    path_id,
    station_of,
)


def test_shifts_change_at_hours_6_14_and_22(table):
    shifts = {
        59: "night",
        60: "early",
        139: "early",
        140: "late",
        219: "late",
        220: "night",
    }
    shifts |= {300: "early", -100: "night"}
    shifts_df = table("tick bigint", *zip(shifts)).select(
        "tick", shift_name(PLANT_CLOCK.hour_of_day(F.col("tick")))
    )
    assert_same_rows(shifts_df, shifts.items())


def test_negative_ticks_keep_sign_in_features_and_floor_to_period_start(table):
    tick, clock = F.col("tick"), PLANT_CLOCK
    time_cols = [
        clock.hour_of_day(tick),
        clock.day_of_week(tick),
        clock.day_index(tick),
        clock.shift_start(tick),
    ]
    assert_same_rows(
        table("tick bigint", (-700,), (-1,)).select(*time_cols),
        [(-22, -2, -3, -740), (0, 0, -1, -20)],
    )


def test_custom_tick_durations_convert_exactly(table):
    tick = F.col("tick")
    decimal_clock = Clock(Fraction(6, 100))
    hours_df = table("tick bigint", (999,), (1000,)).select(
        decimal_clock.hour_of_day(tick), Clock(7).hour_index(tick)
    )
    assert_same_rows(hours_df, [(0, 116), (1, 116)])
    with pytest.raises(ValueError, match="no whole number"):
        Clock(7).ticks(60)


def test_floor_division_is_exact_beyond_double_precision(table):
    numbers = [2**62 + 1, -(2**62) - 1, -10, 0]
    assert_same_rows(
        table("n bigint", *zip(numbers)).select(floor_div(F.col("n"), 10)),
        [(n // 10,) for n in numbers],
    )


@pytest.mark.parametrize(
    ("name", "strict", "lax"),
    [
        ("L3_S30_D9", (3, 30), (3, 30)),
        ("L0_S0_D1_x", None, (0, 0)),
        ("X4_Y41_D2", None, (4, 41)),
        ("L0_S10_D", None, (0, 10)),
        ("l0_s0_d1", None, None),
        ("LX_S33_D3", None, None),
        ("L0_S0_F1", None, None),
    ],
)
def test_strict_and_lax_date_column_patterns(name, strict, lax):
    assert (
        station_of(name, STRICT_DATE_COLUMN_PATTERN),
        station_of(name, LAX_DATE_COLUMN_PATTERN),
    ) == (strict, lax)


def test_rejects_table_without_date_columns():
    with pytest.raises(NoDateColumns):
        parse_date_column_stations(["id", "Oven.Start"])


def test_path_id_hashes_tokens_as_decimal_strings(table):
    hashed_df = table("tokens array<int>", ([0, 3024],)).select(
        path_id(F.col("tokens"))
    )
    assert_same_rows(hashed_df, [(hashlib.sha256(b"0-3024").hexdigest(),)])
