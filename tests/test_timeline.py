"""Test that sliced windows match standard windows for any split points and distribute hot keys evenly."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickline.operators.timeline import RankBlocks, Timeline

ROWS = sorted(
    (key, number // 7 - 2, number)
    for key in (-1, 3, 4)
    for number in range(5 if key == 3 else 23)
)


@pytest.mark.parametrize(
    "cuts",
    [[], ROWS[:1], ROWS[-1:], ROWS[22:24], ROWS[::8], ROWS],
    ids=["none", "first", "last", "border", "some", "all"],
)
def test_sliced_window_matches_standard_window_for_any_split_points(table, cuts):
    df = table("key bigint, tick bigint, number int", *reversed(ROWS))
    timeline = Timeline("key", ("tick", "number"), tuple(cuts))
    sliced_df = timeline.with_total(
        timeline.with_total(timeline.with_previous(df), "rank"),
        "total",
        F.col("number"),
    )

    window = Window.partitionBy("key").orderBy("tick", "number")
    expected_exprs = [F.lag("tick"), F.lag("number"), F.row_number(), F.sum("number")]
    assert_same_rows(
        sliced_df.select(*df.columns, "prev_tick", "prev_number", "rank", "total"),
        df.select("*", *(expr.over(window) for expr in expected_exprs)),
    )


@pytest.mark.parametrize(
    ("cuts", "crowds"),
    [([], []), (ROWS[::8], []), (ROWS[::8], ROWS[::5]), ([], ROWS[3:4])],
)
def test_deduplicates_regardless_of_which_rows_are_marked_as_heavy_hitters(
    table, cuts, crowds
):
    df = table("key bigint, tick bigint, number int", *ROWS, *ROWS[::2], *ROWS[::8])
    timeline = Timeline("key", ("tick", "number"), tuple(cuts), tuple(crowds))
    window = Window.partitionBy("key").orderBy("tick", "number")
    expected_df = df.distinct().select(
        "*", F.lag("number").over(window), F.row_number().over(window)
    )
    for ranked_df in (
        timeline.ranked_once_each(df, "rank"),
        timeline.with_total(timeline.once_each(df), "rank"),
    ):
        assert_same_rows(
            ranked_df.select(*df.columns, "prev_number", "rank"), expected_df
        )


def test_heavy_hitters_are_deduplicated_before_shuffle(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 7, id div 30) AS key", "if(id % 3 = 0, -1, id) AS number"
    )
    timeline = Timeline.fit(df, "key", ["number"], slices=60)
    assert timeline.crowds == ((7, -1),)
    assert timeline.once_each(df).count() == 40_001


def test_running_totals_handle_empty_slices(table):
    df = table("key bigint, tick bigint, number int", *ROWS).filter(
        "key = 4 AND number IN (1, 20, 22)"
    )
    ranked_df = Timeline("key", ("tick", "number"), tuple(ROWS[::3])).with_total(
        df, "rank"
    )
    assert_same_rows(ranked_df.select("number", "rank"), [(1, 1), (20, 2), (22, 3)])


def test_hot_key_with_single_tick_is_split_evenly(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS key", "5L AS tick", "id AS number"
    )
    timeline = Timeline.fit(df, "key", ["tick", "number"], slices=60)
    assert {split_point[0] for split_point in timeline.cuts} == {-1}
    (max_slice_rows,) = (
        timeline.with_previous(df)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_slice_rows < 2 * 60_000 / 60


@pytest.mark.parametrize(("look_back", "block_rows"), [(1, 1), (1, 4), (5, 2)])
def test_rank_blocks_compute_lag_across_block_boundaries(table, look_back, block_rows):
    rows = [(key, rank, rank * key) for key in (1, 2) for rank in range(1, 10)]
    ranked_df = table("id bigint, rank int, value int", *rows)
    expected = [
        (*row, (row.rank - look_back) * row.id if row.rank > look_back else None)
        for row in ranked_df.collect()
    ]
    assert_same_rows(
        RankBlocks("id", look_back, block_rows).with_previous(ranked_df, "value"),
        expected,
    )
