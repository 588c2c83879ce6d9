"""Test physical plans for scalability: scan and shuffle counts, column pruning, and skew handling."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import get_data_dir, get_executed_plan
from tickline import parallel
from tickline.analytics import failures, sensors
from tickline.operators.corrections import build_corrected_rows
from tickline.operators.events import fold_dates, melt_events, rank_date_rows
from tickline.operators.features import enrich_feed, enrich_ranked
from tickline.operators.feed import deduplicate_feed_events, moves
from tickline.operators.joins import join_aggregate
from tickline.operators.keys import product_keys
from tickline.operators.labels import with_labels
from tickline.operators.measurements import Measurements
from tickline.operators.missing import fill_categorical, null_map
from tickline.operators.packing import build_heads_from_events, pack_date_rows
from tickline.sources.lake import PARQUET
from tickline.sources.tables import CATEGORICAL, CORRECTIONS, DATE, FEED, NUMERIC, load


@pytest.fixture(scope="module")
def date(spark):
    return load(spark, get_data_dir("sf0.001"), DATE)


@pytest.fixture(scope="module")
def feed(spark, odd_plant):
    return load(spark, odd_plant, FEED)


@pytest.fixture
def skewed(spark, spark_conf):
    """Return a DataFrame where half the rows share one key, with AQE thresholds lowered so it counts as skewed."""
    spark_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(0, 40_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, -1, id % 41) AS key", "id"
    )


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"\b{operator}\b", plan))


def test_melt_uses_one_scan_and_no_shuffle(date):
    plan = get_executed_plan(melt_events(fold_dates(date)))
    assert (count("FileScan", plan), count("Exchange", plan)) == (1, 0)


def test_product_keys_do_not_explode_rows(date):
    assert count("Generate", get_executed_plan(product_keys(date))) == 0


def test_drift_joins_wide_tables_only_to_materialize_dated_readings(spark, date):
    plan = get_executed_plan(
        sensors.compute_weekly_drift(
            Measurements.of(load(spark, get_data_dir("sf0.001"), NUMERIC)), date
        )
    )
    assert count("SortMergeJoin", plan) == count("Generate", plan) == 0


def test_packing_shuffles_once_and_label_join_prunes_columns(spark, date):
    assert count("Exchange", get_executed_plan(pack_date_rows(date))) == 1
    labelled_df = with_labels(
        pack_date_rows(date), load(spark, get_data_dir("sf0.001"), NUMERIC)
    )
    assert "ReadSchema: struct<id:bigint,response:int>" in get_executed_plan(
        labelled_df
    )


def test_null_map_prunes_filled_columns(spark, odd_plant):
    filled_df = fill_categorical(load(spark, odd_plant, CATEGORICAL))
    assert "ReadSchema: struct<id:bigint>" in get_executed_plan(
        null_map({CATEGORICAL: filled_df})
    )


def test_stored_events_are_clustered_by_product_and_sorted_by_rank(date, tmp_path):
    ranked_df = PARQUET.write(rank_date_rows(date), str(tmp_path / "ranked"))
    for stored_df in (
        ranked_df,
        PARQUET.write(enrich_ranked(ranked_df), str(tmp_path / "enriched")),
    ):
        offsets_df = stored_df.selectExpr(
            "id", "_metadata.file_name", "_metadata.row_index - rank"
        ).distinct()
        assert offsets_df.count() == stored_df.select("id").distinct().count()


def test_moves_use_one_filtered_scan_and_one_sliced_window(feed):
    plan = get_executed_plan(moves(feed))
    assert count("FileScan", plan) == count("Window", plan) == 1
    assert "IsNotNull(tick)" in plan and re.search(
        r"hashpartitioning\(id#\d+L, _slice", plan
    )


def test_feed_ranking_and_features_share_one_sort(feed):
    assert (
        len(re.findall(r"Sort \[.*event_id", get_executed_plan(enrich_feed(feed)))) == 1
    )


def test_heads_apply_window_group_limit_before_shuffle(feed):
    assert re.search(
        r"WindowGroupLimit .*, 4, Partial",
        get_executed_plan(build_heads_from_events(deduplicate_feed_events(feed), 4)),
    )


@pytest.mark.parametrize("how", ["left", "semi"])
def test_join_aggregate_uses_skew_join(skewed, how):
    assert "skew=true" in get_executed_plan(
        join_aggregate(skewed, skewed.groupBy("key").agg(F.min("id")), "key", how)
    )


def test_folded_and_melted_tables_are_not_broadcast_despite_small_size_estimates(
    spark, odd_plant
):
    date_df, numeric_df, corrections_df = (
        load(spark, odd_plant, name) for name in (DATE, NUMERIC, CORRECTIONS)
    )
    with mock.patch.object(
        failures, "connected_components", wraps=failures.connected_components
    ) as components_spy:
        failures.find_failure_clusters(date_df, numeric_df)
    joined_dfs = [
        build_corrected_rows(fold_dates(date_df), corrections_df.dropna()).rows,
        Measurements.of(numeric_df).dated_cells(date_df),
        failures.find_previous_failures(date_df, numeric_df),
        failures.find_at_risk_products(date_df, numeric_df),
        *components_spy.call_args.args,
    ]
    assert ["BroadcastExchange" in get_executed_plan(df) for df in joined_dfs] == [
        False
    ] * 5


def test_write_splits_only_skewed_partitions_into_multiple_files(skewed, tmp_path):
    PARQUET.write(skewed.filter("key < 0 OR id < 100"), str(tmp_path / "t"), ["key"])
    assert len(list(tmp_path.glob("t/key=-1/part-*"))) > 1
    assert len(list(tmp_path.glob("t/key=3/part-*"))) == 1


def test_single_file_input_is_repartitioned_only_when_small(
    spark, tmp_path, monkeypatch
):
    stored_df = PARQUET.write(
        spark.range(100).coalesce(1), str(tmp_path / "100% of a table")
    )
    assert (
        count(
            "Exchange",
            get_executed_plan(parallel.repartition_small_input(stored_df, "id")),
        )
        == 1
    )
    monkeypatch.setattr(parallel, "_ROW_GROUP_BYTES", 10)
    assert (
        count(
            "Exchange",
            get_executed_plan(parallel.repartition_small_input(stored_df, "id")),
        )
        == 0
    )
