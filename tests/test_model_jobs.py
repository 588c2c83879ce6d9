"""Tests for the feature table, backtest, matching and deployment against pandas, NumPy and injected signals."""

import json
import random

import numpy as np
import pytest

from tests import plant
from tests.support import assert_same_rows
from tests.test_models import make_synthetic_tables
from tickline.models.backtest import backtest
from tickline.models.deployment import score_exports, select_model
from tickline.models.evaluation import compute_ranking_metrics
from tickline.queries import models
from tickline.sources.tables import CATEGORICAL, DATE, NUMERIC, load, load_wide


def products(table_name: str):
    pdf = (
        plant.make_edge_case_tables()[table_name]
        .to_pandas()
        .drop_duplicates("id")
        .set_index("id")
    )
    return pdf.replace([np.inf, -np.inf], np.nan) if table_name == NUMERIC else pdf


def test_feature_table_matches_pandas(spark, odd_plant, tmp_path):
    readings = products(NUMERIC)
    response = readings.pop("response")
    codes = products(CATEGORICAL).reindex(readings.index).fillna("UNK")
    dates = products(DATE).reindex(readings.index)
    imputed = readings.fillna(readings[readings.index % 5 != 0].median()).fillna(0.0)
    rows = models.build_feature_table(spark, odd_plant, str(tmp_path)).collect()
    stations = json.loads((tmp_path / "positions.json").read_text())["station_min"]
    minutes = [
        (6 * (dates.filter(like=f"{name}_").min(axis=1) - dates.min(axis=1))).fillna(-1)
        for name in stations
    ]

    assert sorted(row.id for row in rows) == sorted(readings.index)
    for row in rows:
        oof_labels = response[
            (response.index % 5 != 0) & (response.index % 5 != row.id % 5)
        ].dropna()
        same_code = codes.loc[oof_labels.index] == codes.loc[row.id]
        assert row.code_risk == pytest.approx(
            list(
                (same_code[oof_labels == 1].sum() + 20 * oof_labels.mean())
                / (same_code.sum() + 20)
            )
        )
        assert row.measurements == pytest.approx(list(imputed.loc[row.id]))
        assert row.station_min == [station[row.id] for station in minutes]


def test_backtest_trains_only_on_labels_available_before_each_week(table, tmp_path):
    # Generate 100 products per week; those that visit station 1 fail. Every tenth label arrives a week late.
    rng = random.Random(2)
    stations = [int(rng.random() < 0.3) for _ in range(300)]
    messages = [
        (n, 0, station, 0, n // 100 * 1680 + 5) for n, station in enumerate(stations)
    ]
    feed_df = table(
        "id bigint, line int, station int, tick bigint, arrival_tick bigint", *messages
    )
    labels = [
        (n, station, (n // 100 + (n % 10 == 0)) * 1680 + 9)
        for n, station in enumerate(stations)
    ]

    def run_backtest(rows: list[tuple], run_name: str):
        return backtest(
            feed_df,
            table("id bigint, response int, arrival_tick bigint", *rows),
            str(tmp_path / run_name),
        )

    scores_df = run_backtest(labels, "true")
    weeks_df = scores_df.selectExpr("week_index", "n_train", "score IS NULL").distinct()
    assert_same_rows(weeks_df, [(0, 0, True), (1, 90, False), (2, 190, False)])
    weekly_metrics = json.loads((tmp_path / "true" / "backtest.json").read_text())[
        "weeks"
    ]
    assert [(week["n_train"], week["auc"]) for week in weekly_metrics] == [
        (0, None),
        (90, 1.0),
        (190, 1.0),
    ]
    retested_df = run_backtest(
        [*labels, *((n, 1, 2 * 1680) for n in range(300))], "retested"
    )
    assert_same_rows(retested_df.drop("response"), scores_df.drop("response"))


def test_selected_model_scores_and_flags_raw_exports(spark, tmp_path):
    tables = make_synthetic_tables()
    train_dir = plant.write(
        {name: rows[:1800] for name, rows in tables.items()}, tmp_path / "tables"
    )
    select_model(load_wide(spark, train_dir), str(tmp_path / "model"), folds=2)
    (tmp_path / "raw").mkdir()
    for name, rows in tables.items():
        holdout_pdf = (
            rows.to_pandas(integer_object_nulls=True)
            .query("id >= 2000")
            .assign(extra=1)
        )
        export_pdf = holdout_pdf.drop(columns="l0_s1_f1", errors="ignore").rename(
            columns=str.title
        )
        export_pdf.to_csv(tmp_path / "raw" / f"{name}.csv", index=False)

    scored_df = score_exports(
        spark, *(str(tmp_path / name) for name in ("raw", "model", "out"))
    )
    assert (
        scored_df.where("flagged = (score >= threshold)").count() == 500
        and compute_ranking_metrics(scored_df)["auc"] > 0.8
    )
    assert (
        np.corrcoef(np.array(scored_df.select("flagged", "response").collect()).T)[0, 1]
        > 0.4
    )
    mismatch = json.loads((tmp_path / "out" / "columns.json").read_text())[
        "mismatches"
    ][0]
    assert (mismatch["lacking"], mismatch["ignored"]) == (["l0_s1_f1"], ["extra"])
