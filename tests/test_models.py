"""Tests that models recover injected signals, avoid holdout label leakage and match NumPy where deterministic."""

import json
import math
import random
from collections import defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests import plant
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir, run_sql
from tickline.models import measurement_risk
from tickline.models.evaluation import inspection_tradeoff
from tickline.models.explanation import explain
from tickline.models.load_forecast import forecast_last_week
from tickline.models.scorecard import Scorecard
from tickline.models.sequence_network import SequenceNetwork, train
from tickline.models.sequence_risk import build_sequence_examples
from tickline.queries import models
from tickline.queries.shared_sql import MOVES, PASSES
from tickline.sources.tables import load_wide
from tickline.sources.workspace import materialize

FAILURE_MODELS = [
    models.predict_failure_from_measurements,
    models.predict_failure_from_sequences,
    models.train_deep_sequence_model,
]


def make_synthetic_tables(flip_held_out: bool = False) -> dict[str, pa.Table]:
    """Generate tables where station 0, a high l3_s9_f2 reading and code Z raise the failure probability.

    Visiting station 0 also increases cycle time.
    """
    rng = random.Random(4)
    date, numeric, categorical = [], [], []
    for product in range(2500):
        start, reading, code = (
            rng.randrange(20_000),
            rng.gauss(0, 1),
            rng.choice("AAAZ"),
        )
        visits_s0 = rng.random() < 0.3
        failed = rng.random() < 1 / (
            1 + math.exp(3 - 2.5 * visits_s0 - reading - 1.5 * (code == "Z"))
        )
        flip = flip_held_out and product % 5 == 0
        ticks = {
            f"l0_s{s}_d{n}": start if s != visits_s0 else None
            for s in (0, 1)
            for n in range(10)
        }
        date.append(
            {
                "id": product,
                **ticks,
                "l3_s9_d1": start + 20 + 15 * visits_s0 + rng.randrange(4),
            }
        )
        noise = (
            rng.choice([math.nan, math.inf, None, 1e9])
            if rng.random() < 0.05
            else rng.random()
        )
        numeric.append(
            {
                "id": product,
                "l0_s1_f1": noise,
                "l3_s9_f2": 1e6 + reading,
                "response": int(failed != flip),
            }
        )
        categorical.append({"id": product, "l3_s9_f3": code})
    labelled = pa.Table.from_pylist(numeric)
    return {
        "train_date": pa.Table.from_pylist(date[10:]),
        "train_numeric": labelled.set_column(
            3, "response", labelled["response"].cast(pa.int32())
        ),
        "train_categorical": pa.Table.from_pylist(categorical[:-10]),
    }


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    return plant.write(make_synthetic_tables(), tmp_path_factory.mktemp("planted"))


def read_holdout_report(model_dir: Path) -> dict:
    return json.loads((model_dir / "held_out.json").read_text())


@pytest.mark.parametrize("query", FAILURE_MODELS, ids=lambda query: query.__name__)
def test_failure_models_meet_auc_threshold_without_label_leakage(
    spark, planted, tmp_path, query
):
    scores_df = query(spark, planted, str(tmp_path / "model"))
    holdout = scores_df.where("id % 5 = 0").collect()
    positives, negatives = (
        np.array([row.score for row in holdout if row.response == label])
        for label in (1, 0)
    )
    auc = np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
    assert auc > (0.8 if query is models.predict_failure_from_measurements else 0.68)
    assert read_holdout_report(tmp_path / "model")["auc"] == pytest.approx(auc)

    flipped_dir = plant.write(
        make_synthetic_tables(flip_held_out=True), tmp_path / "flipped"
    )
    assert_same_rows(
        query(spark, flipped_dir).select("id", "score"), scores_df.select("id", "score")
    )


@pytest.mark.parametrize("query", FAILURE_MODELS, ids=lambda query: query.__name__)
def test_each_holdout_product_is_scored_once_on_edge_case_data(spark, odd_plant, query):
    source = (
        "train_numeric"
        if query is models.predict_failure_from_measurements
        else "passes"
    )
    scored_ids_df = (
        query(spark, odd_plant)
        .where("id % 5 = 0 AND score BETWEEN 0 AND 1")
        .select("id")
    )
    assert_matches_sql(
        scored_ids_df,
        f"WITH {PASSES} SELECT DISTINCT id FROM {source} WHERE id % 5 = 0",
        odd_plant,
    )


def test_saved_model_scores_unlabelled_products(spark, planted, tmp_path):
    expected_df = models.predict_failure_from_measurements(
        spark, planted, str(tmp_path)
    ).select("id", "score")
    numeric_df, *other_dfs = load_wide(spark, planted).values()
    products = measurement_risk.Products.of(
        numeric_df.drop("response").where("id % 5 = 0"), *other_dfs
    )
    assert_same_rows(measurement_risk.score(products, str(tmp_path)), expected_df)


def test_explanation_identifies_injected_signals(spark, planted):
    explanation_df = models.explain_failure_model(spark, planted)
    top_features = {
        row.feature
        for row in explanation_df.where("scope = 'overall' AND place <= 6").collect()
    }
    assert {"reading:l3_s9_f2", "passed:l0_s0", "code:l3_s9_f3=Z"} <= top_features
    num_features = explanation_df.where("scope = 'overall'").count()
    expected_ranks = [
        (product, rank + 1)
        for product in range(2500)
        for rank in range(min(num_features, 5))
    ]
    assert_same_rows(
        explanation_df.where("scope = 'product'").select("id", "place"), expected_ranks
    )


def test_contributions_equal_weights_times_mean_centered_features(table):
    scorecard = Scorecard(
        -1.0, {"reading:l0_s1_f1": 2.0, "reading:l0_s1_f2": 0.0}, {"passed:l0_s1": -1.0}
    )
    schema = "id bigint, numbers array<double>, terms array<string>"
    examples_df = table(schema, (1, [3.0, 9.0], ["passed:l0_s1"]), (2, [1.0, 0.0], []))
    expected = [
        ("product", 1, 1, "reading", 2.0),
        ("product", 1, 2, "passed", -0.5),
        ("product", 2, 1, "reading", -2.0),
        ("product", 2, 2, "passed", 0.5),
        ("overall", None, 1, "reading", 2.0),
        ("overall", None, 2, "passed", 0.5),
        ("station", None, 1, "station", 2.5),
    ]
    assert_same_rows(
        explain(scorecard, examples_df).select(
            "scope", "id", "place", "kind", "contribution"
        ),
        expected,
    )


def test_large_scorecard_matches_dense_matrix_scores_and_contributions(table):
    rng = np.random.default_rng(7)
    numeric_features = [f"reading:f{n}" for n in range(3)]
    terms = [f"code:f3={n}" for n in range(300)]
    weights = rng.normal(0, 0.3, 303)
    matrix = np.hstack(
        [rng.normal(0, 1, (40, 3)), rng.random((40, 300)) < rng.random(300) ** 3]
    )
    matrix[0, 3:], matrix[1, 3:] = 0, 1
    feature_weights = list(zip(numeric_features + terms, weights.tolist(), strict=True))
    scorecard = Scorecard(-1.0, dict(feature_weights[:3]), dict(feature_weights[3:]))
    rows = [
        (n, row[:3], ["code:unknown", *np.compress(row[3:], terms).tolist()])
        for n, row in enumerate(matrix)
    ]
    examples_df = table("id bigint, numbers array<double>, terms array<string>", *rows)

    scores = 1 / (1 + np.exp(1 - matrix @ weights))
    assert_same_rows(
        scorecard.with_score(examples_df).select("id", "score"),
        enumerate(scores.tolist()),
    )

    contributions = (matrix - matrix.mean(axis=0)) * weights
    top_five = [
        (product, rank, feature_weights[column][0], float(row[column]))
        for product, row in enumerate(contributions)
        for rank, column in enumerate(np.argsort(-np.abs(row))[:5], 1)
    ]
    explanation_df = explain(scorecard, examples_df)
    assert_same_rows(
        explanation_df.where("scope = 'product'").select(
            "id", "place", "feature", "contribution"
        ),
        top_five,
    )
    importances = zip(
        numeric_features + terms,
        np.abs(contributions).mean(axis=0).tolist(),
        strict=True,
    )
    assert_same_rows(
        explanation_df.where("scope = 'overall'").select("feature", "contribution"),
        importances,
    )


def test_inspection_tradeoff_covers_all_thresholds_and_counts_unlabelled_products(
    table,
):
    rows = [
        (0.95, 1),
        (0.6, 0),
        (0.55, 1),
        (0.5, None),
        (0.3, 0),
        (0.3, 1),
        (0.1, 0),
        (0.0, 0),
    ]
    scores, labels = np.array([row for row in rows if row[1] is not None]).T
    expected = [(1.0, 0, 0, 0, None, 0.0, None)]
    for threshold in (step / 8 for step in range(8)):
        flagged = scores >= threshold
        count = int(flagged.sum())
        true_pos = int(labels[flagged].sum())
        mcc = float(np.corrcoef(flagged, labels)[0, 1]) if threshold else None
        expected.append(
            (
                threshold,
                count + (threshold <= 0.5),
                count,
                true_pos,
                true_pos / count,
                true_pos / 3,
                mcc,
            )
        )
    assert_same_rows(
        inspection_tradeoff(table("score double, response int", *rows), steps=8),
        expected,
    )


def test_scorecard_selects_rare_predictive_term_among_high_cardinality_noise(spark):
    # Each of the 40,000 noise codes appears in about ten products; the predictive code appears in only eight.
    noise_expr = "transform(sequence(1, 20), n -> concat('code:', n, '=', pmod(xxhash64(id, n), 2000)))"
    examples_df = spark.range(20_000).selectExpr(
        "id",
        "int(id % 2500 = 1 OR pmod(xxhash64(id), 30) = 0) AS response",
        "array(id % 7 / 7) AS numbers",
        f"concat({noise_expr}, if(id % 2500 = 1, array('code:cause'), array())) AS terms",
    )
    assert examples_df.selectExpr("explode(terms)").distinct().count() > 32_768
    scorecard = Scorecard.fit(examples_df, ["noise"])
    assert (
        max(scorecard.terms, key=scorecard.terms.get) == "code:cause"
        and len(scorecard.terms) < 40
    )


def test_network_training_is_deterministic_across_core_and_partition_counts(
    spark, spark_conf, planted
):
    sequences_df = models._load_labelled_sequences(spark, planted)
    networks = []
    for cores in (2, 7):
        spark_conf({"spark.sql.shuffle.partitions": cores})
        with mock.patch.object(type(spark.sparkContext), "defaultParallelism", cores):
            networks.append(
                train(
                    materialize(sequences_df.repartition(cores)),
                    rounds=2,
                    shard_rows=600,
                )
            )
    assert np.array_equal(networks[0].weights, networks[1].weights)


def test_padding_is_not_treated_as_station_zero(table):
    schema = "id bigint, response int, tokens array<int>, dt array<double>, hour array<int>, mask array<int>"
    sequences_df = table(
        schema,
        (1, 0, [5, 0], [0.0, 0.0], [8, 0], [1, 0]),
        (2, 0, [5, 0], [0.0, 0.0], [8, 0], [1, 1]),
    )
    expected = [(1, ["passed:5"]), (2, ["passed:5", "passed:0", "night:0"])]
    assert_same_rows(
        build_sequence_examples(sequences_df).select("id", "terms"), expected
    )


def test_network_gradient_matches_finite_differences_and_padding_is_ignored():
    data = {
        "tokens": [[0, 7, 7, 99, 3], [3, 0, 0, 0, 0]],
        "dt": [[0.0, 6.0, 0.0, 600.0, 12.0], [0.0] * 5],
        "hour": [[5, 6, 6, -3, 23], [9, 0, 0, 0, 0]],
        "mask": [[1] * 5, [1, 0, 0, 0, 0]],
        "response": [1, 0],
    }
    batch = pa.record_batch(data)
    tokens = np.array([0, 3, 7])
    weights = np.random.default_rng(5).normal(
        0, 0.3, len(SequenceNetwork.untrained([0, 3, 7], 0.1).weights)
    )

    def loss(params: np.ndarray) -> float:
        pos_score, neg_score = SequenceNetwork(tokens, params).evaluate(batch)[0]
        return -(math.log(pos_score) + math.log(1 - neg_score)) / 2

    probabilities, gradient = SequenceNetwork(tokens, weights).evaluate(
        batch, learn=True
    )
    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in np.eye(len(weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_grad, abs=1e-7)
    single_row_batch = pa.record_batch(
        {"tokens": [[3, 7]], "dt": [[0.0, 5.0]], "hour": [[9, 1]], "mask": [[1, 0]]}
    )
    assert SequenceNetwork(tokens, weights).evaluate(single_row_batch)[
        0
    ] == pytest.approx(probabilities[1:])


def test_next_station_covers_every_move_and_beats_most_frequent_baseline(
    spark, odd_plant, tmp_path
):
    sql = f"""WITH {MOVES} SELECT id, row_number() OVER (PARTITION BY id ORDER BY rank) AS move_no,
                    from_token, to_token FROM moves WHERE id % 5 = 0"""
    predictions_df = models.predict_next_station(spark, odd_plant).where(
        "predicted_token IS NOT NULL"
    )
    assert_matches_sql(predictions_df.drop("predicted_token"), sql, odd_plant)

    moves = models.predict_next_station(
        spark, get_data_dir("sf0.01"), str(tmp_path)
    ).collect()
    metrics = read_holdout_report(tmp_path)
    assert metrics["accuracy"] == pytest.approx(
        np.mean([move.to_token == move.predicted_token for move in moves])
    )
    assert metrics["accuracy"] > metrics["baseline_accuracy"]


def test_cycle_time_model_beats_median_baseline(spark, planted, tmp_path):
    _, actual, predicted = np.array(
        models.predict_cycle_time(spark, planted, str(tmp_path)).collect()
    ).T
    mae = np.abs(actual - predicted).mean()
    assert len(actual) == 498 and mae < 0.3 * np.abs(actual - np.median(actual)).mean()
    assert read_holdout_report(tmp_path)["mae_min"] == pytest.approx(mae)
    dates = make_synthetic_tables()["train_date"].to_pandas().set_index("id")
    median = np.quantile(
        6 * (dates.max(axis=1) - dates.min(axis=1))[dates.index % 5 != 0],
        0.5,
        method="lower",
    )
    assert read_holdout_report(tmp_path)["baseline_mae_min"] == pytest.approx(
        np.abs(actual - median).mean()
    )


def test_forecast_equals_historical_weekday_mean(table, tmp_path):
    daily_counts = {
        (1, -1): 9,
        (1, 0): 2,
        (1, 7): 4,
        (1, 8): 1,
        (1, 14): 50,
        (1, 20): 1,
        (2, 15): 3,
    }
    events = [
        (station, day * 240)
        for (station, day), count in daily_counts.items()
        for _ in range(count)
    ]
    feed_df = table(
        "event_id bigint, station int, tick bigint",
        *((n, *event) for n, event in enumerate(events)),
    )
    forecast_df = forecast_last_week(
        feed_df.selectExpr("*", "1L AS id", "0 AS line"), str(tmp_path)
    )
    zero_load_rows = [(0, 1, day, 0, 0.0) for day in range(16, 20)]
    assert_same_rows(
        forecast_df,
        [(0, 1, 14, 50, 3.0), (0, 1, 15, 0, 0.5), *zero_load_rows, (0, 1, 20, 1, 0.0)],
    )


def test_route_clustering(spark, odd_plant, tmp_path):
    routes = dict(
        run_sql(
            f"WITH {PASSES} SELECT id, list(token) FROM passes GROUP BY id", odd_plant
        )[1]
    )
    tokens = sorted({token for route in routes.values() for token in route})
    vectors = {
        product: np.isin(tokens, route).astype(float)
        for product, route in routes.items()
    }
    rows = models.cluster_routes(spark, odd_plant, str(tmp_path)).collect()
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.family].append(vectors[row.id])

    assert sorted(row.id for row in rows) == sorted(routes) and set(clusters) <= set(
        range(8)
    )
    assert len({(tuple(vectors[row.id]), row.family) for row in rows}) == len(
        set(map(tuple, vectors.values()))
    )
    for row in rows:
        assert row.n_stations == len(routes[row.id])
        assert row.distance == pytest.approx(
            np.square(vectors[row.id] - np.mean(clusters[row.family], axis=0)).sum()
        )
    assert (
        sum(row.distance for row in rows)
        < 0.45 * len(rows) * np.var(list(vectors.values()), axis=0).sum()
    )
    saved_sizes_df = spark.read.parquet(str(tmp_path / "families")).select(
        "family", "size"
    )
    assert_same_rows(
        saved_sizes_df,
        [(cluster_id, len(members)) for cluster_id, members in clusters.items()],
    )


def test_anomaly_scores_match_svd_reconstruction_error(spark, odd_plant):
    numeric_pdf = (
        plant.make_edge_case_tables()["train_numeric"]
        .to_pandas()
        .drop_duplicates("id")
        .set_index("id")
    )
    values = numeric_pdf.drop(columns="response").replace([np.inf, -np.inf], np.nan)
    non_constant = values.loc[:, values.nunique() > 1]
    standardized = (
        ((non_constant - non_constant.mean()) / non_constant.std())
        .fillna(0.0)
        .to_numpy()
    )
    components = np.linalg.svd(standardized, full_matrices=False).Vh[:5]
    expected = np.square(standardized - standardized @ components.T @ components).sum(
        axis=1
    )

    actual_pdf = (
        models.measurement_anomaly_scores(spark, odd_plant).toPandas().set_index("id")
    )
    assert len(actual_pdf) == len(values) and list(
        actual_pdf.n_values[values.index]
    ) == list(values.count(axis=1))
    assert list(actual_pdf.score[values.index]) == pytest.approx(
        list(expected), rel=1e-6
    )
