"""Model training and scoring queries. Models, predictions and evaluation reports are written to `out_dir`.

Supervised models hold out products whose id is divisible by 5 as the test set.
"""

from pyspark.sql import DataFrame, SparkSession

from tickline.models import (
    backtest,
    evaluation,
    feature_table,
    load_forecast,
    matching,
    measurement_risk,
    route_so_far,
    sequence_network,
    sequence_risk,
    unlabelled,
)
from tickline.models.explanation import explain
from tickline.operators.labels import with_labels
from tickline.operators.measurements import Measurements
from tickline.operators.packing import pack_date_rows
from tickline.sources.tables import DATE, FEED, NUMERIC, LABELS, load, load_wide
from tickline.sources.workspace import resolve_output_dir


def predict_failure_from_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict failure probability from measurements, categorical codes and station times.

    Returns one row per held-out product: `id, response, score`. The model is a sparse logistic regression.
    """
    model_dir = resolve_output_dir(spark, out_dir, "measurement_risk")
    scorecard, examples = measurement_risk.fit(
        _load_products(spark, data_dir), model_dir
    )
    return scorecard.score_held_out(examples, model_dir)


def inspection_tradeoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the held-out products flagged for inspection and the failures detected at each risk threshold.

    Returns one row per threshold (0 to 1, step 0.01): `threshold, flagged, labelled, caught, precision, recall, mcc`.
    Flagged products without a label are excluded from precision, recall and MCC.
    """
    return evaluation.inspection_tradeoff(
        predict_failure_from_measurements(spark, data_dir, out_dir)
    )


def explain_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_per_product: int = 5,
) -> DataFrame:
    """Rank stations, sensors and categorical codes by contribution to the failure score, overall and per product.

    Returns three rankings in one table: `scope, id, place, kind, line, station, feature, contribution`. `scope` is
    `overall`, `station` or `product`, and only `product` rows have an id. Contributions are in log-odds, and each
    product is limited to its top `features_per_product`.
    """
    model_dir = resolve_output_dir(spark, out_dir, "measurement_risk")
    return explain(
        *measurement_risk.fit(_load_products(spark, data_dir), model_dir),
        features_per_product
    )


def predict_failure_from_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict failure probability using only the packed sequences.

    Returns one row per held-out product with events: `id, response, score`.
    """
    return sequence_risk.fit_and_score(
        _load_labelled_sequences(spark, data_dir),
        resolve_output_dir(spark, out_dir, "sequence_risk"),
    )


def train_deep_sequence_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = sequence_network.TRAINING_ROUNDS,
) -> DataFrame:
    """Train a convolutional network on the packed, masked sequences and score all products with it.

    Returns one row per product with events: `id, response, score, held_out`. Use only held-out scores for evaluation.
    `rounds` is the number of training epochs.
    """
    model_dir = resolve_output_dir(spark, out_dir, "sequence_network")
    return sequence_network.train_and_score(
        _load_labelled_sequences(spark, data_dir), model_dir, rounds
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the three wide tables into a feature table with no missing feature values or label leakage.

    Returns one row per product: `id, held_out, response, measurements, code_risk, station_min`. `positions.json`
    maps array positions to feature names.
    """
    return feature_table.build_feature_table(
        _load_products(spark, data_dir), resolve_output_dir(spark, out_dir, "features")
    )


def backtest_failure_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest failure prediction on the live feed, retraining weekly on the data available at that point.

    Returns one row per product with events: `id, week_index, n_train, response, score`.
    """
    feed_df = load(spark, data_dir, FEED)
    labels_df = load(spark, data_dir, LABELS)
    return backtest.backtest(
        feed_df, labels_df, resolve_output_dir(spark, out_dir, "backtest")
    )


def match_failed_products(
    spark: SparkSession, data_dir: str, n_neighbors: int = 5
) -> DataFrame:
    """Find each failed product's nearest neighbors among passed products, based on their measurements.

    Returns one row per failed product and neighbor: `id, place, passed_id, distance`.
    """
    return matching.nearest_passed(
        Measurements.of(load(spark, data_dir, NUMERIC)), n_neighbors
    )


def predict_next_station(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the next station at each transition of a held-out product from its route history.

    Returns one row per transition: `id, move_no, from_token, to_token, predicted_token`. The prediction is the most
    frequent next station given the previous two.
    """
    return route_so_far.predict_next_station(
        load(spark, data_dir, FEED), resolve_output_dir(spark, out_dir, "next_station")
    )


def predict_cycle_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each held-out product's total cycle time from its first ten events.

    Returns one row per held-out product with more than ten events: `id, cycle_min, predicted_min`.
    """
    return route_so_far.predict_cycle_time(
        load(spark, data_dir, DATE), resolve_output_dir(spark, out_dir, "cycle_time")
    )


def forecast_station_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each station's daily load for the final week from the preceding days.

    Returns one row per station and day of that week: `line, station, day_index, n_events, forecast`.
    """
    return load_forecast.forecast_last_week(
        load(spark, data_dir, FEED), resolve_output_dir(spark, out_dir, "load_forecast")
    )


def cluster_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster products into eight families by the stations they visit.

    Returns one row per product with events: `id, n_stations, family, distance`. A large distance indicates a poor
    fit to the assigned cluster.
    """
    return unlabelled.route_families(
        load(spark, data_dir, DATE),
        resolve_output_dir(spark, out_dir, "route_families"),
    )


def measurement_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each product by how far its measurements lie from the top five principal components.

    Returns one row per product: `id, n_values, score`. PCA is fitted on the standardized readings and does not
    use labels.
    """
    measurements = Measurements.of(load(spark, data_dir, NUMERIC))
    return unlabelled.compute_anomaly_scores(
        measurements, resolve_output_dir(spark, out_dir, "anomalies")
    )


def _load_products(spark: SparkSession, data_dir: str) -> measurement_risk.Products:
    return measurement_risk.Products.of(*load_wide(spark, data_dir).values())


def _load_labelled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(
        pack_date_rows(load(spark, data_dir, DATE)), load(spark, data_dir, NUMERIC)
    )
