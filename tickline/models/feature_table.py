"""Feature table with one row per product, imputed missing values and leakage-free target encoding of codes.

Products are assigned to folds by id. The holdout fold is excluded from all statistics, and a product's codes are
encoded using out-of-fold labels only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.functions.expressions import constant_array, div, is_finite
from tickline.models.evaluation import HOLD_OUT_EVERY, is_held_out, is_labelled
from tickline.models.measurement_risk import Products
from tickline.operators.joins import force_sort_merge_join
from tickline.operators.labels import FAILED
from tickline.operators.measurements import Measurements
from tickline.operators.missing import FILL_VALUE
from tickline.operators.series import value_at
from tickline.operators.timeline import Timeline
from tickline.parallel import run_concurrently
from tickline.sources.files import Files, join
from tickline.sources.lake import PARQUET
from tickline.sources.workspace import materialize


def build_feature_table(
    products: Products, folder: str, prior_weight: int = 20, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Overwrite the `features` table with `id, held_out, response, measurements, code_risk, station_min`.

    Missing measurements are imputed with the sensor median. Codes are encoded as their failure rate, smoothed toward
    the overall rate with a pseudo-count of `prior_weight`. `station_min` holds the minutes from the product's start to
    each station, or -1. Also writes `code_statistics`, and `positions.json` with the array element names and medians.
    """
    df = products.measurements.products
    sensors = products.measurements.names
    spark = df.sparkSession
    train_df = df.filter(~is_held_out())
    positions = constant_array(range(len(products.code_names)), "int")
    filled = F.transform(
        positions,
        lambda position: F.coalesce(F.get("codes", position), F.lit(FILL_VALUE)),
    )
    codes = df.select(
        "id", "response", F.posexplode_outer(filled).alias("position", "code")
    )
    medians, statistics = run_concurrently(
        spark,
        lambda: compute_sensor_medians(Measurements(train_df, sensors)),
        lambda: PARQUET.write(
            _compute_target_encoding(df, codes, prior_weight),
            join(folder, "code_statistics"),
        ),
    )
    stations = [f"l{line}_s{station}" for line, station in products.stations]
    metadata = {
        "measurements": sensors,
        "medians": medians,
        "code_risk": products.code_names,
        "station_min": stations,
    }
    Files(spark).write_json(join(folder, "positions.json"), metadata)

    # Most cells hold the fill value. Inline its risks (one row per column) as literals so only real codes are joined.
    fill_risks = sorted(
        statistics.filter(F.col("code") == FILL_VALUE)
        .select("position", "risk")
        .collect()
    )
    product_risks = (
        force_sort_merge_join(codes.filter(F.col("code") != FILL_VALUE))
        .join(statistics, ["position", "code"])
        .groupBy("id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("position", F.col("risk")[_fold()]))
            ).alias("own")
        )
    )

    def lookup_code_risk(fill_risk_by_fold: Column, position: Column) -> Column:
        return F.coalesce(F.try_element_at("own", position), fill_risk_by_fold[_fold()])

    def impute_measurement(value: Column, median: Column) -> Column:
        return F.when(is_finite(value), value).otherwise(median)

    def minutes_to_station(station: Column) -> Column:
        return F.coalesce(
            clock.minutes(F.get("first_ticks", station) - F.col("start")), F.lit(-1.0)
        )

    features = (
        df.join(force_sort_merge_join(product_risks), "id", "left")
        .withColumn("start", F.array_min("first_ticks"))
        .select(
            "id",
            is_held_out().alias("held_out"),
            "response",
            F.zip_with(
                "cells", constant_array(medians, "double"), impute_measurement
            ).alias("measurements"),
            F.transform(
                constant_array((risk for _, risk in fill_risks), "array<double>"),
                lookup_code_risk,
            ).alias("code_risk"),
            F.transform(
                constant_array(range(len(stations)), "int"), minutes_to_station
            ).alias("station_min"),
        )
    )
    return PARQUET.write(features, join(folder, "features"))


def compute_sensor_medians(measurements: Measurements) -> list[float]:
    """Return the exact median of each sensor's finite readings, or 0 if it has none."""
    histogram = materialize(
        measurements.readings().groupBy("sensor", "reading").count()
    )
    totals = histogram.groupBy("sensor").agg(F.sum("count").alias("total"))
    cumulative = Timeline.fit(histogram, "sensor", ["reading"]).with_total(
        histogram, "so_far", F.col("count")
    )
    lower, upper = (
        value_at("reading", div(F.col("total") + offset, 2)) for offset in (1, 2)
    )
    # Safe to broadcast: `totals` has only one row per sensor.
    medians = dict(
        cumulative.join(F.broadcast(totals), "sensor")
        .groupBy("sensor")
        .agg(lower / 2 + upper / 2)
        .collect()
    )
    return [medians.get(sensor, 0.0) for sensor in range(len(measurements.names))]


def _fold() -> Column:
    return F.pmod("id", F.lit(HOLD_OUT_EVERY)).cast("int")


def _compute_target_encoding(
    df: DataFrame, codes: DataFrame, prior_weight: int
) -> DataFrame:
    """Compute out-of-fold `labelled` and `failed` counts and `risk` per `position` and `code`, as arrays by fold."""
    train_masks = [
        is_labelled() & ~is_held_out() & (_fold() != fold)
        for fold in range(HOLD_OUT_EVERY)
    ]
    labelled = F.array(*map(F.count_if, train_masks)).alias("labelled")
    failed = F.array(
        *(F.count_if(mask & (F.col("response") == FAILED)) for mask in train_masks)
    ).alias("failed")
    base_rates = [
        n_failed / n if n else 0.0
        for n, n_failed in zip(*df.agg(labelled, failed).first(), strict=True)
    ]
    risks = (
        (F.col("failed")[fold] + prior_weight * base_rate)
        / (F.col("labelled")[fold] + prior_weight)
        for fold, base_rate in enumerate(base_rates)
    )
    return (
        codes.groupBy("position", "code")
        .agg(labelled, failed)
        .withColumn("risk", F.array(*risks))
    )
