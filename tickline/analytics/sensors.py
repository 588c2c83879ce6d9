"""Sensor health analytics: profiles, outages, drift, alarms, and how well each sensor predicts failures.

Statistics cover finite readings only.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.batches import to_matrix
from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.functions.expressions import is_finite, snap_to_zero
from tickline.functions.stations import station_array, station_of
from tickline.operators.labels import area_under_roc, count_outcomes_by_value
from tickline.operators.measurements import Measurements, with_offset_removed
from tickline.operators.timeline import Timeline
from tickline.parallel import ROWS_PER_TASK, compute_task_count
from tickline.sources.workspace import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_TIME_SORT_KEYS = [("tick", "ascending"), ("id", "ascending")]


def build_time_series(measurements: Measurements, date: DataFrame) -> DataFrame:
    """Return every finite reading with its station and tick. Undated readings are kept with a null tick."""
    station = station_array(map(station_of, measurements.names))[F.col("sensor")]
    readings = measurements.dated_cells(date).filter(is_finite(F.col("reading")))
    return measurements.named(
        readings.withColumn("place", station).select(
            "id", "sensor", "place.line", "place.station", "tick", "reading"
        )
    )


def count_daily_missing_readings(
    measurements: Measurements, date: DataFrame, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Count, per sensor and day, the products that visited its station but have a null or NaN reading."""
    daily_counts = (
        measurements.dated_cells(date)
        .filter(F.col("tick").isNotNull())
        .groupBy("sensor", clock.day_index(F.col("tick")).alias("day_index"))
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.isnull("reading") | F.isnan("reading")).alias("missing"),
        )
    )
    return measurements.named(daily_counts).withColumn(
        "missing_frac", F.col("missing") / F.col("products")
    )


def profile_sensors(measurements: Measurements) -> DataFrame:
    """Profile each sensor: value counts by kind, and the range, mean and sample standard deviation of finite values."""
    cell = F.col("cell")
    cells = measurements.cells().withColumnRenamed("reading", "cell")
    count_conditions = {
        "n_null": cell.isNull(),
        "n_nan": F.isnan(cell),
        "n_infinite": F.abs(cell) == float("inf"),
        "n_finite": is_finite(cell),
    }
    is_constant = (F.min("reading") == F.max("reading")) & (F.count("reading") > 1)
    sensor_stats = (
        with_offset_removed(cells.withColumn("reading", F.when(is_finite(cell), cell)))
        .groupBy("sensor")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            (F.first("offset") + F.avg("residue")).alias("mean_value"),
            F.when(is_constant, 0.0).otherwise(F.stddev("residue")).alias("std_value"),
        )
    )
    return measurements.for_every_sensor(sensor_stats).fillna(0, list(count_conditions))


def estimate_quantiles(
    measurements: Measurements, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles per sensor. Each is an actual reading whose relative rank error is at most `rank_error`."""
    estimates = F.percentile_approx(
        "reading", list(QUANTILES.values()), int(1 / rank_error)
    )
    columns = [
        estimates[position].alias(name) for position, name in enumerate(QUANTILES)
    ]
    readings = measurements.readings()
    return measurements.named(
        readings.groupBy("sensor").agg(F.count("*").alias("n_values"), *columns)
    )


def compute_failure_signal(measurements: Measurements) -> DataFrame:
    """Compute each sensor's mean reading for failed and for passed products, and its exact ROC AUC."""
    failed, passed = F.col("failed"), F.col("passed")
    outcome_counts = count_outcomes_by_value(
        measurements.readings(), "sensor", "reading"
    )
    sensor_stats = outcome_counts.groupBy("sensor").agg(
        F.sum(failed).alias("n_failed"),
        F.sum(passed).alias("n_passed"),
        F.try_divide(F.sum(failed * F.col("reading")), F.sum(failed)).alias(
            "mean_failed"
        ),
        F.try_divide(F.sum(passed * F.col("reading")), F.sum(passed)).alias(
            "mean_passed"
        ),
        area_under_roc().alias("auc"),
    )
    return measurements.for_every_sensor(sensor_stats).fillna(
        0, ["n_failed", "n_passed"]
    )


def compute_weekly_drift(
    measurements: Measurements, date: DataFrame, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Compute the drift of each sensor's weekly mean from its overall mean, in standard deviations."""
    weekly_stats = _levels(
        measurements.dated_readings(date),
        clock.week_index(F.col("tick")).alias("week_index"),
    )
    has_other_weeks = F.col("n_values") < F.col("all_values")
    return measurements.named(
        weekly_stats.select(
            "sensor",
            "week_index",
            "n_values",
            "mean_value",
            F.sqrt("variance").alias("std_value"),
            F.when(
                has_other_weeks, snap_to_zero(F.try_divide("shift", "overall_std"))
            ).alias("drift"),
        )
    )


def detect_level_shifts(
    measurements: Measurements,
    date: DataFrame,
    min_readings: int = 30,
    clock: Clock = PLANT_CLOCK,
) -> DataFrame:
    """Find the day of the strongest change point in each sensor's mean, such as one caused by a recalibration.

    `step` is the later mean minus the earlier mean, and `z` is that step in standard errors. Noise alone rarely
    reaches 4. Each side of the split needs at least `min_readings` readings.
    """
    daily_stats = _levels(
        measurements.dated_readings(date),
        clock.day_index(F.col("tick")).alias("day_index"),
    )
    preceding_window = (
        Window.partitionBy("sensor")
        .orderBy("day_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    # Deviations from the overall mean sum to 0, so the sum after the split is the negative of the sum before it.
    cumulative_deviation = F.sum(F.col("n_values") * F.col("shift")).over(
        preceding_window
    )
    rank_window = Window.partitionBy("sensor").orderBy(F.abs("z").desc(), "day_index")
    splits = (
        daily_stats.withColumns(
            {
                "n_before": F.sum("n_values").over(preceding_window),
                "excess": cumulative_deviation,
            }
        )
        .withColumn("n_after", F.col("all_values") - n_before)
        .filter(
            (n_before >= min_readings)
            & (n_after >= min_readings)
            & (F.col("overall_std") > 0)
        )
        .withColumn("step", -F.col("excess") * (1 / n_before + 1 / n_after))
        .withColumn(
            "z",
            F.col("step") / F.col("overall_std") / F.sqrt(1 / n_before + 1 / n_after),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )
    return measurements.named(
        splits.filter("place = 1").select(
            "sensor", "day_index", n_before, n_after, "step", "z"
        )
    )


def _levels(readings: DataFrame, period: Column) -> DataFrame:
    """Compute count, mean and variance per sensor and period, with the mean's `shift` from the sensor's overall mean.

    The sensor's `all_values` and `overall_std` are derived from the period aggregates, avoiding a second pass.
    """
    is_constant = (F.min("residue") == F.max("residue")) & (F.count("*") > 1)
    period_stats = (
        with_offset_removed(materialize(readings.select("sensor", "tick", "reading")))
        .groupBy("sensor", period)
        .agg(
            F.count("*").alias("n_values"),
            F.avg("residue").alias("level"),
            (F.first("offset") + F.avg("residue")).alias("mean_value"),
            F.when(is_constant, 0.0).otherwise(F.variance("residue")).alias("variance"),
        )
    )
    sensor_window = Window.partitionBy("sensor")
    n, shift = F.col("n_values"), F.col("shift")
    sum_of_squares = F.zeroifnull((n - 1) * F.col("variance")) + n * shift * shift
    return (
        period_stats.withColumn("all_values", F.sum(n).over(sensor_window))
        .withColumn(
            "shift",
            F.col("level")
            - F.sum(n * F.col("level")).over(sensor_window) / F.col("all_values"),
        )
        .withColumn(
            "overall_std",
            F.sqrt(
                F.try_divide(
                    F.sum(sum_of_squares).over(sensor_window), F.col("all_values") - 1
                )
            ),
        )
    )


def control_chart_alarms(
    measurements: Measurements,
    date: DataFrame,
    window_size: int = 50,
    sigmas: float = 3.0,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find readings over `sigmas` standard deviations from the mean of their sensor's previous `window_size` readings.

    Spark splits each station's rows into time-ordered blocks of about `block_rows` and shuffles them once. NumPy
    computes rolling statistics per block, about 10x faster than a window function, which would sum each frame row
    by row. A block's first readings lack a full window, so a second pass checks them using all blocks' boundary rows.
    """
    station_rows, sensors_by_station = measurements.dated_passes(date)

    def detect_within_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(_TIME_SORT_KEYS)
        results = []
        ids = block["id"].to_numpy()
        ticks = block["tick"].to_numpy()
        readings_by_sensor = to_matrix(block["readings"].combine_chunks()).T
        for sensor, values in zip(
            sensors_by_station[block["place"][0].as_py()],
            readings_by_sensor,
            strict=True,
        ):
            finite_indices = np.flatnonzero(np.isfinite(values))
            is_warmup = np.arange(len(finite_indices)) < window_size
            series = {
                "sensor": np.full(len(finite_indices), sensor, np.int32),
                "id": ids[finite_indices],
                "tick": ticks[finite_indices],
            }
            series |= _flag_anomalies(values[finite_indices], window_size, sigmas) | {
                "early": is_warmup,
                "edge": is_warmup | is_warmup[::-1],
            }
            results.append(pa.table(series).filter(series["alarm"] | series["edge"]))
        return pa.concat_tables(results)

    def detect_at_boundaries(boundary_rows: pa.Table) -> pa.Table:
        boundary_rows = boundary_rows.sort_by(_TIME_SORT_KEYS)
        series = {
            name: boundary_rows[name].to_numpy() for name in boundary_rows.column_names
        }
        series |= _flag_anomalies(series["reading"], window_size, sigmas)
        return pa.table(series).filter(series["alarm"] & series["early"])

    station_rows = materialize(station_rows)
    n_rows = station_rows.count()
    timeline = Timeline.fit(
        station_rows, "place", ["tick", "id"], math.ceil(n_rows / block_rows)
    )
    blocks = timeline.groups(
        station_rows,
        compute_task_count(date.sparkSession, n_rows, block_rows, ROWS_PER_TASK),
    )
    output_schema = (
        "sensor int, id bigint, tick bigint, reading double, history_mean double, history_std double, "
        "alarm boolean, early boolean, edge boolean"
    )
    block_results = materialize(blocks.applyInArrow(detect_within_block, output_schema))
    boundary_alarms = (
        block_results.filter("edge")
        .groupBy("sensor")
        .applyInArrow(detect_at_boundaries, output_schema)
    )
    return measurements.named(
        block_results.filter("alarm")
        .union(boundary_alarms)
        .drop("alarm", "early", "edge")
    )


def _flag_anomalies(
    values: np.ndarray, window_size: int, sigmas: float, batch_size: int = 1024
) -> dict[str, np.ndarray]:
    """Flag outliers by trailing mean and standard deviation. The first `window_size` readings are never flagged."""
    mean = np.zeros(len(values))
    std = np.zeros(len(values))
    for start in range(window_size, len(values), batch_size):
        end = min(start + batch_size, len(values))
        windows = sliding_window_view(
            values[start - window_size : end - 1], window_size
        )
        offsets = windows - windows[:, :1]
        mean[start:end], std[start:end] = windows[:, 0] + offsets.mean(
            axis=1
        ), offsets.std(axis=1, ddof=1)
    is_alarm = (std > 0) & (np.abs(values - mean) > sigmas * std)
    return {
        "reading": values,
        "history_mean": mean,
        "history_std": std,
        "alarm": is_alarm,
    }
