"""Queries for sensor time series, data quality and correlations.

A sensor is a column of the numeric table. Duplicate rows are counted once, and statistics cover finite readings only.
"""

from pyspark.sql import DataFrame, SparkSession

from tickline.analytics import correlations, sensors
from tickline.operators.measurements import Measurements
from tickline.sources.files import join
from tickline.sources.lake import PARQUET
from tickline.sources.tables import DATE, NUMERIC, load
from tickline.sources.workspace import resolve_output_dir


def measurement_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide measurements and write them as a long table of timestamped readings.

    Returns one row per finite reading: `id, column_name, line, station, tick, reading`. `tick` is the product's
    earliest tick at that station, or null if it has none.
    """
    readings_df = sensors.build_time_series(
        _load_measurements(spark, data_dir), load(spark, data_dir, DATE)
    )
    return PARQUET.write(
        readings_df,
        join(resolve_output_dir(spark, out_dir, "measurements"), "measurements_long"),
    )


def measurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor's null and non-finite counts, range, mean and standard deviation.

    Returns one row per sensor: `column_name, n_null, n_nan, n_infinite, n_finite, min_value, max_value, mean_value,
    std_value`.
    """
    return sensors.profile_sensors(_load_measurements(spark, data_dir))


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each sensor, for use as robust thresholds.

    Returns one row per sensor with readings: `column_name, n_values, p01, p25, p50, p75, p99`.
    """
    return sensors.estimate_quantiles(_load_measurements(spark, data_dir))


def measurement_failure_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual sensor separates failed from passed products.

    Returns one row per sensor: `column_name, n_failed, n_passed, mean_failed, mean_passed, auc`. An AUC of 0.5 means
    no signal. Above 0.5, failed products tend to have higher readings; below 0.5, lower readings.
    """
    return sensors.compute_failure_signal(_load_measurements(spark, data_dir))


def daily_null_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily missing rate among products that visited its station, to detect outages.

    Returns one row per sensor and day: `column_name, day_index, products, missing, missing_frac`.
    """
    return sensors.count_daily_missing_readings(
        _load_measurements(spark, data_dir), load(spark, data_dir, DATE)
    )


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's weekly mean with its overall mean to detect wear and recalibration.

    Returns one row per sensor and week: `column_name, week_index, n_values, mean_value, std_value, drift`. `drift`
    is in units of the sensor's overall standard deviation.
    """
    return sensors.compute_weekly_drift(
        _load_measurements(spark, data_dir), load(spark, data_dir, DATE)
    )


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most significant change point in each sensor's mean and the size of the shift.

    Returns one row per sensor: `column_name, day_index, n_before, n_after, step, z`. `day_index` is the first day at
    the new level.
    """
    return sensors.detect_level_shifts(
        _load_measurements(spark, data_dir), load(spark, data_dir, DATE)
    )


def control_chart_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings outside the three-sigma control limits of the sensor's previous 50 readings.

    Returns one row per alarm: `column_name, id, tick, reading, history_mean, history_std`. No alarm is raised for a
    sensor's first 50 readings or when the rolling window has zero variance.
    """
    return sensors.control_chart_alarms(
        _load_measurements(spark, data_dir), load(spark, data_dir, DATE)
    )


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations over products with readings from both sensors.

    Returns one row per pair with at least 30 products in common: `column_a, column_b, n_both, correlation`.
    """
    return correlations.sensor_correlations(_load_measurements(spark, data_dir))


def correlated_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated sensors into connected components.

    Returns one row per sensor: `column_name, group_name, group_size, n_links`. Two sensors are linked if their
    absolute correlation is at least 0.9. Each group is named after its first sensor.
    """
    return correlations.group_correlated_sensors(_load_measurements(spark, data_dir))


def _load_measurements(spark: SparkSession, data_dir: str) -> Measurements:
    return Measurements.of(load(spark, data_dir, NUMERIC))
