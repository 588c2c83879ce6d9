"""Queries that analyze inspection failures by location, time and product attributes.

Labels come from the numeric table. The failure rate is `failed / labelled`, or null if no products are labelled.
"""

from pyspark.sql import DataFrame, SparkSession

from tickline.analytics import failures
from tickline.sources.tables import CATEGORICAL, DATE, NUMERIC, load


def path_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count and failure rate for each packed path.

    One row per path: `path_id, length, products, labelled, failed, failure_rate, product_share`. `path_id` can be
    used as a join key with the sequence table.
    """
    return failures.failure_rates_by_path(*_load_dates_and_labels(spark, data_dir))


def station_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's failure rate and its lift over the plant-wide rate.

    One row per station: `line, station, products, labelled, failed, failure_rate, lift`. A lift of 2 means that the
    station's products fail at twice the overall rate.
    """
    return failures.failure_rates_by_station(*_load_dates_and_labels(spark, data_dir))


def shift_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and failure rate by line, day of week and shift.

    One row per line, day and shift: `line, dow, shift, products, labelled, failed, failure_rate`. A product is counted
    on every line it visits, at the time it entered that line.
    """
    return failures.failure_rates_by_shift(*_load_dates_and_labels(spark, data_dir))


def category_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate for each value of each categorical column.

    One row per column and value: `column_name, code, products, labelled, failed, failure_rate`. Values are not trimmed
    or case-normalized, and nulls are grouped under the fill value.
    """
    return failures.failure_rates_by_category(
        load(spark, data_dir, CATEGORICAL), load(spark, data_dir, NUMERIC)
    )


def daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day failure rates.

    One row per day, including empty days: `day_index, products, labelled, failed, failure_rate, failure_rate_7d`. A
    product is assigned to the day of its last tick.
    """
    return failures.failure_rates_by_day(*_load_dates_and_labels(spark, data_dir))


def previous_failure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each product and station, the time since a failed product last passed through that station.

    One row per product and station: `id, line, station, tick, prev_failed_id, gap_min, failures_24h`. Only strictly
    earlier ticks are considered. Shorter gaps for failed products than for passing ones indicate bursts of failures.
    """
    return failures.find_previous_failures(*_load_dates_and_labels(spark, data_dir))


def suspect_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products to reinspect because they visited a station during a shift with an anomalously high failure rate.

    One row per product and anomalous shift: `id, response, line, station, shift_start, labelled, failed, excess`.
    `excess` is the z-score against the station's baseline failure rate and must exceed 4.
    """
    return failures.find_at_risk_products(*_load_dates_and_labels(spark, data_dir))


def failure_station_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine station sets with at least 25% support among failed products, and compute their failure rates.

    One row per set: `stations, n_stations, failed, labelled, failure_rate`. A set is formatted as its tokens joined by
    `-`, and requires at least 5 failed products.
    """
    return failures.mine_frequent_station_sets(*_load_dates_and_labels(spark, data_dir))


def failure_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed products that were at the same station at the same tick and may share a root cause.

    One row per failed product: `id, outbreak_id, outbreak_size, first_tick, last_tick`. An outbreak is a connected
    component of the co-occurrence graph, identified by its lowest product id.
    """
    return failures.find_failure_clusters(*_load_dates_and_labels(spark, data_dir))


def _load_dates_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, DATE), load(spark, data_dir, NUMERIC)
