"""Analyze inspection failures by location, time and product attribute.

`labels` is any table with `id` and `response`. A failure rate is failed products divided by labelled products,
or null if none are labelled.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.analytics.routes import compute_product_paths
from tickline.functions.clock import MINUTES_PER_DAY, PLANT_CLOCK, Clock, shift_name
from tickline.functions.stations import format_route
from tickline.operators.components import connected_components
from tickline.operators.events import (
    EVENT_ORDER,
    first_ticks,
    fold_dates,
    melt_events,
    explode_station_passes,
    visited_tokens,
)
from tickline.operators.joins import join_aggregate, force_sort_merge_join
from tickline.operators.labels import FAILED, with_labels
from tickline.operators.missing import FILL_VALUE
from tickline.operators.series import fill_gaps
from tickline.operators.subsequences import mine_frequent_subsequences
from tickline.operators.wide import Folded
from tickline.sources.workspace import materialize


def failure_rates_by_path(date: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the failure rate and share of all products for each packed path."""
    paths = materialize(
        _aggregate_failure_rates(
            with_labels(compute_product_paths(date), labels), "path_id", "length"
        )
    )
    return paths.withColumn(
        "product_share", F.col("products") / paths.agg(F.sum("products")).scalar()
    )


def failure_rates_by_station(date: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each station's failure rate and its `lift` over the rate of all products that have events."""
    products, stations = first_ticks(date)
    # Count each product only at its lowest station to get plant-wide totals in the same aggregation.
    min_position = (
        F.array_position(
            F.transform("first_ticks", lambda tick: tick.isNotNull()), True
        )
        - 1
    )
    passes = explode_station_passes(
        with_labels(products, labels).withColumn("lowest", min_position), stations
    )
    deduped_response = F.when(F.col("position") == F.col("lowest"), F.col("response"))
    per_station = passes.groupBy("line", "station").agg(
        *_outcome_aggregates(),
        F.count(deduped_response).alias("labelled_once"),
        F.count_if(deduped_response == FAILED).alias("failed_once"),
    )
    # This unpartitioned window holds only one row per station.
    plant_window = Window.partitionBy()
    plant_rate = F.try_divide(
        F.sum("failed_once").over(plant_window),
        F.sum("labelled_once").over(plant_window),
    )
    rates = {
        "failure_rate": _failure_rate(),
        "lift": F.try_divide(_failure_rate(), plant_rate),
    }
    return per_station.withColumns(rates).drop("labelled_once", "failed_once")


def failure_rates_by_shift(
    date: DataFrame, labels: DataFrame, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Compute failure rates by line and by the day of week and shift in which products entered that line."""
    products, stations = first_ticks(date)
    line_entries = (
        explode_station_passes(with_labels(products, labels), stations)
        .groupBy("id", "response", "line")
        .agg(F.min("tick").alias("tick"))
    )
    dow = clock.day_of_week(F.col("tick"))
    shift = shift_name(clock.hour_of_day(F.col("tick")))
    return _aggregate_failure_rates(
        line_entries, "line", dow.alias("dow"), shift.alias("shift")
    )


def failure_rates_by_category(
    categorical: DataFrame, labels: DataFrame, fill_word: str = FILL_VALUE
) -> DataFrame:
    """Compute failure rates per column and code, including rare codes. Nulls are counted as `fill_word`."""
    products = Folded.of(categorical).once_per_id()
    cells = products.with_rows(with_labels(products.rows, labels)).melt()
    rates = _aggregate_failure_rates(
        cells, "position", F.coalesce("cell", F.lit(fill_word)).alias("code")
    )
    return rates.select(products.column_name(), *rates.columns[1:])


def failure_rates_by_day(
    date: DataFrame, labels: DataFrame, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Compute daily and rolling 7-day failure rates by the day of each product's last event, including empty days."""
    last_day = clock.day_index(F.max(F.array_max("cells")))
    last_event_days = (
        fold_dates(date).rows.groupBy("id").agg(last_day.alias("day_index")).dropna()
    )
    daily_counts = fill_gaps(
        with_labels(last_event_days, labels)
        .groupBy("day_index")
        .agg(*_outcome_aggregates()),
        [],
        "day_index",
    )
    # This unpartitioned window holds only one row per day.
    week_window = Window.orderBy("day_index").rowsBetween(-6, 0)
    weekly_rate = F.try_divide(
        F.sum("failed").over(week_window), F.sum("labelled").over(week_window)
    )
    return daily_counts.withColumns(
        {"failure_rate": _failure_rate(), "failure_rate_7d": weekly_rate}
    )


def find_previous_failures(
    date: DataFrame, labels: DataFrame, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Return the previous failed product and the failure count in the prior 24 hours, per product and station.

    The result depends only on station and tick, so it is computed once per (station, tick) and joined back.
    This avoids a window over all of a station's products.
    """
    products, stations = first_ticks(date)
    passes = explode_station_passes(
        materialize(with_labels(products, labels)), stations
    )
    failed_id = F.when(F.col("response") == FAILED, F.col("id"))
    per_tick = passes.groupBy(*EVENT_ORDER).agg(
        F.count(failed_id).alias("failures"), F.min(failed_id).alias("failed_id")
    )

    station_window = Window.partitionBy("line", "station").orderBy("tick")
    preceding_window = station_window.rangeBetween(Window.unboundedPreceding, -1)
    older_than_24h_window = station_window.rangeBetween(
        Window.unboundedPreceding, -clock.ticks(MINUTES_PER_DAY) - 1
    )
    last_failure_tick = F.max(F.when(F.col("failures") > 0, F.col("tick"))).over(
        preceding_window
    )
    cumulative_failures = [
        F.coalesce(F.sum("failures").over(frame), F.lit(0))
        for frame in (preceding_window, older_than_24h_window)
    ]
    history = per_tick.select(
        *EVENT_ORDER,
        F.last("failed_id", ignorenulls=True)
        .over(preceding_window)
        .alias("prev_failed_id"),
        clock.minutes(F.col("tick") - last_failure_tick).alias("gap_min"),
        (cumulative_failures[0] - cumulative_failures[1]).alias("failures_24h"),
    )
    return join_aggregate(
        force_sort_merge_join(passes), history, list(EVENT_ORDER)
    ).select(
        "id", "line", "station", "tick", "prev_failed_id", "gap_min", "failures_24h"
    )


def find_at_risk_products(
    date: DataFrame,
    labels: DataFrame,
    sigmas: float = 4.0,
    min_failed: int = 3,
    clock: Clock = PLANT_CLOCK,
) -> DataFrame:
    """Return products that haven't failed but visited a station during a shift with an anomalously high failure rate.

    These should be held for reinspection. A shift is anomalous if it has at least `min_failed` failures and they exceed
    what the station's overall rate predicts by more than `sigmas` binomial standard deviations, as in a p-chart.
    A product has one row per anomalous shift, with that shift's counts and its `excess` in standard deviations.
    """
    products, stations = first_ticks(date)
    passes = explode_station_passes(
        materialize(with_labels(products, labels)), stations
    )
    passes = passes.withColumn("shift_start", clock.shift_start(F.col("tick")))
    shift_keys = ["line", "station", "shift_start"]
    failed = F.col("failed")
    labelled = F.col("labelled")
    # Each window partition holds only one row per shift.
    station_window = Window.partitionBy("line", "station")
    base_rate = F.try_divide(
        F.sum(failed).over(station_window), F.sum(labelled).over(station_window)
    )
    anomalous_shifts = (
        passes.groupBy(*shift_keys)
        .agg(*_outcome_aggregates())
        .withColumn(
            "excess",
            F.try_divide(
                failed - labelled * base_rate,
                F.sqrt(labelled * base_rate * (1 - base_rate)),
            ),
        )
        .filter((failed >= min_failed) & (F.col("excess") > sigmas))
    )
    not_failed = force_sort_merge_join(
        passes.filter(~F.col("response").eqNullSafe(FAILED))
    )
    return join_aggregate(not_failed, anomalous_shifts, shift_keys, "inner").select(
        "id", "response", *shift_keys, labelled, failed, "excess"
    )


def mine_frequent_station_sets(
    date: DataFrame,
    labels: DataFrame,
    min_share: Fraction = Fraction(1, 4),
    min_failed: int = 5,
) -> DataFrame:
    """Return station sets of any size visited by at least `min_share` of failed products, with their failure rates."""
    products, stations = first_ticks(date)
    # A sorted token set can be treated as a route whose subsequences are its subsets, so subsequence mining applies.
    route = F.sort_array(F.array_distinct(visited_tokens(stations)))
    routes = materialize(
        with_labels(products, labels)
        .filter(F.col("response").isNotNull() & F.array_max("first_ticks").isNotNull())
        .groupBy(route.alias("route"))
        .agg(*_outcome_aggregates())
    )
    (total_failed,) = routes.agg(F.sum("failed")).first()
    min_support = max(min_failed, math.ceil(min_share * (total_failed or 0)))
    return mine_frequent_subsequences(
        routes, ["failed", "labelled"], min_support
    ).select(
        format_route(F.col("pattern")).alias("stations"),
        F.size("pattern").alias("n_stations"),
        "failed",
        "labelled",
        _failure_rate().alias("failure_rate"),
    )


def find_failure_clusters(date: DataFrame, labels: DataFrame) -> DataFrame:
    """Group failed products into connected components, linking those at the same station in the same tick."""
    folded = fold_dates(date)
    failed_ids = (
        labels.groupBy("id")
        .agg(F.max("response").alias("response"))
        .filter(F.col("response") == FAILED)
    )
    failed = materialize(folded.once_per_id().rows.join(failed_ids, "id", "semi"))
    events = melt_events(folded.with_rows(failed))
    # Linking each product to the minimum id per station and tick gives the same components as linking all pairs.
    min_ids = events.groupBy(*EVENT_ORDER).agg(F.min("id").alias("lowest"))
    roots = connected_components(
        join_aggregate(
            force_sort_merge_join(events), min_ids, list(EVENT_ORDER)
        ).select("id", "lowest")
    )
    members = (
        failed.select(
            "id",
            F.array_min("cells").alias("first_tick"),
            F.array_max("cells").alias("last_tick"),
        )
        .dropna()
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("outbreak_id", F.coalesce("root", "id"))
    )
    summary = members.groupBy("outbreak_id").agg(
        F.count("*").alias("outbreak_size"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )
    return join_aggregate(
        members.select("id", "outbreak_id"), summary, "outbreak_id"
    ).select("id", *summary.columns)


def _outcome_aggregates() -> list[Column]:
    return [
        F.count("*").alias("products"),
        F.count("response").alias("labelled"),
        F.count_if(F.col("response") == FAILED).alias("failed"),
    ]


def _failure_rate() -> Column:
    return F.try_divide("failed", "labelled")


def _aggregate_failure_rates(
    products: DataFrame, *group_cols: Column | str
) -> DataFrame:
    return (
        products.groupBy(*group_cols)
        .agg(*_outcome_aggregates())
        .withColumn("failure_rate", _failure_rate())
    )
