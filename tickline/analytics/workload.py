"""Station and line workload over time, computed from the live feed.

Events are pre-aggregated per period before any window function runs, so window partition size depends on the
time span rather than on a station's event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.clock import MINUTES_PER_HOUR, PLANT_CLOCK, Clock
from tickline.operators.feed import filter_valid_messages, deduplicate_feed_events
from tickline.operators.series import with_cumulative_frequency, fill_gaps, percentile

STATION_KEYS = ["line", "station"]


def compute_hourly_load(feed: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Count events and products for every hour of a station's active span, with a rolling 24-hour event count."""
    hourly_counts = (
        deduplicate_feed_events(feed)
        .groupBy(*STATION_KEYS, clock.hour_index(F.col("tick")).alias("hour_index"))
        .agg(F.count("*").alias("n_events"), F.count_distinct("id").alias("products"))
    )
    rolling_window = (
        Window.partitionBy(*STATION_KEYS).orderBy("hour_index").rowsBetween(-23, 0)
    )
    return fill_gaps(hourly_counts, STATION_KEYS, "hour_index").withColumn(
        "events_24h", F.sum("n_events").over(rolling_window)
    )


def work_in_progress(feed: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Count products entering, finishing and in progress (between first and last event on a line) per line and hour."""
    hour = clock.hour_index(F.col("tick"))
    hourly_changes = (
        filter_valid_messages(feed)
        .groupBy("line", "id")
        .agg(F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"))
        .selectExpr(
            "line",
            "stack(2, first_hour, true, last_hour, false) AS (hour_index, enters)",
        )
        .groupBy("line", "hour_index")
        .agg(
            F.count_if("enters").alias("entered"),
            F.count_if(~F.col("enters")).alias("finished"),
        )
    )
    wip_at_hour_end = F.sum(F.col("entered") - F.col("finished")).over(
        Window.partitionBy("line").orderBy("hour_index")
    )
    return fill_gaps(hourly_changes, ["line"], "hour_index").withColumn(
        "in_progress", wip_at_hour_end + F.col("finished")
    )


def find_idle_gaps(
    feed: DataFrame,
    threshold_min: int = 2 * MINUTES_PER_HOUR,
    clock: Clock = PLANT_CLOCK,
) -> DataFrame:
    """Find station idle gaps over `threshold_min`. `line_events` in a gap distinguishes station from line downtime."""
    # A gap over the threshold can't fit within a threshold-sized period, so each period's first and last tick suffice.
    prev_last_tick = F.lag("last_tick").over(
        Window.partitionBy(*STATION_KEYS).orderBy("to_tick")
    )
    gaps = (
        filter_valid_messages(feed)
        .groupBy(*STATION_KEYS, clock.period_index(F.col("tick"), threshold_min))
        .agg(F.min("tick").alias("to_tick"), F.max("tick").alias("last_tick"))
        .select(*STATION_KEYS, prev_last_tick.alias("from_tick"), "to_tick")
        .withColumn("idle_min", clock.minutes(F.col("to_tick") - F.col("from_tick")))
        .filter(F.col("idle_min") > threshold_min)
    )
    cumulative_counts = (
        deduplicate_feed_events(feed, "line", "tick")
        .groupBy("line", "tick")
        .agg(F.count("*").alias("n_events"))
        .withColumn(
            "so_far", F.sum("n_events").over(Window.partitionBy("line").orderBy("tick"))
        )
    )
    counts_at_start = cumulative_counts.selectExpr(
        "line", "tick AS from_tick", "so_far AS through_start"
    )
    counts_at_end = cumulative_counts.selectExpr(
        "line", "tick AS to_tick", "so_far - n_events AS before_end"
    )
    return (
        gaps.join(counts_at_start, ["line", "from_tick"])
        .join(counts_at_end, ["line", "to_tick"])
        .select(
            *gaps.columns,
            (F.col("before_end") - F.col("through_start")).alias("line_events"),
        )
    )


def autocorrelation(
    feed: DataFrame, max_lag_hours: int = 336, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Compute the autocorrelation of hourly event counts per line. Peaks at 24 and 168 confirm the minutes per tick."""
    hourly_counts = (
        deduplicate_feed_events(feed, "line", "tick")
        .groupBy("line", clock.hour_index(F.col("tick")).alias("hour_index"))
        .agg(F.count("*").alias("n_events"))
    )
    line_window = Window.partitionBy("line")
    deviation = F.col("deviation")
    hourly_deviations = (
        fill_gaps(hourly_counts, ["line"], "hour_index")
        .withColumn(
            "deviation", F.col("n_events") - F.avg("n_events").over(line_window)
        )
        .withColumn("squares", F.sum(deviation * deviation).over(line_window))
        .withColumn(
            "ahead",
            F.collect_list(deviation).over(
                line_window.orderBy("hour_index").rowsBetween(1, max_lag_hours)
            ),
        )
    )
    return (
        hourly_deviations.select(
            "line",
            deviation,
            "squares",
            F.posexplode("ahead").alias("position", "later"),
        )
        .groupBy("line", (F.col("position") + 1).alias("lag_hours"))
        .agg(
            F.count("*").alias("pairs"),
            F.try_divide(F.sum(deviation * F.col("later")), F.max("squares")).alias(
                "autocorrelation"
            ),
        )
    )


def arrival_lateness(
    feed: DataFrame, late_after_min: int = MINUTES_PER_HOUR, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Summarize the delay in ticks from event time to arrival time per line and day. The 99th percentile is exact."""
    group_keys = ["line", "day_index"]
    delay = F.col("delay")
    frequency = F.col("frequency")
    histogram = (
        deduplicate_feed_events(feed, "line", "tick", "arrival_tick")
        .withColumns(
            {
                "day_index": clock.day_index(F.col("tick")),
                "delay": F.col("arrival_tick") - F.col("tick"),
            }
        )
        .groupBy(*group_keys, delay)
        .agg(F.count("*").alias("frequency"))
    )
    return (
        with_cumulative_frequency(histogram, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("n_events"),
            F.sum(
                F.when(clock.minutes(delay) > late_after_min, frequency).otherwise(0)
            ).alias("late"),
            F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("ahead"),
            (F.sum(delay.cast("double") * frequency) / F.sum(frequency)).alias(
                "mean_delay"
            ),
            percentile("delay", 99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def estimate_distinct_products(
    feed: DataFrame, sketch_bits: int = 14, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct product counts per station.

    The longer spans merge the daily HyperLogLog sketches. With 14 bits the standard error is about 0.8%.
    """
    daily_sketches = (
        filter_valid_messages(feed)
        .groupBy(*STATION_KEYS, clock.day_index(F.col("tick")).alias("day_index"))
        .agg(F.hll_sketch_agg("id", sketch_bits).alias("sketch"))
    )
    station_window = Window.partitionBy(*STATION_KEYS).orderBy("day_index")
    return daily_sketches.select(
        *STATION_KEYS,
        "day_index",
        F.hll_sketch_estimate("sketch").alias("products"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(station_window.rangeBetween(-6, 0))
        ).alias("products_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(station_window)).alias(
            "products_to_date"
        ),
    )
