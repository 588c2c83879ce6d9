"""Product flow analytics computed from the live feed.

A *visit* is a run of a product's consecutive events at one station; a time gap alone doesn't end it.
A *move* is a transition from one token to another; its duration is the time between the two events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.clock import MINUTES_PER_DAY, PLANT_CLOCK, Clock
from tickline.functions.expressions import div
from tickline.operators.feed import (
    FEED_ORDER,
    is_station_change,
    filter_valid_messages,
    moves,
    get_station_arrivals,
)
from tickline.operators.labels import FAILED, with_labels
from tickline.operators.series import with_cumulative_frequency, percentile, value_at
from tickline.operators.timeline import Timeline


def build_visits(feed: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Sessionize events into visits, numbered per product, with dwell time and wait time since the previous visit."""
    timeline = Timeline.fit(feed, "id", FEED_ORDER)
    events = timeline.once_each(filter_valid_messages(feed)).withColumn(
        "arrives", is_station_change().cast("int")
    )
    wait_ticks = F.when(F.col("arrives") == 1, F.col("tick") - F.col("prev_tick"))
    return (
        timeline.with_total(events, "visit_no", F.col("arrives"))
        .groupBy(
            "id", F.col("visit_no").cast("int").alias("visit_no"), "line", "station"
        )
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            F.count("*").alias("n_events"),
            clock.minutes(F.max("tick") - F.min("tick")).alias("dwell_min"),
            clock.minutes(F.max(wait_ticks)).alias("wait_min"),
        )
    )


def summarize_transitions(feed: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Aggregate moves per token pair: counts, share of the origin's moves, and mean, exact median and max duration."""
    edge_keys = ["from_token", "to_token"]
    # Grouping sets give a row per duration (for the median) and a row per product (null duration) in one pass.
    by_duration_or_product = (
        moves(feed)
        .groupingSets(
            [[*edge_keys, "ticks"], [*edge_keys, "id"]], *edge_keys, "ticks", "id"
        )
        .count()
    )
    histogram = by_duration_or_product.groupBy(*edge_keys, "ticks").agg(
        F.sum(F.when(F.col("id").isNull(), F.col("count")).otherwise(0)).alias(
            "frequency"
        ),
        F.count("id").alias("products"),
    )
    lower_median, upper_median = (
        value_at("ticks", div(F.col("total") + offset, 2)) for offset in (1, 2)
    )
    edges = (
        with_cumulative_frequency(histogram, edge_keys, "ticks")
        .groupBy(*edge_keys)
        .agg(
            F.sum("frequency").alias("moves"),
            F.sum("products").alias("products"),
            (
                F.sum(clock.minutes(F.col("ticks")) * F.col("frequency"))
                / F.sum("frequency")
            ).alias("mean_min"),
            (clock.minutes(lower_median + upper_median) / 2).alias("median_min"),
            clock.minutes(F.max("ticks")).alias("max_min"),
        )
    )
    move_share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_token"))
    return edges.select(
        *edge_keys,
        "moves",
        "products",
        move_share.alias("move_share"),
        "mean_min",
        "median_min",
        "max_min",
    )


def summarize_rework(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the reworked products, repeat visits and failures among reworked products for each station."""
    n_visits = F.col("n_visits")
    visit_counts = (
        get_station_arrivals(feed)
        .groupBy("id", "line", "station")
        .agg(F.count("*").alias("n_visits"))
    )
    return (
        with_labels(visit_counts, labels)
        .groupBy("line", "station")
        .agg(
            F.count("*").alias("products"),
            F.count_if(n_visits > 1).alias("reworked"),
            F.sum(n_visits - 1).alias("extra_visits"),
            F.max(n_visits).alias("max_visits"),
            F.count_if((n_visits > 1) & (F.col("response") == FAILED)).alias(
                "reworked_failed"
            ),
            (F.count_if(n_visits == 1) / F.count("*")).alias("first_pass_rate"),
        )
    )


def find_bottlenecks(
    feed: DataFrame, top_n: int = 3, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Return the `top_n` stations by total wait time for each week."""
    week_window = Window.partitionBy("week_index")
    return (
        _compute_wait_times(feed, clock)
        .groupBy("week_index", "token")
        .agg(F.count("*").alias("moves"), F.sum("minutes").alias("wait_min"))
        .select(
            "week_index",
            F.row_number()
            .over(week_window.orderBy(F.desc("wait_min"), "token"))
            .alias("place"),
            "token",
            "moves",
            "wait_min",
            F.try_divide("wait_min", F.sum("wait_min").over(week_window)).alias(
                "wait_share"
            ),
        )
        .filter(F.col("place") <= top_n)
    )


def compute_wait_quantiles(feed: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Compute the median, 90th and 99th percentile wait time per station and week.

    Wait times are whole ticks, so a histogram is both exact and cheaper than a sketch.
    """
    group_keys = ["token", "week_index"]
    histogram = (
        _compute_wait_times(feed, clock)
        .groupBy(*group_keys, "minutes")
        .agg(F.count("*").alias("frequency"))
    )
    quantiles = (
        percentile("minutes", percent).alias(f"p{percent}_min")
        for percent in (50, 90, 99)
    )
    return (
        with_cumulative_frequency(histogram, group_keys, "minutes")
        .groupBy(*group_keys)
        .agg(F.sum("frequency").alias("moves"), *quantiles)
    )


def count_lost_products(
    feed: DataFrame,
    labels: DataFrame,
    timeout_min: int = 3 * MINUTES_PER_DAY,
    clock: Clock = PLANT_CLOCK,
) -> DataFrame:
    """Count the products `lost` at each station: last seen there, unlabeled, and inactive for over `timeout_min`.

    Failure rates exclude these products. Midway along a route they are scrap; at its end, their label is missing.
    Inactivity is measured up to the feed's latest arrival. `lost_min` is the total time they had spent in the plant.
    """
    tick = F.col("tick")
    station_spans = (
        filter_valid_messages(feed)
        .groupBy("id", "line", "station")
        .agg(F.min(tick), F.max(tick))
    )
    # Each window partition holds only one row per station that the product visited.
    product_window = Window.partitionBy("id")
    last_seen = F.struct("last_tick", "line", "station")
    inactive_min = clock.minutes(
        feed.agg(F.max("arrival_tick")).scalar() - F.col("last_tick")
    )
    is_lost = (
        (last_seen == F.max(last_seen).over(product_window))
        & F.isnull("response")
        & (inactive_min > timeout_min)
    )
    in_plant_min = clock.minutes(
        F.col("last_tick") - F.min("first_tick").over(product_window)
    )
    return (
        with_labels(
            station_spans.toDF("id", "line", "station", "first_tick", "last_tick"),
            labels,
        )
        .withColumn("lost_min", F.when(is_lost, in_plant_min))
        .groupBy("line", "station")
        .agg(
            F.count("*").alias("products"),
            F.count("lost_min").alias("lost"),
            (F.count("lost_min") / F.count("*")).alias("loss_rate"),
            F.zeroifnull(F.sum("lost_min")).alias("lost_min"),
        )
    )


def compute_time_to_label(
    feed: DataFrame, labels: DataFrame, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Estimate, per entry line, the share of products still unlabeled `hours` after their first event.

    Averaging only labeled products is biased low, as the slow ones haven't finished yet. This Kaplan-Meier
    estimate right-censors unlabeled products at the latest arrival in either feed. Each hour reports the
    products at risk at its start (`waiting`), labeled during it (`judged`), and censored in it (`still_open`).
    """
    entries = (
        filter_valid_messages(feed)
        .groupBy("id")
        .agg(F.min(F.struct("tick", "line")).alias("entry"))
    )
    label_ticks = (
        labels.dropna(subset=["response"])
        .groupBy("id")
        .agg(F.min("arrival_tick").alias("verdict_tick"))
    )
    cutoff_tick = (
        feed.select("arrival_tick")
        .union(labels.select("arrival_tick"))
        .agg(F.max("arrival_tick"))
        .scalar()
    )
    observed_ticks = F.greatest(
        F.coalesce("verdict_tick", cutoff_tick) - F.col("entry.tick"), F.lit(0)
    )
    hourly_counts = (
        entries.join(label_ticks, "id", "left")
        .select(
            "entry.line",
            clock.hour_index(observed_ticks).alias("hours"),
            "verdict_tick",
        )
        .groupBy("line", "hours")
        .agg(
            F.count("verdict_tick").alias("judged"),
            F.count_if(F.isnull("verdict_tick")).alias("still_open"),
        )
    )
    line_window = Window.partitionBy("line")
    n_at_risk = F.sum(F.col("judged") + F.col("still_open")).over(
        line_window.orderBy(F.desc("hours"))
    )
    survival_prob = F.product(1 - F.col("judged") / F.col("waiting")).over(
        line_window.orderBy("hours")
    )
    return hourly_counts.withColumn("waiting", n_at_risk).withColumn(
        "share_waiting", survival_prob
    )


def _compute_wait_times(feed: DataFrame, clock: Clock) -> DataFrame:
    return moves(feed).select(
        F.col("to_token").alias("token"),
        clock.week_index(F.col("tick")).alias("week_index"),
        clock.minutes(F.col("ticks")).alias("minutes"),
    )
