"""Time and transition features for events.

`dt_min` is the time since the product's previous event, or 0 for its first event. `hour`, `dow` and `shift`
are calendar features derived from the tick. `is_jump` is 1 if the station number changed (regardless of
line), 0 if it didn't, and null for the first event.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock, shift_name
from tickline.operators.events import RANKED_COLUMNS, rank_date_rows, sorted_readings
from tickline.operators.feed import FEED_ORDER, filter_valid_messages
from tickline.operators.timeline import RankBlocks, Timeline
from tickline.operators.wide import Folded

ENRICHED_COLUMNS = (*RANKED_COLUMNS, "dt_min", "hour", "dow", "shift", "is_jump")


def enrich_ranked(ranked_df: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Add the feature columns to events that are already ranked."""
    return _with_features(
        RankBlocks("id").with_previous(ranked_df, "tick", "station"), clock
    ).select(*ENRICHED_COLUMNS)


def enrich_date_rows(date_df: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Rank and enrich events directly from a wide table. Duplicate rows produce duplicate events."""
    return _with_features(rank_date_rows(date_df, with_previous=True), clock).select(
        *ENRICHED_COLUMNS
    )


def enrich_feed(feed_df: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Deduplicate, rank and enrich valid feed messages using a single sort.

    Ids that are split into slices are scanned and counted a second time to compute each slice's rank offset.
    """
    timeline = Timeline.fit(feed_df, "id", FEED_ORDER)
    ranked_df = timeline.ranked_once_each(filter_valid_messages(feed_df), "rank")
    return _with_features(ranked_df, clock).select("event_id", *ENRICHED_COLUMNS)


def enrich_single_rows(folded_dates: Folded, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Rank and enrich products that have exactly one date row, without a shuffle. Extra columns are preserved."""
    other_cols = [
        name for name in folded_dates.rows.columns if name not in ("id", "cells")
    ]
    prev_reading = F.get("readings", F.col("position") - 1)
    ranked_df = (
        folded_dates.rows.select(
            "id", *other_cols, sorted_readings(folded_dates).alias("readings")
        )
        .select("*", F.posexplode_outer("readings").alias("position", "reading"))
        .filter(F.col("position").isNotNull())
        .select("*", "reading.*", (F.col("position") + 1).alias("rank"))
        .withColumns(
            {"prev_tick": prev_reading["tick"], "prev_station": prev_reading["station"]}
        )
    )
    return _with_features(ranked_df, clock).select(*ENRICHED_COLUMNS, *other_cols)


def _with_features(events_df: DataFrame, clock: Clock) -> DataFrame:
    tick = F.col("tick")
    return events_df.withColumns(
        {
            "dt_min": clock.minutes(tick - F.coalesce("prev_tick", tick)),
            "hour": clock.hour_of_day(tick),
            "dow": clock.day_of_week(tick),
            "shift": shift_name(clock.hour_of_day(tick)),
            "is_jump": (F.col("station") != F.col("prev_station")).cast("int"),
        }
    )
