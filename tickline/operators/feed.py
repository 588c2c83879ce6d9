"""Operators for the live event feed, which has one message per reading. Messages may be incomplete or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.stations import token
from tickline.operators.events import EVENT_ORDER
from tickline.operators.timeline import Timeline

FEED_ORDER = (*EVENT_ORDER, "event_id")

ACCEPTED = "accepted"


def validation_status() -> Column:
    """Return `accepted` or the message's first rejection reason: `no_id`, `no_station` or `no_tick`."""
    return (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("line").isNull() | F.col("station").isNull(), "no_station")
        .when(F.col("tick").isNull(), "no_tick")
        .otherwise(ACCEPTED)
    )


def filter_valid_messages(feed_df: DataFrame) -> DataFrame:
    """Return valid messages without deduplicating. Sufficient when duplicates can't affect the result."""
    return feed_df.filter(
        "id IS NOT NULL AND line IS NOT NULL AND station IS NOT NULL AND tick IS NOT NULL"
    )


def deduplicate_feed_events(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid messages, returning `event_id` and the given columns (default: id, tick, line, station).

    Messages sharing an `event_id` are exact duplicates, so only the selected columns need to be shuffled.
    """
    return (
        filter_valid_messages(feed_df)
        .select("event_id", *(columns or ("id", *EVENT_ORDER)))
        .distinct()
    )


def get_station_arrivals(
    feed_df: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return each product's first event and every event where its station changes.

    The output has `id, line, station, tick` and `to_token`, plus `from_token` and the elapsed `ticks`
    when there is a previous event.
    """
    timeline = timeline or Timeline.fit(feed_df, "id", EVENT_ORDER)
    # Events with the same tick, line and station are adjacent in sort order, so deduplicating them is safe.
    distinct_events_df = (
        filter_valid_messages(feed_df).select("id", *EVENT_ORDER).distinct()
    )
    return (
        timeline.with_previous(distinct_events_df)
        .filter(is_station_change())
        .withColumns(
            {
                "from_token": token("prev_line", "prev_station"),
                "to_token": token(),
                "ticks": F.col("tick") - F.col("prev_tick"),
            }
        )
    )


def is_station_change() -> Column:
    """Return whether an event's station differs from `prev_line, prev_station`. True for a product's first event."""
    return ~(
        F.col("line").eqNullSafe(F.col("prev_line"))
        & F.col("station").eqNullSafe(F.col("prev_station"))
    )


def moves(feed_df: DataFrame) -> DataFrame:
    """Return `id, tick, from_token, to_token, ticks` for each token transition, where `tick` is the arrival tick."""
    arrivals_df = get_station_arrivals(feed_df).select(
        "id", "tick", "from_token", "to_token", "ticks"
    )
    return arrivals_df.filter(F.col("from_token") != F.col("to_token"))


def get_route_steps(feed_df: DataFrame) -> DataFrame:
    """Return `id, move_no, from_token, to_token` per route step. Move 0 is the plant entry and has a null `from_token`."""
    timeline = Timeline.fit(feed_df, "id", EVENT_ORDER)
    steps_df = get_station_arrivals(feed_df, timeline).filter(
        ~F.col("to_token").eqNullSafe(F.col("from_token"))
    )
    move_no = (F.col("step") - 1).cast("int").alias("move_no")
    return timeline.with_total(steps_df, "step").select(
        "id", move_no, "from_token", "to_token"
    )
