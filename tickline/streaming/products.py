"""Streams that maintain one row per product: its keys, its sequence, or its stall alert.

Each batch rewrites only the files containing its products, which are mostly in the latest period partition.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.config import Settings
from tickline.functions.clock import MINUTES_PER_DAY
from tickline.functions.stations import token
from tickline.operators.events import EVENT_ORDER
from tickline.operators.feed import filter_valid_messages
from tickline.operators.packing import (
    build_heads_from_events,
    merge_heads,
    with_sequence,
)
from tickline.sources.append_table import PERIOD
from tickline.sources.keyed_table import KeyedTable
from tickline.streaming.runner import BatchHandler, on_changes, on_new_events


def key_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return product_keyed_table(spark, settings.lake_path("live_product_keys"), settings)


def sequence_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return product_keyed_table(spark, settings.sequences_path, settings)


def alert_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return KeyedTable(
        spark,
        settings.lake_path("stalled_products"),
        ["id"],
        ["line"],
        settings.storage,
    )


def read_open_alerts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return open alerts. `silent_min` grows with event time, so it is computed on read rather than stored."""
    alerts = alert_table(spark, settings)
    idle_minutes = settings.clock.minutes(
        F.lit(alerts.notes.get("now")) - F.col("last_tick")
    )
    return alerts.read().select(
        "id", "line", "station", "last_tick", idle_minutes.alias("silent_min")
    )


def product_keyed_table(
    spark: SparkSession, path: str, settings: Settings
) -> KeyedTable:
    return KeyedTable(spark, path, ["id"], [PERIOD], settings.storage)


def track_keys(
    feed: DataFrame, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's keys and latest position. Late events never overwrite a more recent position."""
    table = key_table(feed.sparkSession, settings)

    def merge_with_existing(events: DataFrame, existing: DataFrame | None) -> DataFrame:
        partial_keys = events.selectExpr(
            "id",
            "line AS line_key",
            "station AS station_first",
            "station AS station_last",
            "1L AS n_events",
            "struct(tick, line, station) AS last_event",
        )
        if existing is not None:
            partial_keys = partial_keys.union(existing.select(partial_keys.columns))
        keys = partial_keys.groupBy("id").agg(
            *(F.min(name).alias(name) for name in ("line_key", "station_first")),
            F.max("station_last").alias("station_last"),
            F.sum("n_events").alias("n_events"),
            F.max("last_event").alias("last_event"),
        )
        last_tick = F.col("last_event.tick")
        position_columns = {
            "last_tick": last_tick,
            "last_token": token("last_event.line", "last_event.station"),
        }
        return keys.withColumns(position_columns | {PERIOD: settings.period(last_tick)})

    return on_new_events(
        feed,
        _make_merge_handler(table, merge_with_existing),
        "product_keys",
        settings,
        every,
    )


def track_sequences(
    feed: DataFrame, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's packed sequence by merging new events into its stored `head`."""
    table = sequence_table(feed.sparkSession, settings)

    def merge_with_existing(events: DataFrame, existing: DataFrame | None) -> DataFrame:
        heads = build_heads_from_events(events, settings.max_length)
        if existing is not None:
            heads = merge_heads(
                heads.union(existing.select(heads.columns)), settings.max_length
            )
        sequences = with_sequence(heads, settings.max_length, settings.clock)
        return sequences.withColumn(PERIOD, settings.period(F.col("head")[0]["tick"]))

    return on_new_events(
        feed,
        _make_merge_handler(table, merge_with_existing),
        f"sequences_{settings.max_length}",
        settings,
        every,
    )


def track_stalls(
    feed: DataFrame,
    verdicts: DataFrame,
    settings: Settings,
    max_idle_minutes: int = MINUTES_PER_DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each product that has no verdict and has been idle for over `max_idle_minutes`.

    Idle time is based on event time (the highest tick seen), not the wall clock, so replays raise the same alerts.
    """
    events = filter_valid_messages(feed).select("id", *EVENT_ORDER)
    valid_verdicts = verdicts.select("id", "response").dropna()
    products = (
        events.unionByName(valid_verdicts, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max(F.struct(*EVENT_ORDER)).alias("last"),
            F.max("response").isNull().alias("is_open"),
        )
        .select(
            "id",
            "last.line",
            "last.station",
            F.col("last.tick").alias("last_tick"),
            "is_open",
        )
    )

    def update_alerts(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        open_products = product_keyed_table(
            spark, settings.lake_path("open_products"), settings
        )
        open_changes = (
            changes.filter("is_open")
            .drop("is_open")
            .withColumn(PERIOD, settings.period(F.col("last_tick")))
        )
        open_products.upsert(open_changes, batch_id, remove=changes)

        alerts = alert_table(spark, settings)
        last_tick = F.col("last_tick")
        previous_tick, (batch_max_tick,) = (
            alerts.notes.get("now"),
            changes.agg(F.max(last_tick)).first(),
        )
        current_tick = max(
            (tick for tick in (previous_tick, batch_max_tick) if tick is not None),
            default=None,
        )
        max_idle_ticks = math.floor(max_idle_minutes / settings.clock.minutes_per_tick)
        candidates = open_changes
        if previous_tick is not None:
            # Unchanged products need a new alert only if they crossed the idle threshold in this batch.
            not_yet_alerted = open_products.read().filter(
                last_tick >= previous_tick - max_idle_ticks
            )
            candidates = candidates.unionByName(not_yet_alerted).distinct()
        stalled = candidates.filter(
            last_tick < F.lit(current_tick) - max_idle_ticks
        ).drop(PERIOD)
        alerts.upsert(stalled, batch_id, remove=changes, notes={"now": current_tick})

    return on_changes(products, update_alerts, "stalled_products", settings, every)


def _make_merge_handler(
    table: KeyedTable, merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame]
) -> BatchHandler:
    return lambda events, batch_id: table.update(
        events, partial(merge_fn, events), batch_id
    )
