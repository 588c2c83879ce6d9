"""Batch jobs over the live feed: event enrichment, sequence packing and incremental sequence refresh."""

from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.config import Settings
from tickline.operators.checks import sequence_quality
from tickline.operators.features import enrich_feed
from tickline.operators.feed import filter_valid_messages, deduplicate_feed_events
from tickline.operators.joins import build_range_filter, join_aggregate
from tickline.operators.labels import with_labels
from tickline.operators.packing import (
    SEQUENCE_COLUMNS,
    build_heads_from_events,
    merge_heads,
    merge_heads_agg,
    with_sequence,
)
from tickline.parallel import run_concurrently
from tickline.sources.append_table import PERIOD
from tickline.sources.keyed_table import KeyedTable
from tickline.sources.reports import report
from tickline.sources.workspace import materialize

ARRIVAL = "arrival_tick"


def write_enriched_feed(feed: DataFrame, settings: Settings) -> DataFrame:
    """Overwrite the enriched event table from the feed and report how many rows were read, dropped and written."""
    spark = feed.sparkSession
    enriched, n_read, n_valid = run_concurrently(
        spark,
        lambda: settings.storage.write(
            enrich_feed(feed, settings.clock), settings.enriched_path
        ),
        feed.count,
        filter_valid_messages(feed).count,
    )
    n_written = enriched.count()
    metrics = {
        "read": n_read,
        "incomplete": n_read - n_valid,
        "repeated": n_valid - n_written,
        "written": n_written,
    }
    report(spark, settings.reports_path, "enrich_feed", metrics)
    return enriched


def write_feed_sequences(
    feed: DataFrame, verdicts: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite the sequence table from the feed and verdicts, and run quality checks on its arrays."""
    heads = with_labels(
        build_heads_from_events(deduplicate_feed_events(feed), settings.max_length),
        verdicts,
    )
    packed = with_sequence(heads, settings.max_length, settings.clock).select(
        *SEQUENCE_COLUMNS, "response"
    )
    sequences = settings.storage.write(packed, settings.sequences_path)
    quality = sequence_quality(sequences, settings.max_length).first()
    report(
        feed.sparkSession,
        settings.reports_path,
        "pack_feed",
        quality.asDict(),
        sound=not quality.wrong_length,
    )
    return sequences


def refreshed_sequence_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    """Return the table maintained by `refresh_sequences`, partitioned by each product's first arrival period."""
    return KeyedTable(
        spark, settings.sequences_path, ["id"], [PERIOD], settings.storage
    )


class Mark(NamedTuple):
    """A feed's watermark: the latest merged arrival tick, the row count at that tick and hourly row counts below it."""

    tick: int = -(2**63)
    rows_at: int = 0
    rows_below: dict[str, int] = {}

    def moved_on(self, df: DataFrame, hour: Column) -> tuple["Mark", dict[int, int]]:
        """Return the watermark after processing `df` and the nonzero hourly row count deltas below the previous one."""
        hourly_stats = (
            df.groupBy(ARRIVAL)
            .count()
            .groupBy(hour.cast("string").alias("hour"))
            .agg(
                F.sum("count").alias("total"),
                F.sum(
                    F.when(F.col(ARRIVAL) < self.tick, F.col("count")).otherwise(0)
                ).alias("behind"),
                F.max(F.struct(ARRIVAL, "count")).alias("latest"),
            )
            .collect()
        )
        deltas = Counter({row.hour: row.behind for row in hourly_stats})
        deltas.subtract(self.rows_below)
        tick, rows_at = max(
            [(self.tick, self.rows_at), *(tuple(row.latest) for row in hourly_stats)]
        )
        rows_below = Counter(
            {
                row.hour: row.total - (row.latest[1] if row.latest[0] == tick else 0)
                for row in hourly_stats
            }
        )
        nonzero_deltas = {
            int(hour_key): delta for hour_key, delta in deltas.items() if delta
        }
        return (
            Mark(tick, rows_at, dict(rows_below | Counter(self.rows_below))),
            nonzero_deltas,
        )


def refresh_sequences(
    feed: DataFrame, verdicts: DataFrame, settings: Settings, before: int | None = None
) -> DataFrame:
    """Incrementally merge rows that arrived since the last refresh, up to the optional exclusive tick `before`.

    The first call creates the table. Only products with new events or verdicts are repacked, from their stored head
    and the new events. Each feed has its own watermark. More rows may arrive at the watermark tick, so the next run
    rereads that tick, and a product's stored head covers only its *settled* events: those below the watermark.

    Late rows may also appear below a watermark, for example after a backfill. Row counts per arrival hour detect them
    and trigger a warning, and the products in those hours are rebuilt from their full event history. This raises
    `ValueError` if older messages have since been removed from the feed. Returns the stored table.
    """
    spark = feed.sparkSession
    table = refreshed_sequence_table(feed.sparkSession, settings)
    arrival, metadata = F.col(ARRIVAL), table.notes
    hour = settings.clock.hour_index(arrival)
    in_range = arrival.isNotNull() if before is None else arrival < before
    feeds = {
        "events": filter_valid_messages(feed),
        "verdicts": verdicts.filter(F.col("id").isNotNull()),
    }
    old_watermarks = {name: Mark(*metadata.get(name, ())) for name in feeds}
    feeds = {
        name: df.filter(in_range | (arrival <= old_watermarks[name].tick))
        for name, df in feeds.items()
    }
    results = run_concurrently(
        spark,
        *(partial(old_watermarks[name].moved_on, feeds[name], hour) for name in feeds)
    )
    new_watermarks, deltas = (
        dict(zip(feeds, values, strict=True)) for values in zip(*results, strict=True)
    )
    late_counts = {
        name: {index: n for index, n in by_hour.items() if n > 0}
        for name, by_hour in deltas.items()
    }

    messages, rebuild_ids = (
        feeds["events"].filter(arrival >= old_watermarks["events"].tick),
        None,
    )
    if late_counts["events"]:
        if late_counts["events"] != deltas["events"]:
            raise ValueError(
                "Messages have turned up below the mark while older ones are gone; pass the whole feed"
            )
        history = feeds["events"].filter(arrival < old_watermarks["events"].tick)
        rebuild_ids = materialize(
            history.filter(hour.isin(list(late_counts["events"])))
            .select("id")
            .distinct()
        )
        messages = messages.unionByName(
            join_aggregate(
                history.filter(build_range_filter(rebuild_ids, "id")),
                rebuild_ids,
                "id",
                "semi",
            )
        )
    new_verdicts = feeds["verdicts"].filter(
        (arrival >= old_watermarks["verdicts"].tick)
        | hour.isin(list(late_counts["verdicts"]))
    )
    affected_ids = messages.select("id").union(new_verdicts.select("id"))

    def repack_sequences(stored: DataFrame | None) -> DataFrame:
        reusable_heads = (
            stored
            if rebuild_ids is None
            else join_aggregate(stored, rebuild_ids, "id", "anti")
        )
        heads = _merge_with_stored_heads(
            messages, reusable_heads, new_watermarks["events"].tick, settings.max_length
        )
        # A verdict may arrive long before the product's first event, so include older verdicts too.
        verdict_history = (
            feeds["verdicts"]
            if stored is None
            else feeds["verdicts"].filter(build_range_filter(affected_ids, "id"))
        )
        labels = verdict_history.groupBy("id").agg(
            F.max("response").alias("response"), F.max(ARRIVAL).alias("last_verdict")
        )
        time_cols = {"last_arrival": F.greatest("last_arrival", "last_verdict")}
        time_cols[PERIOD] = settings.period(F.col("first_arrival"))
        labelled = (
            heads.join(labels, "id", "left").withColumns(time_cols).drop("last_verdict")
        )
        return with_sequence(labelled, settings.max_length, settings.clock).drop("head")

    if new_watermarks != old_watermarks or not table.exists:
        table.update(affected_ids, repack_sequences, notes=new_watermarks)
    table.complete()
    n_late = sum(sum(by_hour.values()) for by_hour in late_counts.values())
    report(
        spark,
        settings.reports_path,
        "refresh",
        {"rows_below_marks": n_late},
        sound=not n_late,
    )
    return table.read()


def _merge_with_stored_heads(
    messages: DataFrame, stored: DataFrame | None, watermark: int, max_length: int
) -> DataFrame:
    arrival_aggs = [
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ]
    events = deduplicate_feed_events(messages, "id", "tick", "line", "station", ARRIVAL)
    events = events.withColumns(
        {"first_arrival": F.col(ARRIVAL), "last_arrival": F.col(ARRIVAL)}
    )
    settled = build_heads_from_events(
        events.filter(F.col(ARRIVAL) < watermark), max_length, *arrival_aggs
    )
    if stored is not None:
        stored_heads = stored.withColumns(
            {"head": F.col("settled_head"), "length_orig": F.col("settled_length")}
        )
        settled = settled.union(stored_heads.select(settled.columns))
    partial_heads = settled.withColumns(
        {"settled_head": F.col("head"), "settled_length": F.col("length_orig")}
    ).unionByName(
        build_heads_from_events(
            events.filter(F.col(ARRIVAL) >= watermark), max_length, *arrival_aggs
        ),
        allowMissingColumns=True,
    )
    settled_head = merge_heads_agg("settled_head", max_length).alias("settled_head")
    settled_length = F.zeroifnull(F.sum("settled_length")).alias("settled_length")
    return merge_heads(
        partial_heads, max_length, *arrival_aggs, settled_head, settled_length
    )


def upsert_outcome_since(tick: int) -> Column:
    """Classify each row of the refreshed table as `inserted`, `updated` or `kept` by arrivals at or after `tick`."""
    return (
        F.when(F.col("first_arrival") >= tick, "inserted")
        .when(F.col("last_arrival") >= tick, "updated")
        .otherwise("kept")
    )
