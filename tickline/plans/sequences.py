"""Stages 2 to 4: build ranked events, enriched events and packed sequences. Each stage validates its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.config import Settings
from tickline.functions.stations import STRICT_DATE_COLUMN_PATTERN
from tickline.operators.checks import (
    colliding_stations,
    find_decreasing_ticks,
    sequence_quality,
)
from tickline.operators.events import melt_events, rank_events
from tickline.operators.features import enrich_ranked
from tickline.operators.labels import with_labels
from tickline.operators.packing import pack_enriched
from tickline.parallel import run_concurrently, parallelism_by_rows
from tickline.plans.ingest import open_delivery
from tickline.sources.exports import Delivery, find_exports
from tickline.sources.reports import Metrics, report
from tickline.sources.tables import DATE, NUMERIC


def build_events(
    spark: SparkSession, settings: Settings, delivery: Delivery | None = None
) -> Metrics:
    """Overwrite `events_long` from the date files under `raw_dir`, using only columns that match the strict pattern."""
    settings.require("raw_dir", "lake_dir")
    export = (
        delivery
        or open_delivery(spark, settings, find_exports(spark, settings.raw_dir, [DATE]))
    ).parsed(DATE)
    unranked_events = melt_events(export.folded(), STRICT_DATE_COLUMN_PATTERN)
    events, cell_counts = run_concurrently(
        spark,
        lambda: write_events(rank_events(unranked_events), settings),
        export.date_cell_counts().first,
    )
    event_count, is_ordered = run_concurrently(
        spark, events.count, find_decreasing_ticks(events).isEmpty
    )
    metrics = cell_counts.asDict() | {
        "events": event_count,
        "any_falling_tick": not is_ordered,
    }
    is_valid = (
        is_ordered
        and event_count == cell_counts.wide_cells
        and not cell_counts.unreadable_cells
    )
    return report(spark, settings.reports_path, "events", metrics, is_valid)


def write_events(ranked_events: DataFrame, settings: Settings) -> DataFrame:
    return settings.storage.write_shards(
        ranked_events, settings.events_path, settings.event_files, "rank"
    )


def enrich_events(spark: SparkSession, settings: Settings) -> Metrics:
    """Overwrite `events_long_enriched` from `events_long`."""
    settings.storage.require(spark, settings.events_path)
    events = settings.storage.read(spark, settings.events_path)
    enriched = enrich_ranked(events, settings.clock)
    with parallelism_by_rows(events):
        enriched = settings.storage.write_shards(
            enriched, settings.enriched_path, settings.enriched_files, "rank"
        )
    source_rows, (destination_rows, negative_dt_rows) = run_concurrently(
        spark,
        events.count,
        enriched.agg(F.count("*"), F.count_if(F.col("dt_min") < 0)).first,
    )
    metrics = {
        "source_rows": source_rows,
        "destination_rows": destination_rows,
        "any_negative_dt": negative_dt_rows > 0,
    }
    is_valid = source_rows == destination_rows and not negative_dt_rows
    return report(spark, settings.reports_path, "features", metrics, is_valid)


def pack_sequences(spark: SparkSession, settings: Settings) -> Metrics:
    """Overwrite `sequences_T<max_length>` from the enriched events, with labels from the numeric lake table."""
    input_paths = (settings.enriched_path, settings.lake_path(NUMERIC))
    settings.storage.require(spark, *input_paths)
    enriched, numeric = (settings.storage.read(spark, path) for path in input_paths)
    if "response" not in numeric.columns:
        # Use null labels so that products not yet inspected can still be packed for scoring.
        numeric = numeric.select("id", F.lit(None).cast("int").alias("response"))
    labelled = with_labels(pack_enriched(enriched, settings.max_length), numeric)
    with parallelism_by_rows(enriched):
        sequences = settings.storage.write_shards(
            labelled, settings.sequences_path, settings.sequence_files
        )
    quality, collisions = run_concurrently(
        spark,
        sequence_quality(sequences, settings.max_length).first,
        colliding_stations(enriched).collect,
    )
    metrics = quality.asDict() | {"colliding_stations": sorted(map(list, collisions))}
    is_valid = not (collisions or quality.wrong_length or quality.wrong_mask)
    return report(spark, settings.reports_path, "pack", metrics, is_valid)
