"""Queries that build and validate events and packed sequences from the wide date table and the live feed.

Duplicate rows in the date table produce duplicate events, whereas feed messages are deduplicated.
See `operators.features` and `operators.packing` for column definitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.analytics import table_audit
from tickline.config import Settings
from tickline.operators import checks, events
from tickline.operators.features import enrich_date_rows, enrich_ranked
from tickline.operators.keys import product_keys
from tickline.operators.packing import (
    FEED_MAX_LENGTH,
    SEQUENCE_COLUMNS,
    WIDE_MAX_LENGTH,
    pack_date_rows,
)
from tickline.operators.wide import Folded
from tickline.parallel import run_concurrently, parallelism_by_cells
from tickline.plans import feed, ingest, sequences
from tickline.sources.reports import report
from tickline.sources.tables import DATE, FEED, NUMERIC, LABELS, load
from tickline.sources.workspace import materialize, resolve_output_dir

# The start of the twelfth week.
REFRESH_FROM_TICK = 18_480


def melt_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide date table into unranked events in a single scan, without a shuffle.

    Returns one row per non-null date cell: `id, line, station, tick`.
    """
    return events.melt_events(events.fold_dates(load(spark, data_dir, DATE)))


def enrich_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    minutes_per_tick: int = 6,
    skip_corrupt_files: bool = False,
) -> DataFrame:
    """Write the date table's ranked events, then run the enrichment stage on them.

    Returns one row per event: `id, line, station, tick, rank, dt_min, hour, dow, shift, is_jump`. Writes
    `events_long` and `events_long_enriched`.
    """
    lake_dir = resolve_output_dir(spark, out_dir, "enriched")
    settings = Settings(
        lake_dir=lake_dir,
        minutes_per_tick=minutes_per_tick,
        skip_corrupt_files=skip_corrupt_files,
    )
    settings.storage.write(
        events.rank_date_rows(load(spark, data_dir, DATE)), settings.events_path
    )
    sequences.enrich_events(spark, settings)
    return settings.storage.read(spark, settings.enriched_path)


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_length: int = WIDE_MAX_LENGTH,
    skip_corrupt_files: bool = False,
) -> DataFrame:
    """Write the date table's enriched events and the numeric lake table, then run the packing stage on them.

    Returns one row per product with events: `id, length_orig, length, truncated, tokens, dt, hour, mask, path_id,
    response`. Writes `sequences_T<max_length>`.
    """
    lake_dir = resolve_output_dir(spark, out_dir, "sequences")
    settings = Settings(
        lake_dir=lake_dir, max_length=max_length, skip_corrupt_files=skip_corrupt_files
    )
    date_df = load(spark, data_dir, DATE)
    numeric_df = load(spark, data_dir, NUMERIC)
    run_concurrently(
        spark,
        lambda: settings.storage.write(
            enrich_date_rows(date_df), settings.enriched_path
        ),
        lambda: ingest.write_lake(
            {NUMERIC: Folded.of(numeric_df)}, product_keys(date_df), settings
        ),
    )
    sequences.pack_sequences(spark, settings)
    return settings.storage.read(spark, settings.sequences_path)


def export_sequence_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 256
) -> DataFrame:
    """Write ranked events, enriched events and sequences to `shards` files each, co-partitioned by product.

    Returns one row per product with events, read back from the output: `id, shard, n_files, long_events,
    enriched_events, path_id, response`. Each product appears in three files, one in each table's `shard=<n>` directory.
    """
    file_counts = dict.fromkeys(
        ("event_files", "enriched_files", "sequence_files"), shards
    )
    settings = Settings(
        lake_dir=resolve_output_dir(spark, out_dir, "shards"), **file_counts
    )
    date_df = load(spark, data_dir, DATE)
    labels_df = load(spark, data_dir, NUMERIC).select("id", "response")
    with parallelism_by_cells(date_df, len(date_df.columns)):
        run_concurrently(
            spark,
            lambda: sequences.write_events(events.rank_date_rows(date_df), settings),
            lambda: settings.storage.write(labels_df, settings.lake_path(NUMERIC)),
        )
    sequences.enrich_events(spark, settings)
    sequences.pack_sequences(spark, settings)
    paths = (settings.events_path, settings.enriched_path, settings.sequences_path)
    return checks.build_shard_inventory(
        *(settings.storage.read(spark, path) for path in paths)
    )


def enrich_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, rank and enrich the live feed, and write the result.

    Returns one row per complete, deduplicated message: `event_id, id, line, station, tick, rank, dt_min, hour, dow,
    shift, is_jump`.
    """
    settings = Settings(lake_dir=resolve_output_dir(spark, out_dir, "enriched_feed"))
    return feed.write_enriched_feed(load(spark, data_dir, FEED), settings)


def pack_event_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_length: int = FEED_MAX_LENGTH,
) -> DataFrame:
    """Pack the live feed into labelled sequences and write them.

    Returns one row per product with events: `id, length_orig, length, truncated, tokens, dt, hour, mask, path_id,
    response`.
    """
    settings = Settings(
        lake_dir=resolve_output_dir(spark, out_dir, "feed_sequences"),
        max_length=max_length,
    )
    return feed.write_feed_sequences(
        load(spark, data_dir, FEED), load(spark, data_dir, LABELS), settings
    )


def refresh_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off_tick: int = REFRESH_FROM_TICK,
) -> DataFrame:
    """Write the sequences as of `cut_off_tick`, upsert later arrivals, and report the outcome for each sequence.

    Returns one row per product with events: `id, length_orig, length, truncated, tokens, dt, hour, mask, path_id,
    response, outcome`. `outcome` is `inserted`, `updated` or `kept`.
    """
    settings = Settings(
        lake_dir=resolve_output_dir(spark, out_dir, "refreshed"),
        max_length=FEED_MAX_LENGTH,
    )
    feed_df = load(spark, data_dir, FEED)
    labels_df = load(spark, data_dir, LABELS)
    feed.refresh_sequences(feed_df, labels_df, settings, before=cut_off_tick)
    refreshed_df = feed.refresh_sequences(feed_df, labels_df, settings)
    return refreshed_df.select(
        *SEQUENCE_COLUMNS,
        "response",
        feed.upsert_outcome_since(cut_off_tick).alias("outcome"),
    )


def event_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ranked and enriched events and reconcile their per-station counts against the date table.

    Returns one row per station: `line, station, wide_cells, long_events, enriched_events, balanced`. Each count is
    computed independently from its own table.
    """
    settings = Settings(lake_dir=resolve_output_dir(spark, out_dir, "reconciliation"))
    date_df = load(spark, data_dir, DATE)
    ranked_df = settings.storage.write(
        events.rank_date_rows(date_df), settings.events_path
    )
    enriched_df = settings.storage.write(
        enrich_ranked(ranked_df), settings.enriched_path
    )
    counts_df = materialize(
        checks.reconcile_events(
            date_df, {"long_events": ranked_df, "enriched_events": enriched_df}
        )
    )
    totals_df = counts_df.agg(
        *(
            F.sum(name).alias(name)
            for name in ("wide_cells", "long_events", "enriched_events")
        )
    )
    report(spark, settings.reports_path, "reconciliation", totals_df.first().asDict())
    return counts_df


def negative_deltas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find out-of-order feed events, whose tick decreases when a product's events are sorted by arrival.

    Returns one row per out-of-order event: `event_id, id, arrival_rank, tick, prev_tick, delta_ticks`.
    """
    settings = Settings(lake_dir=resolve_output_dir(spark, out_dir, "negative_deltas"))
    out_of_order_df = checks.find_out_of_order_events(load(spark, data_dir, FEED))
    violations_df = settings.storage.write(
        out_of_order_df, settings.lake_path("negative_deltas")
    )
    report(
        spark,
        settings.reports_path,
        "negative_deltas",
        {"any_violation": not violations_df.isEmpty()},
    )
    return violations_df


def sequence_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date table's sequences and check the output's row count, truncation, array lengths and masks.

    Returns a single row: `sequences, truncated, truncated_pct, avg_length_orig, wrong_length, wrong_mask`.
    `wrong_length` and `wrong_mask` must be 0.
    """
    settings = Settings(lake_dir=resolve_output_dir(spark, out_dir, "sequence_quality"))
    packed_df = pack_date_rows(load(spark, data_dir, DATE), settings.max_length)
    return checks.sequence_quality(
        settings.storage.write(packed_df, settings.sequences_path), settings.max_length
    )


def truncation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare truncation, padding and distinct path counts at maximum sequence lengths of 32, 64, 128 and 256.

    Returns one row per length: `max_length, sequences, truncated, events_dropped, padding_frac, distinct_paths`.
    """
    return table_audit.truncation_sweep(load(spark, data_dir, DATE))
