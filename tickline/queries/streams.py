"""Streaming jobs that process all available input. Each returns the table that its stream maintains.

Rerunning a job with the same `out_dir` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tickline.config import Settings
from tickline.operators.packing import FEED_MAX_LENGTH, SEQUENCE_COLUMNS
from tickline.sources.append_table import PERIOD
from tickline.sources.tables import (
    CORRECTIONS,
    DATE,
    FEED,
    NUMERIC,
    LABELS,
    load,
    load_stream,
)
from tickline.sources.workspace import resolve_output_dir
from tickline.streaming import corrections, landing, products, stations


def stream_land_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land each feed message exactly once, quarantining incomplete messages.

    Returns one row per accepted or quarantined message: `event_id, id, line, station, tick, arrival_tick, status`.
    The status is `accepted` or identifies the missing field.
    """
    settings = _build_settings(spark, out_dir, "landed")
    landing.land_events(load_stream(spark, data_dir, FEED), settings).awaitTermination()
    return landing.read_landed_messages(spark, settings)


def stream_wide_to_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert incoming wide date rows to ranked, enriched events, ignoring redelivered rows.

    Returns one row per event: `id, line, station, tick, rank, dt_min, hour, dow, shift, is_jump`.
    """
    settings = _build_settings(spark, out_dir, "streamed_events")
    landing.append_enriched_events(
        load_stream(spark, data_dir, DATE), settings
    ).awaitTermination()
    return landing.enriched_table(spark, settings).read()


def stream_product_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each product's keys and latest position.

    Returns one row per product: `id, line_key, station_first, station_last, n_events, last_tick, last_token`.
    """
    settings = _build_settings(spark, out_dir, "live_keys")
    products.track_keys(load_stream(spark, data_dir, FEED), settings).awaitTermination()
    return products.key_table(spark, settings).read().drop("last_event", PERIOD)


def stream_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each product's packed sequence, handling late, duplicate and out-of-order events.

    Returns one row per product: `id, length_orig, length, truncated, tokens, dt, hour, mask, path_id`.
    """
    settings = _build_settings(spark, out_dir, "live_sequences")
    products.track_sequences(
        load_stream(spark, data_dir, FEED), settings
    ).awaitTermination()
    return products.sequence_table(spark, settings).read().select(*SEQUENCE_COLUMNS)


def stream_stalled_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each unlabelled product that has had no events for a day.

    Returns one row per open alert: `id, line, station, last_tick, silent_min`. A later event or a label clears it.
    """
    settings = _build_settings(spark, out_dir, "stalls")
    feed = load_stream(spark, data_dir, FEED)
    labels = load_stream(spark, data_dir, LABELS)
    products.track_stalls(feed, labels, settings).awaitTermination()
    return products.read_open_alerts(spark, settings)


def stream_shift_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain event and product counts per station and eight-hour shift.

    Returns one row per station and shift: `line, station, shift_start, shift, n_events, products`. Late events are
    assigned to a shift by event time.
    """
    settings = _build_settings(spark, out_dir, "shift_load")
    stations.track_shift_load(
        load_stream(spark, data_dir, FEED), settings
    ).awaitTermination()
    shift_load = stations.shift_table(spark, settings).read()
    return shift_load.select(
        "line", "station", "shift_start", "shift", "n_events", "products"
    )


def stream_station_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the event and label streams to maintain a running failure rate per station.

    Returns one row per station: `line, station, products, labelled, failed, failure_rate`.
    """
    settings = _build_settings(spark, out_dir, "station_yield")
    feed = load_stream(spark, data_dir, FEED)
    labels = load_stream(spark, data_dir, LABELS)
    stations.track_yield(feed, labels, settings).awaitTermination()
    station_yield = stations.yield_table(spark, settings).read()
    return station_yield.select(
        "line", "station", *stations.YIELD_COUNT_COLUMNS, "failure_rate"
    )


def propagate_date_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate cell corrections to the event and sequence tables, and report which sequences changed.

    Returns one row per product with a sequence before or after: `id, outcome, old_path_id, length_orig, length,
    truncated, tokens, dt, hour, mask, path_id, response`. The outcome is `inserted`, `deleted`, `changed` or `same`.
    """
    settings = Settings(
        lake_dir=resolve_output_dir(spark, out_dir, "corrected_sequences")
    )
    labels = load(spark, data_dir, NUMERIC).select("id", "response")
    corrections.write_baseline_tables(load(spark, data_dir, DATE), labels, settings)
    corrections.propagate_corrections(
        load_stream(spark, data_dir, CORRECTIONS), labels, settings
    ).awaitTermination()
    return corrections.get_sequence_changes(spark, settings)


def _build_settings(
    spark: SparkSession, out_dir: str | None, dir_prefix: str
) -> Settings:
    return Settings(
        lake_dir=resolve_output_dir(spark, out_dir, dir_prefix),
        max_length=FEED_MAX_LENGTH,
    )
