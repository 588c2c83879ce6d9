"""Build fixed-length model input sequences, one row per product with events.

`tokens`, `dt` and `hour` hold one value for each of the first `max_length` events and are zero-padded. Since 0
is also a valid token and hour, only `mask` distinguishes events from padding. `path_id` is a hash of the tokens
after truncation.

A product's `head` is its first `max_length` readings. A sequence needs only the head and the total event count,
`length_orig`. Heads are mergeable, so no step has to hold a product's full event history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.functions.expressions import div
from tickline.functions.stations import path_id, token
from tickline.operators.events import EVENT_ORDER, get_product_readings

SEQUENCE_ARRAYS = ("tokens", "dt", "hour", "mask")
SEQUENCE_COLUMNS = (
    "id",
    "length_orig",
    "length",
    "truncated",
    *SEQUENCE_ARRAYS,
    "path_id",
)

# Default sequence lengths. Wide tables have several times as many events per product as the feed.
WIDE_MAX_LENGTH = 128
FEED_MAX_LENGTH = 64

_NUM_SALT_BUCKETS = 256


def sequence_table_name(max_length: int) -> str:
    return f"sequences_T{max_length}"


def pack_enriched(enriched_df: DataFrame, max_length: int) -> DataFrame:
    """Pack enriched events into sequences. Events beyond `max_length` are counted map-side and not shuffled."""
    step = F.struct("rank", token().alias("token"), "dt_min", "hour")
    products_df = enriched_df.groupBy("id").agg(
        F.count("*").alias("length_orig"),
        F.sort_array(F.collect_list(F.when(F.col("rank") <= max_length, step))).alias(
            "steps"
        ),
    )
    sequence_cols = _build_padded_columns(
        F.col("steps.token"), F.col("steps.dt_min"), F.col("steps.hour"), max_length
    )
    return products_df.withColumns(sequence_cols).select(*SEQUENCE_COLUMNS)


def with_sequence(
    heads_df: DataFrame, max_length: int, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Add the sequence columns to rows that have `head` and `length_orig`."""
    hours = F.transform("head.tick", lambda tick: clock.hour_of_day(tick))
    minutes = F.transform(tick_gaps(F.col("head.tick")), lambda gap: clock.minutes(gap))
    return heads_df.withColumns(
        _build_padded_columns(reading_tokens("head"), minutes, hours, max_length)
    )


def pack_date_rows(
    date_df: DataFrame, max_length: int = WIDE_MAX_LENGTH, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Pack sequences directly from a wide table. Rows sharing an id must be exact duplicates."""
    return with_sequence(
        build_heads_from_dates(date_df, max_length), max_length, clock
    ).select(*SEQUENCE_COLUMNS)


def build_heads_from_dates(date_df: DataFrame, max_length: int) -> DataFrame:
    """Return `id, length_orig, head` from a wide table. Duplicate rows produce duplicate events."""
    readings = F.col("readings")
    copies = F.col("copies")
    length = F.size(readings) * copies
    positions = F.sequence(F.lit(0), F.least(length, F.lit(max_length)) - 1)
    repeated_readings = F.transform(
        positions, lambda position: readings[div(position, copies)]
    )
    head = F.when(copies == 1, F.slice(readings, 1, max_length)).otherwise(
        repeated_readings
    )
    return get_product_readings(date_df).select(
        "id", length.alias("length_orig"), head.alias("head")
    )


def build_heads_from_events(
    events_df: DataFrame, max_length: int, *extra_aggs: Column
) -> DataFrame:
    """Return `id, length_orig, head` from deduplicated feed events, plus `extra_aggs` over all of an id's events."""
    candidates_df = events_df
    # Spark pushes a rank limit below the shuffle only up to this threshold. Above it, prefilter with a salted key.
    if max_length > int(
        events_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates_df = _get_earliest_events(
            events_df,
            max_length,
            "id",
            F.pmod(F.hash("event_id"), F.lit(_NUM_SALT_BUCKETS)),
        )
    heads_df = (
        _get_earliest_events(candidates_df, max_length, "id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct(*EVENT_ORDER))).alias("head"))
    )
    return (
        events_df.groupBy("id")
        .agg(F.count("*").alias("length_orig"), *extra_aggs)
        .join(heads_df, "id")
    )


def merge_heads(heads_df: DataFrame, max_length: int, *extra_aggs: Column) -> DataFrame:
    """Merge a few partial heads per id, built from disjoint events. A late-arriving event may evict the last reading."""
    head = merge_heads_agg("head", max_length).alias("head")
    return heads_df.groupBy("id").agg(
        F.sum("length_orig").alias("length_orig"), *extra_aggs, head
    )


def merge_heads_agg(head_col: str, max_length: int) -> Column:
    return F.slice(F.sort_array(F.flatten(F.collect_list(head_col))), 1, max_length)


def reading_tokens(readings: Column | str) -> Column:
    return F.transform(
        readings, lambda reading: token(reading["line"], reading["station"])
    )


def tick_gaps(ticks: Column) -> Column:
    """Return each tick's difference from the previous tick, or 0 for the first. The array must be non-empty."""
    prev_ticks = F.concat(F.slice(ticks, 1, 1), F.slice(ticks, 1, F.size(ticks) - 1))
    return F.zip_with(ticks, prev_ticks, lambda tick, prev_tick: tick - prev_tick)


def _get_earliest_events(
    events_df: DataFrame, limit: int, *partition_cols: Column | str
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*EVENT_ORDER)
    )
    return (
        events_df.withColumn("position", row_number)
        .filter(F.col("position") <= limit)
        .drop("position")
    )


def _build_padded_columns(
    tokens: Column, minutes: Column, hours: Column, max_length: int
) -> dict[str, Column]:
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1, not {max_length}")
    length = F.least(F.col("length_orig"), F.lit(max_length)).cast("int")

    def pad(values: Column, pad_value: float = 0) -> Column:
        return F.concat(values, F.array_repeat(F.lit(pad_value), max_length - length))

    return {
        "length": length,
        "truncated": (F.col("length_orig") > max_length).cast("int"),
        "tokens": pad(tokens),
        "dt": pad(minutes, 0.0),
        "hour": pad(hours),
        "mask": pad(F.array_repeat(F.lit(1), length)),
        "path_id": path_id(tokens),
    }
