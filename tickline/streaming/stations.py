"""Streams that maintain per-station metrics: load per shift and yield."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.config import Settings
from tickline.functions.clock import shift_name
from tickline.operators.feed import filter_valid_messages
from tickline.operators.joins import build_range_filter, join_aggregate
from tickline.operators.labels import FAILED
from tickline.sources.append_table import PERIOD, AppendTable
from tickline.sources.keyed_table import KeyedTable
from tickline.streaming.products import product_keyed_table
from tickline.streaming.runner import on_batches, on_changes

SHIFT_KEY_COLUMNS = ["shift_start", "line", "station"]
YIELD_COUNT_COLUMNS = ["products", "labelled", "failed"]


def shift_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return KeyedTable(
        spark,
        settings.lake_path("shift_load"),
        SHIFT_KEY_COLUMNS,
        [PERIOD],
        settings.storage,
    )


def yield_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return KeyedTable(
        spark,
        settings.lake_path("station_yield"),
        ["line", "station"],
        ["line"],
        settings.storage,
    )


def track_shift_load(
    feed: DataFrame, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Upsert exact event and distinct product counts per station and eight-hour shift.

    Shifts affected by a batch are recomputed from their stored events, regardless of age.
    """
    spark = feed.sparkSession
    clock = settings.clock
    shift_start = F.col("shift_start")
    seen_events = AppendTable(
        spark,
        settings.lake_path("_streams/shift_load/events"),
        "event_id",
        recalled=("id", *SHIFT_KEY_COLUMNS),
    )

    def upsert_shift_counts(batch_df: DataFrame, batch_id: int) -> None:
        events = new_events = seen_events.add_new(batch_df, batch_id)
        if batch_id > 0:
            prior_events = seen_events.earlier(new_events, batch_id).filter(
                build_range_filter(new_events, "shift_start")
            )
            events = new_events.unionByName(
                join_aggregate(
                    prior_events,
                    new_events.select(SHIFT_KEY_COLUMNS).distinct(),
                    SHIFT_KEY_COLUMNS,
                    "semi",
                ).distinct()
            )
        shift_counts = events.groupBy(*SHIFT_KEY_COLUMNS, PERIOD).agg(
            shift_name(F.pmod(clock.hour_index(shift_start), F.lit(24))).alias("shift"),
            F.count("*").alias("n_events"),
            F.count_distinct("id").alias("products"),
        )
        shift_table(spark, settings).update(
            new_events, lambda _: shift_counts, batch_id
        )

    events = filter_valid_messages(feed).withColumn(
        "shift_start", clock.shift_start(F.col("tick"))
    )
    events = events.select(
        "event_id", "id", *SHIFT_KEY_COLUMNS, settings.period(shift_start).alias(PERIOD)
    )
    return on_batches(events, upsert_shift_counts, "shift_load", settings, every)


def track_yield(
    feed: DataFrame, verdicts: DataFrame, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's failure rate, whether a verdict arrives before or after the product's events.

    Both feeds are aggregated into per-product state: the maximum response and the set of visited stations, bounded by
    the plant's station count. On each change, the product's old contribution is subtracted and its new one added.
    """
    events = filter_valid_messages(feed).select(
        "id", "arrival_tick", F.struct("line", "station").alias("place")
    )
    valid_verdicts = verdicts.select("id", "arrival_tick", "response").dropna(
        subset=["id", "response"]
    )
    products = (
        events.unionByName(valid_verdicts, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.collect_set("place").alias("stations"),
            F.max("response").alias("response"),
            settings.period(F.max("arrival_tick")).alias(PERIOD),
        )
    )

    def update_yield(changes: DataFrame, batch_id: int) -> None:
        totals = yield_table(changes.sparkSession, settings)
        counted_products = product_keyed_table(
            changes.sparkSession, settings.lake_path("yield_products"), settings
        )
        contributions = _compute_yield_deltas(changes, 1)
        if totals.exists and counted_products.exists:
            retractions = _compute_yield_deltas(counted_products.rows_of(changes), -1)
            contributions = contributions.union(retractions).union(
                totals.read().select(contributions.columns)
            )
        counts = contributions.groupBy("line", "station").agg(
            *(F.sum(name).alias(name) for name in YIELD_COUNT_COLUMNS)
        )
        # Write totals first: if the job stops between the writes, the replay skips them and only upserts the products.
        totals.upsert(
            counts.withColumn("failure_rate", F.try_divide("failed", "labelled")),
            batch_id,
        )
        counted_products.upsert(changes, batch_id)

    return on_changes(products, update_yield, "station_yield", settings, every)


def _compute_yield_deltas(products: DataFrame, sign: int) -> DataFrame:
    conditions = [
        F.lit(True),
        F.col("response").isNotNull(),
        F.col("response") == FAILED,
    ]
    return products.select(
        F.inline("stations"),
        *(
            F.when(condition, sign).otherwise(0).alias(name)
            for name, condition in zip(YIELD_COUNT_COLUMNS, conditions, strict=True)
        ),
    )
