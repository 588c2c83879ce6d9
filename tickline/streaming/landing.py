"""Append-only streams that deduplicate messages and products, no matter how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.config import Settings
from tickline.operators.events import fold_dates
from tickline.operators.features import enrich_single_rows
from tickline.operators.feed import ACCEPTED, validation_status
from tickline.parallel import run_concurrently, parallelism_by_cells
from tickline.sources.append_table import PERIOD, AppendTable
from tickline.streaming.runner import SMALL_PARTITION_CONF, on_batches


def event_table(spark: SparkSession, settings: Settings) -> AppendTable:
    return AppendTable(
        spark, settings.lake_path("events"), "event_id", settings.storage
    )


def quarantine_table(spark: SparkSession, settings: Settings) -> AppendTable:
    return AppendTable(
        spark, settings.lake_path("quarantine/events"), "event_id", settings.storage
    )


def enriched_table(spark: SparkSession, settings: Settings) -> AppendTable:
    return AppendTable(spark, settings.enriched_path, "id", settings.storage)


def land_events(
    feed: DataFrame, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Append valid messages to the event table and quarantine invalid ones with their `status`."""
    spark = feed.sparkSession
    is_accepted = F.col("status") == ACCEPTED

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: event_table(spark, settings).add_new(
                batch_df.filter(is_accepted).drop("status"), batch_id
            ),
            lambda: quarantine_table(spark, settings).add_new(
                batch_df.filter(~is_accepted), batch_id
            ),
        )

    messages = feed.withColumns(
        {"status": validation_status(), PERIOD: settings.period(F.col("arrival_tick"))}
    )
    return on_batches(messages, append_batch, "land_events", settings, every)


def read_landed_messages(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the union of the event and quarantine tables, with each message's `status`."""
    events = event_table(spark, settings).read().withColumn("status", F.lit(ACCEPTED))
    return events.unionByName(quarantine_table(spark, settings).read())


def append_enriched_events(
    date_df: DataFrame, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Append the ranked, enriched events from each product's wide date row, ignoring duplicate rows."""
    table = enriched_table(date_df.sparkSession, settings)
    folded_dates = fold_dates(date_df)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with parallelism_by_cells(batch_df, len(folded_dates.names)):
            table.append(
                enrich_single_rows(
                    folded_dates.with_rows(table.unseen(batch_df, batch_id)),
                    settings.clock,
                ),
                batch_id,
            )

    rows = folded_dates.rows.withColumn(
        PERIOD, settings.period(F.zeroifnull(F.array_min("cells")))
    )
    return on_batches(
        rows, append_batch, "enriched_events", settings, every, SMALL_PARTITION_CONF
    )
