"""Propagate a stream of cell corrections to the event and sequence tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.config import Settings
from tickline.operators.events import fold_dates
from tickline.operators.features import enrich_single_rows
from tickline.operators.joins import build_range_filter
from tickline.operators.labels import with_labels
from tickline.operators.packing import SEQUENCE_ARRAYS, pack_date_rows
from tickline.parallel import run_concurrently, parallelism_by_cells
from tickline.plans.corrections import apply_corrections, date_table, write_date_table
from tickline.sources.keyed_table import KeyedTable
from tickline.streaming.runner import SMALL_PARTITION_CONF, on_batches

# Batch IDs start at 0, so the baseline version precedes every batch.
_BASELINE_BATCH_ID = -1
_BASELINE_SEQUENCES = "uncorrected_sequences"


def event_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return KeyedTable(spark, settings.enriched_path, ["id"], storage=settings.storage)


def sequence_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return KeyedTable(spark, settings.sequences_path, ["id"], storage=settings.storage)


def write_baseline_tables(
    date_df: DataFrame, labels: DataFrame, settings: Settings
) -> None:
    """Write the deduplicated date table and its events and sequences. No-op if the baseline already exists."""
    spark = date_df.sparkSession
    if settings.storage.is_complete(spark, settings.lake_path(_BASELINE_SEQUENCES)):
        return
    write_date_table(date_df, settings)
    stored_dates = date_table(spark, settings).read()
    with parallelism_by_cells(stored_dates, len(stored_dates.columns)):
        events, sequences = _derived(stored_dates, labels, settings)
        run_concurrently(
            spark,
            lambda: event_table(spark, settings).overwrite(
                events, _BASELINE_BATCH_ID, rebalance=False
            ),
            lambda: sequence_table(spark, settings).overwrite(
                sequences, _BASELINE_BATCH_ID, rebalance=False
            ),
        )
    digests = _with_digest(sequence_table(spark, settings).read()).select(
        "id", "path_id", "digest"
    )
    settings.storage.write(digests, settings.lake_path(_BASELINE_SEQUENCES))


def propagate_corrections(
    corrections: DataFrame,
    labels: DataFrame,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the date table, and recompute the corrected products' events and sequences.

    Products with no remaining ticks are deleted from both derived tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        ids = apply_corrections(batch_df, settings).select("id")
        candidate_labels = labels.filter(build_range_filter(ids, "id"))
        events, sequences = _derived(
            date_table(spark, settings).rows_of(ids), candidate_labels, settings
        )
        run_concurrently(
            spark,
            lambda: event_table(spark, settings).update(
                ids, lambda _: events, batch_id
            ),
            lambda: sequence_table(spark, settings).update(
                ids, lambda _: sequences, batch_id
            ),
        )

    return on_batches(
        corrections,
        process_batch,
        "date_corrections",
        settings,
        every,
        SMALL_PARTITION_CONF,
    )


def get_sequence_changes(spark: SparkSession, settings: Settings) -> DataFrame:
    """Compare the current sequences with the baseline.

    Adds `old_path_id` and an `outcome`: `inserted`, `deleted`, `changed` or `same`.
    """
    baseline_df = settings.storage.read(
        spark, settings.lake_path(_BASELINE_SEQUENCES)
    ).toDF("id", "old_path_id", "old_digest")
    current_df = sequence_table(spark, settings).read()
    old_digest = F.col("old_digest")
    new_digest = F.col("digest")
    outcome = (
        F.when(old_digest.isNull(), "inserted")
        .when(new_digest.isNull(), "deleted")
        .when(old_digest != new_digest, "changed")
    )
    joined_df = baseline_df.join(_with_digest(current_df), "id", "full")
    return joined_df.select(
        "id",
        outcome.otherwise("same").alias("outcome"),
        "old_path_id",
        *current_df.columns[1:]
    )


def _derived(
    date_df: DataFrame, labels: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Derive events and sequences, partitioned by product.

    Each product is shuffled as a single row before it is exploded into events.
    """
    folded_dates = fold_dates(date_df)
    sequences = with_labels(
        pack_date_rows(date_df, settings.max_length, settings.clock), labels
    )
    return (
        enrich_single_rows(
            folded_dates.with_rows(folded_dates.rows.repartition("id")), settings.clock
        ),
        sequences,
    )


def _with_digest(sequences: DataFrame) -> DataFrame:
    return sequences.withColumn(
        "digest", F.sha2(F.to_json(F.struct("length_orig", *SEQUENCE_ARRAYS)), 256)
    )
