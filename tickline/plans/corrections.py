"""Apply late-arriving corrections to the lake's date table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.config import Settings
from tickline.operators.corrections import (
    build_corrected_rows,
    correction_rejection_reason,
    get_latest_corrections,
)
from tickline.operators.keys import with_row_keys
from tickline.operators.wide import Folded, cell_columns
from tickline.parallel import run_concurrently
from tickline.sources.keyed_table import KeyedTable
from tickline.sources.lake import LAKE_PARTITIONS
from tickline.sources.tables import DATE

QUARANTINE = "quarantine/date_corrections"


def date_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return KeyedTable(
        spark, settings.lake_path(DATE), ["id"], LAKE_PARTITIONS, settings.storage
    )


def winner_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    """Return the table that holds the latest correction for each corrected cell."""
    return KeyedTable(
        spark,
        settings.lake_path("corrected_cells"),
        ["id", "column_name"],
        storage=settings.storage,
    )


def quarantine_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    return KeyedTable(
        spark,
        settings.lake_path(QUARANTINE),
        ["correction_id"],
        storage=settings.storage,
    )


def write_date_table(date_df: DataFrame, settings: Settings) -> None:
    """Overwrite the date table with one row per product, adding key columns. Discards earlier corrections."""
    spark = date_df.sparkSession
    for table_factory in (date_table, winner_table, quarantine_table):
        table_factory(spark, settings).forget()
    date_table(spark, settings).overwrite(
        with_row_keys(Folded.of(date_df).once_per_id()).unfold()
    )


def apply_corrections(corrections: DataFrame, settings: Settings) -> DataFrame:
    """Upsert corrections into the stored date table and return the valid ones.

    Key columns are recomputed from the corrected cells, so a product may move to another partition. The latest
    correction takes precedence, even across calls, and invalid ones are deduplicated and quarantined. The operation
    is therefore idempotent, and the log can be applied in arbitrary batches and in any order.
    """
    spark = corrections.sparkSession
    target = date_table(spark, settings)
    latest_table = winner_table(spark, settings)
    checked = corrections.withColumn(
        "reason", correction_rejection_reason(cell_columns(target.read()))
    )
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    invalid = checked.filter(F.col("reason").isNotNull())

    def upsert_valid() -> None:
        updates = get_latest_corrections(valid)
        latest_table.update(
            valid,
            lambda stored: (
                updates
                if stored is None
                else get_latest_corrections(stored.unionByName(updates))
            ),
        )
        latest_df = latest_table.rows_of(valid)
        target.update(
            valid,
            lambda stored: with_row_keys(
                build_corrected_rows(Folded.of(stored), latest_df)
            ).unfold(),
        )

    run_concurrently(
        spark,
        upsert_valid,
        lambda: quarantine_table(spark, settings).upsert(invalid.distinct()),
    )
    return valid
