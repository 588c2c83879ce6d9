"""Data quality audits of the archived CSV exports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickline.analytics import export_audit
from tickline.operators.events import rank_events
from tickline.sources.files import join
from tickline.sources.lake import PARQUET
from tickline.sources.tables import EXPORT_FILES, EXPORT_LINES, load
from tickline.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def check_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for missing files and schema drift. All missing files are logged in a single warning.

    One row per delivery and dataset: `delivery, dataset, n_files, n_lines, status, added, dropped`. Headers are
    compared with the dataset's first delivery; `added` and `dropped` list the columns that differ.
    """
    status = materialize(
        export_audit.check_delivery_status(*_load_archive(spark, data_dir))
    )
    if message := export_audit.format_missing_files_message(status):
        log.warning(message)
    return status


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each date column's line and station, and whether it matches the strict and lax naming patterns.

    One row per column name in any date header: `column_name, is_strict, is_lax, line, station, n_files`. A column
    that matches only the lax pattern contributes to product keys but produces no events.
    """
    return export_audit.build_date_column_catalog(load(spark, data_dir, EXPORT_FILES))


def csv_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the malformed lines that a permissive read would pad, truncate or leave without an Id.

    One row per malformed line: `line_id, file_id, reason, n_cells, expected_cells`. The `quarantine/bad_lines` table
    also stores the raw text.
    """
    path = join(resolve_output_dir(spark, out_dir, "bad_lines"), "quarantine/bad_lines")
    return PARQUET.write(
        export_audit.bad_lines(*_load_archive(spark, data_dir)), path
    ).drop("line_text")


def csv_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty values in each column that become null when cast.

    One row per numeric or date column: `dataset, column_name, non_empty, lost, lost_decimals, lost_frac`. Enable the
    `decimal_ticks` setting if `lost_decimals` is high for date columns.
    """
    return export_audit.count_cast_failures(*_load_archive(spark, data_dir))


def decimal_tick_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked events in hundredths of a tick, preserving fractional date values.

    One row per event: `id, line, station, tick, rank`. Duplicate CSV lines produce duplicate events.
    """
    return rank_events(
        export_audit.parse_fixed_point_events(*_load_archive(spark, data_dir))
    )


def _load_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, EXPORT_FILES), load(spark, data_dir, EXPORT_LINES)
