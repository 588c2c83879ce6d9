"""Audit archived CSV exports for data that a permissive read would silently skip, pad or lose."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.cells import (
    DECIMAL_TICK,
    WITH_DECIMALS,
    in_hundredths,
    parse_double,
    parse_integer,
)
from tickline.functions.expressions import constant_array
from tickline.functions.stations import (
    LAX_DATE_COLUMN_PATTERN,
    STRICT_DATE_COLUMN_PATTERN,
)
from tickline.sources.archive import (
    parse_archived_cells,
    summarize_archived_columns,
    parse_archived_headers,
    parse_archived_rows,
)
from tickline.sources.exports import RESPONSE
from tickline.sources.tables import DATASETS, DATE, NUMERIC


def check_delivery_status(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report per delivery and dataset whether the file is `missing` or its header is `ok`, `reordered` or `changed`.

    The header of the file with the lowest `file_id` is compared with that of the dataset's first delivery.
    """
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    delivered = (
        parse_archived_headers(files)
        .join(line_counts, "file_id", "left")
        .groupBy("delivery", "dataset")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.min_by("names", "file_id").alias("names"),
        )
        .withColumn(
            "baseline",
            F.first("names").over(Window.partitionBy("dataset").orderBy("delivery")),
        )
    )
    expected = (
        files.select("delivery")
        .distinct()
        .withColumn("dataset", F.explode(constant_array(DATASETS, "string")))
    )

    def diff_arrays(left_col: str, right_col: str) -> Column:
        return F.coalesce(F.sort_array(F.array_except(left_col, right_col)), F.array())

    status = (
        F.when(F.col("names").isNull(), "missing")
        .when(F.col("names") == F.col("baseline"), "ok")
        .when(F.size("added") + F.size("dropped") == 0, "reordered")
        .otherwise("changed")
    )
    return (
        expected.join(delivered, ["delivery", "dataset"], "left")
        .fillna(0, ["n_files", "n_lines"])
        .withColumns(
            {
                "added": diff_arrays("names", "baseline"),
                "dropped": diff_arrays("baseline", "names"),
            }
        )
        .select(
            "delivery",
            "dataset",
            "n_files",
            "n_lines",
            status.alias("status"),
            "added",
            "dropped",
        )
    )


def format_missing_files_message(status: DataFrame) -> str | None:
    """Return a message listing the missing files in a `check_delivery_status` result, or None if there are none."""
    missing = sorted(
        status.filter("status = 'missing'").select("delivery", "dataset").collect()
    )
    names = ", ".join(
        f"{dataset} of delivery {delivery}" for delivery, dataset in missing
    )
    return f"Missing export files: {names}" if missing else None


def build_date_column_catalog(files: DataFrame) -> DataFrame:
    """Match date column names against both patterns. Lax-only matches count towards the keys but produce no events."""
    name = F.col("column_name")
    strict, lax = (
        rf"\A{pattern}\z"
        for pattern in (STRICT_DATE_COLUMN_PATTERN, LAX_DATE_COLUMN_PATTERN)
    )
    return summarize_archived_columns(files.filter(F.col("dataset") == DATE)).select(
        name,
        name.rlike(strict).alias("is_strict"),
        name.rlike(lax).alias("is_lax"),
        F.regexp_extract(name, lax, 1).try_cast("int").alias("line"),
        F.regexp_extract(name, lax, 2).try_cast("int").alias("station"),
        "n_files",
    )


def bad_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return malformed lines with the first `reason` that applies: `empty`, `header`, `short`, `long` or `no_id`."""
    n_cells = F.col("n_cells")
    expected = F.col("expected_cells")
    reason = (
        F.when(n_cells == 0, "empty")
        .when(F.col("cells") == F.col("names"), "header")
        .when(n_cells < expected, "short")
        .when(n_cells > expected, "long")
        .when(F.col("id").isNull(), "no_id")
    )
    rows_with_counts = parse_archived_rows(files, lines).withColumns(
        {
            "n_cells": F.when(F.col("line_text") == "", 0).otherwise(F.size("cells")),
            "expected_cells": F.size("names"),
        }
    )
    # Filter via explode: Spark would push a predicate on the reason below the split and re-split each line per condition.
    exploded_reason = F.explode(F.array_compact(F.array(reason))).alias("reason")
    return rows_with_counts.select(
        "line_id", "file_id", exploded_reason, n_cells, expected, "line_text"
    )


def count_cast_failures(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the non-empty cells that become null when cast, per numeric and date column."""
    files = files.filter(F.col("dataset").isin(NUMERIC, DATE))
    cell = F.col("cell")
    cast_failed = (
        F.when(F.col("column_name") == RESPONSE, parse_integer(cell, "int").isNull())
        .when(F.col("dataset") == NUMERIC, parse_double(cell).isNull())
        .otherwise(parse_integer(cell).isNull())
    )
    counts = (
        parse_archived_cells(files, lines)
        .withColumn("is_lost", cast_failed)
        .groupBy("dataset", "column_name")
        .agg(
            F.count("*").alias("non_empty"),
            F.count_if("is_lost").alias("lost"),
            F.count_if(F.col("is_lost") & cell.rlike(WITH_DECIMALS)).alias(
                "lost_decimals"
            ),
        )
    )
    return (
        summarize_archived_columns(files)
        .drop("n_files")
        .join(counts, ["dataset", "column_name"], "left")
        .withColumn("lost_frac", F.try_divide("lost", "non_empty"))
        .fillna(0)
    )


def parse_fixed_point_events(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse `id, line, station, tick` from the date files, with ticks in hundredths to preserve decimals."""
    stations = (
        build_date_column_catalog(files)
        .filter("is_strict")
        .select("column_name", "line", "station")
    )
    cells = parse_archived_cells(files.filter(F.col("dataset") == DATE), lines).filter(
        F.col("cell").rlike(DECIMAL_TICK)
    )
    tick = in_hundredths(F.col("cell")).alias("tick")
    return cells.join(stations, "column_name").select("id", "line", "station", tick)
