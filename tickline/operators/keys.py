"""Product keys: a summary of the stations a product visited, parsed from the names of its non-null date columns.

`line_key` is the lowest line number, `station_first` and `station_last` are the lowest and highest station
numbers, and `n_events` is the tick count. Ordering uses the numbers in the column names, not event time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.stations import (
    DATE_COLUMN_PATTERN,
    parse_date_column_stations,
    station_array,
)
from tickline.operators.events import fold_dates
from tickline.operators.wide import KEY_COLUMNS, Folded


def product_keys(date_df: DataFrame) -> DataFrame:
    """Return one row of keys per id from a wide table. Rows sharing an id must be exact duplicates."""
    return _keys(fold_dates(date_df), DATE_COLUMN_PATTERN, F.max("n_events"))


def aggregate_product_keys(
    folded_dates: Folded, pattern: str = DATE_COLUMN_PATTERN
) -> DataFrame:
    """Return one row of keys per id, aggregated over all its rows, including duplicates."""
    return _keys(folded_dates, pattern, F.sum("n_events"))


def with_row_keys(folded_dates: Folded, pattern: str = DATE_COLUMN_PATTERN) -> Folded:
    """Compute key columns from each row's own cells without a shuffle, overwriting any existing keys."""
    stations = station_array(parse_date_column_stations(folded_dates.names, pattern))
    visited_stations = F.array_compact(
        F.zip_with(
            "cells", stations, lambda tick, station: F.when(tick.isNotNull(), station)
        )
    )
    key_exprs = [
        F.array_min("places.line"),
        F.array_min("places.station"),
        F.array_max("places.station"),
        F.size("places"),
    ]
    keyed_df = folded_dates.rows.withColumn("places", visited_stations).withColumns(
        dict(zip(KEY_COLUMNS, key_exprs, strict=True))
    )
    return folded_dates.with_rows(keyed_df.drop("places"))


def merge_keys(a_df: DataFrame, b_df: DataFrame) -> DataFrame:
    """Merge keys derived from different columns or rows. `in_a` and `in_b` flag which inputs contain the id."""
    a_df, b_df = (
        df.select("id", F.struct(*KEY_COLUMNS).alias(name))
        for name, df in (("a", a_df), ("b", b_df))
    )
    return a_df.join(b_df, "id", "full").select(
        "id",
        F.least("a.line_key", "b.line_key").alias("line_key"),
        F.least("a.station_first", "b.station_first").alias("station_first"),
        F.greatest("a.station_last", "b.station_last").alias("station_last"),
        (F.zeroifnull("a.n_events") + F.zeroifnull("b.n_events")).alias("n_events"),
        F.col("a").isNotNull().alias("in_a"),
        F.col("b").isNotNull().alias("in_b"),
    )


def join_keys(df: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    """Left join product keys on id, preserving the row count. Keys are null for ids with no date row.

    When the keys are read from a table, AQE can split the join partitions of skewed ids.
    """
    return df.join(stored_keys_df.select("id", *KEY_COLUMNS), "id", "left")


def compute_key_coverage(keys_df: DataFrame) -> DataFrame:
    """Return a single row with the counts `ids_total` and `ids_with_events`."""
    return keys_df.agg(
        F.count("*").alias("ids_total"),
        F.count_if(F.col("n_events") > 0).alias("ids_with_events"),
    )


def _keys(folded_dates: Folded, pattern: str, n_events_agg: Column) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("line_key", "station_first"))
    other_aggs = F.max("station_last").alias("station_last"), n_events_agg.cast(
        "int"
    ).alias("n_events")
    return (
        with_row_keys(folded_dates, pattern)
        .rows.groupBy("id")
        .agg(*min_aggs, *other_aggs)
    )
