"""Audits of the typed wide tables, the data lake, and candidate sequence lengths."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.expressions import array_of, constant_array, quoted
from tickline.functions.stations import Station, group_columns_by_station
from tickline.operators.keys import product_keys, join_keys
from tickline.operators.missing import null_map
from tickline.operators.packing import build_heads_from_dates, reading_tokens
from tickline.operators.wide import Folded, string_columns
from tickline.parallel import run_concurrently
from tickline.sources.lake import LAKE_PARTITIONS
from tickline.sources.tables import CATEGORICAL, DATE, create_small_dataframe
from tickline.sources.workspace import materialize_all


def build_keyed_null_map(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the null map the tables would have in the lake, with `raw_null_count` from before the categorical fill.

    Only ids are joined with the keys, so the wide rows are counted without being shuffled.
    """
    raw_null_map, keys = materialize_all(null_map(tables), product_keys(tables[DATE]))
    key_tables = {
        dataset: join_keys(table.select("id"), keys).drop("id")
        for dataset, table in tables.items()
    }
    filled_columns = constant_array(string_columns(tables[CATEGORICAL]), "string")
    is_filled = (F.col("dataset") == CATEGORICAL) & F.array_contains(
        filled_columns, F.col("column_name")
    )
    return (
        raw_null_map.unionByName(null_map(key_tables))
        .withColumn("raw_null_count", F.col("null_count"))
        .withColumns(
            {
                name: F.when(is_filled, 0).otherwise(F.col(name))
                for name in ("null_count", "null_frac")
            }
        )
    )


def summarize_partitions(lake: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, distinct products and share of dataset rows for every partition of the lake tables."""
    projections = [
        table.select(F.lit(dataset).alias("dataset"), *LAKE_PARTITIONS, "id")
        for dataset, table in lake.items()
    ]
    return (
        reduce(DataFrame.unionByName, projections)
        .groupBy("dataset", *LAKE_PARTITIONS)
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("products"))
        .withColumn(
            "row_share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("dataset")),
        )
    )


def find_inconsistent_ids(
    numeric: DataFrame, categorical: DataFrame, date: DataFrame
) -> DataFrame:
    """Find ids that don't appear exactly once in each table, or that have measurements at stations without a tick."""
    stations = list(group_columns_by_station(numeric.columns))
    projections = [
        numeric.select(
            "id",
            F.lit(1).alias("rows_numeric"),
            _non_null_station_indices(numeric, stations).alias("measured"),
        ),
        categorical.select("id", F.lit(1).alias("rows_categorical")),
        date.select(
            "id",
            F.lit(1).alias("rows_date"),
            _non_null_station_indices(date, stations).alias("dated"),
        ),
    ]
    count_columns = ["rows_numeric", "rows_categorical", "rows_date"]
    measured_stations, dated_stations = (
        F.coalesce(F.first(name, ignorenulls=True), F.array())
        for name in ("measured", "dated")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), projections)
        .groupBy("id")
        .agg(
            *(F.count(name).alias(name) for name in count_columns),
            F.size(F.array_except(measured_stations, dated_stations)).alias(
                "undated_stations"
            ),
        )
        .filter(
            (F.least(*count_columns) != 1)
            | (F.greatest(*count_columns) != 1)
            | (F.col("undated_stations") > 0)
        )
    )


def _non_null_station_indices(table: DataFrame, stations: Sequence[Station]) -> Column:
    """Return the indices of the `stations` for which a row has at least one non-null value."""
    columns_by_station = group_columns_by_station(table.columns)
    index_exprs = (
        f"if(coalesce({', '.join(map(quoted, columns_by_station[station]))}) IS NULL, NULL, {index})"
        for index, station in enumerate(stations)
        if station in columns_by_station
    )
    return F.array_compact(array_of(index_exprs, "int"))


def duplicate_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each column to the first identical column in its table, with the size of its duplicate group."""
    spark = next(iter(tables.values())).sparkSession
    groups_by_table = run_concurrently(
        spark, *(partial(identical_columns, table) for table in tables.values())
    )
    rows = [
        (dataset, name, group[0], len(group))
        for dataset, groups in zip(tables, groups_by_table, strict=True)
        for group in groups
        for name in group
    ]
    return create_small_dataframe(
        spark,
        rows,
        "dataset string, column_name string, representative string, group_size int",
    )


def identical_columns(table: DataFrame, fingerprint_bits: int = 22) -> list[list[str]]:
    """Group the columns of a table that have identical values in every row.

    One scan fingerprints each column by summing hashes of id and value, truncated to avoid overflow. Columns that
    share a fingerprint are verified row by row against the first, so a collision only costs an extra scan.
    """
    folded = Folded.of(table)
    truncated_hash = F.shiftright(F.xxhash64("id", "cell"), 64 - fingerprint_bits)
    non_null_cells = folded.melt().filter(F.col("cell").isNotNull())
    fingerprints = dict(
        non_null_cells.groupBy("position").agg(F.sum(truncated_hash)).collect()
    )
    by_fingerprint: dict[int | None, list[str]] = {}
    for position, name in enumerate(folded.names):
        by_fingerprint.setdefault(fingerprints.get(position), []).append(name)

    groups, candidates = [], list(by_fingerprint.values())
    while pairs := [(first, name) for first, *others in candidates for name in others]:
        mismatch_exprs = (
            f"count_if(NOT {quoted(first)} <=> {quoted(name)})" for first, name in pairs
        )
        mismatch_counts = table.agg(array_of(mismatch_exprs, "bigint")).first()[0]
        mismatched_columns = {
            name
            for (_, name), count in zip(pairs, mismatch_counts, strict=True)
            if count
        }
        groups += [
            [name for name in group if name not in mismatched_columns]
            for group in candidates
        ]
        candidates = [
            remaining
            for group in candidates
            if (remaining := [name for name in group if name in mismatched_columns])
        ]
    return groups + candidates


def truncation_sweep(
    date: DataFrame, lengths: Sequence[int] = (32, 64, 128, 256)
) -> DataFrame:
    """Report the truncation, padding and number of distinct paths for each candidate sequence length."""
    max_length = F.col("max_length")
    original_length = F.col("length_orig")
    per_path = (
        build_heads_from_dates(date, max(lengths))
        .groupBy(reading_tokens("head").alias("tokens"), original_length)
        .agg(F.count("*").alias("products"))
        .withColumn("max_length", F.explode(constant_array(lengths, "int")))
        .groupBy(max_length, F.slice("tokens", 1, max_length))
        .agg(
            F.sum("products").alias("sequences"),
            F.sum(F.when(original_length > max_length, F.col("products"))).alias(
                "truncated"
            ),
            F.sum(
                F.greatest(original_length - max_length, F.lit(0)) * F.col("products")
            ).alias("events_dropped"),
            F.sum(
                F.greatest(max_length - original_length, F.lit(0)) * F.col("products")
            ).alias("unused"),
        )
    )
    per_length = per_path.groupBy(max_length).agg(
        *(
            F.sum(name).alias(name)
            for name in ("sequences", "truncated", "events_dropped")
        ),
        (F.sum("unused") / (max_length * F.sum("sequences"))).alias("padding_frac"),
        F.count("*").alias("distinct_paths"),
    )
    candidates = create_small_dataframe(
        date.sparkSession, [(candidate,) for candidate in lengths], "max_length int"
    )
    return candidates.join(per_length, "max_length", "left").fillna(0)
