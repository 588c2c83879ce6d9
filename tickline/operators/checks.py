"""Data quality checks that pipeline stages run on their own output."""

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.expressions import array_sum
from tickline.functions.stations import TOKENS_PER_LINE, parse_date_column_stations
from tickline.operators.events import EVENT_ORDER, fold_dates
from tickline.operators.feed import filter_valid_messages
from tickline.operators.packing import SEQUENCE_ARRAYS
from tickline.operators.timeline import RankBlocks, Timeline
from tickline.operators.wide import Folded
from tickline.sources.lake import SHARD
from tickline.sources.tables import create_small_dataframe


def count_cells_per_station(date_table: Folded) -> DataFrame:
    """Sum per-column non-null counts into `line, station, wide_cells` for every station in the date table's columns."""
    stations = enumerate(parse_date_column_stations(date_table.names))
    column_stations = [
        (position, *station) for position, station in stations if station
    ]
    counts = (
        date_table.melt().groupBy("position").agg(F.count("cell").alias("wide_cells"))
    )
    return (
        create_small_dataframe(
            counts.sparkSession, column_stations, "position int, line int, station int"
        )
        .join(counts, "position", "left")
        .groupBy("line", "station")
        .agg(F.zeroifnull(F.sum("wide_cells")).alias("wide_cells"))
    )


def reconcile_events(
    date_df: DataFrame, event_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare the date table's `wide_cells` with each event table's row count per station.

    `balanced` is true when all counts match.
    """
    counts = count_cells_per_station(fold_dates(date_df))
    for name, events in event_tables.items():
        station_counts = events.groupBy("line", "station").agg(F.count("*").alias(name))
        counts = counts.unionByName(station_counts, allowMissingColumns=True)
    count_cols = ["wide_cells", *event_tables]
    return (
        counts.groupBy("line", "station")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .withColumn("balanced", F.least(*count_cols) == F.greatest(*count_cols))
    )


def build_shard_inventory(
    ranked_events: DataFrame, enriched_events: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return each product's `shard`, `n_files` and row counts across three sharded tables.

    The inputs must be read directly from their files.
    """
    tables = enumerate((ranked_events, enriched_events, sequences))
    file_path_dfs = (
        df.select("id", "_metadata.file_path", F.lit(index).alias("table"))
        for index, df in tables
    )
    counts = (
        reduce(DataFrame.union, file_path_dfs)
        .groupBy("id")
        .agg(
            F.count_distinct("file_path").cast("int").alias("n_files"),
            F.count_if(F.col("table") == 0).alias("long_events"),
            F.count_if(F.col("table") == 1).alias("enriched_events"),
        )
    )
    return counts.join(sequences, "id", "left").select(
        "id", SHARD, *counts.columns[1:], "path_id", "response"
    )


def find_decreasing_ticks(ranked_events: DataFrame) -> DataFrame:
    """Return `id, rank, tick, prev_tick` for events whose tick is lower than the tick at the previous rank.

    Adjacent rows are compared within each Arrow batch, so only the first and last row of each ordered run are
    shuffled. If each id's rows are stored contiguously, that is two rows per product.
    """
    boundaries = ranked_events.select("id", "rank", "tick")
    boundaries = boundaries.mapInArrow(_extract_run_boundaries, boundaries.schema)
    return (
        RankBlocks("id")
        .with_previous(boundaries, "tick")
        .filter(F.col("tick") < F.col("prev_tick"))
    )


def _extract_run_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, ranks, ticks = (
            values.to_numpy(zero_copy_only=False) for values in batch.columns
        )
        continues_run = (
            (ids[1:] == ids[:-1])
            & (ranks[1:] == ranks[:-1] + 1)
            & (ticks[1:] >= ticks[:-1])
        )
        yield batch.filter(
            ~(np.append(False, continues_run) & np.append(continues_run, False))
        )


def find_out_of_order_events(feed: DataFrame) -> DataFrame:
    """Return feed events with an earlier event time than the previous arrival for the same product."""
    # The first two columns determine the order. The rest are included to make them required and expose their lag values.
    timeline = Timeline.fit(feed, "id", ["arrival_tick", "event_id", *EVENT_ORDER])
    return (
        timeline.ranked_once_each(filter_valid_messages(feed), "arrival_rank")
        .select(
            "event_id", "id", F.col("arrival_rank").cast("int"), "tick", "prev_tick"
        )
        .withColumn("delta_ticks", F.col("tick") - F.col("prev_tick"))
        .filter(F.col("delta_ticks") < 0)
    )


def colliding_stations(events: DataFrame) -> DataFrame:
    """Return the stations whose number overflows into the token range of a later line."""
    return (
        events.filter(F.col("station") >= TOKENS_PER_LINE)
        .select("line", "station")
        .distinct()
    )


def sequence_quality(sequences: DataFrame, max_length: int) -> DataFrame:
    """Return one row of quality metrics for a sequence table. `wrong_length` and `wrong_mask` are 0 if it is valid."""
    has_valid_length = F.least(
        *(F.size(name).eqNullSafe(max_length) for name in SEQUENCE_ARRAYS)
    )
    has_valid_mask = array_sum("mask", "int").eqNullSafe(F.col("length"))
    n_truncated = F.count_if(F.col("truncated") == 1)
    return sequences.agg(
        F.count("*").alias("sequences"),
        n_truncated.alias("truncated"),
        F.coalesce(F.try_divide(100.0 * n_truncated, F.count("*")), F.lit(0.0)).alias(
            "truncated_pct"
        ),
        F.coalesce(F.avg("length_orig"), F.lit(0.0)).alias("avg_length_orig"),
        F.count_if(~has_valid_length).alias("wrong_length"),
        F.count_if(~has_valid_mask).alias("wrong_mask"),
    )
