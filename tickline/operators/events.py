"""Unpivot wide date rows into events. Each non-null cell of a date column is one event at that tick.

A product's events are ordered by tick, line and station. A `reading` is a struct of these three fields,
so sorting an array of readings puts it in event order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.expressions import (
    array_of,
    columns_to_array,
    constant_array,
    div,
    quoted,
)
from tickline.functions.stations import (
    DATE_COLUMN_PATTERN,
    Station,
    group_columns_by_station,
    parse_date_column_stations,
    station_array,
)
from tickline.operators.timeline import Timeline
from tickline.operators.wide import Folded
from tickline.sources.workspace import materialize

EVENT_ORDER = ("tick", "line", "station")
RANKED_COLUMNS = ("id", "line", "station", "tick", "rank")

EVENTS_PER_BLOCK = 100_000


def date_columns(date_df: DataFrame) -> list[str]:
    return [
        name
        for name, station in zip(
            date_df.columns, parse_date_column_stations(date_df.columns), strict=True
        )
        if station
    ]


def fold_dates(date_df: DataFrame) -> Folded:
    """Select `id` from a wide table and pack its date columns into the `cells` array."""
    date_cols = date_columns(date_df)
    return Folded(
        date_df.select("id", columns_to_array(date_cols, "bigint").alias("cells")),
        date_cols,
    )


def sorted_readings(folded_dates: Folded) -> Column:
    """Return a row's non-null ticks as an array of readings sorted in event order."""
    stations = parse_date_column_stations(folded_dates.names)
    readings = F.arrays_zip(
        F.col("cells").alias("tick"),
        constant_array((s.line for s in stations), "int").alias("line"),
        constant_array((s.station for s in stations), "int").alias("station"),
    )
    return F.sort_array(F.filter(readings, lambda reading: reading["tick"].isNotNull()))


def get_product_readings(date_df: DataFrame) -> DataFrame:
    """Return `id, copies, readings` per product with events. Rows sharing an id must be exact duplicates.

    A product has at most one reading per column, so readings are sorted within the row to avoid shuffling events.
    """
    folded_dates = fold_dates(date_df)
    return (
        folded_dates.rows.groupBy("id")
        .agg(F.count("*").alias("copies"), F.first("cells").alias("cells"))
        .filter(F.array_max("cells").isNotNull())
        .select("id", "copies", sorted_readings(folded_dates).alias("readings"))
    )


def first_ticks(date_df: DataFrame) -> tuple[DataFrame, list[Station]]:
    """Return `id, first_ticks` (earliest tick or null per station), deduplicated by id, and the matching station list."""
    cols_by_station = group_columns_by_station(
        date_columns(date_df), DATE_COLUMN_PATTERN
    )
    min_ticks = array_of(
        (
            f"least(NULL, {', '.join(map(quoted, cols))})"
            for cols in cols_by_station.values()
        ),
        "bigint",
    )
    return date_df.select("id", min_ticks.alias("first_ticks")).dropDuplicates(
        ["id"]
    ), list(cols_by_station)


def visited_tokens(stations: list[Station]) -> Column:
    """Return the tokens of the stations whose `first_ticks` element is non-null."""
    tokens = constant_array((station.token for station in stations), "int")
    return F.array_compact(
        F.zip_with(
            "first_ticks", tokens, lambda tick, token: F.when(tick.isNotNull(), token)
        )
    )


def explode_station_passes(
    df: DataFrame, stations: Sequence[Station | None], ticks_col: str = "first_ticks"
) -> DataFrame:
    """Explode an array of ticks into one row with `position, line, station, tick` per non-null element."""
    other_cols = [name for name in df.columns if name != ticks_col]
    location = station_array(stations)[F.col("position")]
    return (
        df.select(*other_cols, F.posexplode_outer(ticks_col).alias("position", "tick"))
        .filter(F.col("tick").isNotNull() & location.isNotNull())
        .select(
            *other_cols,
            "position",
            location["line"].alias("line"),
            location["station"].alias("station"),
            "tick",
        )
    )


def melt_events(dates: Folded, pattern: str = DATE_COLUMN_PATTERN) -> DataFrame:
    """Unpivot all rows into `id, line, station, tick` events in one scan, ignoring columns that don't match `pattern`."""
    return explode_station_passes(
        dates.rows.select("id", "cells"),
        parse_date_column_stations(dates.names, pattern),
        "cells",
    ).drop("position")


def rank_events(
    events_df: DataFrame, block_events: int = EVENTS_PER_BLOCK
) -> DataFrame:
    """Rank each id's events starting at 1. Identical events get consecutive ranks.

    Identical events are aggregated to counts before the sort and exploded afterwards, so duplicate events
    and rows add no sorting cost.
    """
    event_counts_df = materialize(
        events_df.groupBy("id", *EVENT_ORDER).agg(F.count("*").alias("copies"))
    )
    cumulative_df = Timeline.fit(event_counts_df, "id", EVENT_ORDER).with_total(
        event_counts_df, "so_far", F.col("copies")
    )
    runs_df = cumulative_df.select(
        "id",
        (F.col("so_far") - F.col("copies")).alias("start"),
        "copies",
        F.array(F.struct(*EVENT_ORDER)).alias("readings"),
    )
    return _explode_runs(runs_df, block_events).select(*RANKED_COLUMNS)


def rank_date_rows(
    date_df: DataFrame,
    block_events: int = EVENTS_PER_BLOCK,
    with_previous: bool = False,
) -> DataFrame:
    """Rank events directly from a wide table. Rows sharing an id must be exact duplicates.

    Equivalent to `melt_events` followed by `rank_events`, but much cheaper.
    `with_previous` adds `prev_tick` and `prev_station` from the preceding event.
    """
    events_df = _explode_runs(
        get_product_readings(date_df).withColumn("start", F.lit(0).cast("long")),
        block_events,
    )
    prev_reading = F.when(
        F.col("position") > 0,
        F.col("readings")[div(F.col("position") - 1, F.col("copies"))],
    )
    prev_cols = (
        [prev_reading[name].alias(f"prev_{name}") for name in ("tick", "station")]
        if with_previous
        else []
    )
    return events_df.select(*RANKED_COLUMNS, *prev_cols)


def _explode_runs(runs_df: DataFrame, block_events: int) -> DataFrame:
    """Explode run-length encoded rows into ranked events.

    A run begins at offset `start` and repeats each of its `readings` `copies` times. The output is clustered
    by id and sorted by rank. Only ids with more than `block_events` events are split across tasks.
    """
    start, block = F.col("start"), F.col("block")
    last_position = start + F.size("readings") * F.col("copies") - 1
    positions = F.sequence(
        F.greatest(start, block * block_events),
        F.least(last_position, (block + 1) * block_events - 1),
    )
    reading = F.col("readings")[div(F.col("position") - start, F.col("copies"))]
    return (
        runs_df.withColumn(
            "block",
            F.explode(
                F.sequence(div(start, block_events), div(last_position, block_events))
            ),
        )
        .repartition("id", "block")
        .sortWithinPartitions("id", "block", "start")
        .withColumn("position", F.explode(positions))
        .withColumns(
            {name: reading[name] for name in EVENT_ORDER}
            | {"rank": (F.col("position") + 1).cast("int")}
        )
    )
