"""Measurements from the numeric table in long format, joined to ticks from the date table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array, is_finite
from tickline.functions.stations import Station, station_of
from tickline.operators.events import first_ticks
from tickline.operators.joins import force_sort_merge_join
from tickline.operators.wide import Folded
from tickline.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Measurements:
    """One row per product, with all its measurements in the `cells` array.

    In long format, a measurement column is identified by its array index, `sensor`. Names are restored at the end.
    """

    products: DataFrame
    names: list[str]

    @classmethod
    def of(cls, numeric_df: DataFrame) -> "Measurements":
        """Build from a wide table, deduplicating by id. Rows sharing an id must be exact duplicates."""
        folded = (
            Folded.of(numeric_df)
            .with_cells(F.col("cells").cast("array<double>"))
            .once_per_id()
        )
        return cls(folded.rows, folded.names)

    def cells(self) -> DataFrame:
        """Unpivot to one row per product and `sensor`. The `reading` may be null, NaN or infinite."""
        return (
            Folded(self.products, self.names)
            .melt()
            .withColumnsRenamed({"position": "sensor", "cell": "reading"})
        )

    def readings(self) -> DataFrame:
        """Return the cells that have a finite reading."""
        return self.cells().filter(is_finite(F.col("reading")))

    def dated_cells(self, date_df: DataFrame) -> DataFrame:
        """Return `id, sensor, reading, tick`, using the product's earliest tick at the sensor's station (null if none)."""
        ticks_df, stations = first_ticks(date_df)
        joined = Measurements(
            self.products.join(force_sort_merge_join(ticks_df), "id", "left"),
            self.names,
        )
        tick = F.get("first_ticks", self.station_positions(stations)[F.col("sensor")])
        return joined.cells().select("id", "sensor", "reading", tick.alias("tick"))

    def dated_readings(self, date_df: DataFrame) -> DataFrame:
        """Return the cells that have a finite reading and a non-null tick."""
        return self.dated_cells(date_df).filter(
            is_finite(F.col("reading")) & F.col("tick").isNotNull()
        )

    def dated_passes(self, date_df: DataFrame) -> tuple[DataFrame, list[list[int]]]:
        """Return `place, tick, id, readings` per product and visited measuring station, plus each station's sensors.

        A station's sensors share a tick, so this holds the data of `dated_readings` in several times fewer rows.
        """
        ticks_df, stations = first_ticks(date_df)
        locations = [station_of(name) for name in self.names]
        sensors_by_station = [
            [i for i, location in enumerate(locations) if location == station]
            for station in stations
        ]
        sensor_indices = F.get(
            constant_array(sensors_by_station, "array<int>"), F.col("place")
        )
        passes_df = (
            self.products.join(force_sort_merge_join(ticks_df), "id")
            .select(
                "id", "cells", F.posexplode_outer("first_ticks").alias("place", "tick")
            )
            .filter(F.col("tick").isNotNull() & (F.size(sensor_indices) > 0))
            .select(
                "place",
                "tick",
                "id",
                F.transform(
                    sensor_indices, lambda sensor: F.col("cells")[sensor]
                ).alias("readings"),
            )
        )
        return passes_df, sensors_by_station

    def station_positions(self, stations: list[Station]) -> Column:
        """Return an array mapping each sensor to its station's index in `stations`, or null if it isn't listed."""
        positions = {station: position for position, station in enumerate(stations)}
        return constant_array(
            (positions.get(station_of(name)) for name in self.names), "int"
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the `sensor` index with its `column_name`."""
        column_name = constant_array(self.names, "string")[F.col("sensor")]
        return df.withColumn("sensor", column_name).withColumnRenamed(
            "sensor", "column_name"
        )

    def for_every_sensor(self, per_sensor_df: DataFrame) -> DataFrame:
        """Replace `sensor` with `column_name` in a one-row-per-sensor table, adding null rows for missing sensors."""
        sensors_df = create_small_dataframe(
            per_sensor_df.sparkSession,
            enumerate(self.names),
            "sensor int, column_name string",
        )
        return sensors_df.join(per_sensor_df, "sensor", "left").drop("sensor")


def with_offset_removed(readings_df: DataFrame) -> DataFrame:
    """Split each `reading` into a per-sensor `offset` and a `residue` to limit floating-point precision loss in sums.

    The offset is the point in the sensor's range closest to zero, so subtracting it never increases a
    reading's magnitude, even when there are outliers.
    """
    closest_to_zero = F.greatest(
        F.min("reading"), F.least(F.max("reading"), F.lit(0.0))
    )
    offsets_df = readings_df.groupBy("sensor").agg(closest_to_zero.alias("offset"))
    # Safe to broadcast: there is only one offset per source column.
    return readings_df.join(F.broadcast(offsets_df), "sensor").withColumn(
        "residue", F.col("reading") - F.col("offset")
    )
