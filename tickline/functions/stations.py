"""Station identifiers, their token encoding, and patterns for parsing stations from column names."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array

TOKENS_PER_LINE = 1000

# Each pattern matches a full column name and captures the line and station. All work in both Python and Spark.
STRICT_DATE_COLUMN_PATTERN = r"L([0-9]+)_S([0-9]+)_D[0-9]+"
LAX_DATE_COLUMN_PATTERN = r"[^_]([+-]?[0-9]+)_[^_]([+-]?[0-9]+)_D[\s\S]*"
DATE_COLUMN_PATTERN = r"[Ll]([0-9]+)_[Ss]([0-9]+)_[Dd][0-9]+"
STATION_PREFIX_PATTERN = r"[Ll]([0-9]+)_[Ss]([0-9]+)_[\s\S]*"


class Station(NamedTuple):
    """A station on a production line. Station numbers are not unique across lines."""

    line: int
    station: int

    @property
    def token(self) -> int:
        return self.line * TOKENS_PER_LINE + self.station


class NoDateColumns(ValueError):
    """Raised when a table expected to contain ticks has no column matching the date column pattern."""


def station_of(name: str, rule: str = STATION_PREFIX_PATTERN) -> Station | None:
    """Parse the station from a column name, or return None if the name does not match the `rule` regex."""
    match = re.fullmatch(rule, name)
    return Station(*map(int, match.groups())) if match else None


def group_columns_by_station(
    column_names: Iterable[str], rule: str = STATION_PREFIX_PATTERN
) -> dict[Station, list[str]]:
    """Group the column names matching `rule` by station, in ascending station order."""
    columns_by_station: dict[Station, list[str]] = {}
    for name in column_names:
        if station := station_of(name, rule):
            columns_by_station.setdefault(station, []).append(name)
    return dict(sorted(columns_by_station.items()))


def parse_date_column_stations(
    column_names: Iterable[str], rule: str = DATE_COLUMN_PATTERN
) -> list[Station | None]:
    """Return each column's station, or None for non-date columns. Raise if there are no date columns."""
    stations = [station_of(name, rule) for name in column_names]
    if not any(stations):
        raise NoDateColumns(f"The table has no date column: no name matches {rule}")
    return stations


def station_array(stations: Iterable[Station | None]) -> Column:
    """Convert stations to a constant array of `(line, station)` structs."""
    return constant_array(
        (s and s._asdict() for s in stations), "struct<line:int,station:int>"
    )


def token(line: Column | str = "line", station: Column | str = "station") -> Column:
    """Encode a station as an integer. 0 is a valid token; station numbers of 1000 or more cause collisions."""
    line, station = (
        F.col(column) if isinstance(column, str) else column
        for column in (line, station)
    )
    return (line * TOKENS_PER_LINE + station).cast("int")


def format_route(tokens: Column) -> Column:
    """Format tokens as a string of decimal numbers separated by `-`."""
    return F.array_join(tokens.cast("array<string>"), "-")


def path_id(tokens: Column) -> Column:
    """Return the SHA-256 hex digest that identifies a token sequence."""
    return F.sha2(format_route(tokens), 256)
