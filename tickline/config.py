"""Shared configuration for all pipeline stages, loaded from a TOML file and `name=value` overrides."""

import tomllib
from collections.abc import Iterable
from dataclasses import dataclass, field, fields
from fractions import Fraction
from pathlib import Path
from typing import Any

from pyspark.sql import Column

from tickline.functions.clock import MINUTES_PER_DAY, Clock
from tickline.operators.missing import FILL_VALUE
from tickline.operators.packing import WIDE_MAX_LENGTH, sequence_table_name
from tickline.sources.files import join
from tickline.sources.lake import Storage

_MIN_VALUES = {
    1: ("minutes_per_tick", "max_length", "partition_days"),
    0: ("event_files", "enriched_files", "sequence_files"),
}


class BadSettings(ValueError):
    """Raised when settings are missing, unknown or invalid. The message lists the offending settings."""


@dataclass(frozen=True)
class Settings:
    """See `conf/example.toml` for what each setting does."""

    raw_dir: str = ""
    lake_dir: str = ""
    sequence_dir: str = ""
    reports_dir: str = ""
    format: str = "parquet"
    codec: str = "zstd"
    skip_corrupt_files: bool = False
    fill_word: str = FILL_VALUE
    decimal_ticks: bool = False
    minutes_per_tick: int = 6
    max_length: int = WIDE_MAX_LENGTH
    event_files: int = 0
    enriched_files: int = 0
    sequence_files: int = 0
    partition_days: int = 7
    experiment: str = "default"
    run_name: str = "ingest"
    tags: dict = field(default_factory=dict)
    spark: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        errors = [
            f"{setting.name} must be of type {setting.type.__name__}"
            for setting in fields(self)
            if type(getattr(self, setting.name)) is not setting.type
        ]
        errors += [
            f"{name} must be at least {min_value}"
            for min_value, names in _MIN_VALUES.items()
            for name in names
            if isinstance(getattr(self, name), int) and getattr(self, name) < min_value
        ]
        if errors:
            raise BadSettings("; ".join(errors))

    @classmethod
    def load(cls, path: str | None = None, overrides: Iterable[str] = ()) -> "Settings":
        """Read a file, then apply overrides such as `max_length=64`, `tags.site=north` or `spark.master=local`."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        field_types = {setting.name: setting.type for setting in fields(cls)}
        for override in overrides:
            name, separator, raw_value = override.partition("=")
            section, _, key = name.partition(".")
            if not separator:
                raise BadSettings(f"An override must read name=value, not {override}")
            if key and field_types.get(section) is dict:
                config.setdefault(section, {})[
                    name if section == "spark" else key
                ] = raw_value
            else:
                config[name] = (
                    raw_value
                    if field_types.get(name) is str
                    else parse_toml_value(raw_value)
                )
        if unknown := sorted(set(config) - set(field_types)):
            raise BadSettings(f"Unknown settings: {', '.join(unknown)}")
        return cls(**config)

    def require(self, *names: str) -> None:
        if missing := [name for name in names if not getattr(self, name)]:
            raise BadSettings(f"Missing settings: {', '.join(missing)}")

    @property
    def storage(self) -> Storage:
        return Storage(self.format, self.codec, self.skip_corrupt_files)

    @property
    def clock(self) -> Clock:
        return Clock(Fraction(self.minutes_per_tick, 100 if self.decimal_ticks else 1))

    def period(self, tick: Column) -> Column:
        """Return the partition value for a tick in incrementally updated tables."""
        return self.clock.period_index(tick, self.partition_days * MINUTES_PER_DAY)

    def lake_path(self, table: str) -> str:
        self.require("lake_dir")
        return join(self.lake_dir, table)

    @property
    def events_path(self) -> str:
        return self.lake_path("events_long")

    @property
    def enriched_path(self) -> str:
        return self._sequence_path("events_long_enriched")

    @property
    def sequences_path(self) -> str:
        return self._sequence_path(sequence_table_name(self.max_length))

    @property
    def reports_path(self) -> str:
        return self.reports_dir or self.lake_path("reports")

    def _sequence_path(self, table: str) -> str:
        return (
            join(self.sequence_dir, table)
            if self.sequence_dir
            else self.lake_path(table)
        )


def parse_toml_value(raw_value: str) -> Any:
    """Parse a TOML value such as a number or boolean, falling back to the raw string."""
    try:
        return tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return raw_value
