"""Plant time, measured in integer ticks since tick 0, with no calendar or time zone."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickline.functions.expressions import div, floor_div

# Durations in minutes.
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# Start hour of each of the three shifts.
EARLY_SHIFT_START_HOUR = 6
LATE_SHIFT_START_HOUR = 14
NIGHT_SHIFT_START_HOUR = 22


@dataclass(frozen=True)
class Clock:
    """Converts ticks to minutes and periods. Periods use integer arithmetic, so boundaries are exact.

    An unset station clock produces negative ticks. The `*_index` methods use floor division, so periods
    have equal length across zero. `hour_of_day` and `day_of_week` truncate toward zero and preserve the
    sign, which makes negative ticks easy to detect.
    """

    minutes_per_tick: int | Fraction = 6

    def __post_init__(self) -> None:
        if self.minutes_per_tick <= 0:
            raise ValueError(
                f"minutes_per_tick must be positive, not {self.minutes_per_tick}"
            )

    def minutes(self, ticks: Column) -> Column:
        """Convert a duration in ticks to minutes."""
        rate = Fraction(self.minutes_per_tick)
        scaled = ticks.cast("double") * float(rate.numerator)
        return scaled if rate.denominator == 1 else scaled / rate.denominator

    def ticks(self, minutes: int) -> int:
        """Convert minutes to ticks. Raise `ValueError` if the result is not an integer."""
        n_ticks = minutes / Fraction(self.minutes_per_tick)
        if n_ticks.denominator != 1:
            raise ValueError(
                f"{minutes} minutes are no whole number of {self.minutes_per_tick}-minute ticks"
            )
        return n_ticks.numerator

    def period_index(self, tick: Column, period_minutes: int) -> Column:
        return floor_div(*self._in_periods(tick, period_minutes))

    def hour_index(self, tick: Column) -> Column:
        return self.period_index(tick, MINUTES_PER_HOUR)

    def day_index(self, tick: Column) -> Column:
        return self.period_index(tick, MINUTES_PER_DAY)

    def week_index(self, tick: Column) -> Column:
        return self.period_index(tick, MINUTES_PER_WEEK)

    def hour_of_day(self, tick: Column) -> Column:
        return (div(*self._in_periods(tick, MINUTES_PER_HOUR)) % 24).cast("int")

    def day_of_week(self, tick: Column) -> Column:
        return (div(*self._in_periods(tick, MINUTES_PER_DAY)) % 7).cast("int")

    def shift_start(self, tick: Column) -> Column:
        """Return the first tick of the eight-hour shift containing `tick`."""
        return tick - F.pmod(
            tick - self.ticks(EARLY_SHIFT_START_HOUR * MINUTES_PER_HOUR),
            F.lit(self.ticks(8 * MINUTES_PER_HOUR)),
        )

    def _in_periods(self, tick: Column, period_minutes: int) -> tuple[Column, int]:
        rate = Fraction(self.minutes_per_tick) / period_minutes
        return tick if rate.numerator == 1 else tick * rate.numerator, rate.denominator


PLANT_CLOCK = Clock()


def shift_name(hour: Column) -> Column:
    """Map an hour of the day to its shift: `early`, `late` or `night`."""
    return (
        F.when(hour.between(EARLY_SHIFT_START_HOUR, LATE_SHIFT_START_HOUR - 1), "early")
        .when(hour.between(LATE_SHIFT_START_HOUR, NIGHT_SHIFT_START_HOUR - 1), "late")
        .otherwise("night")
    )
