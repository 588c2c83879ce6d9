"""Skew-tolerant ranks, running totals and lags.

A standard window sorts all rows of a key in one task. That fails for a hot key, such as the id shared by all
gauge pieces. The two classes here produce the same results while distributing hot keys across many tasks.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickline.functions.expressions import all_of, constant_array, div
from tickline.parallel import shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 24

_SLICE = "_slice"


@dataclass(frozen=True)
class Timeline:
    """Per-key row ordering, with hot keys range-partitioned into slices of roughly equal size.

    Windows are partitioned by key and slice. Each entry in `cuts` is a row, as `(key, *order)`, that marks a slice's
    inclusive upper boundary, so even rows with the same id and tick can be split. The boundaries affect only load
    balancing; results are always exact. The key and order columns must be non-null and uniquely identify a row.

    `crowds` are heavy hitters: rows with too many duplicates for any boundary to distribute. They are
    deduplicated before the shuffle.

    The methods leave a helper column in their output so that chained calls need only one sort.
    """

    key: str
    order: tuple[str, ...]
    cuts: tuple[tuple, ...] = ()
    crowds: tuple[tuple, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, order: Sequence[str], slices: int | None = None
    ) -> "Timeline":
        """Choose fewer than `MAX_SLICES` slice boundaries from a sample of bounded size.

        The input is counted and then sampled, so pass a materialized table. It may contain duplicates and nulls.
        """
        slices = min(
            slices or SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession),
            MAX_SLICES,
        )
        fraction = min(1.0, slices * SAMPLES_PER_SLICE / max(df.count(), 1))
        sample = sorted(
            map(
                tuple,
                df.select(key, *order).sample(fraction, seed=0).dropna().collect(),
            )
        )
        step = max(SAMPLES_PER_SLICE, math.ceil(len(sample) / slices))
        bounds = {
            bound
            for _, group in groupby(sample, lambda row: row[0])
            for bound in list(group)[step::step]
        }
        heavy_hitters = (
            row for row, count in Counter(sample).items() if count > step // 2
        )
        return cls(key, tuple(order), tuple(sorted(bounds)), tuple(heavy_hitters))

    def once_each(self, df: DataFrame) -> DataFrame:
        """Return the distinct key and order values, with the lag columns from `with_previous`.

        Sorting makes duplicates adjacent, so deduplication needs no extra shuffle.
        """
        return self.with_previous(self._without_crowds(df)).filter(~self._is_copy())

    def ranked_once_each(self, df: DataFrame, output_col: str) -> DataFrame:
        """Deduplicate like `once_each` and add each row's rank using the same window."""
        ranked = self._sliced(self._without_crowds(df)).withColumn(
            output_col, F.dense_rank().over(self._window())
        )
        deduped = self.with_previous(ranked).filter(~self._is_copy())
        return self._plus_earlier_slices(
            deduped,
            output_col,
            df.select(self.key, *self.order).distinct(),
            F.count("*"),
        )

    def with_previous(self, df: DataFrame) -> DataFrame:
        """Add `prev_<column>` for each order column, null on a key's first row. `df` must include the boundary rows."""
        df = self._sliced(df)
        lags = {name: F.lag(name).over(self._window()) for name in self.order}
        if self.cuts:
            lower_bound = F.get(self._constants(self.cuts, df), F.col(_SLICE) - 1)
            same_key = lower_bound[self.key] == F.col(self.key)
            lags = {
                name: F.coalesce(lag, F.when(same_key, lower_bound[name]))
                for name, lag in lags.items()
            }
        return df.withColumns({f"prev_{name}": value for name, value in lags.items()})

    def with_total(
        self, df: DataFrame, output_col: str, value: Column | int = 1
    ) -> DataFrame:
        """Add the running total of `value`, including the current row. The default gives the row's rank."""
        df = self._sliced(df)
        total = F.sum(F.lit(value))
        totals_df = df.withColumn(
            output_col,
            total.over(self._window().rowsBetween(Window.unboundedPreceding, 0)),
        )
        return self._plus_earlier_slices(totals_df, output_col, df, total)

    def groups(self, df: DataFrame, num_partitions: int) -> GroupedData:
        """Repartition and group by key and slice, for a grouped map function. Rows within a group are unordered."""
        return (
            self._sliced(df)
            .repartition(num_partitions, *self._slice_key())
            .groupBy(*self._slice_key())
        )

    def _plus_earlier_slices(
        self, totals_df: DataFrame, total_col: str, df: DataFrame, slice_agg: Column
    ) -> DataFrame:
        """Convert per-slice running totals to per-key totals by adding `slice_agg` of all preceding slices."""
        if not self.cuts:
            return totals_df
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slices = self._sliced(df).filter(self._is_cut()).groupBy(self.key, _SLICE)
        offsets = slices.agg(F.sum(slice_agg).over(preceding_window).alias("_carried"))
        # Safe to broadcast: there are at most two rows per boundary, regardless of input size.
        return (
            totals_df.join(F.broadcast(offsets), [self.key, _SLICE], "left")
            .withColumn(total_col, F.col(total_col) + F.zeroifnull("_carried"))
            .select(totals_df.columns)
        )

    def _without_crowds(self, df: DataFrame) -> DataFrame:
        """Select the key and order columns and deduplicate heavy hitters map-side. Other rows may match the filter."""
        df = df.select(self.key, *self.order)
        if not self.crowds:
            return df
        values_by_column = zip(df.columns, zip(*self.crowds, strict=True), strict=True)
        is_heavy_hitter = all_of(
            F.col(name).isin(*values) for name, values in values_by_column
        )
        return df.filter(~is_heavy_hitter).union(df.filter(is_heavy_hitter).distinct())

    def _is_copy(self) -> Column:
        return all_of(
            F.col(name).eqNullSafe(F.col(f"prev_{name}")) for name in self.order
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key()).orderBy(*self.order)

    def _slice_key(self) -> list[str]:
        return [self.key, _SLICE] if self.cuts else [self.key]

    def _is_cut(self) -> Column:
        return F.col(self.key).isin(sorted({bound[0] for bound in self.cuts}))

    def _constants(self, bounds: Sequence[tuple], df: DataFrame) -> Column:
        names = [self.key, *self.order]
        bound_type = StructType([df.schema[name] for name in names]).simpleString()
        return constant_array(
            (dict(zip(names, bound, strict=True)) for bound in bounds), bound_type
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice index (boundaries before the row) by binary search, one bit per step. Unsplit keys get 0."""
        if not self.cuts or _SLICE in df.columns:
            return df
        sliced = df.withColumn(_SLICE, F.lit(0))
        is_split_key = self._is_cut()
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoint = F.get(
                self._constants(self.cuts[(1 << bit) - 1 :: 2 << bit], df), _SLICE
            )
            next_bit = F.when(
                is_split_key & (midpoint < F.struct(self.key, *self.order)), 1
            ).otherwise(0)
            sliced = sliced.withColumn(_SLICE, F.col(_SLICE) * 2 + next_bit)
        return sliced


@dataclass(frozen=True)
class RankBlocks:
    """A fixed-offset lag over rows that already have a gapless `rank`.

    Each key is split into blocks of consecutive ranks. The last rows of each block are replicated into the
    next, so every row's predecessors are in the same window partition.
    """

    key: str
    look_back: int = 1
    block_rows: int = 100_000

    def with_previous(self, ranked: DataFrame, *columns: str) -> DataFrame:
        """Add `prev_<column>`, lagged by `look_back` ranks. The result is grouped by key and ordered by rank."""
        window = Window.partitionBy(self.key, "_block").orderBy("rank")
        return (
            self._overlapping(ranked)
            .withColumns(
                {
                    f"prev_{name}": F.lag(name, self.look_back).over(window)
                    for name in columns
                }
            )
            .filter(F.col("_block") == self._block())
            .drop("_block")
        )

    def _overlapping(self, ranked: DataFrame) -> DataFrame:
        return ranked.withColumn(
            "_block",
            F.explode_outer(F.sequence(self._block(), self._block(self.look_back))),
        )

    def _block(self, rank_offset: int = 0) -> Column:
        return div(F.col("rank").cast("long") + (rank_offset - 1), self.block_rows)
