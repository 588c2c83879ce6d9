"""Pairwise correlations between sparse sensors, computed over the products that have both readings.

Pairs of readings are never exploded into rows. Each task computes the Gram matrix of its products' readings and
emits one partial aggregate per sensor pair. The partial aggregates are then merged by pair in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.batches import to_matrix
from tickline.functions.expressions import constant_array, snap_to_zero
from tickline.operators.components import connected_components
from tickline.operators.measurements import Measurements
from tickline.sources.tables import create_small_dataframe
from tickline.sources.workspace import materialize

_SUMMARY_SCHEMA = "a bigint, b bigint, n bigint, squares_ab double, " + ", ".join(
    f"{stat}_{side} double"
    for side in "ab"
    for stat in ("centre", "mean", "squares", "low", "high")
)


def sensor_correlations(
    measurements: Measurements, min_products: int = 30
) -> DataFrame:
    """Return `column_a, column_b, n_both, correlation` (Pearson; null if a sensor is constant on shared products)."""
    summaries = measurements.products.select("cells").mapInArrow(
        _summarize_pairs, _SUMMARY_SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    for side in "ab":
        # Each task's mean is relative to its own centre. Subtract centres first so large offsets don't cost precision.
        level = (
            F.col(f"centre_{side}")
            - F.min(f"centre_{side}").over(pair_window)
            + F.col(f"mean_{side}")
        )
        summaries = summaries.withColumn("level", level).withColumn(
            f"shift_{side}",
            F.col("level")
            - F.sum(n * F.col("level")).over(pair_window) / F.sum(n).over(pair_window),
        )

    def merge_comoments(moment_col: str, left_side: str, right_side: str) -> Column:
        return F.sum(
            F.col(moment_col)
            + n * F.col(f"shift_{left_side}") * F.col(f"shift_{right_side}")
        )

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denominator = F.sqrt(merge_comoments("squares_a", "a", "a")) * F.sqrt(
        merge_comoments("squares_b", "b", "b")
    )
    pairs = summaries.groupBy("a", "b").agg(
        F.sum(n).alias("n_both"),
        F.when(
            both_vary,
            F.try_divide(merge_comoments("squares_ab", "a", "b"), denominator),
        ).alias("r"),
    )
    names = [constant_array(measurements.names, "string")[F.col(side)] for side in "ab"]
    clamped = F.when(F.abs("r") > 1, F.signum("r")).otherwise(snap_to_zero(F.col("r")))
    return pairs.filter(F.col("n_both") >= min_products).select(
        F.least(*names).alias("column_a"),
        F.greatest(*names).alias("column_b"),
        "n_both",
        clamped.alias("correlation"),
    )


def group_correlated_sensors(
    measurements: Measurements, min_correlation: float = 0.9
) -> DataFrame:
    """Assign each sensor to its connected component in the graph of strongly correlated sensor pairs."""
    correlations = sensor_correlations(measurements)
    edges = materialize(
        correlations.filter(F.abs("correlation") >= min_correlation).select(
            "column_a", "column_b"
        )
    )
    degrees = (
        edges.select(F.explode(F.array("column_a", "column_b")).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").cast("int").alias("n_links"))
    )
    sensors = create_small_dataframe(
        edges.sparkSession,
        [(name,) for name in measurements.names],
        "column_name string",
    )
    return (
        sensors.join(
            connected_components(edges).toDF("column_name", "root"),
            "column_name",
            "left",
        )
        .select("column_name", F.coalesce("root", "column_name").alias("group_name"))
        .withColumn(
            "group_size",
            F.count("*").over(Window.partitionBy("group_name")).cast("int"),
        )
        .join(degrees, "column_name", "left")
        .fillna(0, ["n_links"])
    )


class _PairStatsAccumulator:
    """Running sums in which entry `[a, b]` describes sensor `a` over the products that also have sensor `b`."""

    def __init__(self, n_sensors: int) -> None:
        self.centre = np.full(n_sensors, np.nan)
        self.n, self.total, self.squares, self.products = np.zeros(
            (4, n_sensors, n_sensors)
        )
        self.low = np.full((n_sensors, n_sensors), np.inf)
        self.high = -self.low

    def add(self, values: np.ndarray) -> None:
        present = np.isfinite(values)
        values[~present] = np.nan
        needs_centre = np.isnan(self.centre) & present.any(axis=0)
        if needs_centre.any():
            self.centre[needs_centre] = np.nanmedian(values[:, needs_centre], axis=0)
        centred = np.where(present, values - self.centre, 0.0)
        indicators = present.astype(np.float64)
        pair_counts = indicators.T @ indicators
        self.n += pair_counts
        self.total += centred.T @ indicators
        self.squares += np.square(centred).T @ indicators
        self.products += centred.T @ centred
        # Sums can't distinguish constant from nearly constant sensors, so track min and max, but only until they differ.
        maybe_constant = (pair_counts > 0) & (self.low >= self.high)
        for b in np.flatnonzero(maybe_constant.any(axis=0)):
            a = np.flatnonzero(maybe_constant[:, b])
            block = values[np.ix_(present[:, b], a)]
            self.low[a, b] = np.fmin(self.low[a, b], np.fmin.reduce(block))
            self.high[a, b] = np.fmax(self.high[a, b], np.fmax.reduce(block))

    def summary(self) -> pa.RecordBatch:
        a, b = np.nonzero(np.triu(self.n, 1))
        n = self.n[a, b]
        columns = {"a": a, "b": b, "n": n.astype(np.int64)}
        columns["squares_ab"] = (
            self.products[a, b] - self.total[a, b] * self.total[b, a] / n
        )
        for side, index in (("a", (a, b)), ("b", (b, a))):
            columns |= {
                f"centre_{side}": self.centre[index[0]],
                f"mean_{side}": self.total[index] / n,
                f"squares_{side}": self.squares[index]
                - np.square(self.total[index]) / n,
                f"low_{side}": self.low[index],
                f"high_{side}": self.high[index],
            }
        return pa.record_batch(columns)


def _summarize_pairs(
    batches: Iterator[pa.RecordBatch], rows_at_once: int = 1024
) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for batch in batches:
        for start in range(0, batch.num_rows, rows_at_once):
            values = to_matrix(batch.column("cells").slice(start, rows_at_once))
            accumulator = accumulator or _PairStatsAccumulator(values.shape[1])
            accumulator.add(values)
    if accumulator:
        yield accumulator.summary()
