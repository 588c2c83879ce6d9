"""Helpers for aggregated time series and histograms.

Inputs have one row per period or distinct duration, so window partitions scale with the time span of the
data rather than the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    counts_df: DataFrame, series_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Add rows for missing periods between each series' first and last period, with 0 in all value columns."""
    value_cols = [
        name for name in counts_df.columns if name not in (*series_cols, period_col)
    ]
    next_period = F.lead(period_col).over(
        Window.partitionBy(*series_cols).orderBy(period_col)
    )
    return (
        counts_df.withColumn("_until", F.coalesce(next_period - 1, period_col))
        .withColumn("_period", F.explode(F.sequence(period_col, "_until")))
        .select(
            *series_cols,
            F.col("_period").alias(period_col),
            *(
                F.when(F.col("_period") == F.col(period_col), F.col(name))
                .otherwise(0)
                .alias(name)
                for name in value_cols
            ),
        )
    )


def with_cumulative_frequency(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative frequency `so_far` and the group `total` to rows with a `frequency` per group and value."""
    group_window = Window.partitionBy(*group_cols)
    return histogram_df.withColumns(
        {
            "so_far": F.sum("frequency").over(group_window.orderBy(value_col)),
            "total": F.sum("frequency").over(group_window),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a cumulative histogram to the value at a 1-based position in the sorted data."""
    return F.min(F.when(F.col("so_far") >= position, F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile, with `percent` on a 0-100 scale."""
    return F.min(
        F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col(value_col))
    )
