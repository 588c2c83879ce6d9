"""Join helpers that handle skewed keys and avoid oversized broadcasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate that has one row per join key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle, which an aggregate on the join key doesn't. Rebalancing the aggregate (the small side) makes the
    join eligible. If its runtime size is small enough, Spark broadcasts it instead. Spark skips skew handling
    if the next step groups by the same key; in that case, aggregate before joining.
    """
    return df.join(aggregate_df.hint("rebalance"), join_key, how)


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate covering every value of an integer column in `df`, so scans can skip row groups.

    Keys mostly increase over time, so the ranges (at most 65) are narrow near the maximum and double in width
    below it. This prevents a few old keys from forcing a scan of everything between them and the recent keys.
    """
    distance_from_max = df.agg(F.max(column).cast("double")).scalar() - F.col(column)
    binned_df = df.select(
        column, F.floor(F.log2(distance_from_max + 1)).alias("reach")
    ).dropna()
    ranges = binned_df.groupBy("reach").agg(F.min(column), F.max(column)).collect()
    return F.expr(
        " OR ".join(
            f"{column} >= {low}L AND {column} <= {high}L" for _, low, high in ranges
        )
        or "false"
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark's size estimates assume one element per array and no growth from an explode. Folded and melted tables
    are therefore underestimated by a factor of hundreds, and AQE doesn't always revert a planned broadcast.
    """
    return df.hint("merge")
