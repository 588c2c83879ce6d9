"""Inspection labels: `response` is 1 for failed, 0 for passed and null for unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.operators.timeline import Timeline
from tickline.sources.workspace import materialize

FAILED = 1
PASSED = 0


def aggregate_labels(labels_df: DataFrame) -> DataFrame:
    """Return `id, response, n_rows, conflicting` per product. Uses the max response, so any failure overrides a pass."""
    return (
        labels_df.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max("response").alias("response"),
            F.count("*").alias("n_rows"),
            (~F.max("response").eqNullSafe(F.min("response"))).alias("conflicting"),
        )
    )


def with_labels(products_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left join `response` from any table with `id` and `response`, preserving the row count."""
    return products_df.join(
        aggregate_labels(labels_df).select("id", "response"), "id", "left"
    )


def count_outcomes_by_value(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count `failed` and `passed` rows per group and distinct value, with the running total `passed_so_far`."""
    response = F.col("response")
    histogram_df = materialize(
        df.filter(response.isin(FAILED, PASSED))
        .groupBy(group_col, value_col)
        .agg(
            F.count_if(response == FAILED).alias("failed"),
            F.count_if(response == PASSED).alias("passed"),
        )
    )
    return Timeline.fit(histogram_df, group_col, [value_col]).with_total(
        histogram_df, "passed_so_far", F.col("passed")
    )


def area_under_roc() -> Column:
    """Return an aggregate expression that computes ROC AUC from the output of `count_outcomes_by_value`.

    AUC is the fraction of (failed, passed) pairs in which the failed value is higher, with ties counted as 0.5.
    The result is exact and doesn't require enumerating the pairs.
    """
    u_statistic = F.sum(
        F.col("failed") * (F.col("passed_so_far") - F.col("passed") / 2)
    )
    return F.try_divide(u_statistic, F.sum("failed").cast("double") * F.sum("passed"))
