"""Holdout split and model evaluation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.labels import (
    FAILED,
    PASSED,
    area_under_roc,
    count_outcomes_by_value,
)
from tickline.sources.reports import Metrics

HOLD_OUT_EVERY = 5


def is_held_out() -> Column:
    """Return whether a product is in the holdout set, which is excluded from training."""
    return F.col("id") % HOLD_OUT_EVERY == 0


def is_labelled() -> Column:
    return F.col("response").isin(PASSED, FAILED)


def compute_ranking_metrics(scores: DataFrame) -> Metrics:
    """Return the labelled and failed row counts, and the ROC AUC of `score` if it is defined."""
    outcome_counts = count_outcomes_by_value(
        scores.withColumn("model", F.lit(0)), "model", "score"
    )
    labelled, failed = (
        F.zeroifnull(F.sum(count))
        for count in (F.col("failed") + F.col("passed"), "failed")
    )
    return (
        outcome_counts.agg(labelled, failed, area_under_roc())
        .toDF("labelled", "failed", "auc")
        .first()
        .asDict()
    )


def inspection_tradeoff(scores: DataFrame, steps: int = 100) -> DataFrame:
    """Compute classification metrics at evenly spaced score thresholds from 0 to 1.

    `flagged` counts all products scoring at least `threshold`, and `labelled` the subset used to compute the rates.
    `mcc` is the Matthews correlation coefficient, which unlike accuracy stays meaningful when failures are rare.
    """
    bins = scores.groupBy(F.floor(F.col("score") * steps).alias("step")).agg(
        F.count("*").alias("all"),
        F.count_if(is_labelled()).alias("known"),
        F.count_if(F.col("response") == FAILED).alias("failed"),
    )
    cumulative_window = Window.orderBy(F.desc("step"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged, labelled, true_positives = (
        F.sum(name).over(cumulative_window) for name in ("all", "known", "failed")
    )
    total_labelled, total_failed = (
        F.sum(name).over(full_window).cast("double") for name in ("known", "failed")
    )
    mcc_denominator = F.sqrt(
        total_failed
        * labelled
        * (total_labelled - total_failed)
        * (total_labelled - labelled)
    )
    dense_bins = (
        scores.sparkSession.range(steps + 1)
        .toDF("step")
        .join(bins, "step", "left")
        .fillna(0)
    )
    return dense_bins.select(
        (F.col("step") / steps).alias("threshold"),
        flagged.alias("flagged"),
        labelled.alias("labelled"),
        true_positives.alias("caught"),
        F.try_divide(true_positives, labelled).alias("precision"),
        F.try_divide(true_positives, total_failed).alias("recall"),
        F.try_divide(
            total_labelled * true_positives - total_failed * labelled, mcc_denominator
        ).alias("mcc"),
    )
