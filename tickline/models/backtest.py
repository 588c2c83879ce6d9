"""Walk-forward backtest of weekly retraining on the live feed, using only data that arrived before each week.

The model is naive Bayes over the stations a product visited and the shifts of those visits. It needs only cumulative
counts, so running sums produce every week's model in one pass over the feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock, shift_name
from tickline.operators.feed import filter_valid_messages
from tickline.operators.labels import (
    FAILED,
    area_under_roc,
    count_outcomes_by_value,
    with_labels,
)
from tickline.sources.files import join
from tickline.sources.lake import PARQUET
from tickline.sources.reports import report
from tickline.sources.workspace import materialize

# Intercept term shared by all products. Its weight is the overall log-odds of failure.
_ALL_PRODUCTS_TERM = "any"


def backtest(
    feed: DataFrame,
    labels: DataFrame,
    folder: str,
    prior_weight: int = 300,
    damping: float = 0.3,
    clock: Clock = PLANT_CLOCK,
) -> DataFrame:
    """Score each product with the model for its first arrival week. Return `id, week_index, n_train, response, score`.

    A term's failure rate is smoothed toward the overall rate with a pseudo-count of `prior_weight`. Terms are highly
    correlated, so their log-odds are scaled by `damping`. The score is null if there is no labelled training data.
    """
    week = clock.week_index(F.col("arrival_tick"))
    term = F.col("term")
    station_key = F.concat_ws("_", "line", "station")
    terms = F.array(
        F.lit(_ALL_PRODUCTS_TERM),
        station_key,
        F.concat_ws(":", station_key, shift_name(clock.hour_of_day(F.col("tick")))),
    )
    features = filter_valid_messages(feed).select(
        "id", week.alias("since"), F.explode(terms).alias("term")
    )
    features = features.groupBy("id", "term").agg(F.min("since").alias("since"))
    features = materialize(
        features.withColumn("week_index", F.min("since").over(Window.partitionBy("id")))
    )

    counts = _weekly_counts(features, labels.withColumn("since", week))
    rate = F.max(
        F.when(
            term == _ALL_PRODUCTS_TERM,
            (F.col("failed") + 0.5) / (F.col("labelled") + 1),
        )
    )
    base_rate = rate.over(Window.partitionBy("week_index"))
    term_rate = (F.col("failed") + prior_weight * base_rate) / (
        F.col("labelled") + prior_weight
    )
    weight = F.when(term == _ALL_PRODUCTS_TERM, _log_odds(base_rate)).otherwise(
        damping * (_log_odds(term_rate) - _log_odds(base_rate))
    )
    models = PARQUET.write(
        counts.withColumn("weight", weight), join(folder, "models"), ["week_index"]
    )

    n_train = F.max(F.when(term == _ALL_PRODUCTS_TERM, F.col("labelled")))
    score = F.when(
        n_train > 0, 1 / (1 + F.exp(-F.sum(F.col("weight").cast("decimal(20, 12)"))))
    )
    scored = features.join(models, ["week_index", "term"]).groupBy("id", "week_index")
    scored = with_labels(
        scored.agg(n_train.alias("n_train"), score.alias("score")), labels
    )
    scores = PARQUET.write(
        scored.select("id", "week_index", "n_train", "response", "score"),
        join(folder, "scores"),
    )

    weekly_auc = (
        count_outcomes_by_value(scores.dropna(), "week_index", "score")
        .groupBy("week_index")
        .agg(area_under_roc())
    )
    weeks = scores.select("week_index", "n_train").distinct()
    weeks = weeks.join(weekly_auc.toDF("week_index", "auc"), "week_index", "left")
    report(
        feed.sparkSession,
        folder,
        "backtest",
        {"weeks": [row.asDict() for row in sorted(weeks.collect())]},
    )
    return scores


def _weekly_counts(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the `labelled` and `failed` products per `term`, as known before each `week_index` with new products."""
    label_weeks = (
        labels.dropna(subset=["id", "response"])
        .groupBy("id")
        .agg(
            F.min("since").alias("labelled"),
            F.min(F.when(F.col("response") == FAILED, F.col("since"))).alias("failed"),
        )
    )
    increments = (
        features.join(label_weeks, "id")
        .unpivot(["term", "since"], ["labelled", "failed"], "kind", "verdict_week")
        .dropna()
        .groupBy("term", (F.greatest("since", "verdict_week") + 1).alias("week_index"))
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in ("labelled", "failed")
            )
        )
    )
    weeks = features.agg(F.collect_set("week_index")).scalar()
    term_weeks = (
        features.select("term")
        .distinct()
        .withColumn("weeks", weeks)
        .select("term", F.explode("weeks"), F.lit(True))
    )
    cumulative_window = Window.partitionBy("term").orderBy("week_index")
    return (
        increments.unionByName(
            term_weeks.toDF("term", "week_index", "asked"), allowMissingColumns=True
        )
        .withColumns(
            {
                kind: F.zeroifnull(F.sum(kind).over(cumulative_window))
                for kind in ("labelled", "failed")
            }
        )
        .filter("asked")
        .drop("asked")
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
