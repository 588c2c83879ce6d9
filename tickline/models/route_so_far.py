"""Predict a product's next station and cycle time from its partial route.

Both models are lookup tables that map a *context* (the latest tokens, most recent first) to a prediction.
Lookups back off to the longest context prefix seen at least `min_examples` times in training.
Single-token contexts are exempt from this threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.functions.expressions import div
from tickline.models.evaluation import is_held_out
from tickline.operators.events import get_product_readings
from tickline.operators.feed import get_route_steps
from tickline.operators.packing import reading_tokens
from tickline.operators.series import with_cumulative_frequency, value_at
from tickline.operators.timeline import RankBlocks
from tickline.sources.files import join
from tickline.sources.lake import PARQUET
from tickline.sources.reports import report
from tickline.sources.workspace import materialize

CONTEXT_TOKENS = 2
MIN_EXAMPLES = 30


def predict_next_station(
    feed: DataFrame, folder: str, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Fit and save the most frequent next station per context, then predict every move of the held-out products."""
    steps = (
        get_route_steps(feed).filter("move_no > 0").withColumnRenamed("move_no", "rank")
    )
    moves = materialize(
        RankBlocks("id").with_previous(steps, "from_token")
    ).withColumnRenamed("rank", "move_no")
    moves = moves.withColumn(
        "context", F.array_compact(F.array("from_token", "prev_from_token"))
    )
    successor_counts = _count_target_frequencies(
        moves.filter(~is_held_out()), "to_token"
    )
    mode = F.min(F.struct((-F.col("frequency")).alias("rarity"), "to_token"))[
        "to_token"
    ]
    contexts = successor_counts.groupBy("context").agg(
        mode.alias("prediction"), F.sum("frequency").alias("total")
    )
    model = _save(contexts, folder, min_examples)

    predicted_df = _with_predictions(moves.filter(is_held_out()), model).select(
        "id",
        "move_no",
        "from_token",
        "to_token",
        F.coalesce("prediction", "from_token").alias("predicted_token"),
        F.col("prediction_1").alias("baseline"),
    )
    predictions = PARQUET.write(predicted_df, join(folder, "predictions"))
    accuracy, baseline = (
        F.expr(f"avg(int(to_token <=> {name}))")
        for name in ("predicted_token", "baseline")
    )
    metrics = predictions.agg(
        F.count("*").alias("moves"),
        accuracy.alias("accuracy"),
        baseline.alias("baseline_accuracy"),
    )
    report(feed.sparkSession, folder, "held_out", metrics.first().asDict())
    return predictions.drop("baseline")


def predict_cycle_time(
    date_df: DataFrame,
    folder: str,
    prefix_length: int = 10,
    min_examples: int = MIN_EXAMPLES,
    clock: Clock = PLANT_CLOCK,
) -> DataFrame:
    """Predict the cycle time of each held-out product from its first `prefix_length` events.

    The prediction is the elapsed time plus the context's median remaining time. The median minimises
    absolute error and is robust to products that were shelved for days. The reported baseline always
    predicts the median cycle time of the training set.
    """
    prefix = F.slice("readings", 1, prefix_length)
    entry_tick = F.array_min("readings.tick")
    products = materialize(
        get_product_readings(date_df).select(
            "id",
            F.size("readings").alias("n_events"),
            F.slice(
                F.array_distinct(F.reverse(reading_tokens(prefix))), 1, CONTEXT_TOKENS
            ).alias("context"),
            clock.minutes(F.array_max(prefix["tick"]) - entry_tick).alias("so_far_min"),
            clock.minutes(F.array_max("readings.tick") - entry_tick).alias("cycle_min"),
        )
    ).filter(F.col("n_events") > prefix_length)

    train_df = products.filter(~is_held_out()).withColumn(
        "remaining", F.col("cycle_min") - F.col("so_far_min")
    )
    durations = with_cumulative_frequency(
        _count_target_frequencies(train_df, "remaining"), ["context"], "remaining"
    )
    median = value_at("remaining", div(F.col("total") + 1, 2))
    model = _save(
        durations.groupBy("context", "total").agg(median.alias("prediction")),
        folder,
        min_examples,
    )

    cycle_times = with_cumulative_frequency(
        train_df.groupBy("cycle_min").agg(F.count("*").alias("frequency")),
        [],
        "cycle_min",
    )
    estimates = {
        "predicted_min": F.col("so_far_min") + F.coalesce("prediction", F.lit(0.0)),
        "baseline": cycle_times.agg(
            value_at("cycle_min", div(F.col("total") + 1, 2))
        ).scalar(),
    }
    predicted_df = _with_predictions(products.filter(is_held_out()), model).withColumns(
        estimates
    )
    predictions = PARQUET.write(
        predicted_df.select("id", "cycle_min", *estimates), join(folder, "predictions")
    )
    mae, baseline_mae = (
        F.avg(F.abs(F.col(name) - F.col("cycle_min"))) for name in estimates
    )
    metrics = predictions.agg(F.count("*"), mae, baseline_mae).toDF(
        "products", "mae_min", "baseline_mae_min"
    )
    report(date_df.sparkSession, folder, "held_out", metrics.first().asDict())
    return predictions.drop("baseline")


def _count_target_frequencies(examples: DataFrame, target_col: str) -> DataFrame:
    """Count the occurrences of each target value per context prefix, including the empty prefix."""
    return (
        examples.groupBy("context", target_col)
        .count()
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.size("context"))))
        .groupBy(F.slice("context", 1, F.col("length")).alias("context"), target_col)
        .agg(F.sum("count").alias("frequency"))
    )


def _save(contexts: DataFrame, folder: str, min_examples: int) -> DataFrame:
    has_support = (F.size("context") <= 1) | (F.col("total") >= min_examples)
    return PARQUET.write(
        contexts.filter(has_support).select("context", "prediction", "total"),
        join(folder, "model"),
    )


def _with_predictions(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `prediction_<n>` for the context prefix of length n, and `prediction` for the longest matching prefix."""
    df = df.withColumn(
        "prediction_0",
        model.filter(F.size("context") == 0).select("prediction").scalar(),
    )
    for length in range(1, CONTEXT_TOKENS + 1):
        lookup_df = model.filter(F.size("context") == length).select(
            "context", "prediction"
        )
        prefixes_df = df.withColumn("start", F.slice("context", 1, length))
        df = prefixes_df.join(
            lookup_df.toDF("start", f"prediction_{length}"), "start", "left"
        ).drop("start")
    return df.withColumn(
        "prediction",
        F.coalesce(*(f"prediction_{n}" for n in range(CONTEXT_TOKENS, -1, -1))),
    )
