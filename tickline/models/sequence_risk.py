"""Failure probability model based only on the packed sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import (
    EARLY_SHIFT_START_HOUR,
    MINUTES_PER_HOUR,
    NIGHT_SHIFT_START_HOUR,
)
from tickline.functions.expressions import array_sum
from tickline.models.scorecard import Scorecard
from tickline.sources.workspace import materialize

LONG_WAIT_MIN = 4 * MINUTES_PER_HOUR

NUMERIC_FEATURE_NAMES = (
    "log_events",
    "log_total_minutes",
    "log_longest_wait",
    "night_share",
)


def build_sequence_examples(sequences: DataFrame) -> DataFrame:
    """Build features from the stations each sequence visited, visited at night, and reached after a long wait.

    The arrays are trimmed using the mask, so padding is never mistaken for token 0.
    """
    events = sequences.withColumn("n", F.size(F.array_remove("mask", 0))).select(
        "id",
        "response",
        "n",
        *(
            F.slice(name, 1, F.col("n")).alias(name)
            for name in ("tokens", "dt", "hour")
        ),
    )
    daytime_hours = (EARLY_SHIFT_START_HOUR, NIGHT_SHIFT_START_HOUR - 1)
    night_tokens = F.zip_with(
        "tokens",
        "hour",
        lambda token, hour: F.when(~hour.between(*daytime_hours), token),
    )
    long_wait_tokens = F.zip_with(
        "tokens", "dt", lambda token, wait: F.when(wait > LONG_WAIT_MIN, token)
    )

    def to_terms(prefix: str, tokens: Column | str) -> Column:
        token_strings = F.array_distinct(tokens).cast("array<string>")
        return F.transform(
            token_strings, lambda token: F.concat(F.lit(f"{prefix}:"), token)
        )

    numeric_features = F.array(
        F.log1p("n"),
        F.log1p(array_sum("dt")),
        F.log1p(F.array_max("dt")),
        F.size("night") / F.col("n"),
    )
    all_terms = F.concat(
        to_terms("passed", "tokens"),
        to_terms("night", "night"),
        to_terms("waited", long_wait_tokens),
    )
    return events.withColumn("night", F.array_compact(night_tokens)).select(
        "id",
        "response",
        numeric_features.alias("numbers"),
        F.array_compact(all_terms).alias("terms"),
    )


def fit_and_score(sequences: DataFrame, folder: str) -> DataFrame:
    """Fit and save a model on the labelled training sequences, then score the held-out set with the saved model."""
    spark = sequences.sparkSession
    examples = materialize(build_sequence_examples(sequences))
    Scorecard.fit(examples, NUMERIC_FEATURE_NAMES).save(spark, folder)
    return Scorecard.load(spark, folder).score_held_out(examples, folder)
