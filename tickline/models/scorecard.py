"""Sparse logistic regression that predicts failure from numeric and categorical features.

Examples have `numbers`, a fixed-length array, and `terms`, an array of strings such as
`passed:l3_s33`. Failures are rare and most of the thousands of features are noise, so an L1 penalty keeps
only those with a clear signal. The log-odds are additive, which makes every score explainable.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.expressions import array_of, array_sum, constant_array
from tickline.models.encoding import Encoded
from tickline.models.evaluation import is_held_out, compute_ranking_metrics
from tickline.parallel import run_concurrently
from tickline.sources.files import Files, join
from tickline.sources.lake import PARQUET
from tickline.sources.reports import report

# A feature gets a non-zero weight once its association with failure is about this many standard errors from zero.
EVIDENCE_THRESHOLD = 2.5


@dataclass(frozen=True)
class Scorecard:
    """Linear model of the log-odds of failure: intercept + weighted numeric features + weights of the terms present."""

    intercept: float
    numbers: dict[str, float]
    terms: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, numeric_names: Sequence[str]) -> "Scorecard":
        """Fit on the labelled examples that aren't held out. Materialize the input first: it is read several times."""
        return cls.fit_all(examples.filter(~is_held_out()), numeric_names)

    @classmethod
    def fit_all(
        cls,
        examples: DataFrame,
        numeric_names: Sequence[str],
        threshold: float = EVIDENCE_THRESHOLD,
    ) -> "Scorecard":
        """Fit on all labelled examples."""
        return cls.fit_each(Encoded.of(examples, numeric_names), [threshold])[0]

    @classmethod
    def fit_each(
        cls, encoded: Encoded, thresholds: Sequence[float], left_out: int | None = None
    ) -> list["Scorecard"]:
        """Fit one scorecard per evidence threshold, excluding the `left_out` fold if given."""
        (n_examples, n_failures), vocabulary = (
            encoded.outcomes[left_out],
            encoded.vocabularies[left_out],
        )
        numeric_names = encoded.number_names
        if not 0 < n_failures < n_examples:
            odds = (n_failures + 0.5) / (n_examples - n_failures + 0.5)
            return [
                cls(math.log(odds), dict.fromkeys(numeric_names, 0.0), {})
                for _ in thresholds
            ]

        def fit_scorecard(threshold: float) -> "Scorecard":
            penalty = (
                threshold
                * math.sqrt(n_failures * (n_examples - n_failures) / n_examples)
                / n_examples
            )
            estimator = LogisticRegression(
                regParam=penalty, elasticNetParam=1.0, maxIter=30, tol=1e-5
            )
            model = estimator.setLabelCol("response").fit(features)
            weights = model.coefficients.toArray().tolist()
            numeric_weights = zip(
                numeric_names, weights[: len(numeric_names)], strict=True
            )
            term_weights = zip(vocabulary, weights[len(numeric_names) :], strict=True)
            return cls(
                model.intercept,
                dict(numeric_weights),
                {term: weight for term, weight in sorted(term_weights) if weight},
            )

        features = encoded.features(left_out).persist()
        try:
            return run_concurrently(
                features.sparkSession,
                *(partial(fit_scorecard, threshold) for threshold in thresholds),
            )
        finally:
            features.unpersist()

    def save(self, spark: SparkSession, folder: str) -> None:
        Files(spark).write_json(join(folder, "scorecard.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scorecard":
        return cls(**Files(spark).read_json(join(folder, "scorecard.json")))

    def with_known_terms(self, examples: DataFrame) -> DataFrame:
        """Add `known_terms`, the vocabulary indices of each example's terms, using a hash lookup instead of a scan."""
        if not self.terms:
            return examples.withColumn("known_terms", constant_array([], "int"))
        encoder = CountVectorizerModel.from_vocabulary(
            list(self.terms), "terms", "known_terms", binary=True
        )
        return encoder.transform(examples).withColumn(
            "known_terms", F.unwrap_udt("known_terms")["indices"]
        )

    def with_score(self, examples: DataFrame) -> DataFrame:
        """Add `score`, the predicted failure probability."""
        nonzero_weights = (
            (index, weight)
            for index, weight in enumerate(self.numbers.values())
            if weight
        )
        term_weights = constant_array(self.terms.values(), "double")
        contributions = F.concat(
            array_of(
                (
                    f"get(numbers, {index}) * double('{weight}')"
                    for index, weight in nonzero_weights
                ),
                "double",
            ),
            F.transform("known_terms", lambda index: term_weights[index]),
        )
        probability = 1 / (1 + F.exp(-self.intercept - array_sum(contributions)))
        return self.with_known_terms(examples).withColumn("score", probability)

    def score_held_out(self, examples: DataFrame, folder: str) -> DataFrame:
        """Write `id, response, score` for the held-out products and report their ranking metrics."""
        scored_df = self.with_score(examples.filter(is_held_out())).select(
            "id", "response", "score"
        )
        scores = PARQUET.write(scored_df, join(folder, "scores"))
        report(scores.sparkSession, folder, "held_out", compute_ranking_metrics(scores))
        return scores
