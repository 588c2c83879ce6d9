"""Encode examples as sparse feature vectors once, for reuse across all cross-validation fits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.models.evaluation import is_labelled
from tickline.operators.labels import FAILED
from tickline.parallel import compute_task_count
from tickline.sources.workspace import materialize

# The solver makes about fifty passes over the examples, so avoid tiny tasks.
MIN_TASK_ROWS = 2500

# (total, failed) example counts, keyed by the left-out fold.
OutcomeCountsByFold = dict[int | None, tuple[int, int]]


@dataclass(frozen=True)
class Encoded:
    """Labelled examples with a `features` vector: the numeric features, then the `terms` used by any of the fits.

    `outcomes` and `vocabularies` are keyed by the left-out fold (None for the full data) and computed without it.
    """

    rows: DataFrame
    number_names: list[str]
    terms: list[str]
    outcomes: OutcomeCountsByFold
    vocabularies: dict[int | None, list[str]]

    @classmethod
    def of(
        cls, examples: DataFrame, number_names: Sequence[str], folds: int = 0
    ) -> "Encoded":
        """Encode `examples`. Pass a materialized table: it is scanned three times, regardless of the fold count."""
        train_df = examples.filter(is_labelled()).withColumn(
            "fold", assign_fold(max(folds, 1))
        )
        splits = [None, *range(folds)]
        outcomes = dict(
            zip(
                splits,
                map(
                    tuple,
                    train_df.agg(F.array(*map(_count_outcomes, splits))).first()[0],
                ),
                strict=True,
            )
        )
        if not 0 < outcomes[None][1] < outcomes[None][0]:
            return cls(
                train_df,
                list(number_names),
                [],
                outcomes,
                {left_out: [] for left_out in splits},
            )

        vocabularies = select_significant_terms(train_df, outcomes)
        terms = sorted(set().union(*vocabularies.values()))
        inputs = train_df.withColumn("numbers", array_to_vector("numbers"))
        if terms:
            inputs = CountVectorizerModel.from_vocabulary(
                terms, "terms", "facts", binary=True
            ).transform(inputs)
        input_cols = ["numbers", "facts"] if terms else ["numbers"]
        df = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            inputs
        )
        df = df.select("id", "fold", "response", "features")
        return cls(
            materialize(df) if folds else df,
            list(number_names),
            terms,
            outcomes,
            vocabularies,
        )

    def features(self, left_out: int | None) -> DataFrame:
        """Return `id, response, features` for the training folds, using their vocabulary and the numeric features."""
        df = self.rows.filter(_in_training_folds(left_out))
        n_numeric = len(self.number_names)
        if (vocabulary := self.vocabularies[left_out]) != self.terms:
            positions = {
                term: position for position, term in enumerate(self.terms, n_numeric)
            }
            indices = [*range(n_numeric), *(positions[term] for term in vocabulary)]
            slicer = VectorSlicer(inputCol="all", outputCol="features", indices=indices)
            df = slicer.transform(df.withColumnRenamed("features", "all"))
        n_partitions = compute_task_count(
            df.sparkSession, self.outcomes[left_out][0], MIN_TASK_ROWS
        )
        return df.select("id", "response", "features").repartition(n_partitions, "id")


def assign_fold(folds: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(folds))


def select_significant_terms(
    train_df: DataFrame, outcomes: OutcomeCountsByFold
) -> dict[int | None, list[str]]:
    """Select the terms significantly associated with failure per left-out fold, with no size or frequency cutoff.

    A term's log-likelihood ratio must exceed its log inverse frequency. Its false positive rate is then roughly its
    frequency, so only about one product's worth of terms passes by chance, however many codes and free texts exist.
    """
    terms = train_df.select(
        "fold", "response", F.explode_outer(F.array_distinct("terms")).alias("term")
    )
    counts = (
        terms.dropna(subset="term")
        .groupBy("term")
        .agg(F.array(*map(_count_outcomes, outcomes)).alias("tallies"))
    )

    def log_likelihood(n_failed: Column, n: Column) -> Column:
        return sum(
            F.zeroifnull(count * F.log(F.try_divide(count, n)))
            for count in (n_failed, n - n_failed)
        )

    def is_significant(term_counts: Column, total: int, total_failed: int) -> Column:
        n_failed, n = term_counts["bad"], term_counts["n"]
        split_loglik = log_likelihood(n_failed, n) + log_likelihood(
            total_failed - n_failed, total - n
        )
        return split_loglik - log_likelihood(F.lit(total_failed), F.lit(total)) > F.log(
            F.try_divide(F.lit(total), n)
        )

    flags = F.array(
        *(
            is_significant(F.col("tallies")[i], *outcome)
            for i, outcome in enumerate(outcomes.values())
        )
    )
    selected = (
        counts.select("term", flags.alias("tells"))
        .filter(F.array_contains("tells", True))
        .collect()
    )
    return {
        left_out: sorted(row.term for row in selected if row.tells[i])
        for i, left_out in enumerate(outcomes)
    }


def _in_training_folds(left_out: int | None) -> Column:
    return F.lit(True) if left_out is None else F.col("fold") != left_out


def _count_outcomes(left_out: int | None) -> Column:
    is_train = _in_training_folds(left_out)
    return F.struct(
        F.count_if(is_train).alias("n"),
        F.count_if(is_train & (F.col("response") == FAILED)).alias("bad"),
    )
