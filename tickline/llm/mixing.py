"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

Each source is stratified by document size, and its target word count is converted to a fixed sample size per stratum.
This keeps the sampled word count close to the target even when sizes are skewed. A document's expected copy count is
its priority-weighted share of that sample. The integer part is guaranteed, and the fractional part is the inclusion
probability of one more copy: documents are ranked by the odds of a uniform random value divided by their inclusion
odds, and those with the lowest ratios fill the rest of the sample.

The sampling plan stores one cutoff per stratum, computed from a histogram, which avoids sorting a source in a single
task or ranking rows that carry text. The uniform value is a hash of the document, so reruns are deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.text import WORD_PATTERN
from tickline.operators.timeline import Timeline
from tickline.sources.workspace import materialize

_SIZE_CLASSES_PER_DOUBLING = 2
_HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class Mixer:
    """Resamples rows with `doc_id, text, source` to match target source weights.

    `share` is the output size as a multiple of the corpus size. `priority` is a positive column, such as a quality
    score, and defaults to the word count. Null and non-positive priorities are clamped to a small epsilon.
    A null source is treated as a separate source. Documents with no words are never sampled. Duplicate rows are
    counted and sampled individually, but always get the same copy count.
    """

    share: float = 1.0
    max_copies: int = 3
    priority: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "The share can't be negative, and at least one copy must be allowed"
            )

    def allocate(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return `doc_id, source, size, source_size, target, expected_copies, copies` for each input row.

        `weights` has the columns `source` and `weight`. Sources missing from it get zero weight.
        """
        doc_stats = materialize(docs.select("doc_id", *self._measures()))
        allocated = _with_copy_counts(doc_stats, self._plan(doc_stats, weights))
        return allocated.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "expected_copies",
            "copies",
        )

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Repeat each row by its copy count from `allocate`, preserving all columns."""
        plan = self._plan(materialize(docs.select(*self._measures())), weights)
        allocated = _with_copy_counts(
            docs.select(F.struct("*").alias("row"), *self._measures()), plan
        )
        return allocated.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")

    def _measures(self) -> list[Column]:
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        )
        priority = F.nanvl(
            (size if self.priority is None else self.priority).cast("double"),
            F.lit(0.0),
        )
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12
        )
        return [
            F.col("source"),
            size.alias("size"),
            F.least(F.greatest(priority, F.lit(1e-12)), F.lit(1e12)).alias("priority"),
            ((random_bits + 0.5) / 2.0**52).alias("uniform"),
        ]

    def _plan(self, doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
        """Build the sampling plan for `_with_copy_counts`, with one row per stratum (source and size class)."""
        strata = materialize(
            doc_stats.groupBy(_stratum()).agg(
                F.count("*").alias("documents"),
                F.sum("size").alias("words"),
                F.avg("priority").alias("mean_priority"),
                F.max("priority").alias("top_priority"),
                (F.sum(F.col("priority") * F.col("size")) / F.sum("priority")).alias(
                    "favoured_size"
                ),
            )
        )
        sizes = strata.groupBy("stratum.source").agg(
            F.sum("words").alias("source_size")
        )
        targets = compute_source_targets(sizes, weights, self.share, self.max_copies)
        max_copies = self.max_copies

        def allocate_samples(source_strata: pd.DataFrame) -> pd.DataFrame:
            return _allocate_stratum_samples(source_strata, max_copies)

        with_targets = strata.select("*", "stratum.size_class").join(
            targets, F.expr("stratum.source <=> source")
        )
        schema = f"{with_targets.schema.toDDL()}, draws long, base double, slope double"
        allocations = materialize(
            with_targets.groupBy("source").applyInPandas(allocate_samples, schema)
        )
        cutoffs = _compute_cutoffs(_add_ranking_keys(doc_stats, allocations))
        plan_columns = ("stratum", "source_size", "target", "base", "slope", "cutoff")
        return materialize(
            allocations.join(cutoffs, "stratum", "left").select(*plan_columns)
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning `weights` round-robin to the sorted sources, with null last.

    Sources can have high cardinality (e.g. web hosts), so row numbers are computed in slices.
    """
    sort_keys = {
        "unnamed": F.isnull("source"),
        "name": F.coalesce(F.col("source").cast("string"), F.lit("")),
    }
    sources = materialize(
        docs.select("source").distinct().withColumns(sort_keys | {"corpus": F.lit(0)})
    )
    numbered = Timeline.fit(sources, "corpus", list(sort_keys)).with_total(
        sources, "number"
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Split the word budget across sources by weight and return `source, source_size, target`.

    Uses water-filling: a target is the minimum of the source's cap and its weight times a shared level. Each iteration
    runs one aggregation that redistributes the excess from capped sources, until no more sources reach their cap.
    """
    deduped = weights.groupBy(F.col("source").alias("listed")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sizes.join(
            deduped.where("weight > 0"), F.expr("source <=> listed"), "left"
        ).drop("listed")
    )
    weight = F.col("weight")
    cap = F.when(weight.isNotNull(), F.col("source_size") * max_copies).otherwise(0)

    def compute_next_level(level: float) -> float:
        is_capped = cap <= weight * level
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        # Sum as decimals so the result does not depend on row order.
        uncapped_weight = F.sum(
            F.when(~is_capped, weight.cast("decimal(38, 18)"))
        ).cast("double")
        return sources.agg(
            F.zeroifnull(F.try_divide(remaining_words, uncapped_weight))
        ).first()[0]

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return sources.select(
        "source", "source_size", F.least(cap, weight * level).alias("target")
    )


def _stratum() -> Column:
    size_class = F.coalesce(
        F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING), F.lit(-1)
    )
    return F.struct("source", size_class.alias("size_class")).alias("stratum")


def _allocate_stratum_samples(strata: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Allocate one source's sample sizes in descending size class, so shorter documents absorb the rounding error.

    A document's expected copy count is then `base + slope * priority`: proportional to its priority, but shrunk
    towards uniform as needed to keep the highest-priority document within `max_copies`.
    """
    strata = strata.sort_values("size_class", ascending=False)
    word_budget = strata["target"].iloc[0]
    available_words = strata["words"].sum()
    allocations = []
    for row in strata.itertuples():
        rate = (
            min(max(word_budget, 0) / available_words, max_copies) if row.words else 0
        )
        spread = row.top_priority / row.mean_priority - 1
        mean_size = row.words / row.documents
        bias = row.favoured_size - mean_size
        draws = (
            round(
                rate
                * row.words
                / (mean_size + _priority_strength(rate, spread, max_copies) * bias)
            )
            if rate
            else 0
        )
        available_words -= row.words
        if available_words:
            min_draws = math.ceil(
                (word_budget - max_copies * available_words) / mean_size - 1e-9
            )
            max_draws = math.floor(max(word_budget, 0) / mean_size + 1e-9)
            draws = (
                min(max(draws, min_draws), max_draws)
                if min_draws <= max_draws
                else draws
            )
        draws = min(draws, max_copies * row.documents)
        rate = draws / row.documents
        strength = _priority_strength(rate, spread, max_copies)
        word_budget -= draws * (mean_size + strength * bias)
        allocations.append(
            (draws, rate * (1 - strength), rate * strength / row.mean_priority)
        )
    return strata.join(
        pd.DataFrame(allocations, strata.index, ["draws", "base", "slope"])
    )


def _priority_strength(rate: float, spread: float, max_copies: int) -> float:
    """Return an interpolation factor from 0 (uniform sampling) to 1 (sampling proportional to priority)."""
    return (
        min((max_copies - rate) / (rate * spread), 1.0) if rate * spread > 1e-9 else 0.0
    )


def _add_ranking_keys(doc_stats: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add `expected_copies`, its floor `certain`, and the ranking key `odds_ratio` (null if no fraction remains)."""
    expected = F.col("expected_copies")
    uniform = F.col("uniform")
    inclusion_prob = expected - F.floor(expected)
    return (
        doc_stats.select("*", _stratum())
        .join(allocations.drop("source"), "stratum", "left")
        .withColumn(
            "expected_copies",
            F.round(F.col("base") + F.col("slope") * F.col("priority"), 12),
        )
        .withColumn("certain", F.floor(expected))
        .withColumn(
            "odds_ratio",
            F.try_divide(
                uniform / (1 - uniform), inclusion_prob / (1 - inclusion_prob)
            ),
        )
    )


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return `stratum, cutoff`, the ranking key at which the sample size is reached. Only the cutoff bin is sorted."""
    key = F.col("odds_ratio")
    binned = ranked.withColumn("bin", F.floor(_HISTOGRAM_BINS * key / (1 + key)))
    stratum_window = Window.partitionBy("stratum")
    lower_bins_count = F.sum("n").over(stratum_window.orderBy("bin")) - F.col("n")
    cutoff_bins = (
        binned.groupBy("stratum", "draws", "bin")
        .agg(F.count(key).alias("n"), F.sum("certain").alias("certain"))
        .withColumn(
            "open_draws",
            F.col("draws") - F.sum("certain").over(stratum_window) - lower_bins_count,
        )
        .where(F.col("open_draws").between(1, F.col("n")))
        .select("stratum", "bin", "open_draws")
    )
    return (
        binned.join(materialize(cutoff_bins), ["stratum", "bin"])
        .groupBy("stratum", "open_draws", key)
        .count()
        .withColumn("reached", F.sum("count").over(stratum_window.orderBy(key)))
        .where("reached >= open_draws")
        .groupBy("stratum")
        .agg(F.min(key).alias("cutoff"))
    )


def _with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    sampled = F.coalesce(F.col("odds_ratio") <= F.col("cutoff"), F.lit(False))
    return _add_ranking_keys(doc_stats, plan).withColumn(
        "copies", (F.col("certain") + sampled.cast("int")).cast("int")
    )
