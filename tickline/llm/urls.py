"""URL filtering by explicit rules, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on allowed URLs and one on blocked URLs. Each interpolates all orders with Witten-Bell
smoothing and backs off from rare contexts, making it a variable-order model. The per-character log-likelihood ratio
is calibrated to a probability by Platt scaling on held-out URLs.
The n-gram counts cover every example and stay in a DataFrame: scoring is a join, so no model has to fit in memory.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.text import sanitize_text
from tickline.llm.url_rules import (
    ALLOW,
    BLOCK,
    VERDICTS,
    UrlRule,
    extract_host,
    extract_path,
    with_matching_rule,
)
from tickline.operators.joins import join_aggregate, force_sort_merge_join
from tickline.sources.workspace import materialize

_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 128
_CALIBRATION_FOLDS = 5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    examples: DataFrame | None = None,
    block_from: float = 0.9,
    order: int = 4,
    min_context_count: int = 2,
) -> DataFrame:
    """Classify each `page_id, url` row as `page_id, url, host, path, rule, verdict, log_ratio, block_probability`.

    The models are trained on the distinct URLs that match a rule, plus `examples` with the columns `url` and `verdict`.
    An unmatched URL is blocked if its probability is at least `block_from`. A null URL is treated as empty. Unless the
    training and calibration sets each contain both verdicts, the probability is null and only rules can block.
    The join key for scoring is a 64-bit hash of the URL, so colliding URLs would share their mean ratio.
    """
    parsed = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    pages_with_rules = with_matching_rule(parsed, rules)
    labels = pages_with_rules.select("url", "rule.verdict")
    if examples is not None:
        labels = labels.unionByName(examples.select("url", "verdict"))
    urls = labels.groupBy(sanitize_text("url").alias("url")).agg(
        F.max("verdict").alias("verdict")
    )
    urls = materialize(urls.withColumn("url_key", F.xxhash64("url")))

    is_holdout = F.pmod("url_key", F.lit(_CALIBRATION_FOLDS)) == 0
    ratios = materialize(
        compute_log_ratios(
            urls,
            count_ngrams(urls.filter(~is_holdout), order),
            order,
            min_context_count,
        )
    )
    probability = F.lit(None).cast("double")
    if (
        urls.filter(F.col("verdict").isin(*VERDICTS))
        .select("verdict", is_holdout)
        .distinct()
        .count()
        == 4
    ):
        slope, intercept = fit_platt_scaling(
            urls.filter(is_holdout).join(ratios, "url_key")
        )
        probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))

    predicted_verdict = F.when(probability >= block_from, BLOCK).otherwise(ALLOW)
    return (
        pages_with_rules.withColumn("url_key", F.xxhash64(sanitize_text("url")))
        .join(ratios, "url_key", "left")
        .select(
            *("page_id", "url", "host", "path"),
            F.col("rule.name").alias("rule"),
            F.coalesce("rule.verdict", predicted_verdict).alias("verdict"),
            "log_ratio",
            probability.alias("block_probability"),
        )
    )


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Build both models from `url, verdict` rows by counting each `ngram` of up to `order + 1` characters.

    Each verdict gets three columns: the n-gram's frequency (e.g. `n_allow`), its frequency as a context
    (`uses_allow`), and the number of distinct characters that follow it (`types_allow`).
    """
    labelled = examples.filter(F.col("verdict").isin(*VERDICTS))
    windows = labelled.select(
        "verdict", F.explode(_char_windows("url", order)).alias("window")
    )
    window_counts = windows.groupBy("window").agg(
        *(F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS)
    )
    counts = (
        _explode_suffixes(window_counts, order)
        .groupBy("ngram")
        .agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )
    exploded = counts.select(
        *VERDICTS,
        F.posexplode(F.array("ngram", _context("ngram"))).alias("as_context", "ngram"),
    )
    is_context = F.col("as_context") == 1
    return materialize(
        exploded.groupBy("ngram").agg(
            *(F.sum(F.when(~is_context, F.col(v))).alias(f"n_{v}") for v in VERDICTS),
            *(F.sum(F.when(is_context, F.col(v))).alias(f"uses_{v}") for v in VERDICTS),
            *(
                F.count_if(is_context & (F.col(v) > 0)).alias(f"types_{v}")
                for v in VERDICTS
            ),
        )
    )


def compute_log_ratios(
    urls: DataFrame, ngram_counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Score distinct `url_key, url` rows as `url_key, log_ratio`: the mean log P(block) - log P(allow) per character.

    Probabilities are computed once per distinct character window, then joined back to its occurrences.
    """
    occurrences = urls.select(
        "url_key", F.explode(_char_windows("url", order)).alias("window")
    )
    ngram_cols = [f"n_{v}" for v in VERDICTS]
    context_cols = [f"{stat}_{v}" for stat in ("uses", "types") for v in VERDICTS]
    levels = (
        _explode_suffixes(occurrences.select("window").distinct(), order)
        .withColumn("context", _context("ngram"))
        .join(ngram_counts.select("ngram", *ngram_cols), "ngram", "left")
        .join(
            ngram_counts.select(F.col("ngram").alias("context"), *context_cols),
            "context",
            "left",
        )
        .fillna(0)
        .groupBy("window")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.length("ngram"), *ngram_cols, *context_cols))
            ).alias("levels")
        )
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            n, total, types = (
                level[f"{stat}_{verdict}"] for stat in ("n", "uses", "types")
            )
            return F.when(
                total >= max(min_context_count, 1),
                (n + types * backoff) / (total + types),
            ).otherwise(backoff)

        return F.log(F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate))

    # Cast to decimal so that the sum does not depend on row order.
    ratio = (log_probability(BLOCK) - log_probability(ALLOW)).cast("decimal(12, 8)")
    scored = join_aggregate(
        force_sort_merge_join(occurrences),
        levels.select("window", ratio.alias("ratio")),
        "window",
    )
    return scored.groupBy("url_key").agg(
        F.avg("ratio").cast("double").alias("log_ratio")
    )


def fit_platt_scaling(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds of `block` from `log_ratio, verdict` rows.

    The fit uses a histogram with bin width 0.01. Smoothing keeps ratios within about 150 of zero, bounding its size.
    """
    verdict_counts = (F.count_if(F.col("verdict") == verdict) for verdict in VERDICTS)
    histogram = scored.groupBy(F.round("log_ratio", 2)).agg(*verdict_counts)
    ratio, allowed, blocked = np.array(sorted(histogram.collect()), np.float64).T
    # Platt's targets lie strictly between 0 and 1, so the fit stays finite even if the classes are separable.
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    bin_counts = allowed + blocked
    design = np.stack([ratio, np.ones_like(ratio)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        hessian = design.T * (bin_counts * p * (1 - p)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - bin_counts * p))
    return float(coefficients[0]), float(coefficients[1])


def _char_windows(url_col: str, order: int) -> Column:
    """Return sliding windows holding each character, or the end marker, and the `order` characters before it."""
    padded = F.concat(F.lit(_START * order), F.col(url_col), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _explode_suffixes(windows: DataFrame, order: int) -> DataFrame:
    return windows.withColumn(
        "ngram",
        F.explode(
            F.array(*(F.right("window", F.lit(n + 1)) for n in range(order + 1)))
        ),
    )


def _context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1)
