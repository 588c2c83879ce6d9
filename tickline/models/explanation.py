"""Feature attribution for a scorecard: global feature and station importance, and per-product explanations.

A *contribution* is a feature's weight times its deviation from the mean, so a product's
contributions sum to its log-odds minus the mean log-odds.

On large datasets most of the thousands of terms get a weight, but each product has only a few dozen. Each product is
therefore evaluated only on its own terms and the few absent terms that contribute most, never the whole scorecard.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array
from tickline.models.scorecard import Scorecard
from tickline.parallel import run_concurrently
from tickline.sources.tables import create_small_dataframe
from tickline.sources.workspace import materialize


@dataclass(frozen=True)
class _Term:
    """A scorecard term with its weight and the fraction of products that have it."""

    name: str
    weight: float
    share: float

    @property
    def if_present(self) -> float:
        return self.weight * (1 - self.share)

    @property
    def if_absent(self) -> float:
        return -self.weight * self.share

    @property
    def mean_size(self) -> float:
        return self.share * abs(self.if_present) + (1 - self.share) * abs(
            self.if_absent
        )


def explain(scorecard: Scorecard, examples: DataFrame, top_k: int = 5) -> DataFrame:
    """Return ranked feature contributions as `scope, id, place, kind, line, station, feature, contribution`.

    Scope `product` lists each product's `top_k` signed contributions by magnitude. Scope `overall` ranks all features
    used by the model by mean absolute contribution, and scope `station` ranks stations by the sum of those means
    over their features.
    """
    numeric_names = [name for name, weight in scorecard.numbers.items() if weight]
    products, terms = _compute_centered_contributions(scorecard, examples)

    overall = _with_feature_metadata(
        materialize(_mean_abs_contributions(products, numeric_names, terms))
    )
    station = F.format_string("station:l%d_s%d", "line", "station").alias("feature")
    stations = (
        overall.dropna(subset=["line"])
        .groupBy(station)
        .agg(F.sum("contribution").alias("contribution"))
    )
    summaries = _placed(overall, "overall").unionByName(
        _placed(_with_feature_metadata(stations), "station")
    )
    return (
        _with_feature_metadata(
            _top_contributions(products, numeric_names, terms, top_k)
        )
        .withColumn("scope", F.lit("product"))
        .unionByName(summaries, allowMissingColumns=True)
        .select(
            "scope", "id", "place", "kind", "line", "station", "feature", "contribution"
        )
    )


def _compute_centered_contributions(
    scorecard: Scorecard, examples: DataFrame
) -> tuple[DataFrame, list[_Term]]:
    """Return `id, from_numbers, known_terms` and the terms. Numeric contributions omit zero-weight features."""
    nonzero_positions = constant_array(
        (
            position
            for position, weight in enumerate(scorecard.numbers.values())
            if weight
        ),
        "int",
    )
    weights = constant_array(scorecard.numbers.values(), "double")
    effects = F.transform(
        nonzero_positions,
        lambda position: F.col("numbers")[position] * weights[position],
    )
    products = materialize(
        scorecard.with_known_terms(examples).select(
            "id", effects.alias("effects"), "known_terms"
        )
    )

    # Only one row per scorecard feature is collected to the driver.
    total, means, term_counts = run_concurrently(
        examples.sparkSession,
        products.count,
        products.select(F.posexplode("effects")).groupBy("pos").avg("col").collect,
        products.select(F.explode("known_terms")).groupBy("col").count().collect,
    )
    shares = {position: count / total for position, count in term_counts}
    terms = [
        _Term(*term, shares.get(position, 0.0))
        for position, term in enumerate(scorecard.terms.items())
    ]
    averages = constant_array((mean for _, mean in sorted(means)), "double")
    numeric_contributions = F.zip_with(
        "effects", averages, lambda effect, average: effect - average
    )
    return (
        products.select(
            "id", numeric_contributions.alias("from_numbers"), "known_terms"
        ),
        terms,
    )


def _mean_abs_contributions(
    products: DataFrame, numeric_names: list[str], terms: list[_Term]
) -> DataFrame:
    """Return each feature's mean absolute contribution as `feature, contribution`."""
    numeric_df = (
        products.select(F.posexplode("from_numbers"))
        .groupBy("pos")
        .agg(F.avg(F.abs("col")).alias("contribution"))
        .select(
            constant_array(numeric_names, "string")[F.col("pos")].alias("feature"),
            "contribution",
        )
    )
    term_rows = [(term.name, term.mean_size) for term in terms]
    return numeric_df.union(
        create_small_dataframe(
            products.sparkSession, term_rows, "feature string, contribution double"
        )
    )


def _top_contributions(
    products: DataFrame, numeric_names: list[str], terms: list[_Term], top_k: int
) -> DataFrame:
    """Return each product's `top_k` contributions as `id, place, feature, contribution`. Ties keep scorecard order."""
    ranked_by_absence = sorted(
        range(len(terms)), key=lambda position: -abs(terms[position].if_absent)
    )
    absent_candidates = F.slice(
        constant_array(ranked_by_absence, "int"), 1, F.size("known_terms") + top_k
    )
    absent_terms = F.slice(F.array_except(absent_candidates, "known_terms"), 1, top_k)

    def lookup_values(positions_col: str, values: list[float]) -> Column:
        return F.transform(
            positions_col, lambda position: constant_array(values, "double")[position]
        )

    contributions = F.concat(
        "from_numbers",
        lookup_values("known_terms", [term.if_present for term in terms]),
        lookup_values("absent_terms", [term.if_absent for term in terms]),
    )
    feature_indices = F.concat(
        constant_array(range(len(numeric_names)), "int"),
        F.transform(
            F.concat("known_terms", "absent_terms"),
            lambda position: position + len(numeric_names),
        ),
    )
    sort_keys = F.transform("contribution", lambda value: -F.abs(value))
    entries = F.sort_array(
        F.arrays_zip(
            sort_keys.alias("order"), feature_indices.alias("input"), "contribution"
        )
    )
    feature = constant_array(
        [*numeric_names, *(term.name for term in terms)], "string"
    )[F.col("col.input")]
    return (
        products.withColumn("absent_terms", absent_terms)
        .withColumn("contribution", contributions)
        .select("id", F.posexplode(F.slice(entries, 1, top_k)))
        .select(
            "id",
            (F.col("pos") + 1).alias("place"),
            feature.alias("feature"),
            "col.contribution",
        )
    )


def _with_feature_metadata(df: DataFrame) -> DataFrame:
    """Add `kind`, `line` and `station`, parsed from a feature name such as `reading:l3_s27_f593`."""
    line, station = (
        F.regexp_extract("feature", r"(?i)\A\w+:l(\d+)_s(\d+)", group).try_cast("int")
        for group in (1, 2)
    )
    return df.withColumns(
        {"kind": F.substring_index("feature", ":", 1), "line": line, "station": station}
    )


def _placed(summary: DataFrame, scope: str) -> DataFrame:
    """Rank a summary with one row per feature or station by descending contribution, and add its `scope`."""
    rank = F.row_number().over(Window.orderBy(F.desc("contribution"), "feature"))
    return summary.withColumns({"scope": F.lit(scope), "place": rank})
