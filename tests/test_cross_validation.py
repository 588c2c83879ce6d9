"""Test that cross-validation fits share preprocessing without leaking data from the held-out fold."""

import random

import pytest

from tests.support import rows_moved
from tickline.models.encoding import Encoded, assign_fold
from tickline.models.scorecard import Scorecard
from tickline.sources.workspace import materialize


def test_shared_vectors_are_read_once_per_fold_and_scorecard_matches_standalone_fit(
    spark, table
):
    # Synthetic products. The term "leak" reveals the failure label, but only in the first fold.
    rng, rows = random.Random(5), []
    for product_id, fold in spark.range(900).select("id", assign_fold(3)).collect():
        heat, worn = rng.gauss(0, 1), rng.random() < 0.2
        failed = heat + 2 * worn + rng.gauss(0, 1) > 2
        rows.append(
            (
                product_id,
                int(failed),
                [heat, 0.0],
                ["worn"] * worn + ["leak"] * (failed and fold == 0),
            )
        )
    examples_df = materialize(
        table(
            "id bigint, response int, numbers array<double>, terms array<string>", *rows
        )
    )
    encoded = Encoded.of(examples_df, ["heat", "idle"], folds=3)
    with rows_moved(spark) as metrics:
        low_reg, high_reg = Scorecard.fit_each(encoded, [2.0, 3.0], left_out=0)
    assert metrics.shuffled < len(rows)

    standalone = Scorecard.fit_all(
        examples_df.filter(assign_fold(3) != 0), ["heat", "idle"], 2.0
    )
    assert encoded.vocabularies[None] == ["leak", "worn"] and encoded.vocabularies[
        0
    ] == ["worn"]
    assert low_reg.numbers == pytest.approx(
        standalone.numbers
    ) and low_reg.terms == pytest.approx(standalone.terms)
    assert 0 < high_reg.terms["worn"] < low_reg.terms["worn"]
