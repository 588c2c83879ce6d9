import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.support import assert_same_rows
from tickline.llm.quality_model import (
    FtrlParams,
    QualityModel,
    extract_ngram_features,
    sample_labelled_docs,
)
from tickline.sources.tables import create_small_dataframe

EXAMPLES_SCHEMA = "text string, label int"


def examples(seeds: range) -> list[tuple[str, int]]:
    """Generate clean synthetic prose (label 1) and prose corrupted in one of three ways (label 0)."""
    corruptions = (
        lambda t: t.replace(" ", "### "),
        str.upper,
        lambda t: f"{t.split()[0]} " * 60,
    )
    return [
        row
        for seed in seeds
        for row in ((prose(seed), 1), (corruptions[seed % 3](prose(-seed)), 0))
    ]


def scores(model, df) -> list[float]:
    return [score for (score,) in df.select(model.score("text")).collect()]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [*examples(range(90)), (None, 0), ("unlabelled", None)]
    return QualityModel.train(
        create_small_dataframe(spark, rows, EXAMPLES_SCHEMA), rows_per_shard=70
    )


def test_classifies_held_out_texts(model, table):
    held_out = examples(range(500, 560))
    assert [
        int(score >= 0.5) for score in scores(model, table(EXAMPLES_SCHEMA, *held_out))
    ] == [label for _, label in held_out]


def test_ftrl_updates_match_published_formula():
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0.2, l2=0.1, epochs=1)
    rng = np.random.default_rng(3)
    rows = [(rng.choice(12, 4, replace=False), rng.random(4)) for _ in range(60)]
    labels = rng.integers(0, 2, len(rows))
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.2
            else -(z[i] - math.copysign(0.2, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for row_index in np.random.default_rng(0).permutation(len(rows)):
        features = [
            (i, x, compute_weight(i)) for i, x in zip(*rows[row_index], strict=True)
        ]
        p = 1 / (1 + math.exp(-sum(x * w for _, x, w in features)))
        for i, x, w in features:
            g = (p - labels[row_index]) * x
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.5 * w
            n[i] += g * g
    assert ftrl.fit(rows, labels)[0][:12] == pytest.approx(
        [compute_weight(i) for i in range(12)]
    )
    assert 0 in map(compute_weight, range(12))


def test_features_are_independent_of_batching():
    texts = ["a b a", "a", "", "b!! a", "a b a"]
    batched = extract_ngram_features(pa.array(texts, pa.large_string())).rows()
    unbatched = [
        extract_ngram_features(pa.array([text], pa.large_string())).rows()[0]
        for text in texts
    ]
    assert all(
        np.array_equal(left, right)
        for left, right in zip(batched, unbatched, strict=True)
    )


def test_training_ignores_row_order_and_duplicates(model, table, docs):
    rows = [*examples(range(90)), (None, 0)]
    retrained = QualityModel.train(
        table(EXAMPLES_SCHEMA, *rows[::-1], *rows[:9]).repartition(3), rows_per_shard=70
    )
    assert scores(retrained, docs(*EDGE_CASE_ROWS)) == pytest.approx(
        scores(model, docs(*EDGE_CASE_ROWS))
    )


def test_handles_edge_cases_and_empty_input(model, table, docs):
    actual = scores(model, docs(*EDGE_CASE_ROWS))
    assert (
        len(actual) == len(EDGE_CASE_ROWS)
        and all(0 <= score <= 1 for score in actual)
        and actual[0] == actual[1]
    )
    assert scores(model, docs()) == []
    assert scores(QualityModel.train(table(EXAMPLES_SCHEMA)), docs((1, "text"))) == [
        0.5
    ]


def test_sample_deduplicates_by_id_and_respects_max_examples(docs, table):
    docs_df = docs((1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e"))
    labels_df = table(
        "doc_id long, label int", (1, 1), (1, 0), (2, 0), (3, 1), (4, None), (None, 1)
    )
    assert_same_rows(
        sample_labelled_docs(docs_df, labels_df), [("a", 0.5), (None, 0.0), ("c", 1.0)]
    )
    assert sample_labelled_docs(docs_df, labels_df, max_examples=2).count() == 2


@pytest.mark.parametrize("learned", [True, False])
def test_save_and_load_preserves_scores(spark, model, table, docs, tmp_path, learned):
    original = model if learned else QualityModel.train(table(EXAMPLES_SCHEMA))
    df = docs(*EDGE_CASE_ROWS)
    original.save(spark, str(tmp_path / "model"))
    assert scores(QualityModel.load(spark, str(tmp_path / "model")), df) == scores(
        original, df
    )
