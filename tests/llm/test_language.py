import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, prose
from tests.support import rows_of
from tickline.llm.language import LanguageFilters, filter_by_language
from tickline.sources.tables import create_small_dataframe

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    shared_suffix = prose(0, 4, "aa")
    rows = [
        (f"{prose(seed, 100, lang)} {shared_suffix}", lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return LanguageFilters.train(
        create_small_dataframe(
            spark, [*rows, *rows[:3], (None, "aa"), ("xq xq", None)], EXAMPLES_SCHEMA
        )
    )


def identify_languages(filters, df):
    return [
        prediction for (prediction,) in df.select(filters.identify("text")).collect()
    ]


def test_identifies_unseen_texts_case_insensitively(filters, docs):
    cases = [
        (lang, prose(seed, 6, lang)) for lang in SYLLABLES for seed in range(100, 120)
    ]
    predictions = identify_languages(
        filters, docs(*((0, text.upper()) for _, text in cases))
    )
    assert [prediction.lang for prediction in predictions] == [
        lang for lang, _ in cases
    ]
    assert all(
        prediction.score > 0.8 and prediction.margin > 0.3 for prediction in predictions
    )


def test_identification_uses_full_text(filters, docs):
    assert (
        identify_languages(
            filters, docs((0, f"{prose(1, 20_000, 'aa')} {prose(1, 30_000, 'bb')}"))
        )[0].lang
        == "bb"
    )


def test_score_is_invariant_to_text_repetition(filters, docs):
    text = f"{prose(3, 9)} {prose(3, 4, 'bb')} xq "
    single, repeated = identify_languages(filters, docs((0, text), (1, text * 10_000)))
    assert (single.score, single.margin) == pytest.approx(
        (repeated.score, repeated.margin), rel=1e-12
    )


def test_language_is_undetermined_iff_text_has_no_letters(filters, docs):
    for (_, text), prediction in zip(
        EDGE_CASE_ROWS, identify_languages(filters, docs(*EDGE_CASE_ROWS)), strict=True
    ):
        assert prediction.lang in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= prediction.margin <= prediction.score <= 1


def test_coverage_corrects_for_false_positives_in_dense_filter():
    rng = np.random.default_rng(0)
    noise_ngrams, text_ngrams = (
        rng.integers(0, 2**64, n, np.uint64) for n in (1_500_000, 10_000)
    )
    languages = [f"l{bit}" for bit in range(10)]
    filters = LanguageFilters.of(
        languages,
        np.repeat([0, 9], [len(noise_ngrams), 3_000]),
        np.concatenate([noise_ngrams, text_ngrams[:3_000]]),
    )
    hits = filters.popcounts(text_ngrams, np.zeros(len(text_ngrams), np.int64), 1)
    assert hits[0, 0] > hits[0, 9] >= 3_000
    assert filters.coverage(hits, np.array([len(text_ngrams)]))[0] == pytest.approx(
        [0] * 9 + [0.3], abs=0.03
    )


def test_filter_returns_matching_rows_unchanged(filters, docs):
    df = docs(
        (1, prose(7)),
        (1, prose(7)),
        (2, prose(7, lang="bb")),
        (3, "λόγος καί"),
        (4, None),
    )
    assert rows_of(filter_by_language(df, filters)) == rows_of(df.filter("doc_id < 3"))
    assert rows_of(filter_by_language(df, filters, ["bb"])) == rows_of(
        df.filter("doc_id = 2")
    )


def test_sampled_training_is_accurate_and_independent_of_partitioning(table, docs):
    examples_df = table(
        EXAMPLES_SCHEMA,
        *((prose(seed, 50, lang), lang) for lang in SYLLABLES for seed in range(100)),
    )
    expected, actual = (
        LanguageFilters.train(examples_df.repartition(n), texts_per_language=20)
        for n in (1, 3)
    )
    assert np.array_equal(expected.planes, actual.planes)
    assert identify_languages(expected, docs((0, prose(999, 20, "cc"))))[0].lang == "cc"


def test_training_ignores_duplicates_and_null_texts(spark, table):
    examples_df = table(
        EXAMPLES_SCHEMA,
        *((prose(seed, 50, lang), lang) for lang in SYLLABLES for seed in range(10)),
    )
    duplicates_df = spark.range(50_000).select(F.lit(prose(0, 50, "bb")), F.lit("bb"))
    noisy_df = examples_df.union(duplicates_df).union(
        table(EXAMPLES_SCHEMA, (None, "zz"))
    )
    expected, actual = (
        LanguageFilters.train(df, texts_per_language=20)
        for df in (examples_df, noisy_df)
    )
    assert expected.languages == actual.languages and np.array_equal(
        expected.planes, actual.planes
    )


def test_handles_empty_input(filters, table, docs):
    assert identify_languages(filters, docs()) == []
    assert identify_languages(
        LanguageFilters.train(table(EXAMPLES_SCHEMA)), docs((0, "text"))
    ) == [("und", 0.0, 0.0)]


def test_save_and_load_preserves_predictions(spark, filters, docs, tmp_path):
    filters.save(spark, str(tmp_path / "filters"))
    df = docs(*EDGE_CASE_ROWS, *((0, prose(7, 20, lang)) for lang in SYLLABLES))
    assert identify_languages(
        LanguageFilters.load(spark, str(tmp_path / "filters")), df
    ) == identify_languages(filters, df)


@pytest.mark.parametrize("languages", [0, 11])
def test_save_and_load_preserves_bit_planes(spark, tmp_path, languages):
    ngrams = np.random.default_rng(0).integers(0, 1 << 64, 100 * languages, np.uint64)
    original = LanguageFilters.of(
        [f"l{n}" for n in range(languages)], np.arange(len(ngrams)) // 100, ngrams
    )
    original.save(spark, str(tmp_path / "filters"))
    loaded = LanguageFilters.load(spark, str(tmp_path / "filters"))
    assert loaded.languages == original.languages and np.array_equal(
        loaded.planes, original.planes
    )
