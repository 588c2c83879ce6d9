"""Tests for the predefined queries against the sample tables."""

import struct
import zlib
from collections import Counter
from itertools import accumulate
from statistics import mean

import pytest

from tests.llm.corpus import read_test_rows, reference_token_ids, words
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir
from tickline.llm import queries, queries_sql

SCALE_FACTOR = "sf0.01"


@pytest.fixture
def run(spark):
    """Return a function that runs a query, checks the names and types of its leading columns, and collects it."""

    def run_query(query, schema_prefix: str) -> list:
        result_df = query(spark, get_data_dir(SCALE_FACTOR))
        assert ", ".join(" ".join(field) for field in result_df.dtypes).startswith(
            schema_prefix
        )
        return result_df.collect()

    return run_query


def read_column_by_doc_id(table_name: str, column: str) -> dict:
    return dict(sorted(read_test_rows(table_name, "doc_id", column, size=SCALE_FACTOR)))


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_held_out_language_accuracy(run):
    rows = run(
        queries.document_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    labels = read_column_by_doc_id("documents", "lang")
    assert {row.doc_id: row.held_out for row in rows} == {
        id_: zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.98
    )


def test_held_out_quality_recall_per_class(run):
    rows = run(
        queries.quality_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    labels = read_column_by_doc_id("labels", "quality")
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            > 0.9
        )


def test_nearest_embeddings_match_sql(spark):
    result_df = queries.nearest_embeddings(spark, get_data_dir(SCALE_FACTOR))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert (
        assert_matches_sql(
            result_df, queries_sql.NEAREST_EMBEDDINGS, get_data_dir(SCALE_FACTOR)
        )
        > 0
    )


def test_url_models_agree_with_rule_based_training_labels(run):
    rows = run(
        queries.url_verdicts,
        "page_id bigint, host string, path string, rule string, verdict string",
    )
    assert len(rows) == len(read_test_rows("pages", "page_id", size=SCALE_FACTOR))
    assert (
        mean(
            (row.block_probability > 0.5) == (row.verdict == "block")
            for row in rows
            if row.rule
        )
        > 0.9
    )


def test_stored_tokens(run):
    rows = run(
        queries.stored_tokens,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
    texts = read_column_by_doc_id("documents", "text")
    encoded = [[*ids, 0] for ids in reference_token_ids(list(texts.values()))]
    offsets = accumulate(map(len, encoded), initial=0)
    assert_same_rows(
        map(tuple, rows), zip(texts, offsets, map(len, encoded), map(crc32, encoded))
    )


def test_packed_segments_cover_all_tokens_with_low_padding(run):
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    rows = run(queries.packed_pieces, ", ".join(f"{name} bigint" for name in columns))
    texts = read_column_by_doc_id("documents", "text")
    encoded = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            texts, reference_token_ids(list(texts.values())), strict=True
        )
    }
    assert all(
        row.ids_crc32 == crc32(encoded[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    total_tokens = sum(map(len, encoded.values()))
    assert (
        sum(row.length for row in rows)
        == total_tokens
        > 0.98 * 2048 * len({row.sequence_id for row in rows})
    )


def test_license_findings(run):
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")
    )
    texts = read_column_by_doc_id("documents", "text")
    for row in run(
        queries.license_findings,
        f"{bigint_fields}, base_labels string, labels string, score double",
    ):
        assert (row.n_base > 0) == (row.first_word is not None) == bool(row.base_labels)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert ("cc-by-nc" in row.labels) == ("CC BY-NC" in texts[row.doc_id])


def test_source_mix_meets_targets(run):
    rows = run(
        queries.source_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    sampled_words = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        sampled_words[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(
        sum(
            len(words(text))
            for text in read_column_by_doc_id("documents", "text").values()
        )
    )
    assert sampled_words == pytest.approx(targets, rel=0.05)


def test_fingerprints_are_hex_encoded(run):
    rows = run(
        queries.near_duplicates,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    expected = {
        id_: f"{reference_fingerprint(text) % 2**64:016x}"
        for id_, text in read_column_by_doc_id("documents", "text").items()
    }
    assert {row.doc_id: row.fingerprint for row in rows} == expected


def test_rule_verdicts_agree_with_quality_labels(run):
    bigint_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = run(
        queries.rule_verdicts,
        " bigint, ".join([*bigint_columns, "base_failed boolean, kept boolean"]),
    )
    labels = read_column_by_doc_id("labels", "quality")
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        mean(
            row.kept == labels[row.doc_id]
            for row in rows
            if row.doc_id in labels and not row.base_failed
        )
        > 0.99
    )
