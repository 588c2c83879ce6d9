import random
import re
import string

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, read_test_rows, prose
from tests.support import assert_same_rows
from tickline.llm.license_notices import NOTICES, PHRASES
from tickline.llm.licenses import containment_join, format_labels, scan_licenses


@pytest.mark.parametrize("percent", [30, 60, 80, 100])
def test_containment_join_matches_brute_force(table, percent):
    rng = random.Random(percent)

    def sample_tokens(max_size: int) -> set[int]:
        return {int(rng.triangular(0, 25, 0)) for _ in range(rng.randint(1, max_size))}

    templates = [(f"t{n}", sample_tokens(10)) for n in range(12)]
    blocks = [*(sample_tokens(22) for _ in range(300)), set(), {99}]
    blocks_df = table("block int, tokens array<int>", *enumerate(map(list, blocks)))
    expected = [
        (n, label, len(block & template) / len(template))
        for n, block in enumerate(blocks)
        for label, template in templates
        if 100 * len(block & template) >= percent * len(template)
    ]
    assert_same_rows(
        containment_join(blocks_df, templates, percent / 100).drop("tokens"), expected
    )


def test_word_counts_and_phrases_match_naive_search(docs):
    boundary_cases = [
        "CC-BY cc by_CC\nby",
        "ends with MIT",
        "License starts",
        "émit license MIT licenses",
        "cc — by",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(boundary_cases),
        *read_test_rows("documents", "doc_id", "text"),
    ]
    expected = []
    for doc_id, text in rows:
        lowercased = (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
        matches = [
            (i, label)
            for i in range(len(words))
            for phrase_words, label in phrases
            if words[i : i + len(phrase_words)] == phrase_words
        ]
        expected.append((doc_id, len(words), matches))
    scanned = scan_licenses(docs(*rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.n_words, list(map(tuple, row.phrases))) for row in scanned],
        expected,
    )


def test_detects_reworded_and_wrapped_notice_at_any_offset(docs):
    notice = (
        dict(NOTICES)["bsd"]
        .replace("permitted", "allowed")
        .replace(", ", ",\n * ")
        .upper()
    )
    texts = [
        f"{prose(0, offset)} {notice} {prose(1, 50)}"
        for offset in (*range(50), 100_000)
    ]
    results = (
        scan_licenses(docs(*enumerate(texts)))
        .select(format_labels("notices"), "notices.containment")
        .collect()
    )
    assert len(results) == len(texts) and all(
        labels == "bsd" and 0.8 <= max(containments) < 1
        for labels, containments in results
    )


def test_notices_match_only_their_own_label_and_scattered_words_do_not_match(docs):
    scattered = f" {prose(0, 60)} ".join(["under the", "the MIT", "MIT License"])
    texts = [*(text for _, text in NOTICES), scattered]
    result_df = scan_licenses(docs(*enumerate(texts))).select(
        "doc_id", format_labels("notices")
    )
    assert_same_rows(result_df, enumerate([*(label for label, _ in NOTICES), ""]))


def test_handles_empty_input_and_empty_patterns(docs):
    assert scan_licenses(docs()).isEmpty()
    assert scan_licenses(
        docs((1, "MIT License")), notices=[], phrases={}
    ).collect() == [(1, 2, [], [])]
