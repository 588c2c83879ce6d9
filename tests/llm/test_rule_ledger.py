import random
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, read_test_rows, prose, words
from tests.support import assert_same_rows, get_executed_plan
from tickline.llm.rule_ledger import (
    PROSE_POLICY_V1,
    PROSE_POLICY_V2,
    RULES,
    Policy,
    Rule,
    RuleLedger,
)
from tickline.sources.tables import create_small_dataframe

# Clean and corrupted synthetic prose, mapped to the rules each text fails under PROSE_POLICY_V2.
FAILED_RULES_BY_TEXT = {
    prose(1): [],
    prose(2, 49): ["too_short"],
    f"{prose(3)} {prose(3)}": ["repeated_windows"],
    prose(4).replace(" ", "# "): ["many_symbols"],
    prose(5).upper(): ["shouting"],
    prose(6).upper().replace(" ", "* "): ["many_symbols", "shouting"],
    prose(7, 200) + "\nmenu" * 5: ["repeated_lines"],
    prose(8, 200) + "\nmenu" * 2: [],
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        sum(any(map(str.isalpha, word)) for word in tokens),
        sum(word.isupper() and len(word) > 1 for word in tokens),
        max(Counter(tokens).values(), default=0),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> RuleLedger:
    docs_df = create_small_dataframe(
        spark, enumerate(FAILED_RULES_BY_TEXT), "doc_id long, text string"
    )
    return RuleLedger.write(docs_df, str(tmp_path_factory.mktemp("rules") / "ledger"))


def test_metrics_match_reference_implementation(docs, tmp_path):
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(["a", "B", " ", " ", "\n", "#"], k=n % 25)))
        for n in range(500)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *random_rows,
        *read_test_rows("documents", "doc_id", "text"),
    ]
    metrics_df = RuleLedger.write(docs(*rows), str(tmp_path / "ledger")).entries.drop(
        "failed_bits"
    )
    assert_same_rows(
        metrics_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_applies_policies_without_rescanning_text(ledger):
    verdicts_df = ledger.apply(PROSE_POLICY_V2).select(
        "doc_id", "policy", "kept", "reasons"
    )
    assert_same_rows(
        verdicts_df,
        [
            (n, "prose/2", not reasons, reasons)
            for n, reasons in enumerate(FAILED_RULES_BY_TEXT.values())
        ],
    )
    assert "Python" not in get_executed_plan(verdicts_df)
    comparison_df = ledger.compare(PROSE_POLICY_V1, PROSE_POLICY_V2).drop("words")
    assert_same_rows(
        comparison_df, [(True, True, 2), (True, False, 1), (False, False, 5)]
    )


def test_ablation_matches_toggling_each_rule(ledger):
    def count_passing(rules: set[str]) -> int:
        return ledger.apply(Policy("trial", 1, tuple(rules))).filter("kept").count()

    report = {row.rule: row for row in ledger.ablation(PROSE_POLICY_V2).collect()}
    expected = {
        name: abs(count_passing(set(PROSE_POLICY_V2.rules) ^ {name}) - 2)
        for name, _ in RULES
    }
    assert {name: row.documents_decided for name, row in report.items()} == expected
    assert (report["shouting"].failing, report["shouting"].words_decided) == (2, 80)
    assert report["repeated_lines"].always_with == ledger.mask(["some_repeated_lines"])
    assert [name for name, row in report.items() if not row.in_policy] == [
        "some_repeated_lines"
    ]


def test_ledger_persists_rule_definitions(spark, docs, tmp_path):
    RuleLedger.write(
        docs((1, "a b"), (2, "a")),
        str(tmp_path / "ledger"),
        [Rule("single", "n_words = 1")],
    )
    loaded = RuleLedger.read(spark, str(tmp_path / "ledger"))
    assert_same_rows(
        loaded.apply(Policy("own", 1, ("single",))).select("doc_id", "kept"),
        [(1, True), (2, False)],
    )
    with pytest.raises(ValueError, match="too_short"):
        loaded.passes(PROSE_POLICY_V2)


def test_adds_rule_without_rescanning_text_or_changing_existing_verdicts(
    ledger, tmp_path
):
    extended = ledger.extended(
        [Rule("long", "n_words > 100")], str(tmp_path / "extended")
    )
    rejected_df = extended.apply(Policy("brief", 1, ("long",))).filter("NOT kept")
    assert (
        rejected_df.count()
        == sum(len(words(text)) > 100 for text in FAILED_RULES_BY_TEXT)
        > 0
    )
    assert_same_rows(
        *(
            rule_ledger.apply(PROSE_POLICY_V2).select("doc_id", "kept", "reasons")
            for rule_ledger in (extended, ledger)
        )
    )
    with pytest.raises(ValueError, match="different names"):
        ledger.extended(RULES[:1], str(tmp_path / "twice"))


def test_handles_empty_input(docs, tmp_path):
    empty_ledger = RuleLedger.write(docs(), str(tmp_path / "ledger"))
    assert (
        empty_ledger.apply(PROSE_POLICY_V2).isEmpty()
        and empty_ledger.ablation(PROSE_POLICY_V2).isEmpty()
    )
