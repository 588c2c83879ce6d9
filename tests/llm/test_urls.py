import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import prose
from tests.support import assert_same_rows
from tickline.llm.queries import URL_RULES
from tickline.llm.url_rules import UrlRule, matching_rule, with_matching_rule
from tickline.llm.urls import (
    count_ngrams,
    classify_urls,
    compute_log_ratios,
    fit_platt_scaling,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"

# All URLs here are synthetic.
RULE_MATCH_CASES = [
    (
        "https://Example.ORG/es/a?b#c",
        "example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    (
        "https://m.example.org/en/17",
        "m.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://example.org?x=/es/", "example.org", "", None, "allow"),
    ("x://a.com/de/://b.org/\n", "a.com", "/de/://b.org/\n", "com/de/", "block"),
    ("https://Ä😀.telecom/de/", "Ä😀.telecom", "/de/", None, "allow"),
    ("a.com/de/", "", "", None, "allow"),
    ("://" + "a" * 100_000, "a" * 100_000, "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_every_row_using_longest_matching_rule(cluttered):
    pages_df = cluttered(
        PAGES_SCHEMA, *((None, url) for url, *_ in RULE_MATCH_CASES * 2)
    )
    classified_df = classify_urls(pages_df, URL_RULES, block_from=2).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(classified_df, RULE_MATCH_CASES * 2)


def test_rule_table_gives_same_results_as_rule_list(cluttered):
    pages_df = cluttered(
        PAGES_SCHEMA, *((None, url) for url, *_ in RULE_MATCH_CASES * 2)
    )
    rules_df = cluttered(
        RULES_SCHEMA,
        *URL_RULES[1:] * 2,
        ("allow", "ORG", None),
        (None, "com", "/"),
        ("block", None, "/"),
    )
    classified_df = classify_urls(pages_df, rules_df, block_from=2).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(classified_df, RULE_MATCH_CASES * 2)


def test_overlapping_rules_match_brute_force_as_list_or_table(table):
    rng = random.Random(0)

    def make_host_path(max_parts: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_parts))
        return ".".join(labels), "".join(
            rng.choices("/x😀", k=rng.randint(0, max_parts))
        )

    def find_longest_match(host: str, path: str) -> tuple[str | None, str | None]:
        host_matches = (
            rule for rule in rules if f".{host}".endswith(f".{rule.host.lower()}")
        )
        matches = (rule for rule in host_matches if path.startswith(rule.path))
        best = min(
            matches,
            key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name),
            default=None,
        )
        return (best.name, best.verdict) if best else (None, None)

    patterns = [make_host_path(2) for _ in range(60)]
    urls = [make_host_path(4) for _ in range(400)]
    rules = [
        UrlRule(rng.choice(["allow", "block"]), host.replace("b", "B"), path)
        for host, path in patterns
    ]
    for ruleset in (rules, table(RULES_SCHEMA, *rules)):
        result_df = with_matching_rule(
            table("host string, path string", *urls), ruleset
        ).select("host", "path", "rule.*")
        assert_same_rows(
            result_df,
            [(*host_path, *find_longest_match(*host_path)) for host_path in urls],
        )


def test_empty_and_invalid_rule_tables(table):
    urls_df = table("host string, path string", ("a.org", "/"))
    assert with_matching_rule(urls_df, table(RULES_SCHEMA)).collect() == [
        ("a.org", "/", None)
    ]
    with pytest.raises(ValueError, match="maybe"):
        with_matching_rule(urls_df, table(RULES_SCHEMA, ("maybe", "org", "/")))


def log_likelihood(url, examples, order, min_context):
    next_char_counts = defaultdict(Counter)
    for example in examples:
        padded = "\x02" * order + example + "\x03"
        for end in range(order, len(padded)):
            for n in range(order + 1):
                next_char_counts[padded[end - n : end]][padded[end]] += 1
    padded, total = "\x02" * order + url + "\x03", 0
    for end in range(order, len(padded)):
        p = 1 / 128
        for counts in (
            next_char_counts[padded[end - n : end]] for n in range(order + 1)
        ):
            if counts.total() >= min_context:
                p = (counts[padded[end]] + len(counts) * p) / (
                    counts.total() + len(counts)
                )
        total += math.log(p)
    return total / (len(url) + 1)


def test_log_ratios_match_reference_ngram_models(table):
    allowed = ["abcab", "abd", "b😀a"]
    blocked = ["xyab", "xxx", ""]
    labelled_df = table(
        "url string, verdict string",
        *((url, "allow") for url in allowed),
        *((url, "block") for url in blocked),
    )
    urls = [*allowed, *blocked, "abxy", "unseen"]
    result_df = compute_log_ratios(
        table("url_key long, url string", *enumerate(urls)),
        count_ngrams(labelled_df, 3),
        3,
        2,
    )
    expected = {
        key: log_likelihood(url, blocked, 3, 2) - log_likelihood(url, allowed, 3, 2)
        for key, url in enumerate(urls)
    }
    assert dict(result_df.collect()) == pytest.approx(expected, abs=1e-7)


def test_model_classifies_unseen_urls_unless_a_rule_matches(cluttered, table):
    def make_labelled_urls(seeds):
        classes = (("aa", "allow"), ("bb", "block"))
        return [
            (f"http://{prose(n, 3, lang).replace(' ', '-')}.test/{n}", v)
            for n in seeds
            for lang, v in classes
        ]

    unseen = [
        *make_labelled_urls(range(500, 530)),
        ("http://schung-verach-tzpf.safe/", "allow"),
    ]
    pages_df = cluttered(PAGES_SCHEMA, *((0, url) for url, _ in unseen))
    examples = make_labelled_urls(range(150))
    classified_df = classify_urls(
        pages_df,
        [UrlRule("allow", "safe")],
        table("url string, verdict string", *examples),
    )
    assert_same_rows(classified_df.select("url", "verdict"), unseen)


def test_platt_scaling_recovers_true_coefficients(table):
    block_counts = {
        x / 2: round(400 / (1 + math.exp(-(2 * x / 2 - 1)))) for x in range(-4, 5)
    }
    rows = [
        (x, "block" if n < count else "allow")
        for x, count in block_counts.items()
        for n in range(400)
    ]
    assert fit_platt_scaling(
        table("log_ratio double, verdict string", *rows)
    ) == pytest.approx((2, -1), abs=0.05)


def test_empty_input_and_invalid_rule(cluttered):
    assert classify_urls(cluttered(PAGES_SCHEMA), []).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        matching_rule(F.lit(""), F.lit(""), [UrlRule("maybe", "org")])
