"""Ledger of quality rule results. Text is scanned once, and later filtering uses only the stored bitmasks.

Each rule maps to one bit of `failed_bits`. A policy is a named, versioned set of rules, applied as a bitmask. Changing
policies, comparing them or running a rule ablation reads only the ledger, which takes a few bytes per document.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.text_measures import compute_text_metrics
from tickline.sources.files import Files, join

_RULES_FILE = "_rules.json"
_MAX_RULES = 63


class Rule(NamedTuple):
    """A quality rule. `fails_if` is a SQL predicate on the `text_measures.TEXT_METRICS` columns. Null results pass."""

    name: str
    fails_if: str


class Policy(NamedTuple):
    """A set of rules that a document must all pass to be kept. Published versions must not be modified."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def tag(self) -> str:
        return f"{self.name}/{self.version}"


RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("few_letter_words", "100 * n_letter_words < 70 * n_words"),
    Rule("shouting", "100 * n_upper_words > 40 * n_words"),
    Rule("one_word_dominates", "100 * n_top_word > 30 * n_words"),
    Rule("some_repeated_lines", "100 * n_dup_lines > 20 * n_lines"),
)

MINIMAL_POLICY = Policy("minimal", 1, ("too_short", "repeated_windows"))
PROSE_POLICY_V1 = Policy(
    "prose",
    1,
    (*MINIMAL_POLICY.rules, "many_symbols", "repeated_lines", "odd_word_length"),
)
PROSE_POLICY_V2 = Policy(
    "prose",
    2,
    (*PROSE_POLICY_V1.rules, "few_letter_words", "shouting", "one_word_dominates"),
)
STRICT_POLICY = Policy("strict", 1, (*PROSE_POLICY_V2.rules, "some_repeated_lines"))


@dataclass(frozen=True)
class RuleLedger:
    """Stored rule results. `entries` has `doc_id`, text metrics and `failed_bits`, where bit i maps to `rules[i]`."""

    entries: DataFrame
    rules: tuple[Rule, ...]

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
    ) -> "RuleLedger":
        """Write one ledger entry per `doc_id, text` row, including rows with null or duplicate ids.

        Null text has zero words. The rule definitions are saved too, so the ledger stays readable if they change.
        Fails if the path already exists.
        """
        metrics = docs.select(
            "doc_id", compute_text_metrics("text").alias("measures")
        ).select("doc_id", "measures.*")
        return cls._evaluate(metrics, path, rules)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "RuleLedger":
        rules = Files(spark).read_json(join(path, _RULES_FILE))
        if rules is None:
            raise FileNotFoundError(f"No finished ledger at {path}")
        return cls(spark.read.parquet(path), tuple(Rule(*rule) for rule in rules))

    def extended(self, rules: Sequence[Rule], path: str) -> "RuleLedger":
        """Write a new ledger with additional rules, using only the stored metrics and preserving bit positions."""
        return self._evaluate(
            self.entries.drop("failed_bits"), path, (*self.rules, *rules)
        )

    def mask(self, names: Iterable[str]) -> int:
        bit_by_name, names = {
            rule.name: 1 << bit for bit, rule in enumerate(self.rules)
        }, set(names)
        if unknown := names - bit_by_name.keys():
            raise ValueError(
                f"The ledger has no rules named: {', '.join(sorted(unknown))}"
            )
        return sum(bit_by_name[name] for name in names)

    def passes(self, policy: Policy) -> Column:
        return self._failures(policy) == 0

    def apply(self, policy: Policy) -> DataFrame:
        """Return the entries with the `policy` tag, a `kept` flag, and the policy's failed rule names as `reasons`."""
        failed = (
            F.when(F.col("failed_bits").bitwiseAND(self.mask([name])) != 0, name)
            for name in policy.rules
        )
        reasons = F.array_compact(F.array(*failed).cast("array<string>"))
        return self.entries.withColumns(
            {
                "policy": F.lit(policy.tag),
                "kept": self.passes(policy),
                "reasons": reasons,
            }
        )

    def ablation(self, policy: Policy) -> DataFrame:
        """For each rule in the ledger, count the failing documents and the documents and words that it alone rejects.

        The latter would be recovered by dropping the rule if it is `in_policy`, or filtered out by adding it otherwise.
        `always_with` is the bitmask of other rules that fail whenever this one does. An empty ledger returns no rows.
        """
        failed_bits = F.col("failed_bits")
        rule_bit = F.col("bit")
        fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
        is_only_failure = fails_rule & (
            self._failures(policy).bitwiseAND(F.bitwise_not(rule_bit)) == 0
        )
        rule_rows = (
            F.struct(F.lit(rule.name), F.lit(1 << bit).cast("long"))
            for bit, rule in enumerate(self.rules)
        )
        return (
            self._patterns()
            .select("*", F.inline(F.array(*rule_rows)).alias("rule", "bit"))
            .groupBy("rule", F.col("rule").isin(list(policy.rules)).alias("in_policy"))
            .agg(
                F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
                    "failing"
                ),
                F.sum(F.when(is_only_failure, F.col("documents")).otherwise(0)).alias(
                    "documents_decided"
                ),
                F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                    "words_decided"
                ),
                F.bit_and(F.when(fails_rule, failed_bits.bitwiseXOR(rule_bit))).alias(
                    "always_with"
                ),
            )
        )

    def compare(self, old: Policy, new: Policy) -> DataFrame:
        """Summarise the impact of a policy change as `kept_before, kept_after, documents, words`."""
        kept_flags = self.passes(old).alias("kept_before"), self.passes(new).alias(
            "kept_after"
        )
        return (
            self._patterns()
            .groupBy(*kept_flags)
            .agg(*(F.sum(name).alias(name) for name in ("documents", "words")))
        )

    @classmethod
    def _evaluate(
        cls, metrics: DataFrame, path: str, rules: Sequence[Rule]
    ) -> "RuleLedger":
        if len({rule.name for rule in rules}) < len(rules) or len(rules) > _MAX_RULES:
            raise ValueError(
                f"A ledger takes up to {_MAX_RULES} rules with different names"
            )
        bits = (
            F.when(F.expr(rule.fails_if), 1 << bit).otherwise(0)
            for bit, rule in enumerate(rules)
        )
        metrics.withColumn(
            "failed_bits", sum(bits, F.lit(0).cast("long"))
        ).write.parquet(path, compression="zstd")
        Files(metrics.sparkSession).write_json(join(path, _RULES_FILE), list(rules))
        return cls.read(metrics.sparkSession, path)

    def _failures(self, policy: Policy) -> Column:
        return F.col("failed_bits").bitwiseAND(self.mask(policy.rules))

    def _patterns(self) -> DataFrame:
        return self.entries.groupBy("failed_bits").agg(
            F.count("*").alias("documents"), F.sum("n_words").alias("words")
        )
