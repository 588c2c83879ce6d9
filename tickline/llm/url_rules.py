"""URL allow and block rules. A short list compiles to one expression; a rules table of any size is matched by joins."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.text import column
from tickline.operators.joins import join_aggregate
from tickline.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
VERDICTS = (ALLOW, BLOCK)

_TO_LOWER = (string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """A rule matching a path prefix on a host and all its subdomains. ASCII letters in the host are lowercased."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def domain(self) -> str:
        return self.host.translate(str.maketrans(*_TO_LOWER))

    @property
    def name(self) -> str:
        return self.domain + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing ASCII letters. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), *_TO_LOWER)


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return _extract_url_part(url, 2)


def with_matching_rule(
    urls: DataFrame, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Add a `rule` column as defined by `matching_rule`. Expects non-null `host` and `path` columns.

    A rules table has the columns `verdict, host, path`. Duplicates are allowed, rows with a null verdict or host are
    ignored, and a null path defaults to `/`.
    """
    if isinstance(rules, DataFrame):
        return urls.join(
            materialize(_match_longest_prefix(urls, rules)), ["host", "path"], "left"
        )
    return urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules win ties."""
    _validate_verdicts({rule.verdict for rule in rules})
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.domain}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _match_longest_prefix(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `host, path, rule` for each distinct host and path that matches a rule.

    Each URL first looks up the prefix lengths of its domains' rules, then joins on its path truncated to each length.
    This avoids a Cartesian product for hosts with many rules and many pages.
    """
    domain = F.translate("host", *_TO_LOWER).alias("domain")
    prefix = F.coalesce("path", F.lit("/")).alias("prefix")
    normalized_rules = materialize(
        rules.select(domain, prefix, "verdict").dropna().distinct()
    )
    invalid_verdict_expr = F.min(
        F.when(~F.col("verdict").isin(*VERDICTS), F.col("verdict"))
    )
    max_labels, invalid_verdict = normalized_rules.agg(
        F.max(_label_count("domain")), invalid_verdict_expr
    ).first()
    _validate_verdicts({invalid_verdict} - {None})

    depths = F.sequence(F.lit(1), F.least(_label_count("host"), F.lit(max_labels or 1)))
    domains = F.transform(
        depths,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    url_domains = (
        urls.select("host", "path").distinct().withColumn("domain", F.explode(domains))
    )
    prefix_lengths = normalized_rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    name = F.concat("domain", "prefix")
    precedence = F.struct(
        -F.length(name), F.col("verdict") != BLOCK, name.alias("name"), "verdict"
    )
    return (
        join_aggregate(url_domains, prefix_lengths, "domain", "inner")
        .select("host", "path", "domain", F.explode(prefixes).alias("prefix"))
        .join(normalized_rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.min(precedence).alias("best"))
        .select("host", "path", F.struct("best.name", "best.verdict").alias("rule"))
    )


def _validate_verdicts(verdicts: set[str]) -> None:
    if unknown := verdicts - set(VERDICTS):
        raise ValueError(
            f"A rule must allow or block, not: {', '.join(sorted(unknown))}"
        )


def _label_count(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(column(url), F.lit("")), "://([^/?#]*)([^?#]*)", group
    )
