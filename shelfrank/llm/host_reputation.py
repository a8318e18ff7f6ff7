"""Judge urls by rules and by the reputation of their host.

A host's share of good pages is estimated from labelled pages.  Few labels say
little, so every estimate starts from the next wider group: the host from its
registered domain, the domain from its suffix, the suffix from all pages.  How
strongly it is drawn there (the size of a beta prior) is estimated at each
level from how much the groups differ beyond chance.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.staging import written

#: (verdict, host, path): fits the host and its subdomains where the path begins so; the longest wins.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
LEAST_GOOD = 0.5
DEVIATIONS = 1.96
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")  # as in co.uk


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://`` and for null."""
    text, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, written host and path, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(fits, rule_host + rule_path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per host, from rows of (host, good).

    ``good`` is 1, 0 or null for a page without a label; a host without any
    label gets its domain's estimate.  Returns host, n_labelled, good_rate and
    highest_rate, the upper posterior bound.
    """
    labels = F.split("host", r"\.")
    tail = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), F.size(labels)), ".")
    by_country = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(F.get(labels, F.size(labels) - 2).isin(*REGISTRY_LABELS), F.lit(False))
    counted = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
    hosts = written(
        counted.withColumn("suffix", tail(F.when(by_country, 2).otherwise(1))).withColumn("domain", tail(F.when(by_country, 3).otherwise(2))), "hosts"
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    rates = hosts.select("suffix").distinct().withColumn("parent_rate", F.lit(((total.k or 0) + 1) / ((total.n or 0) + 2)))
    for level, parent in (("suffix", "suffix"), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(*dict.fromkeys([level, parent])).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = written(groups.join(rates, parent), f"{level}_rates")
        rate, n, k = F.col("parent_rate"), F.col("n"), F.col("k")
        spread = groups.agg(
            F.sum((k - n * rate) ** 2 / (rate * (1 - rate)) - n).alias("excess"), F.sum(n * (n - 1)).alias("pairs")
        ).first()
        alike = min(0.5, max(0.001, (spread.excess or 0.0) / spread.pairs)) if spread.pairs else 0.5
        size = 1 / alike - 1
        posterior = (rate * size + k) / (size + n)
        rates = groups.select(level, posterior.alias("parent_rate"))
    error = F.sqrt(posterior * (1 - posterior) / (size + n + 1))
    return groups.select("host", n.alias("n_labelled"), posterior.alias("good_rate"), F.least(F.lit(1.0), posterior + DEVIATIONS * error).alias("highest_rate"))


def judge_urls(
    pages: DataFrame, url_col: str = "url", good_col: str = "good", rules: Sequence[tuple[str, str, str]] = RULES, least_good: float = LEAST_GOOD
) -> DataFrame:
    """Add host, path, rule and verdict to every page.

    The longest fitting rule decides.  Where none fits, a page is blocked if
    even the upper posterior bound of its host's share of good pages is under
    ``least_good``, and allowed otherwise; so without labels all is allowed.
    Null and malformed urls have an empty host, which has a reputation like
    any other.  Repeated rows count as often as they occur.  Columns of pages
    named like the added ones are replaced.
    """
    host, path = url_parts(F.col(url_col))
    parted = pages.withColumn("host", host).withColumn("path", path)
    blocked = host_reputation(parted.select("host", F.col(good_col).cast("int").alias("good"))).filter(F.col("highest_rate") < least_good)
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    judged = parted.drop("_bad_host").join(blocked.select(F.col("host").alias("_bad_host")), F.col("host") == F.col("_bad_host"), "left")
    by_host = F.when(F.col("_bad_host").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("rule", rule).withColumn("verdict", F.coalesce(verdict, by_host)).drop("_bad_host")
