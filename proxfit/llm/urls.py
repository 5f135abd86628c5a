"""Filtering pages by URL: written rules first, then the host's reputation.

Reputation is an empirical-Bayes estimate of the share of good pages. Labelled page outcomes are
counted per host. A host's share is shrunk towards that of its registered domain, the domain's
towards that of its suffix, and the suffix's towards the overall share, each through a
beta-binomial prior whose strength is estimated from the spread of the groups on that level.
A host is blocked when even the upper bound of its posterior lies below the wanted share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxfit.llm.frames import packed, settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and the start of a path, like ``example.com/en/``; ``verdict`` is allow or block."""

    verdict: str
    target: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _first_rule(rules: list[Rule], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.target)):  # the longest is tried first
        host, slash, path = rule.target.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _posterior(groups: DataFrame) -> DataFrame:
    """Add ``a`` and ``b`` of the beta posterior to groups with ``n`` outcomes, ``good`` ones and the prior ``mean``."""
    m, n = F.col("mean"), F.col("n")
    # E(good - n m)^2 = n m (1 - m) (1 + (n - 1) r), with r = 1 / (strength + 1)
    excess = F.try_divide(F.sum(F.try_divide((F.col("good") - n * m) ** 2, m * (1 - m)) - n), F.sum(n * (n - 1)))
    r = groups.agg(excess.alias("r")).first()["r"] or 0.0
    strength = 1 / min(max(r, 1e-3), 0.9) - 1
    return groups.withColumn("a", m * strength + F.col("good")).withColumn("b", (1 - m) * strength + n - F.col("good"))


def host_reputation(outcomes: DataFrame, long_suffixes: list[str]) -> DataFrame:
    """(host, share, upper) from ``outcomes`` (host, good), where ``good`` is 1, 0 or null for pages without a label.

    ``share`` is the posterior mean of the share of good pages and ``upper`` its bound 1.645
    standard deviations above. The suffix is a host's last label, or its last two where these are
    in ``long_suffixes``; the registered domain has one label more.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    long = F.substring_index("host", ".", -2).isin(long_suffixes)
    hosts = settle(hosts.select(
        "*", F.when(long, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1)).alias("suffix"),
        F.when(long, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)).alias("domain")))
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    total = hosts.agg(*sums).first()
    overall = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    mean = (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")
    suffixes = _posterior(settle(hosts.groupBy("suffix").agg(*sums).withColumn("mean", F.lit(overall))))
    domains = settle(hosts.groupBy("suffix", "domain").agg(*sums))
    domains = _posterior(settle(domains.join(suffixes.select("suffix", mean), ["suffix"])))
    hosts = _posterior(settle(hosts.drop("suffix").join(domains.select("domain", mean), ["domain"])))
    a, b = F.col("a"), F.col("b")
    share = a / (a + b)
    return hosts.select("host", share.alias("share"),
                        (share + 1.645 * F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))).alias("upper"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", good: str = "good", min_share: float = 0.5,
               long_suffixes: tuple[str, ...] = ("co.uk", "org.uk", "com.au", "co.jp", "com.br")) -> DataFrame:
    """A verdict for every page: that of the longest fitting rule, else by the host's reputation.

    ``pages`` has a URL and a labelled outcome ``good`` (1, 0 or null where there is none).
    Returns one row per input row: ``row`` (the input row as a struct), ``host``, ``path``,
    ``rule`` (null without one), ``verdict`` (allow or block) and ``share``, the estimated share
    of good pages on the host. A null URL or one without ``://`` has an empty host and path, and
    all such pages count as one host. Without labels every host is allowed.
    """
    split = packed(pages, url=url, good=good).select(
        "row", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("good").cast("int").alias("good"))
    split = settle(split)
    judged = split.drop("good").join(host_reputation(split.select("host", "good"), list(long_suffixes)), ["host"])
    by_host = F.when(F.col("upper") < min_share, "block").otherwise("allow")
    return judged.select("row", "host", "path", _first_rule(rules, lambda r: r.target).alias("rule"),
                         F.coalesce(_first_rule(rules, lambda r: r.verdict), by_host).alias("verdict"), "share")
