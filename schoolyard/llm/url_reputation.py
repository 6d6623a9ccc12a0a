"""URL filtering by rules first, then by the host's reputation.

Reputation is the share of bad pages, estimated from labelled page outcomes by an
empirical-Bayes beta-binomial model. Labels are few, so each host's share is shrunk
towards that of its registered domain, the domain's towards its public suffix, and the
suffix's towards the overall share. How strongly is estimated per level from how much
the shares differ beyond chance. A host is blocked when even the lower bound of its
posterior exceeds ``MAX_BAD_SHARE``, so hosts with little evidence stay.

Everything runs as built-in expressions, joins and partial aggregations. A NULL url, or
one without ``://``, has an empty host and path, fits no rule and is judged like any host.
Repeated pages count once each; labels without a page change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store

MAX_BAD_SHARE = 0.5
# Standard deviations between the posterior's mean and its lower bound (95 %, one-sided).
BOUND = 1.645
# Suffixes of two labels under which names are registered; all others have one.
TWO_PART_SUFFIXES: tuple[str, ...] = (
    "ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "org.uk")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Block or allow a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label more."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct (name, verdict) of the longest rule that fits, or NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = lambda r: ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
    return F.coalesce(F.lit(None).cast("struct<name:string,verdict:string>"), *[
        F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered])


def _shrink(level: DataFrame) -> DataFrame:
    """Posterior of each group's bad share around its ``parent`` share.

    ``level`` has ``n``, ``bad`` and ``parent``. The correlation of outcomes within groups, by the
    method of moments, gives the weight of the parent in labelled pages.
    """
    spread = F.col("parent") * (1 - F.col("parent"))
    excess = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("parent"), 2) / F.col("n") / spread) - F.count(F.lit(1))
    more, pairs = level.filter("n > 0").agg(excess, F.sum(F.col("n") - 1)).first()
    correlation = min(max((more or 0.0) / pairs if pairs else 0.0, 0.001), 0.5)
    weight = F.lit(1 / correlation - 1)
    total = weight + F.col("n")
    mean = (weight * F.col("parent") + F.col("bad")) / total
    return level.select("*", mean.alias("share"), F.sqrt(mean * (1 - mean) / (total + 1)).alias("deviation"))


def host_reputation(pages: DataFrame, outcomes: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """(host, n, bad, share, bound) for every host of ``pages``.

    ``outcomes`` has (``key``, ``bad``) with ``bad`` 0 or 1; other values count as no label.
    ``share`` is the posterior mean of the host's bad share, ``bound`` its lower bound.
    """
    labels = outcomes.select(F.col(key).alias("page"), F.col("bad").cast("int").alias("bad")).filter("bad in (0, 1)")
    hosts = store(
        pages.select(F.col(f"`{key}`").alias("page"), host_of(F.col(f"`{url}`")).alias("host"))
        .join(labels, "page", "left").groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}))
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    n, bad = hosts.agg(*counts).first()
    overall = ((bad or 0) + 0.5) / ((n or 0) + 1)
    suffixes = _shrink(hosts.groupBy("suffix").agg(*counts).withColumn("parent", F.lit(overall)))
    parents = suffixes.select("suffix", F.col("share").alias("parent"))
    domains = _shrink(hosts.groupBy("domain", "suffix").agg(*counts).join(parents, "suffix"))
    parents = domains.select("domain", F.col("share").alias("parent"))
    return _shrink(hosts.join(parents, "domain")).select(
        "host", "n", "bad", "share", F.greatest(F.lit(0.0), F.col("share") - BOUND * F.col("deviation")).alias("bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = (), key: str = "page_id",
          url: str = "url") -> DataFrame:
    """(``key``, host, path, rule, verdict, share, bound) for every row of ``pages``.

    ``verdict`` is ``block`` or ``allow``: the longest fitting rule's, else the reputation's.
    """
    reputation = store(host_reputation(pages, outcomes, key, url))
    address = F.col(f"`{url}`")
    judged = pages.select(F.col(f"`{key}`"), host_of(address).alias("host"), path_of(address).alias("path")).withColumn(
        "_rule", longest_rule(F.col("host"), F.col("path"), rules))
    method = F.when(F.col("bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return judged.join(reputation, "host").select(
        F.col(f"`{key}`"), "host", "path", F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", method).alias("verdict"), "share", "bound")
