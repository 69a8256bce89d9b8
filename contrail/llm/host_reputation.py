"""URL filter by host reputation, with a short list of rules that take precedence.

Labelled page outcomes are counted per host. A host's share of good pages is shrunk towards that
of its registered domain, the domain's towards its suffix's, and the suffix's towards all pages',
each through a beta prior whose strength comes from how much the shares at that level differ
(empirical Bayes, by moments). A host passes if the lower bound of its posterior share is high
enough. Everything is built from column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645  # a one-sided 95 % bound
LEVELS = ["host", "domain", "suffix"]
# A last label, or one of a country with the usual name for its kind of site before it, as in co.uk.
SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|or|org)\.[a-z]{2}|[^.]*)$"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _with_levels(rows: DataFrame) -> DataFrame:
    """Registered domain (the suffix and one label before it) and suffix of each host."""
    return (rows.withColumn("domain", F.regexp_extract("host", rf"(?:[^.]*\.)?{SUFFIX}", 0))
            .withColumn("suffix", F.regexp_extract("host", SUFFIX, 0)))


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Posterior share of good pages for every ``host`` in ``outcomes`` (with ``good`` 0/1) and ``hosts``.

    Returns ``host``, ``labelled`` (pages counted), ``share`` and ``bound``. A host without labels has
    the share of its domain, or else of its suffix, or else of all pages. Rows with a null outcome
    don't count, and without any outcome the result is empty.
    """
    every = outcomes.where("good is not null").select("host", "good").unionByName(
        hosts.select("host", F.lit(None).cast("int").alias("good")).distinct())
    counts = _with_levels(every.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"), F.lit(1).alias("one")))
    total = counts.groupBy("one").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).where("n > 0")
    prior = total.select("one", ((F.col("k") + 1) / (F.col("n") + 2)).alias("mean"))
    above = "one"
    for level in reversed(LEVELS):
        keys = dict.fromkeys([level, above, "one"])
        here = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k")).join(prior, [*dict.fromkeys([above, "one"])])
        noise = F.col("mean") * (1 - F.col("mean"))
        excess = F.sum(F.pow(F.col("k") - F.col("n") * F.col("mean"), 2) - F.col("n") * noise)
        # Null, and so the usual spread, where no group has two labelled pages to compare.
        spread = here.groupBy("one").agg(F.try_divide(excess, F.sum(F.col("n") * (F.col("n") - 1) * noise)).alias("spread"))
        spread = spread.select("one", F.least(F.lit(0.5), F.greatest(F.lit(0.001), F.coalesce("spread", F.lit(0.1)))).alias("spread"))
        shrunk = here.join(spread, "one").withColumn("strength", 1 / F.col("spread") - 1)
        shrunk = shrunk.withColumn("weight", F.col("n") + F.col("strength"))
        posterior = shrunk.withColumn("mean", (F.col("k") + F.col("strength") * F.col("mean")) / F.col("weight"))
        prior, above = posterior.select(level, "one", "mean"), level
    bound = F.col("mean") - BOUND_DEVIATIONS * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return posterior.select("host", F.col("n").alias("labelled"), F.col("mean").alias("share"), bound.alias("bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]],
                min_good_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """Give every page a verdict, ``allow`` or ``block``.

    ``rules`` are (verdict, ``host/path``) pairs: a rule fits its host and all subdomains if the
    url's path starts with the rule's, and the longest fitting rule decides. Else the host's
    reputation does; a host without labels has that of its domain or suffix, and without any
    labels at all nothing is blocked. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``share``, ``bound`` and ``verdict``. Repeated pages are judged alike; other columns are not read.
    """
    host, path = url_parts(F.col("url").cast("string"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    fitting, verdicts = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = (((F.col("host") == rule_host) | F.col("host").endswith("." + rule_host))
                & F.col("path").startswith(slash + rest))
        fitting.append(F.when(fits, F.lit(rule)))
        verdicts.append(F.when(fits, F.lit(verdict)))
    judged = judged.withColumn("rule", F.coalesce(*fitting)).withColumn("ruled", F.coalesce(*verdicts))
    reputation = host_reputation(outcomes, judged.select("host"))
    judged = judged.join(reputation.select("host", "share", "bound"), "host", "left")
    blocked = F.coalesce(F.col("bound") < min_good_share, F.lit(False))
    return judged.select("page_id", "host", "path", "rule", "share", "bound", F.coalesce(
        "ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"))
