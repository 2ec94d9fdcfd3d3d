"""URL filter by host reputation, shrunk level by level with beta-binomial priors.

Labelled page outcomes are counted per host, registered domain and suffix.
How much the members of a level differ from each other gives the strength of
the prior for that level; each level's posterior mean is the prior of the one
below, so a host with few labelled pages is judged by its domain and suffix.
A host is blocked when even the upper bound of its posterior share of good
pages is below the limit.  Explicit rules on host and path come first.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import materialise, read_corpus_table

# (host and path, verdict): a rule fits its host and all subdomains, where the path starts with its own.
DEFAULT_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx",
                      "com.tr", "com.tw", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk")
MIN_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645  # 95 percent, one-sided
LEVELS = ("suffix", "domain", "host")


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both empty when it is NULL or has no ``://``.  Only A-Z are lower-cased."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    host, path = F.regexp_extract(known, pattern, 1), F.regexp_extract(known, pattern, 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def site_name(host: Column) -> Column:
    """The host without user, port and final dot, by which pages share a reputation."""
    return F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?\z", "")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else NULL."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), len(r[0].partition("/")[0]))):
        rule_host, _, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def host_reputation(outcomes: DataFrame, two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """(host, n_labelled, good_share, upper_bound) from (host, good), good being 1, 0 or NULL where unknown.

    One row per host, labelled or not.  Without any label every share is 0.5.
    A numeric address is a domain of its own; all of them share one suffix.
    """
    address = F.col("host").rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])\z")
    labels = F.split("host", r"\.")
    last_two = F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2))
    n_suffix = F.when(last_two.isin(*two_label_suffixes), 2).otherwise(1)
    tail = lambda n: F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n))
    hosts = materialise(outcomes.groupBy("host").agg(
        F.count("good").alias("n_host"), F.coalesce(F.sum("good"), F.lit(0)).alias("good_host"))
        .withColumn("suffix", F.when(address, "address").otherwise(tail(n_suffix)))
        .withColumn("domain", F.when(address, F.col("host")).otherwise(tail(n_suffix + 1))), "host-outcomes")
    counts = {"host": hosts}
    for level, below in (("domain", "host"), ("suffix", "domain")):
        keys = ["domain", "suffix"] if level == "domain" else ["suffix"]
        counts[level] = counts[below].groupBy(*keys).agg(
            F.sum(f"n_{below}").alias(f"n_{level}"), F.sum(f"good_{below}").alias(f"good_{level}"))
    moments = reduce(DataFrame.unionByName, [counts[level].filter(F.col(f"n_{level}") > 0).agg(
        F.lit(level).alias("level"), F.count(F.lit(1)).alias("k"), F.sum(f"n_{level}").alias("n"),
        F.sum(F.col(f"n_{level}").cast("double") ** 2).alias("n2"), F.sum(f"good_{level}").alias("good"),
        F.sum(F.col(f"good_{level}").cast("double") ** 2 / F.col(f"n_{level}")).alias("good2"))
        for level in LEVELS]).collect()  # three rows
    strength, overall = {}, 0.5
    for row in moments:
        strength[row.level] = 1.0
        if row.k:
            overall = row.good / row.n
            spread = overall * (1 - overall)
            excess = (row.good2 - row.good * overall) / spread - (row.k - 1) if spread else 0.0
            room = row.n - row.n2 / row.n - (row.k - 1)
            correlation = min(max(excess / room if room > 0 else 0.0, 0.001), 0.5)
            strength[row.level] = 1 / correlation - 1
    shrunk, above = counts["suffix"], F.lit(overall)
    for level in LEVELS:
        if level != "suffix":
            keys = ["suffix"] if level == "domain" else ["domain", "suffix"]
            shrunk = counts[level].join(shrunk.select(*keys, "mean"), keys)
            above = F.col("mean")
        prior = F.lit(strength[level])
        shrunk = shrunk.withColumn("mean", (F.col(f"good_{level}") + above * prior) / (F.col(f"n_{level}") + prior))
    weight = F.col("n_host") + F.lit(strength["host"])
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (weight + 1))
    return shrunk.select("host", F.col("n_host").alias("n_labelled"), F.col("mean").alias("good_share"),
                         F.least(F.lit(1.0), F.col("mean") + BOUND_DEVIATIONS * deviation).alias("upper_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str]] = DEFAULT_RULES, min_good_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """One row per page: the id, host, path, rule (NULL if none fits), verdict (``allow`` or ``block``), good_share.

    ``outcomes`` holds the page id and ``good`` (1 or 0) of the labelled pages;
    other values and NULL ids count as unlabelled, and a page labelled more
    than once is good if any label says so.  Pages without a host share the empty host.
    Repeated rows give repeated results.
    """
    host, path = split_url(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"), site_name(host).alias("site"))
    known = outcomes.select(F.col(id_col).alias("page"), "good").filter(F.col("good").isin(0, 1)).groupBy("page").agg(
        F.max("good").alias("good"))
    reputation = host_reputation(split.join(known, "page", "left").select(F.col("site").alias("host"), "good")) \
        .withColumnRenamed("host", "site")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_reputation = F.when(F.col("upper_bound") < min_good_share, "block").otherwise("allow")
    return split.join(reputation, "site", "left").select(
        F.col("page").alias(id_col), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, by_reputation).alias("verdict"), "good_share")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page URL, from rules and from the quality labels stored under the page ids."""
    outcomes = read_corpus_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return judge_urls(read_corpus_table(spark, data_dir, "pages"), outcomes)
