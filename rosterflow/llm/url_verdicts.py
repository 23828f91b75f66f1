"""URL filtering by rules, and by the links between hosts where no rule fits.

Hosts that the rules allow or block are the seeds of two personalised
PageRanks.  Trust spreads from allowed hosts along links; distrust spreads
from blocked hosts against them, to the hosts that link there.  A host is
blocked when its distrust outweighs its trust by a threshold.  Everything is
DataFrame work over one row per host and one per pair of linked hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import attach_groups, staged

Rule = tuple[str, str, str]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The host of a link to another site: an absolute or scheme-relative address in an anchor.
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
# A seed has at least 1 - DAMPING, and a host that links to seeds only DAMPING times that.
THRESHOLD = 0.05
TOLERANCE = 1e-4


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Struct of ``rule`` and ``action`` of the longest rule that fits, or NULL.

    A rule fits its host and all subdomains, if the path starts with the
    rule's.  ``rules`` is a written list; it becomes part of the query plan.
    """
    fits = [F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(start),
                   F.struct(F.lit(site + start).alias("rule"), F.lit(action).alias("action")))
            for action, site, start in sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,action:string>"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = THRESHOLD, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page, with ``distrust``.

    ``rule`` is NULL where the host's links decide; ``distrust`` is then how
    much the host's distrust exceeds its trust.  A host that neither kind of
    seed reaches is allowed.  A NULL URL has an empty host, which no rule
    fits and no link reaches.  Repeated rows stay.
    """
    url = F.col(url_col)
    rows = staged(pages.select(
        F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
        F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(html_col, F.lit("")), F.lit(LINKED_HOST), F.lit(1)),
                                     lambda h: F.translate(h, UPPER, LOWER))).alias("links"))
        .withColumn("found", longest_rule(rules, F.col("host"), F.col("path"))), "urls")
    hosts = staged(host_scores(rows, rules), "host-scores")
    by_links = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return attach_groups(rows.drop("links"), hosts, "host", "pages").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.action", by_links).alias("verdict"), "distrust")


def host_scores(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` and ``distrust`` of every host, from its pages' ``found`` rules and ``links``.

    A host is a blocked seed if a rule blocks it from the root path on, else a
    trusted seed if a rule allows any of its pages.  Blocked seeds need no
    page of their own; a link to them is enough.
    """
    whole = longest_rule([r for r in rules if r[2] == "/"], F.col("host"), F.lit("/"))["action"]
    hosts = staged(rows.groupBy("host").agg(
        F.count("*").alias("pages"), F.coalesce(F.max(F.col("found.action") == "allow"), F.lit(False)).alias("allowed"))
        .withColumn("blocked", F.coalesce(whole == "block", F.lit(False))), "hosts")
    links = staged(rows.select(F.col("host").alias("source"), F.explode("links").alias("target"))
                   .where("source <> target AND source <> ''").distinct(), "host-links")
    linked = links.select(F.col("target").alias("host")).distinct().where(whole == "block")
    blocked = staged(hosts.where("blocked").select("host").unionByName(linked).distinct(), "blocked-hosts")
    # either way a link counts as the share it has of the links of the host that set it
    degrees = staged(links.groupBy("source").agg(F.count("*").alias("degree")), "degrees")
    links = staged(attach_groups(links, degrees, "source", "degree").select(
        "source", "target", (1 / F.col("degree")).alias("share")), "link-shares")
    trust = spread(links, hosts.where("allowed AND NOT blocked").select("host"))
    distrust = spread(links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share"), blocked)
    return (hosts.join(trust.withColumnRenamed("score", "trust"), "host", "left")
            .join(distrust.withColumnRenamed("score", "against"), "host", "left")
            .select("host", "pages", (F.coalesce("against", F.lit(0.0)) - F.coalesce("trust", F.lit(0.0))).alias("distrust")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``host`` and ``score`` of the hosts that ``seeds`` reach along ``links``.

    A link hands on its ``share`` of its source's score.

    Each seed feeds in 1 - DAMPING per step, whatever the number of seeds, so
    scores mean the same in graphs of any size.  Ends when no score changes
    by more than ``TOLERANCE``.
    """
    start = seeds.select("host", F.lit(1 - DAMPING).alias("score"))
    degrees = staged(links.groupBy("source").agg(F.count("*").alias("degree")), "degrees")
    scores = staged(start, "scores")
    change = TOLERANCE + 1
    while change > TOLERANCE:
        reached = staged(degrees.join(scores.withColumnRenamed("host", "source"), "source"), "reached-hosts")
        passed = attach_groups(links, reached, "source", "degree").select(
            F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        new = staged(start.unionByName(passed).groupBy("host").agg(F.sum("score").alias("score")), "scores")
        change = new.join(scores.withColumnRenamed("score", "before"), "host", "left").agg(
            F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0] or 0.0
        scores = new
    return scores
