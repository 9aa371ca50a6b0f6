"""Judge web pages by address rules and by who links to whom.

Rules decide the pages they fit.  All others are decided per host: trust flows
from hosts with allowed pages along links (personalised PageRank), distrust
from hosts with blocked pages against them, as linking to bad hosts is what
discredits one.  A host is distrusted as much as the hosts it links to are on
average, so one bad link among many good ones does little, while a host that
links to bad ones only is discredited however many others do the same.  All of
it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.session import stage

DAMPING = 0.85
MAX_ROUNDS = 100
# Propagation ends when all ranks together change by less than this share.
TOLERANCE = 1e-3
# A host is blocked if its distrust is over its trust and over what a host gets of
# which half the pages are blocked.
LEAST_DISTRUST = 0.5 * (1 - DAMPING)
LINK = r"""(?i)\bhref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased;
    empty for null and for addresses without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: the rules of each host and of those it is part of."""
    labels = F.split("host", r"\.", -1)
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("name"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"))
    return (hosts.select("host", F.explode(names).alias("name")).join(named, "name")
            .groupBy("host").agg(F.sort_array(F.collect_set("r"), asc=False).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target``: every pair of different hosts, one linking to the
    other, for ``pages(host, html)``."""
    found = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    return (pages.select(F.col("host").alias("source"), F.explode(found).alias("target"))
            .withColumn("target", F.lower("target")).where("source <> '' AND source <> target").distinct())


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` for ``seeds(host, good, bad)`` over ``links``.

    A host shares its trust among those it links to, and gets the mean distrust
    of those.  Of a target that is trusted more than distrusted, only its own
    blocked pages count.  Every round is written to the shared folder; ends when
    ranks settle.
    """
    fan_out = links.groupBy("source").agg(F.count("*").alias("fan_out"))
    edges = stage(links.join(fan_out, "source"), "host-links")
    nodes = edges.select(F.col("source").alias("host")).union(edges.select("target")).distinct()
    start = seeds.join(nodes, "host", "full").select(
        "host", *[(F.coalesce(c, F.lit(0.0)) * (1 - DAMPING)).alias(c) for c in ("good", "bad")])
    ranks = stage(start.select("*", F.col("good").alias("trust"), F.col("bad").alias("distrust")), "host-ranks")
    for _ in range(MAX_ROUNDS):
        held = ranks.select("host", "trust", F.when(F.col("distrust") > F.col("trust"), F.col("distrust")).otherwise(F.col("bad")).alias("passed"))
        given = (edges.join(held, edges["source"] == held["host"])
                 .select(F.col("target").alias("host"), (F.col("trust") / F.col("fan_out")).alias("t"), F.lit(0.0).alias("d"))
                 .union(edges.join(held, edges["target"] == held["host"])
                        .select("source", F.lit(0.0), F.col("passed") / F.col("fan_out")))
                 .groupBy("host").agg(F.sum("t").alias("t"), F.sum("d").alias("d")))
        new_trust = F.col("good") + DAMPING * F.coalesce("t", F.lit(0.0))
        new_distrust = F.col("bad") + DAMPING * F.coalesce("d", F.lit(0.0))
        ranks = stage(ranks.join(given, "host", "left").select(
            "host", "good", "bad", new_trust.alias("trust"), new_distrust.alias("distrust"),
            (F.abs(new_trust - F.col("trust")) + F.abs(new_distrust - F.col("distrust"))).alias("change")), "host-ranks")
        total = ranks.agg(F.sum("change").alias("change"), F.sum(F.col("trust") + F.col("distrust")).alias("whole")).first()
        if (total["change"] or 0) <= TOLERANCE * (total["whole"] or 0):
            return ranks.select("host", "trust", "distrust")
    raise RuntimeError("host ranks did not settle")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block every row of ``pages(page_id, url, html)``.

    ``rules(verdict, host, path)`` fit their host and its subdomains where the
    address's path starts with theirs; the longest decides.  Returns ``page_id,
    host, path, rule, verdict``; rule is null where none fits and the host's
    ranks decide.  A host that neither rank reaches is allowed, as are pages
    without a host.  Null html has no links; other columns are ignored.
    """
    own = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = own.groupBy("host").agg(F.count("*").alias("pages"))
    known = stage(fitting_rules(hosts, rules), "host-rules")
    longest = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = own.join(known, "host", "left").select("page_id", "host", "path", longest.alias("rule"))
    share = lambda verdict: F.avg(F.when(F.col("rule.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    links = host_links(pages.select(host_of(F.col("url")).alias("host"), "html"))
    ranks = propagate(seeds, links)
    blocked = ranks.select("host", (F.col("distrust") > F.greatest("trust", F.lit(LEAST_DISTRUST))).alias("blocked")).where("blocked")
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"))
