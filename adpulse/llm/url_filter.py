"""URL rules, and trust and distrust spread along links for pages that no rule decides.

A rule is a host and the start of a path, such as `example.com/en/`, with the
verdict `allow` or `block`. It fits pages of the host and all its subdomains.

Hosts whose pages the rules mostly allow are trusted, and hosts whose pages they
mostly block are distrusted. Trust follows links to the hosts that a trusted host
links to; distrust goes the other way, to the hosts that link to a distrusted one.
Both are personalised PageRank scores over the graph of hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.exact_dedup import ascii_lower
from adpulse.operators.sizing import lookup_join
from adpulse.sinks.workspace import materialized, run_folder

HOST = "(?s)^.*?://([^/?#]*)"
PATH = "(?s)^.*?://[^/?#]*([^?#]*)"
# The host of a link that names one; links within a site do not.
LINKED_HOST = "(?i)\\b(?:href|src)\\s*=\\s*[\"']?\\s*(?:https?:)?//([^/?#\"'\\s<>]+)"
# Rows of a key with more than this share of all rows are joined without a shuffle; there are at most as many such keys as its inverse.
HOT_SHARE = 1e-5


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, A-Z in lower case; empty for null and without `://`."""
    return ascii_lower(F.regexp_extract(url, HOST, 1))


def path_of(url: Column) -> Column:
    """What stands between the host and `?`, `#` or the end; empty for null and without `://`."""
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def frequent(counts: DataFrame, key: str, rows: str) -> DataFrame:
    """The keys that hold more than HOT_SHARE of all rows, from the number of rows of each key."""
    total = counts.agg(F.sum(rows)).first()[0] or 0
    return counts.where(F.col(rows) > total * HOT_SHARE).select(key)


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, pages): how many pages of a host link to another host, from (url, html)."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1), ascii_lower))
    found = pages.select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("target"))
    return found.where("source != target AND source != ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("pages"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """`hosts` with the `rules` that name the host or a domain above it; an empty list if there are none."""
    rule_host = ascii_lower(F.substring_index("rule", "/", 1))
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    rule = F.struct(F.length("rule").alias("length"), "verdict", "rule", path.alias("path"))
    named = rules.groupBy(rule_host.alias("domain")).agg(F.collect_set(rule).alias("rules"))
    labels = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(domains).alias("domain")).join(named, "domain").groupBy("host").agg(F.flatten(F.collect_list("rules")).alias("rules"))
    return hosts.join(fitting, "host", "left").withColumn("rules", F.coalesce("rules", F.array()))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, rounds: int = 40) -> DataFrame:
    """(host, trust, distrust) of all hosts that any of either reaches.

    `seeds` (host, verdict) start with a score of 1, trust for `allow` and distrust for `block`. In each round a host
    hands on `damping` times what it received in the last one: trust to the hosts it links to, distrust to the
    hosts that link to it, each by its number of linking pages. It ends when no host receives `tolerance` or more.
    """
    folder = run_folder(links.sparkSession, "host-trust")
    kind = lambda verdict, host: F.struct(F.lit(verdict).alias("verdict"), F.col(host).alias("host"))
    edges = materialized(
        links.select(kind("allow", "source").alias("giver"), kind("allow", "target").alias("taker"), "pages")
        .union(links.select(kind("block", "target"), kind("block", "source"), "pages")),
        f"{folder}/edges",
    )
    givers = materialized(edges.groupBy("giver").agg(F.sum("pages").alias("given"), F.count(F.lit(1)).alias("links")), f"{folder}/givers")
    hubs = materialized(frequent(givers, "giver", "links"), f"{folder}/hubs")
    shares = materialized(
        lookup_join(edges, givers, "giver", hubs).select("giver", "taker", (F.col("pages") / F.col("given") * damping).alias("share")),
        f"{folder}/shares",
    )
    received = materialized(seeds.select(F.struct("verdict", "host").alias("giver"), F.lit(1.0).alias("score")), f"{folder}/received-0")
    scores = received
    for number in range(1, rounds + 1):
        handed = lookup_join(shares, received, "giver", hubs).groupBy("taker").agg(F.sum(F.col("share") * F.col("score")).alias("score"))
        received = materialized(handed.withColumnRenamed("taker", "giver"), f"{folder}/received-{number}")
        scores = scores.union(received)
        if (received.agg(F.max("score")).first()[0] or 0.0) < tolerance:
            break
    score_of = lambda verdict: F.sum(F.when(F.col("giver.verdict") == verdict, F.col("score")).otherwise(0.0))
    return scores.groupBy("giver.host").agg(score_of("allow").alias("trust"), score_of("block").alias("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame, seed_share: float = 0.5, least: float = 0.05) -> DataFrame:
    """Every row of `pages` (url and any other columns) with the verdict `allow` or `block`.

    Returns `row` (a struct of all input columns, so no names can clash), host, path, rule and verdict. Of the `rules`
    (rule, verdict) that fit a page the longest decides, and of equally long ones `block`. Other pages are blocked
    if their host's distrust is `least` or more and exceeds its trust. A host is a seed if rules allow,
    or block, more than `seed_share` of its pages. A url that is null or has no `://` has no host, and without a host
    a page is allowed. Repeated pages and rules change nothing; an empty table gives an empty one.
    """
    folder = run_folder(pages.sparkSession, "url-filter")
    located = pages.select(F.struct(*(pages[c] for c in pages.columns)).alias("row"), host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    hosts = materialized(located.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), f"{folder}/hosts")
    large = materialized(frequent(hosts, "host", "pages"), f"{folder}/large-hosts")
    known = materialized(rules_by_host(hosts.select("host"), rules), f"{folder}/rules")
    fitting = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"]))
    ruled = materialized(
        lookup_join(located, known, "host", large).select("row", "host", "path", F.array_max(fitting).alias("decided")),
        f"{folder}/ruled",
    )
    verdict = F.col("decided.verdict")
    judged = ruled.where("host != ''").groupBy("host").agg(*(F.avg((verdict.eqNullSafe(v)).cast("int")).alias(v) for v in ("allow", "block")))
    seed = F.when(F.col("allow") > seed_share, "allow").when(F.col("block") > seed_share, "block")
    seeds = judged.select("host", seed.alias("verdict")).where("verdict IS NOT NULL")
    scores = spread(links, seeds).where((F.col("distrust") >= least) & (F.col("distrust") > F.col("trust"))).select("host", F.lit("block").alias("by_links"))
    by_host = materialized(hosts.select("host").join(scores, "host", "left"), f"{folder}/verdicts")
    return lookup_join(ruled, by_host, "host", large).select(
        "row", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce(verdict, "by_links", F.lit("allow")).alias("verdict"))
