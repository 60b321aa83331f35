"""Allow or block web pages by url rules and, where none fits, by the links between hosts.

Trust spreads from the hosts of allowed pages along links: who is linked by good hosts
is likely good. Distrust spreads from the hosts of blocked pages against the links: who
links to bad hosts is likely bad. Both are personalised PageRanks over the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
DAMPING = 0.85
ROUNDS = 20
ROUNDS_PER_CHECKPOINT = 5
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as host, path and verdict, as a table."""
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
            for host, path, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_part(url: Column, part: int) -> Column:
    """The host (1, A to Z in lower case) or the path (2) of a url; empty text without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, CAPITALS, SMALL) if part == 1 else found


def suffixes(host: Column, fewest_labels: int = 1) -> Column:
    """The host and the domains above it, down to ``fewest_labels`` labels."""
    labels = F.split(host, r"\.")
    starts = F.sequence(F.lit(1), F.greatest(F.size(labels) - fewest_labels + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.array_join(F.slice(labels, start, F.size(labels)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ``host``, the rules for it and the domains above it, longest first."""
    rule = F.struct((-F.length(F.concat("suffix", "rule_path"))).alias("shortness"), "rule_path",
                    F.concat("suffix", "rule_path").alias("rule"), "rule_verdict")
    return (hosts.select("host", F.explode(suffixes(F.col("host"))).alias("suffix"))
            .join(rules.select(F.col("host").alias("suffix"), F.col("path").alias("rule_path"),
                               F.col("verdict").alias("rule_verdict")), "suffix")
            .groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules")))


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct pairs of hosts, ``linking`` and ``linked``.

    Besides the links in the pages' html, a host and each domain above it count as linked
    both ways, up to domains of two labels: they are run by the same people.
    """
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))
    links = (pages.select("host", F.explode(targets).alias("linked"))
             .select(F.col("host").alias("linking"), F.translate("linked", CAPITALS, SMALL).alias("linked")).distinct())
    sites = (hosts.select("host").union(links.select("linked")).distinct()
             .select("host", F.explode(suffixes(F.col("host"), 2)).alias("domain")))
    return (links.union(sites).union(sites.select("domain", "host"))
            .where("linking != linked and linking != '' and linked != ''").distinct())


def spread_ranks(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of each ``kind`` of seeds: ``kind``, ``host`` and ``rank``.

    ``edges`` hold ``kind``, ``source`` and ``host``; ``seeds`` hold ``kind``, ``host`` and
    ``weight``, of which each kind's sum starts as 1. A host passes on ``damping`` of its
    rank in equal parts. What a host without edges would pass on is lost.
    """
    degrees = edges.groupBy("kind", "source").agg((F.lit(damping) / F.count("*")).alias("share"))
    steps = edges.join(degrees, ["kind", "source"]).checkpoint()
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(totals, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")).checkpoint()
    anew = start.withColumn("rank", F.col("rank") * (1 - damping))
    ranks = start
    for number in range(1, rounds + 1):
        passed = (ranks.withColumnRenamed("host", "source").join(steps, ["kind", "source"])
                  .select("kind", "host", (F.col("rank") * F.col("share")).alias("rank")))
        ranks = passed.union(anew).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if number % ROUNDS_PER_CHECKPOINT == 0 or number == rounds:
            ranks = ranks.checkpoint()
    return ranks


def distrusted_hosts(pages: DataFrame, hosts: DataFrame, ruled: DataFrame) -> DataFrame:
    """Per ``host`` that any rank reaches, the share of ``distrust`` in its trust and distrust.

    ``ruled`` holds the ``host`` and ``verdict`` of each page that a rule allows or blocks.
    """
    edges = host_edges(pages, hosts)
    walks = (edges.select(F.lit("allow").alias("kind"), F.col("linking").alias("source"), F.col("linked").alias("host"))
             .union(edges.select(F.lit("block"), "linked", "linking")))
    seeds = (ruled.where("host != ''").groupBy(F.col("verdict").alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("weight")))
    # Sums of doubles differ in their last digits between runs; rounding keeps verdicts equal.
    distrust = F.round(F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(0.0)) / F.sum("rank"), 9)
    return spread_ranks(walks.checkpoint(), seeds).groupBy("host").agg(distrust.alias("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, most_distrust: float = 0.5) -> DataFrame:
    """Allow or block each page by the longest rule that fits its url, or else by its host.

    Reads ``page_id``, ``url`` and ``html``. ``rules`` hold ``host``, ``path`` and
    ``verdict`` (allow or block). A rule fits its host and all subdomains if the url's
    path starts with the rule's. A host is blocked if more than ``most_distrust`` of the
    trust and distrust that reach it is distrust.

    Returns per row ``page_id``, ``host``, ``path``, ``rule`` (host and path, null if none
    fits), ``verdict`` and the host's ``distrust`` (null if nothing reaches it). A null
    url, or one without ``://``, has an empty host and path and is allowed, as is any
    page that neither a rule nor a link tells about. Null html holds no links. Repeated
    rows are judged alike; other columns are ignored.
    """
    pages = pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"), "html")
    urls = pages.drop("html").checkpoint()
    hosts = urls.select("host").distinct()
    fitting = F.get(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["rule_path"])), F.lit(0))
    ruled = (urls.join(host_rules(hosts, rules), "host", "left").withColumn("fitting", fitting)
             .select("page_id", "host", "path", F.col("fitting.rule").alias("rule"),
                     F.col("fitting.rule_verdict").alias("verdict")).checkpoint())
    distrusted = distrusted_hosts(pages, hosts, ruled.where(F.col("rule").isNotNull()))
    by_host = F.when(F.col("distrust") > most_distrust, "block").otherwise("allow")
    return (ruled.join(distrusted, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "distrust"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """All pages judged by the standard rules and the links between their hosts."""
    return judge_pages(spark.read.parquet(f"{tables}/pages.parquet"), rule_table(spark, RULES))
