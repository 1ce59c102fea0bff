"""URL filters: rules by host and path, and trust that spreads over the links between hosts.

Rules decide the pages they fit. For all other pages the link graph does: links between hosts are
counted once per pair, and two personalised PageRanks run over them. Trust starts at hosts with pages
that rules allow and follows links; distrust starts at hosts with pages that rules block and follows
links backwards, since who links to bad hosts is suspect. A host starts with the share of its pages that
rules allow or block. A page without a rule is blocked if its host's distrust exceeds its trust by more
than the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.tables import read
from shopframe.sources.sinks import stage

#: Verdict, host and path of the rules applied to crawled pages.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
DAMPING, TOLERANCE = 0.85, 1e-3
#: A host is blocked if distrust less trust is above this: as if rules blocked half of its pages.
THRESHOLD = 0.5


def _lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return F.coalesce(_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules) for every host of ``hosts`` that a rule's host equals or is a parent domain of.

    ``rules`` has verdict, host and path. Each host is looked up by all its suffixes, so any number of
    rules is one equality join.
    """
    labels = F.split("host", r"\.")
    suffixes = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("suffix"))
    known = rules.select(F.col("host").alias("suffix"), "path", "verdict")
    rule = F.struct(
        (F.length("suffix") + F.length("path")).alias("length"), F.concat("suffix", "path").alias("rule"), "path", "verdict")
    return suffixes.join(known, "suffix").groupBy("host").agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, pages): how many pages of one host link to another. ``pages`` has host and html."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    return (
        pages.filter("host != ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .withColumn("target", _lower(F.col("target"))).filter("source != target")
        .groupBy("source", "target").agg(F.count("*").alias("pages"))
    )


def propagated(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(host, score): personalised PageRank over ``links`` (source, target, pages) from ``seeds`` (host, score).

    Scores keep the seeds' scale: a seed without incoming links keeps its own. Each round is written to
    the shared folder; rounds end when the score still on its way is below the tolerance for every host.
    """
    total = links.groupBy("source").agg(F.sum("pages").alias("total"))
    shares = stage(links.join(total, "source").select("source", "target", (F.col("pages") / F.col("total")).alias("share")), "link_shares")
    arriving = stage(seeds.filter("score > 0").select("host", "score"), "seed_scores")
    scores = arriving
    if shares.isEmpty():
        return scores
    while True:  # what is on its way shrinks by the damping in every round, so this ends
        arriving = stage(
            arriving.join(shares, F.col("host") == F.col("source"))
            .groupBy(F.col("target").alias("host")).agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score")), "arriving_scores")
        scores = stage(scores.union(arriving).groupBy("host").agg(F.sum("score").alias("score")), "host_scores")
        if arriving.filter(F.col("score") > TOLERANCE).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per page: page_id, host, path, the longest rule that fits (or null) and the verdict, ``allow`` or ``block``.

    ``pages`` has page_id, url and html. A rule fits its host and all subdomains if the page's path starts
    with the rule's. A url that is null or has no ``://`` has neither host nor path and is allowed.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = stage(parts.filter("host != ''").select("host").distinct(), "page_hosts")
    fitting = stage(host_rules(hosts, rules), "host_rules")
    best = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    judged = parts.join(fitting, "host", "left").withColumn("best", best).select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    shares = stage(judged.filter("host != ''").groupBy("host").agg(
        *(F.coalesce(F.avg((F.coalesce("verdict", F.lit("")) == v).cast("double")), F.lit(0.0)).alias(v) for v in ("allow", "block"))), "host_seeds")
    links = stage(host_links(pages.select(url_host(F.col("url")).alias("host"), "html")), "host_links")
    trust = propagated(links, shares.select("host", F.col("allow").alias("score")))
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "pages")
    distrust = propagated(backwards, shares.select("host", F.col("block").alias("score")))
    suspects = stage(
        distrust.union(trust.select("host", -F.col("score"))).groupBy("host").agg(F.sum("score").alias("score"))
        .filter(F.col("score") > threshold).select("host", F.lit("block").alias("linked")), "suspect_hosts")
    return judged.join(suspects, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "linked", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every crawled page."""
    return judge_urls(read(spark, data_dir, "pages"), spark.createDataFrame(list(RULES), "verdict string, host string, path string"))
