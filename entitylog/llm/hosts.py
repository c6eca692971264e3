"""URL filter: fixed rules, and trust spread over the link graph for all other urls.

Rules name a host and a path; the longest rule that fits a url decides. Every host starts with trust for the share of
its urls that rules allow, and with distrust for the share they block. Personalised PageRank
carries trust along links, and distrust against them, so that a host linking to blocked hosts is distrusted.
Both are measured against the same walk with every host's urls counted in full. A host is blocked when its
distrust outweighs its trust and makes up enough of that full walk; a few blocked urls do not condemn their neighbours.

Links are the absolute ones in a page. A host and its parent domain also count as linked both ways if both have pages
and no other host lies right below that domain; domains with several hosts may be shared by unrelated owners. A url that
is NULL or lacks ``://`` has an empty host and is allowed. Repeated pages only add weight to their links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut
from entitylog.sources.tables import read_table

# (verdict, host and path)
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
DAMPING = 0.85
ROUNDS_PER_WRITE = 4
# The walks end when the scores change by less than this share of their sum between two writes.
TOLERANCE = 1e-4
# Distrust must exceed this many times the trust.
BLOCK_RATIO = 1.0
# Distrust must reach this share of the full walk. A host that only links to one blocked host of its size has 0.46.
LEAST_DISTRUST = 0.4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKS = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'<>\s]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; NULL if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(f"/{start}"), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b, weight): links between different hosts, from ``pages`` with ``host`` and ``html``."""
    linked = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINKS), F.lit(1))).alias("b"))
    linked = linked.select("a", F.translate("b", UPPER, LOWER).alias("b")).groupBy("a", "b").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    single = hosts.groupBy(parent.alias("b")).agg(F.min("host").alias("a"), F.count("*").alias("n")).where("n = 1")
    family = single.join(hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b", F.lit(1.0).alias("weight"))
    both = family.union(family.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    return linked.union(both).where("a <> b AND a <> '' AND b <> ''").groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(walk, host, score, full) of personalised PageRank from ``seeds`` with the same columns.

    The walk ``trust`` follows links, the walk ``distrust`` goes against them. ``score`` and ``full`` are carried alike.
    """
    ways = links.select(F.lit("trust").alias("walk"), "a", "b", "weight").union(
        links.select(F.lit("distrust").alias("walk"), F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    out = ways.groupBy("walk", "a").agg(F.sum("weight").alias("all"))
    steps = cut(ways.join(out, ["walk", "a"]).select("walk", F.col("a").alias("host"), "b", (damping * F.col("weight") / F.col("all")).alias("part")))
    start = cut(seeds.select("walk", "host", "score", "full"))
    back = start.select("walk", "host", *[((1 - damping) * F.col(c)).alias(c) for c in ("score", "full")])
    total = start.agg(F.sum("full")).first()[0] or 0.0
    scores, change = start, None
    while change is None or change > tolerance * total:
        before = scores.select("walk", "host", (-F.col("score")).alias("score"), (-F.col("full")).alias("full"))
        for _ in range(ROUNDS_PER_WRITE):
            moved = scores.join(steps, ["walk", "host"]).select("walk", F.col("b").alias("host"), *[(F.col(c) * F.col("part")).alias(c) for c in ("score", "full")])
            scores = moved.union(back).groupBy("walk", "host").agg(F.sum("score").alias("score"), F.sum("full").alias("full"))
        scores = cut(scores)
        changes = scores.union(before).groupBy("walk", "host").agg((F.abs(F.sum("score")) + F.abs(F.sum("full"))).alias("change"))
        change = changes.agg(F.sum("change")).first()[0] or 0.0
    return scores


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, ratio: float = BLOCK_RATIO) -> DataFrame:
    """Every page with host, path, the rule that fits and the verdict."""
    parsed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules or RULES))
    judged = parsed.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("r.verdict") == "allow").alias("allowed"), F.count_if(F.col("r.verdict") == "block").alias("blocked"))
    # A host starts with the logarithm of its pages, so that one large host does not drown the rest.
    full = F.log1p("n")
    seeds = [judged.select(F.lit(walk).alias("walk"), "host", (full * F.col(c) / F.col("n")).alias("score"), full.alias("full"))
             for walk, c in (("trust", "allowed"), ("distrust", "blocked"))]
    scores = spread(host_links(parsed), seeds[0].union(seeds[1]))
    part = F.col("score") / F.col("full")
    hosts = scores.groupBy("host").agg(
        F.sum(F.when(F.col("walk") == "trust", part).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("walk") == "distrust", part).otherwise(0.0)).alias("distrust"))
    found = parsed.drop("html").join(cut(hosts), "host", "left")
    by_host = F.when((F.col("distrust") > ratio * F.col("trust")) & (F.col("distrust") >= LEAST_DISTRUST), "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", by_host).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page judged by its url."""
    return filter_urls(read_table(spark, data_dir, "pages"))
