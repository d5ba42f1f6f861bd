"""Verdicts on urls: fixed host and path rules, and path templates learned from them.

Urls that a rule decides are the labelled ones. The paths of each host form a tree, in which
segments that vary become wildcards: those with digits, and places where most urls have a
value of their own. A branch whose share of blocked urls differs from its parent's by no
more than chance is merged with the parent. What remains is rejected if its smoothed share
of blocked urls reaches PURITY. Smoothing leans on the same template over all hosts, so an
unknown host is judged by what such paths are elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.texts import read_table

# Rule -> verdict: a host with all its subdomains, and how the path starts.
RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
    "net/es/": "block", "net/fr/": "block",
}
DEPTH = 4
MANY_VALUES = 20
STRENGTH = 10.0
PURITY = 0.9
CHANCE = 1.96


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A to Z lowered; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        suffix, _, start = rule.partition("/")
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith("/" + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def shape_of(path: Column) -> Column:
    """The path's first DEPTH segments in lower case; those with a digit are wildcards."""
    parts = F.slice(F.filter(F.split(path, "/"), lambda p: p != ""), 1, DEPTH)
    return F.transform(parts, lambda p: F.when(p.rlike("[0-9]"), "*").otherwise(F.lower(p)))


def branches(shapes: DataFrame) -> DataFrame:
    """Add `nodes`: the templates from the root of the host's tree down to each shape.

    A place becomes a wildcard where at least MANY_VALUES segments occur and most urls
    have a segment of their own.
    """
    tree = shapes.withColumn("nodes", F.array(F.lit("/")))
    for depth in range(DEPTH):
        part = F.get("shape", F.lit(depth))
        parent = F.element_at("nodes", -1)
        values = (tree.where(part.isNotNull()).groupBy("host", parent.alias("parent"), part.alias("part"))
                  .agg(F.sum("urls").alias("urls"))
                  .groupBy("host", "parent").agg(F.count("*").alias("values"), F.sum("urls").alias("urls"))
                  .select("host", "parent", ((F.col("values") >= MANY_VALUES)
                                             & (2 * F.col("values") > F.col("urls"))).alias("varies")))
        node = F.concat("parent", F.when(F.col("varies"), "*").otherwise(part), F.lit("/"))
        tree = (tree.withColumn("parent", parent).join(values, ["host", "parent"], "left")
                .withColumn("nodes", F.when(part.isNull(), F.col("nodes")).otherwise(
                    F.concat("nodes", F.array(node)))).drop("parent", "varies"))
    return tree


def learned(urls: DataFrame) -> DataFrame:
    """host, shape, template and blocked_share, from rows of host, shape and ruled verdict."""
    labelled = F.col("ruled").isNotNull().cast("long")
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.sum(labelled).alias("labelled"),
        F.sum((F.col("ruled").eqNullSafe("block")).cast("long")).alias("blocked"))
    each = branches(shapes).select("host", "shape", "labelled", "blocked",
                                   F.posexplode("nodes").alias("depth", "node"))
    own = each.groupBy("host", "node").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    anywhere = own.groupBy("node").agg(((F.sum("b") + 0.5) / (F.sum("n") + 1)).alias("usual"))
    chains = (each.select("host", "shape", "depth", "node").join(own, ["host", "node"]).join(anywhere, "node")
              .groupBy("host", "shape").agg(F.sort_array(F.collect_list(F.struct(
                  "depth", "node", ((F.col("b") + STRENGTH * F.col("usual")) / (F.col("n") + STRENGTH)
                                    ).alias("share"), "n"))).alias("chain")))

    def differs(parent: Column, child: Column) -> Column:
        spread = F.sqrt(parent["share"] * (1 - parent["share"]) / (child["n"] + STRENGTH))
        return F.abs(child["share"] - parent["share"]) > CHANCE * spread

    chosen = F.aggregate(F.slice("chain", 2, DEPTH), F.get("chain", F.lit(0)),
                         lambda kept, node: F.when(differs(kept, node), node).otherwise(kept))
    return chains.withColumn("chosen", chosen).select(
        "host", "shape", F.col("chosen.node").alias("template"), F.col("chosen.share").alias("blocked_share"))


def judged(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule, verdict, template and blocked_share for every row.

    Urls that are null or lack :// have an empty host and path and are judged like any
    others of that kind. Rows may repeat; other columns are left out.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    urls = urls.withColumn("ruled", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")])
                           ).withColumn("shape", shape_of(F.col("path")))
    found = F.when(F.col("blocked_share") >= PURITY, "block").otherwise("allow")
    return urls.join(learned(urls), ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", found).alias("verdict"),
        "template", "blocked_share")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages."""
    return judged(read_table(spark, tables_dir, "pages"), RULES)
