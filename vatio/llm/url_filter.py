"""URL filtering by a tree of path templates for each host.

Listed rules judge the URLs they cover, and those verdicts label the rest.  Per
host, paths form a tree.  Level by level, digits and rare segments become
wildcards.  Frequent segments keep their names, except that siblings with mostly
labelled URLs are merged when the blocked shares among those don't differ
statistically.  A template is rejected when most of its URLs are labelled and the
smoothed share of blocked ones among them is high: lists name what to block, so a
few listed URLs say little about many unlisted ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm.tables import corpus_table, materialize


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains, and the paths that start alike."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)
MAX_DEPTH = 8
RARE_URLS = 10
LABELLED_SHARE = 0.5
MERGE_Z = 2.0
PRIOR_URLS = 20
REJECT_PURITY = 0.9


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_segments(path: Column) -> Column:
    """The path's segments with runs of digits generalised; segments beyond
    ``MAX_DEPTH`` stay together in the last one."""
    return F.split(F.regexp_replace(F.regexp_replace(path, r"^/", ""), r"[0-9]+", "#"), "/", MAX_DEPTH)


def mostly_labelled(labelled: Column, urls: Column) -> Column:
    """Whether labels cover enough of the URLs to speak for the others."""
    return labelled > LABELLED_SHARE * urls


def template_tree(paths: DataFrame) -> DataFrame:
    """The template of each distinct ``host`` and ``segments`` in ``paths``, which
    counts its URLs in ``urls``, the labelled ones in ``labelled`` and the blocked
    ones in ``blocked``."""
    totals = [F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]
    leaves = paths.withColumn("template", F.lit(""))
    depth = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(depth):
        leaves = leaves.withColumn("segment", F.get("segments", F.lit(level)))
        branches = leaves.where("segment is not null").groupBy("host", "template", "segment").agg(*totals)
        rare = F.col("urls") < RARE_URLS
        compared = ~rare & mostly_labelled(F.col("labelled"), F.col("urls"))
        single = branches.where(~compared).select("host", "template", "segment", F.when(rare, "*").otherwise(F.col("segment")).alias("name"))

        siblings = Window.partitionBy("host", "template").orderBy(F.col("blocked") / F.col("labelled"), "segment")
        pooled = (F.col("blocked") + F.lag("blocked").over(siblings)) / (F.col("labelled") + F.lag("labelled").over(siblings))
        gap = F.col("blocked") / F.col("labelled") - F.lag("blocked").over(siblings) / F.lag("labelled").over(siblings)
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / F.lag("labelled").over(siblings)))
        merged = (
            branches.where(compared)
            .withColumn("apart", F.coalesce((gap > MERGE_Z * error).cast("int"), F.lit(0)))
            .withColumn("family", F.sum("apart").over(siblings))
        )
        family = Window.partitionBy("host", "template", "family")
        others = F.count(F.lit(1)).over(family) - 1
        # Not all names are joined: a family can have very many members.
        name = F.concat(F.min("segment").over(family), F.when(others > 0, F.concat(F.lit("|+"), others)).otherwise(""))
        merged = merged.select("host", "template", "segment", name.alias("name"))
        leaves = (
            leaves.join(single.union(merged), ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("name").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), "name")))
            .drop("segment", "name")
        )
        leaves = materialize(leaves, "url-templates")
    return leaves


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for every row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (null where none fits), ``verdict`` and the path's ``template``.

    Null URLs and text without ``://`` have an empty host and path and are judged
    as one host of that name.  Repeated rows get the same answer; other columns
    are ignored; an empty table gives no rows.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", path_segments(F.col("path")))
    paths = parts.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("urls"), F.count("listed").alias("labelled"), F.count_if(F.col("listed.verdict") == "block").alias("blocked")
    )
    leaves = template_tree(materialize(paths, "url-paths"))
    # Half of the prior URLs count as blocked, so without labels nothing is rejected.
    purity = (F.sum("blocked") + PRIOR_URLS / 2) / (F.sum("labelled") + PRIOR_URLS)
    rejected = mostly_labelled(F.sum("labelled"), F.sum("urls")) & (purity >= REJECT_PURITY)
    judged = leaves.groupBy("host", "template").agg(F.when(rejected, "block").otherwise("allow").alias("learnt"))
    judged = leaves.join(judged, ["host", "template"]).select("host", "segments", "template", "learnt")
    return parts.join(judged, ["host", "segments"]).select(
        "page_id", "host", "path", "listed.rule", F.coalesce("listed.verdict", "learnt").alias("verdict"), "template"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the listed rules and the learnt templates."""
    return judge_urls(corpus_table(spark, tables_dir, "pages"))
