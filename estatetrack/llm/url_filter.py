"""Which pages to keep by their URLs: fixed rules, and what they teach about each host's other pages.

A rule names a host with all its subdomains and how the path begins; of those that fit,
the longest decides. Pages without a rule are judged by templates learnt from the pages
with one:

1. Pages are counted by host and by the shape of their path, its first DEPTH segments
   with every number in them written as 0. All further steps work on these counts.
2. Each host's shapes form a tree, built from the root. A segment stays a branch of its
   own if it holds a fair share of its node's pages and its share of blocked ones differs
   from the node's beyond chance. All others, such as names, dates and branches that
   behave alike, merge into one wildcard.
3. A template is rejected if the blocked share of its ruled pages is high, after adding
   DOUBT pages that are blocked by half. Few or no ruled pages never reject a template.

A branch without ruled pages shows no difference, so it is judged with those beside it:
where all ruled sections of a host are blocked, its other sections are too.

A null URL or one without :// has an empty host and path, and such pages share a
template. Every row is judged, whatever its id. Only A to Z are lower-cased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack.llm import common
from estatetrack.session import stage

# Verdicts for hosts with their subdomains, written host/path.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
DEPTH = 4  # segments that tell templates apart; what follows them doesn't
FAIR_SHARE = 0.01  # of a node's pages, for a branch of its own; so a node has at most 100
DEVIATIONS = 4.0  # standard deviations beyond which shares of blocked pages differ
DOUBT = 10.0
REJECTED = 0.8


def with_place(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host and path: what stands between :// and the query or fragment."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.substring_index(rest, "/", 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("_rest", rest).withColumns({
        "host": host, "path": F.expr("substring(_rest, char_length(substring_index(_rest, '/', 1)) + 1)")}).drop("_rest")


def rule_of(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _shape() -> Column:
    """The path's first segments, numbers written as 0; one that ended earlier has fewer."""
    return F.transform(F.slice(F.split("path", "/", DEPTH + 2), 2, DEPTH), lambda s: F.regexp_replace(s, "[0-9]+", "0"))


def _templates(shapes: DataFrame) -> DataFrame:
    """host, shape, n, ruled and blocked with the template that each shape belongs to."""
    rows = shapes.withColumn("template", F.lit(""))
    node, sums = ["host", "template"], ["n", "ruled", "blocked"]
    for level in range(1, DEPTH + 1):
        rows = rows.withColumn("step", F.coalesce(F.try_element_at("shape", F.lit(level)), F.lit("")))
        branches = rows.groupBy(*node, "step").agg(*[F.sum(c).alias(c) for c in sums])
        whole = branches.groupBy(*node).agg(*[F.sum(c).alias(f"all_{c}") for c in sums])
        share = F.col("all_blocked") / F.col("all_ruled")
        # Compared as the counts of blocked pages, so that no branch divides by zero.
        apart = F.abs(F.col("blocked") - F.col("ruled") * share) > DEVIATIONS * F.sqrt(F.col("ruled") * share * (1 - share))
        own = branches.join(whole, node).where((F.col("all_ruled") > 0) & (F.col("n") >= FAIR_SHARE * F.col("all_n")) & apart)
        rows = rows.join(own.select(*node, "step", F.lit(True).alias("own")), [*node, "step"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.when(F.col("own"), F.col("step")).otherwise("*"))).drop("own", "step")
        rows = stage(rows, "url-templates")
    return rows


def rejected_shapes(shapes: DataFrame) -> DataFrame:
    """host and shape of all pages whose template is mostly blocked, from counts of pages, ruled and blocked ones."""
    templates = _templates(shapes)
    purity = (F.sum("blocked") + DOUBT / 2) / (F.sum("ruled") + DOUBT)
    bad = templates.groupBy("host", "template").agg(purity.alias("purity")).where(F.col("purity") >= REJECTED)
    return templates.join(bad, ["host", "template"], "left_semi").select("host", "shape")


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """key, host, path, rule and verdict (allow or block) of every page."""
    placed = with_place(pages.select(F.col(key).alias(key), F.col(url).alias("_url")), "_url").drop("_url")
    ruled = placed.withColumn("rule", rule_of(rules))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    judged = ruled.withColumn("verdict", verdict)
    shapes = stage(judged.groupBy("host", _shape().alias("shape")).agg(
        F.count(F.lit(1)).alias("n"), F.count("rule").alias("ruled"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")), "url-shapes")
    bad = rejected_shapes(shapes).withColumn("bad", F.lit(True))
    open_ = judged.where("rule is null").withColumn("shape", _shape()).join(bad, ["host", "shape"], "left")
    return judged.where("rule is not null").unionByName(
        open_.withColumn("verdict", F.when(F.col("bad"), "block").otherwise("allow")).select(judged.columns))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each stored web page by its URL."""
    return judge_urls(common.table(spark, data_dir, "pages"))
