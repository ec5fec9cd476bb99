"""Block and allow rules for web pages, carried over redirects and canonical links.

A rule is a host and a path start; it covers the host's subdomains, and the
longest fitting rule decides.  Pages without a rule take the decision of their
aliases: addresses joined by canonical links, page refreshes or mere spelling
(scheme, fragment, tracking parameters) form one component.  A component is
blocked when a rule blocks one of its addresses and none is explicitly allowed.

A null address, or one without ``://``, has an empty host and path and is
allowed.  Repeated rows are judged one by one; a null page has no links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.llm.columns import let
from docfacts.llm.components import connected_components

# The configured rules: host and path start, and what they decide.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at = rule.index("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule[:at])) & F.startswith(path, F.lit(rule[at:]))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def decision(rule: Column, rules: dict[str, str]) -> Column:
    return F.when(rule.isin(*[r for r, d in rules.items() if d == "block"]), "block").when(rule.isNotNull(), "allow")


def spelling(url: Column) -> Column:
    """One spelling for addresses that differ in scheme, fragment, tracking parameters or a last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    return F.regexp_replace(F.concat(host_of(url), path_of(url), query), r"[/?&]+$", "")


def link_targets(url: Column, html: Column) -> Column:
    """Absolute addresses that a page names as its canonical address or refreshes to."""
    html = F.coalesce(html, F.lit(""))
    canonical = F.regexp_extract(F.regexp_extract(
        html, r"(?i)<link\b[^<>]*\brel\s*=\s*[\"']?canonical\b[^<>]*>", 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(
        html, r"(?i)<meta\b[^<>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^<>]*>", 0), r"(?i)\burl\s*=\s*'?([^\"'\s>]+)", 1)
    site = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    absolute = lambda t: (F.when(t.contains("://"), t).when(t.startswith("//"), F.concat(F.lit("http:"), t))
                          .when(t.startswith("/"), F.concat(site, t))
                          .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), t)))
    return F.transform(F.filter(F.array(canonical, refresh), lambda t: t != ""), absolute)


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, host, path, rule and verdict of every page."""
    seen = pages.select("page_id", "url", link_targets(F.col("url"), F.col("html")).alias("targets"))
    links = (seen.filter(F.col("url").contains("://")).select("url", F.explode("targets").alias("target")))
    links = links.select("url", "target", spelling(F.col("url")).alias("a"), spelling(F.col("target")).alias("b"))
    groups = connected_components(links.select("a", "b"))

    def ruled(url: Column) -> Column:
        return decision(rule_for(host_of(url), path_of(url), rules), rules)

    own = pages.filter(F.col("url").contains("://")).select("url").unionByName(links.select(F.col("target").alias("url")))
    decided = (own.select(spelling(F.col("url")).alias("node"), ruled(F.col("url")).alias("d"))
               .filter(F.col("d").isNotNull()).distinct())
    # Addresses without links are components of their own.
    blocked = (decided.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
               .agg(F.min("d").alias("least")).filter(F.col("least") == "block").select("component"))
    members = groups.join(blocked, "component").select("node")
    aliases = members.unionByName(blocked.select(F.col("component").alias("node"))).distinct()
    judged = pages.select("page_id", let(F.struct(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")),
                                         lambda u: F.struct(u["host"].alias("host"), u["path"].alias("path"),
                                                            rule_for(u["host"], u["path"], rules).alias("rule"))).alias("u"),
                          F.when(F.col("url").contains("://"), spelling(F.col("url"))).alias("node"))
    verdict = F.coalesce(decision(F.col("u.rule"), rules),
                         F.when(F.col("alias").isNotNull(), "block").otherwise("allow"))
    return (judged.join(aliases.select(F.col("node").alias("alias")), F.col("node") == F.col("alias"), "left")
            .select("page_id", "u.host", "u.path", "u.rule", verdict.alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every crawled page."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), RULES)
