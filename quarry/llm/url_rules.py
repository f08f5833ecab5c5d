"""URL filter rules, carried over redirects and canonical links.

A rule names a host and the start of a path, and allows or blocks. It fits its
host and all subdomains; of several fitting rules the longest decides. Pages
that no rule fits take part in an equivalence: a redirect (a refresh header in
the page) and a canonical link say that two URLs are the same page, and the
connected components of these links carry a block to every alias. An explicit
allow anywhere among the aliases comes first.

Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components

#: (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest fitting rule as struct (rule, verdict), or null."""
    fitting = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fitting is None else fitting


def without_dots(url: Column) -> Column:
    """``url`` with the folders ``.`` and ``..`` of its path resolved."""
    def step(folders: Column, name: Column) -> Column:
        # The first, empty name stands for the root, which has no parent.
        return F.when(name == "..", F.slice(folders, 1, F.greatest(F.size(folders) - 1, F.lit(1)))).otherwise(F.concat(folders, F.array(name)))

    names = F.filter(F.split(F.regexp_replace(url_path(url), r"/(\.\.?)$", "/$1/"), "/"), lambda name: name != ".")
    path = F.array_join(F.aggregate(F.slice(names, 2, F.size(names)), F.array(F.lit("")), step), "/")
    root, rest = (F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)[^?#]*(.*)", k) for k in (1, 2))
    return F.when(url_path(url).rlike(r"/\.\.?(/|$)"), F.concat(root, path, rest)).otherwise(url)


def absolute_url(link: Column, url: Column) -> Column:
    """``link`` as found on the page ``url``: absolute, with only a host, from the root, beside the page, or within it."""
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    found = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
             .when(link.startswith("#"), url)
             .when(link.startswith("?"), F.concat(F.regexp_extract(url, r"(?s)^([^?#]*)", 1), link))
             .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), link))
             .when(link.startswith("/"), F.concat(root, link))
             .otherwise(F.concat(folder, F.when(folder.endswith("/"), F.lit("")).otherwise(F.lit("/")), link)))
    return without_dots(found)


def url_key(url: Column) -> Column:
    """The spelling under which URLs meet: host in lower case, no scheme, no fragment."""
    return F.concat(url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def alias_links(pages: DataFrame) -> DataFrame:
    """``(a, b)`` URL keys that a page's redirect or canonical link says are the same."""
    def named(tag: str, attribute: str) -> Column:
        return F.regexp_extract(F.regexp_extract("html", tag, 0), attribute, 1)

    targets = F.array(named(CANONICAL_TAG, r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"),
                      named(REFRESH_TAG, r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"))
    return (pages.where(F.col("url").contains("://") & F.col("html").rlike(r"(?i)canonical|refresh"))
            .select("url", F.explode(targets).alias("link")).where("link <> ''")
            .withColumn("link", F.regexp_replace("link", "(?i)&(amp|#38|#x26);", "&"))
            .select(url_key(F.col("url")).alias("a"), url_key(absolute_url(F.col("link"), F.col("url"))).alias("b"))
            .where("a <> b"))


def judge_urls(pages: DataFrame, links: DataFrame | None = None, rules: tuple = RULES) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    ``links`` are further known aliases as ``(a, b)`` URLs, such as redirects a
    crawler has seen. A page with a rule of its own keeps that verdict. Another is
    blocked if one of its aliases is blocked by rule and none is allowed by rule.
    Without ``://`` or with a null url, host and path are empty and the verdict is
    allow. Columns of ``pages`` that are called like the new ones are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    aliases = alias_links(pages)
    if links is not None:
        aliases = aliases.union(links.select(url_key(F.col("a")), url_key(F.col("b"))))
    groups = connected_components(aliases)
    # An alias may be a URL that was never fetched: its verdict follows from its spelling alone.
    host, rest = F.regexp_extract("id", r"(?s)^([^/?#]*)", 1), F.regexp_extract("id", r"(?s)^[^/?#]*([^?]*)", 1)
    ruled = groups.withColumn("own", rule_for(host, rest, rules)["verdict"])
    carried = (ruled.groupBy("component").agg(F.max(F.col("own") == "allow").alias("allowed"),
                                              F.max(F.col("own") == "block").alias("blocked"))
               .where("blocked and not coalesce(allowed, false)").select("component"))
    blocked = groups.join(carried, "component", "left_semi").select(F.col("id").alias("blocked_url"))
    url = F.col("url")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), url_key(url).alias("key"),
                        url_host(url).alias("host"), url_path(url).alias("path"))
    own = rule_for(F.col("host"), F.col("path"), rules)
    return rows.join(blocked, F.col("key") == F.col("blocked_url"), "left").select(
        "page.*", "host", "path", own["rule"].alias("rule"),
        F.coalesce(own["verdict"], F.when(F.col("blocked_url").isNotNull(), "block"), F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
