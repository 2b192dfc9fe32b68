"""Allow and block rules for web addresses that also reach their aliases.

Redirects and canonical links join addresses of the same page. A rule decides
the addresses it fits; an address without a rule takes over a block from any
address it is joined with, unless one of those is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# host and path prefix with the verdict for what they fit
EXAMPLE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host(url: Column) -> Column:
    """The lower-cased host with its port; empty for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """The path, without query and fragment; empty where :func:`host` is."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for the distinct urls that a rule fits; the longest rule wins.

    ``rules(rule, verdict)`` holds a host and a path prefix, such as
    ``example.org/en/``, which fit the host and all its subdomains. The lists
    may be long: a url meets them through a join on the ends of its host.
    """
    parts = F.split("host", "\\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    addresses = urls.select("url").filter("url is not null").distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    keyed = addresses.filter("host <> ''").select("url", "path", F.explode(F.array_distinct(ends)).alias("rule_host"))
    known = rules.filter("rule is not null").select(
        F.substring_index("rule", "/", 1).alias("rule_host"), F.expr("substring(rule, locate('/', rule))").alias("prefix"), "rule", "verdict"
    )
    fits = keyed.join(known, "rule_host").filter(F.col("path").startswith(F.col("prefix")))
    # of equal rules with different verdicts, allow wins
    best = F.min(F.struct(-F.length("rule"), F.col("rule"), F.col("verdict"))).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(walked, "/")).otherwise(path)


def resolve(target: Column, url: Column) -> Column:
    """The address that a link ``target`` names on the page at ``url``.

    A target may be whole or begin with ``//``, ``/``, ``?``, ``#`` or a path
    segment; ``&amp;`` stands for ``&``.
    """
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    site, page = F.regexp_extract(url, r"^(.*?://[^/?#]*)", 1), F.regexp_extract(url, r"^([^?#]*)", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(path(url), r"^(.*/)", 1), F.lit("")), F.lit("/"))
    from_root = F.when(target.startswith("/"), target).otherwise(F.concat(folder, target))
    file, rest = F.regexp_extract(from_root, r"^([^?#]*)", 1), F.regexp_extract(from_root, r"^[^?#]*(.*)", 1)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, "^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(page, target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(url, "^([^#]*)", 1), target))
        .otherwise(F.concat(site, _without_dots(file), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: each page's url with the one it redirects to or names as canonical, from its ``html``.

    Reads ``<link rel="canonical" href=...>`` and ``<meta http-equiv="refresh"
    content="...url=...">``; targets are resolved against the page's url.
    """
    link = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    meta = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(link, r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1), F.regexp_extract(meta, r"(?i)\burl=[\"']?([^\"'\s>]+)", 1))
    found = pages.filter("url is not null and html is not null").select("url", F.explode(targets).alias("target")).filter("target <> ''")
    return found.select(F.col("url").alias("a"), resolve(F.col("target"), F.col("url")).alias("b"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url, html, ...)``.

    ``redirects(a, b)`` adds pairs of joined urls to those found in the pages.
    ``rule`` is null where none fits; the verdict then comes from the joined
    urls, and is ``allow`` without any. A null url is allowed.
    """
    links = page_links(pages)
    links = links.union(redirects.select("a", "b")) if redirects is not None else links
    joined = connected_components(links)
    decided = match_rules(pages.select("url").union(joined.select("node")), rules)
    groups = joined.join(decided, joined["node"] == decided["url"]).groupBy("component").agg((F.min("verdict") == "block").alias("blocked"))
    aliases = joined.join(groups.filter("blocked"), "component").select(F.col("node").alias("url"), "blocked")
    verdict = F.coalesce("verdict", F.when(F.col("blocked"), F.lit("block")), F.lit("allow"))
    return pages.select("page_id", "url").join(decided, "url", "left").join(aliases, "url", "left").select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule", verdict.alias("verdict")
    )


def rule_table(spark, rules: Sequence[tuple[str, str]] = EXAMPLE_RULES) -> DataFrame:
    """``rule, verdict`` rows for :func:`judge_pages` from pairs of them."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")
