"""Block and allow rules for urls, carried over to the other addresses of a page.

A page may be reached under several urls: by redirects, by the canonical url it
names, or with a fragment or tracking parameters that change nothing. Those
pairs are the edges of a graph whose components hold all addresses of a page.
A url that no rule fits takes the decision of its component: allow if a rule
allows any address in it, else block if a rule blocks one, else allow.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatbed.llm.components import components
from flatbed.llm.frames import saved

#: Query parameters that say where a reader came from.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&#]*"

#: The address in a page's canonical link, and in an element that sends readers on.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def after_scheme(url: Column) -> Column:
    """What follows the first `://`; empty for null or without one."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host, with A to Z in small letters."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path, up to the query or fragment."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def without_dots(url: Column) -> Column:
    """The url with the steps `.` and `..` of its path taken."""
    steps = F.split(F.regexp_replace(F.regexp_extract(path_of(url), "(?s)^/(.*)", 1), r"(^|/)(\.\.?)$", "$1$2/"), "/")

    def step(done: Column, name: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(name == "..", up).when(name == ".", done).otherwise(F.concat(done, F.array(name)))

    taken = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")
    rest = F.regexp_extract(after_scheme(url), "(?s)^[^?#]*(.*)", 1)
    return F.when(path_of(url).rlike(r"/\.\.?(?:/|$)"), F.concat(root_of(url), F.lit("/"), taken, rest)).otherwise(url)


def plain_url(url: Column) -> Column:
    """The url without fragment, tracking parameters and dots in its path."""
    url = F.regexp_replace(url, "(?s)#.*$", "")
    url = F.regexp_replace(url, rf"([?&]){TRACKING}(?:&{TRACKING})*(?:&|$)", "$1")
    return without_dots(F.regexp_replace(url, "[?&]$", ""))


def root_of(url: Column) -> Column:
    """Scheme and host."""
    return F.regexp_extract(url, "^[^:/?#]*://[^/?#]*", 0)


def resolved(link: Column, url: Column) -> Column:
    """The whole url that a link on the page at `url` means; null if the link is empty or leads to no page."""
    link = F.regexp_replace(F.trim(link), "(?i)&(?:amp|#0*38|#x0*26);", "&")
    root, folder = root_of(url), F.regexp_extract(path_of(url), "(?s)^/(.*/)?", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when((link == "") | (root == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), F.concat(F.regexp_extract(root, "^[^:]*:", 0), link))
        .when(link.startswith("/"), F.concat(root, link))
        .when(link.startswith("?"), F.concat(F.regexp_extract(url, "^[^?#]*", 0), link))
        .when(link.startswith("#"), url)
        .otherwise(F.concat(root, F.lit("/"), folder, link))
    )


def page_edges(pages: DataFrame) -> DataFrame:
    """Pairs of urls that lead to the same page, from `url` and `html`: url, other.

    A page is tied to its own plain url, to the one that it redirects to and to
    the one that it calls canonical.
    """
    url, html = F.col("url"), F.col("html")
    named = [resolved(F.regexp_extract(html, pattern, 1), url) for pattern in (CANONICAL, REFRESH)]
    return plain_edges(pages.where("url is not null"), url, *named)


def plain_edges(rows: DataFrame, *others: Column) -> DataFrame:
    """Pairs of `url` and the plain form of each other url that is not null."""
    named = rows.select("url", F.explode(F.array(*others)).alias("other")).where("other is not null")
    return named.select("url", plain_url(F.col("other")).alias("other")).where("other != '' and other != url").distinct()


def fit_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each url that one fits: url, rule, verdict.

    `rules` has host, path and verdict. A rule fits its host and all below it,
    where the url's path starts with the rule's. Of two rules of one length,
    allow wins.
    """
    host = F.split(host_of(F.col("url")), r"\.")
    below = F.transform(F.sequence(F.lit(1), F.size(host)), lambda k: F.array_join(F.slice(host, k, F.size(host)), "."))
    cut = urls.select("url", path_of(F.col("url")).alias("url_path"), F.explode(below).alias("host"))
    fits = cut.join(rules, "host").where(F.col("url_path").startswith(F.col("path")))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.char_length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """For each row: page_id, url, host, path, rule (null if none fits) and verdict.

    `edges` (two columns of urls) may add known redirects to what pages say
    themselves. A null url has an empty host and path, and is allowed.
    """
    found = page_edges(pages)
    if edges is not None:
        given = edges.toDF("url", "target").where("url is not null")
        found = found.union(plain_edges(given, F.col("url"), F.col("target")))
        found = found.union(plain_edges(given.select(F.col("target").alias("url")).where("url is not null"), F.col("url")))
    found = saved(found, "url-edges")
    urls = pages.select("url").union(found.select("url")).union(found.select("other")).where("url is not null").distinct()
    fitted = saved(fit_rules(urls, rules), "url-rules")
    aliases = components(found)
    aliases = aliases.union(aliases.select("component", "component").distinct()).toDF("url", "component")
    decided = fitted.join(aliases, "url").groupBy("component").agg(F.min("verdict").alias("shared"))  # allow sorts before block
    shared = aliases.join(decided, "component").select("url", "shared")
    return (
        pages.select("page_id", "url")
        .join(fitted, "url", "left")
        .join(shared, "url", "left")
        .select(
            "page_id",
            "url",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"),
        )
    )
