"""Allow and block lists for web pages that follow redirects and canonical links."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.operators.components import connected_components
from meterwise.sources.scratch import Scratch

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
#: Query parameters that do not tell pages apart: marks of campaigns and clicks, and a search without a term.
_IDLE_PARAMETER = r"(?i)^((utm_[^=]*|gclid|dclid|fbclid|msclkid|yclid|mc_cid|mc_eid)(=.*)?|q=?)?$"


class Rule(NamedTuple):
    """A host with its subdomains, the start of a path, and what to do with such pages."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def query_of(url: Column) -> Column:
    """What stands between the question mark and the fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)


def address_of(host: Column, path: Column, query: Column) -> Column:
    """One spelling for the forms of an address that sites redirect to each other.

    Scheme and fragment are gone already; this drops a leading ``www.`` or
    ``m.`` before a name with a dot, an ``index`` page, a ``.html`` ending, closing slashes and tracking
    parameters. Other parameters stay, as sites name pages by them.
    """
    plain = F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    naming = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike(_IDLE_PARAMETER)), "&")
    page = F.concat(F.regexp_replace(host, r"^(www|m)\.(?=.*\.)", ""), F.when(plain == "", "/").otherwise(plain))
    return F.when(naming == "", page).otherwise(F.concat(page, F.lit("?"), naming))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as ``struct<rule, allow>``, or null. The rules become part of the plan."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), not r.allow, r))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")),
        )
        for r in ranked
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def resolved(target: Column, url: Column) -> Column:
    """The full address of a link target on the page at ``url``."""
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    own, path = path_of(url), F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    rest = F.substr(target, F.length(path) + 1)
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_replace(own, r"[^/]*$", ""), path))
    # A last step of one or two dots names a folder.
    steps = F.split(F.regexp_replace(F.regexp_replace(whole, "^/", ""), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    start = F.array().cast("array<string>")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
    walk = lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    moved = F.concat(site, F.lit("/"), F.array_join(F.aggregate(steps, start, walk), "/"), rest)
    same_page = F.concat(site, own, F.when(target.startswith("#") & (query_of(url) != ""), F.concat(F.lit("?"), query_of(url))).otherwise(""), rest)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(path == "", same_page)
        .otherwise(moved)
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each page that redirects (meta refresh) or names a canonical address."""
    found = F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1)))
    links = pages.where("url is not null and html is not null").select("url", found.alias("target")).where("target != ''")
    target = resolved(F.replace(F.col("target"), F.lit("&amp;"), F.lit("&")), F.col("url"))
    return links.where(F.col("url").contains("://")).select("url", target.alias("target")).where(F.col("target").contains("://"))


def judge_pages(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by the longest rule for its address or, without one, by its aliases.

    Addresses are aliases if a chain of redirects and canonical links joins them:
    ``links`` has ``url, target`` pairs, by default those in the pages' own HTML,
    and spellings of one address (``address_of``) are aliases anyway. A page that
    no rule fits takes the decision of its aliases: an explicit allow of any of
    them comes before a block, and without either the page is allowed.

    Returns ``page_id, host, path, rule, verdict`` for every row of ``pages``,
    repeated rows included. ``rule`` is null where none fits. A null url, or one
    without ``://``, has empty host and path, no rule and no alias, and is allowed.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    links = page_links(pages) if links is None else links
    seen = _judged(pages.select("page_id", "url"), rules)
    ends = scratch.save(links.select("url", "target", _address("url").alias("start"), _address("target").alias("end")))
    groups = scratch.save(connected_components(ends.select("start", "end")).withColumnRenamed("node", "address"))

    known = seen.select("address", "found.allow").unionByName(
        _judged(ends.select(F.explode(F.array("url", "target")).alias("url")), rules).select("address", "found.allow")
    )
    known = known.where("allow is not null and address is not null").groupBy("address").agg(F.max("allow").alias("allow"))
    # An address without links is its own group.
    group = F.coalesce("component", "address")
    decided = scratch.save(
        known.join(groups, "address", "left").groupBy(group.alias("component")).agg(F.max("allow").alias("alias_allow"))
    )
    reached = groups.join(decided, "component").select("address", "alias_allow")
    alone = decided.withColumnRenamed("component", "address").join(groups, "address", "left_anti")
    aliases = scratch.save(reached.unionByName(alone.select("address", "alias_allow")))
    allowed = F.coalesce("found.allow", "alias_allow", F.lit(True))
    return seen.join(aliases, "address", "left").select(
        "page_id", "host", "path", "found.rule", F.when(allowed, "allow").otherwise("block").alias("verdict")
    )


def _address(url: str) -> Column:
    return F.when(F.col(url).contains("://"), address_of(host_of(F.col(url)), path_of(F.col(url)), query_of(F.col(url))))


def _judged(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    split = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "address": _address("url")})
    return split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
