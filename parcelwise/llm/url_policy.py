"""Allow and block rules for URLs, carried over to other addresses of a blocked page.

A rule names a host and a path prefix; the longest one that fits decides. Addresses that
redirect to each other, or that name the same canonical address, are aliases. Where no rule
fits an address, a block of any alias holds for it, unless a rule allows one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed
from parcelwise.operators.components import connected_components

# Query parameters that say where a visitor came from and don't change the page.
TRACKING_PARAMETERS = ["utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "gclid", "fbclid", "ref"]

LINK_TAG = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"']?[^\"'>]*?url\s*=\s*([^\"'\s>]+)"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Host with its port, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does.

    ``rules`` are ``(host, path, verdict)``. A rule fits its host and all subdomains, where
    the path begins with the rule's.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def address(url: Column) -> Column:
    """What tells one page from another: host, path and query, without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: ~F.substring_index(p, "=", 1).isin("", *TRACKING_PARAMETERS))
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"), F.array_join(F.array_sort(kept), "&"))


def declared_links(html: Column) -> Column:
    """The page's canonical link and the target of its redirect, as far as it has them."""
    found = [
        F.when(html.ilike(f"%{word}%"), F.nullif(F.regexp_extract(html, tag, 1), F.lit("")))
        for word, tag in (("canonical", LINK_TAG), ("refresh", REFRESH_TAG))
    ]
    return F.array_compact(F.array(*found))


def absolute_address(url: Column, link: Column) -> Column:
    """Address of a ``link`` on the page at ``url``."""
    scheme = F.regexp_extract(url, r"^([^:/?#]*):", 1)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    absolute = (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.regexp_replace(path_of(url), "[^/]*$", ""), link))
    )
    return address(absolute)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_group`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` may add rows ``source``,
    ``target`` from a crawl log. Pages with a null or malformed URL have no aliases and are
    allowed unless a rule fits. Repeated rows are judged alike, other columns are ignored.
    """
    url = F.col("url").cast("string")
    known = F.locate("://", F.coalesce(url, F.lit(""))) > 0
    judged = checkpointed(
        pages.select(
            "page_id", host_of(url).alias("host"), path_of(url).alias("path"),
            F.when(known, F.xxhash64(address(url))).alias("address"),
            url.alias("url"), declared_links(F.col("html").cast("string")).alias("links"),
        ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    )
    edges = judged.select("address", "url", F.explode("links").alias("link")).select(
        F.col("address").alias("src"), F.xxhash64(absolute_address(F.col("url"), F.col("link"))).alias("dst")
    )
    if redirects is not None:
        edges = edges.unionByName(redirects.select(
            F.xxhash64(address(F.col("source"))).alias("src"), F.xxhash64(address(F.col("target"))).alias("dst")
        ))
    groups = connected_components(edges.dropna()).withColumnRenamed("node", "address")
    # One row per address, so that a much-visited one does not make the join uneven.
    by_address = judged.filter("address is not null").groupBy("address").agg(
        F.coalesce(F.bool_or(F.col("found.verdict") == "allow"), F.lit(False)).alias("allowed"),
        F.coalesce(F.bool_or(F.col("found.verdict") == "block"), F.lit(False)).alias("blocked"),
    ).join(groups, "address", "left").withColumn("alias_group", F.coalesce("component", "address"))
    by_group = by_address.groupBy("alias_group").agg(F.bool_or("allowed").alias("allowed"), F.bool_or("blocked").alias("blocked"))
    verdicts = by_address.select("address", "alias_group").join(by_group, "alias_group").select(
        "address", "alias_group", F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow").alias("carried")
    )
    return judged.join(verdicts, "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "carried", F.lit("allow")).alias("verdict"), "alias_group",
    )
