"""Judge page addresses by host and path rules, and carry decisions over to aliases.

Two addresses are aliases if redirects or canonical links connect them,
through any number of steps.  A page that no rule decides follows the
decisions on its aliases: an allow rule on one of them wins, else a block
rule, and a page without decided aliases is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.llm.components import connected_components

# Rules as (verdict, host, path).
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only say where a visitor came from.
TRACKING = r"(?i)(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with ASCII letters lower-cased; '' if absent."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; '' if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """Host, path and query of an absolute address; null for any other text."""
    query = F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query))


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments resolved."""
    none = F.array().cast("array<string>")
    kept = F.aggregate(
        F.split(F.substring(path, 2, 1 << 30), "/"),
        none,
        lambda done, part: F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done)
        .otherwise(F.array_append(done, part)),
    )
    end = F.when(path.rlike(r"/\.\.?$") & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit(""))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"), end)).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """Host, path and query of a link's target, read from the page at ``url``; null if it is no page address."""
    path, query = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*(\?[^#]*)", 1)
    folder = F.regexp_extract(F.concat(F.lit("/"), F.substring(path_of(url), 2, 1 << 30)), "^.*/", 0)
    full = F.when(path == "", path_of(url)).otherwise(without_dots(F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(folder, path))))
    return (
        F.when(target == "", None)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), address(target))
        .when(F.startswith(target, F.lit("//")), address(F.concat(F.lit("http:"), target)))
        .when(host_of(url) != "", F.concat(host_of(url), full, query))
    )


def canonical(url: Column) -> Column:
    """The address under which sites list a page: no ``www.`` or ``m.``, tracking, ``.html`` or final slash."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    fitting = [
        F.when(
            ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path)),
            F.struct(
                F.lit(len(rule_host + rule_path)).alias("size"),
                F.lit(rule_host + rule_path).alias("rule"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for verdict, rule_host, rule_path in rules
    ]
    return F.array_max(F.array(*fitting))


def link_edges(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Pairs (``a``, ``b``) of addresses that stand for the same page.

    They come from canonical links and refresh redirects in the pages' HTML,
    absolute or relative to the page's own address,
    from the canonical form of every page's own address, and from a table of
    ``redirects`` (``source``, ``target``), if given.
    """
    targets = [canonical(F.col("url"))]
    if "html" in pages.columns:
        linked = [F.regexp_extract("html", pattern, 1).alias(name) for name, pattern in (("_canonical", CANONICAL), ("_refresh", REFRESH))]
        pages = pages.select("url", *linked)
        targets += [resolved(F.col(name), F.col("url")) for name in ("_canonical", "_refresh")]
    edges = pages.select(address(F.col("url")).alias("a"), F.explode(F.array(*targets)).alias("b"))
    if redirects is not None:
        for form in (address, canonical):
            edges = edges.union(redirects.select(address(F.col("source")), form(F.col("target"))))
    return edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_group``.

    ``rule`` is null where no rule fits; the verdict then follows the page's
    aliases.  ``alias_group`` names those, null for a page without any.  A null
    address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows give repeated rows; columns other than ``page_id``, ``url``
    and ``html`` are ignored.  Rules are a short list, each one an expression.
    """
    url = F.col("url")
    judged = pages.select("page_id", address(url).alias("_node"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    groups = connected_components(link_edges(pages, redirects)).withColumnRenamed("node", "_node")
    host, path = F.regexp_extract("_node", "^[^/?]*", 0), F.regexp_extract("_node", r"^[^/?]*([^?]*)", 1)
    # Aliases that are no pages themselves carry decisions too.
    decided = (
        groups.select("component", longest_rule(host, path, rules)["verdict"].alias("_verdict"))
        .groupBy("component")
        .agg(F.min("_verdict").alias("_verdict"))  # "allow" before "block"
    )
    grouped = judged.join(groups.join(decided, "component"), "_node", "left")
    return grouped.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_verdict", F.lit("allow")).alias("verdict"),
        F.col("component").alias("alias_group"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every landed page."""
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
