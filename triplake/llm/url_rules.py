"""Allow and block rules for web pages, carried over redirects and canonical links.

A rule names a host and the beginning of a path and holds for all subdomains; the
longest rule that fits a URL decides.  URLs that redirect to each other or name each
other as canonical are one page under several addresses.  A URL without a rule of its own
is therefore blocked if one of its aliases is blocked, unless another alias is
explicitly allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import broadcast_if_small, stored
from triplake.llm.components import components, scramble

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ATTRIBUTE = r"""\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def page_key(url: Column) -> Column:
    """64-bit name of the page that a URL shows: scheme, a leading ``www.``, a last slash and fragment do not count.

    Null for text that is no URL.
    """
    query = F.regexp_extract(url, r"\?[^#]*", 0)
    key = F.xxhash64(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""), query)
    return F.when(host_of(url) != "", key)


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for canonical links and redirects written in the pages' HTML."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*(?:canonical|refresh)[^>]*>)"))
    found = pages.select("url", F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical"), F.regexp_extract("tag", r"(?i)\bhref" + ATTRIBUTE, 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh"), F.regexp_extract("tag", r"""(?i)\burl\s*=\s*['"]?([^"'\s>]+)""", 1))
    target = F.coalesce(canonical, refresh)
    return found.select("url", absolute(F.col("url"), target).alias("target")).where("target LIKE '%://%'")


def absolute(url: Column, target: Column) -> Column:
    """``target`` as a link on the page ``url``: relative ones are resolved against the page's address."""
    site, page = F.regexp_extract(url, r"^(.*?://[^/?#]*)", 1), F.regexp_extract(url, r"(?s)^([^?#]*)", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1), F.lit("")), F.lit("/"))
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    whole_path = F.when(target.startswith("/"), path).otherwise(F.concat(folder, path))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, "^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(page, rest))
        .when(path == "", F.concat(F.regexp_extract(url, r"(?s)^([^#]*)", 1), rest))
        .otherwise(F.concat(site, without_dots(whole_path), rest))
    )


def without_dots(path: Column) -> Column:
    """A path that begins with a slash, with ``.`` and ``..`` folders followed."""
    # A dot at the end names a folder.
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    follow = lambda done, part: F.when(part == ".", done).when(part == "..", up(done)).otherwise(F.concat(done, F.array(part)))
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), follow), "/")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each ``(host, path)``; of equal rules, allow wins.

    ``rules`` has ``rule_host, rule_path, action``.  Each host is looked up under all
    its parent domains, so a list of any length is one equi-join.
    """
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    asked = urls.select("host", "path").where("host != ''").distinct().withColumn("domain", F.explode(domains))
    fits = asked.join(broadcast_if_small(rules), F.col("domain") == F.col("rule_host")).where(F.startswith("path", "rule_path"))
    name = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(name).alias("size"), (F.col("action") == "allow").alias("allow"), name.alias("rule"), F.col("action").alias("action")))
    return fits.groupBy(F.col("host").alias("ruled_host"), F.col("path").alias("ruled_path")).agg(best.alias("best"))


def with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls``, which has ``host`` and ``path``, with ``rule`` and ``action``, null where no rule fits."""
    best = stored(fitting_rules(urls, rules))
    joined = urls.join(broadcast_if_small(best), (F.col("host") == F.col("ruled_host")) & (F.col("path") == F.col("ruled_path")), "left")
    return joined.select(*urls.columns, F.col("best.rule").alias("rule"), F.col("best.action").alias("action"))


def judge(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``(id, url, host, path, rule, verdict)`` for every row of ``urls``, which has ``id`` and ``url``.

    ``links`` has ``url`` and ``target``.  URLs that no rule and no alias decides are
    allowed, null and malformed ones too.  Repeated rows are judged each for themselves.
    """
    split = lambda df, *more: df.select(*more, "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    asked = stored(with_rules(split(urls, "id"), rules))
    links = stored(links.select("url", "target").distinct())
    ends = links.select("url").union(links.select("target")).distinct()
    edges = links.select(page_key(F.col("url")).alias("a"), page_key(F.col("target")).alias("b"))
    node = scramble(page_key(F.col("url")))
    # Aliases count with their own rules, whether or not they are among the pages.
    known = with_rules(split(ends), rules).select(node.alias("node"), "action")
    named = components(edges)
    # Addresses of one page that link only to each other, as with and without a last slash, are a group too.
    alone = edges.where("a = b").select(scramble(F.col("a")).alias("node")).distinct().join(named, "node", "left_anti")
    named = stored(named.unionByName(alone.select("node", F.col("node").alias("root"))))
    groups = known.join(named, "node").groupBy("root").agg(F.max(F.col("action") == "block").alias("blocked"), F.max(F.col("action") == "allow").alias("allowed"))
    blocked = groups.where("blocked AND NOT coalesce(allowed, false)").select("root")
    banned = stored(named.join(blocked, "root").select(F.col("node").alias("banned")).distinct())
    judged = asked.join(broadcast_if_small(banned), scramble(page_key(F.col("url"))) == F.col("banned"), "left")
    verdict = F.coalesce("action", F.when(F.col("banned").isNotNull(), "block"), F.lit("allow"))
    return judged.select("id", "url", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict of every page, with the links that the pages' HTML declares."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, action string")
    judged = judge(pages.select(F.col("page_id").alias("id"), "url"), page_links(pages), rules)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")
