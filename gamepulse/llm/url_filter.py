"""Allow and block decisions for web addresses, carried over to the addresses that lead to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.set_join import components
from gamepulse.llm.tables import read, small, store

#: Host, start of the path, and the verdict for the host, its subdomains and all longer paths.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Query parameters that tell where a visitor came from, not what the address shows.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|ref)=[^&]*(?:&|$)"
TAG = r"(?i)<(?:link|meta)\b[^<>]*>"


def host_of(url: Column) -> Column:
    """Part between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Address without scheme, fragment, tracking parameters and closing slash; null without a host."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    whole = F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), F.regexp_replace(query, "[?&]$", ""))
    return F.when(host_of(url) != "", whole)


def linked_urls(pages: DataFrame) -> DataFrame:
    """Rows (``url``, ``target``): where pages redirect to, or which address they name as their canonical one."""
    tags = F.regexp_extract_all(F.col("html"), F.lit(TAG), F.lit(0))
    tag = F.col("tag")
    href = F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?\s*([^"'>\s]+)""", 1)
    refresh = F.regexp_extract(tag, r"""(?i)\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*["']?\s*([^"'>\s]+)""", 1)
    target = (F.when(tag.rlike(r"""(?i)\brel\s*=\s*["']?\s*canonical\b"""), href)
              .when(tag.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?\s*refresh\b"""), refresh).otherwise(""))
    found = (pages.where("url is not null and html is not null").select("url", F.explode(tags).alias("tag"))
             .select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target")).where("target != ''"))
    site, folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1), F.regexp_extract("url", r"(?s)^(.*?://[^?#]*/|.*?://[^/?#]*)", 1)
    to = F.col("target")
    return found.select("url", F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to)
                        .when(to.startswith("//"), F.concat(F.regexp_extract("url", "^([^:/]*:)", 1), to))
                        .when(to.startswith("/"), F.concat(site, to))
                        .otherwise(F.concat(F.regexp_replace(folder, "/$", ""), F.lit("/"), to)).alias("target"))


def with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest fitting rule to distinct (``host``, ``path``); others are left out.

    Of rules of the same length, one that allows wins.
    """
    rules = store(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("start"), "verdict").distinct())
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0
    parts = F.split("host", r"\.")
    ends = F.array(*[F.when(F.size(parts) >= k, F.array_join(F.slice(parts, -k, k), ".")) for k in range(1, labels + 1)])
    rule = F.concat("rule_host", "start")
    return (urls.select("host", "path", F.explode(ends.cast("array<string>")).alias("rule_host")).join(small(rules), "rule_host")
            .where("startswith(path, start)").groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"))).alias("r"))
            .select("host", "path", "r.rule", F.when(F.col("r.allow"), "allow").otherwise("block").alias("verdict")))


def judged_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits an address decides. An address without a rule shares the verdict of
    the addresses it is the same as through ``links`` (``url``, ``target``), however many links
    away: allowed if any of them is, blocked if another is, else allowed. Unless given, links are
    those in the pages. Pages without an address have an empty host and path and are allowed.
    """
    rows = store(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                              address_of(F.col("url")).alias("address")))
    links = store((linked_urls(pages) if links is None else links).select("url", "target"))
    edges = store(links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b")).where("a != b").distinct())
    targets = links.select(F.explode(F.array("url", "target")).alias("url")).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    known = store(rows.drop("page_id").union(targets).where("address is not null").distinct())
    decided = store(with_rules(known.select("host", "path").distinct(), rules))
    groups = store(known.select("address").distinct().join(components(edges).toDF("address", "component"), "address", "left")
                   .select("address", F.coalesce("component", "address").alias("component")))
    shared = (known.join(decided, ["host", "path"]).select("address", "verdict").distinct().join(groups, "address")
              .groupBy("component").agg(F.min("verdict").alias("shared")))
    aliases = groups.join(shared, "component").select("address", "shared")
    return (rows.join(decided, ["host", "path"], "left").join(aliases, "address", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the addresses of all pages."""
    return judged_urls(read(spark, root, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
