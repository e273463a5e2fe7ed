"""URL filtering by host and path rules, carried over redirects and canonical links.

A rule names a host and a path prefix, and allows or blocks.  The longest rule
that fits a URL decides it.  URLs without a rule take the decision of their
aliases: pages joined by redirects and canonical links form components, and a
component with a blocked member and no explicitly allowed one is blocked as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.tables import read_table, staged

ALLOW, BLOCK = "allow", "block"

# (rule, verdict): a host and, from the first slash, a path prefix.
DEFAULT_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH_TARGET = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; null if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """Host with port and user part as written, A-Z lower-cased; empty without a scheme."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """Query with its question mark, up to the fragment; empty without one."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``(rule, rule_host, rule_path, rule_verdict)`` from ``(rule, verdict)`` pairs."""
    frame = spark.createDataFrame(list(rules), "rule string, rule_verdict string")
    cut = F.instr("rule", "/")
    return frame.select(
        "rule",
        F.when(cut > 0, F.expr("substring(rule, 1, instr(rule, '/') - 1)")).otherwise(F.col("rule")).alias("rule_host"),
        F.when(cut > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("").alias("rule_path"),
        "rule_verdict",
    )


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``(host, path)``: ``(host, path, rule, rule_verdict)``.

    Each host is looked up under its own name and its parent domains of at most as many
    labels as the longest rule has, so hosts with very many dots cost no more than others.
    Of equally long rules, which only repeated rules can be, a blocking one wins.
    """
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    names = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]))
    found = (
        places.select("host", "path", F.explode(names).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.startswith("path", "rule_path"))
    )
    best = F.max(F.struct(F.length("rule").alias("n"), "rule_verdict", "rule")).alias("best")
    return found.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.rule_verdict")


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps carried out."""

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    # A last step of dots names a folder, which ends with a slash.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")).otherwise(path)


def absolute_url(url: Column, target: Column) -> Column:
    """``target`` as a page at ``url`` means it; null for an empty one and for other schemes such as ``mailto:``."""
    site = F.concat(F.substring_index(url, "://", 1), F.lit("://"), url_host(url))
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    own = F.regexp_extract(target, r"^[^?#]*", 0)
    rest = F.substring(target, F.length(own) + 1, F.length(target))
    return (
        F.when(target == "", None)
        .when(F.startswith(target, F.lit("//")), F.concat(F.substring_index(url, "://", 1), F.lit(":"), target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, _without_dots(own), rest))
        .when(F.startswith(target, F.lit("?")), F.concat(site, path, target))
        .when(F.startswith(target, F.lit("#")), F.concat(site, path, url_query(url), target))
        .otherwise(F.concat(site, _without_dots(F.concat(F.regexp_extract(path, r"^.*/", 0), own)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)``: canonical links and immediate redirects stated in the pages' HTML, relative ones resolved."""
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", _LINK_TAG, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH_TAG, 0), _REFRESH_TARGET, 1),
    )
    return (
        pages.where(F.col("url").contains("://") & F.col("html").isNotNull())
        .select("url", F.explode(targets).alias("target"))
        .where("target <> ''")
        .select("url", absolute_url(F.col("url"), F.col("target")).alias("target"))
        .where("target is not null")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict, component_id)``, one row per page.

    ``pages`` needs ``page_id`` and ``url``; ``links`` holds ``(url, target)`` pairs of
    URLs that lead to the same page, null or self-links being ignored.  Rules look at host
    and path; aliases also differ by their query, since ``/view?id=7`` and ``/view?id=8`` are
    two pages.  A null URL, or one without ``://``, has an empty host and path, fits no rule
    and is allowed.  ``component_id`` numbers the alias group and is null for pages without
    links.  Repeated pages get one row each, and an empty table gives an empty one.
    """

    def parts(url: Column) -> list[Column]:
        return [url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query")]

    node = F.xxhash64("host", "path", "query")
    placed = pages.select("page_id", *parts(F.col("url"))).withColumn("node", node)
    ends = links.select(F.struct(*parts(F.col("url"))).alias("a"), F.struct(*parts(F.col("target"))).alias("b"))
    edges = staged(
        ends.where("a.host <> '' and b.host <> ''")
        .withColumns({end: F.xxhash64(f"{row}.host", f"{row}.path", f"{row}.query") for end, row in (("u", "a"), ("v", "b"))})
        .distinct(),
        "url-links",
    )
    members = edges.select("a.*").union(edges.select("b.*")).distinct()
    places = placed.select("host", "path").union(members.select("host", "path")).where("host <> ''").distinct()
    decided = staged(match_rules(places, rules), "url-rules")
    groups = staged(connected_components(edges.select("u", "v")), "url-groups")
    verdicts = (
        members.join(decided, ["host", "path"])
        .select(node.alias("node"), "rule_verdict")
        .join(groups, "node")
        .groupBy("component")
        .agg(F.min("rule_verdict").alias("alias_verdict"))
    )
    aliases = groups.join(verdicts, "component", "left")
    return (
        placed.join(decided, ["host", "path"], "left")
        .join(aliases, "node", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("rule_verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"),
            F.col("component").alias("component_id"),
        )
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page of the ``pages`` table by its URL and the pages it stands for."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return judge_urls(pages, rule_table(spark, DEFAULT_RULES), page_links(pages))
