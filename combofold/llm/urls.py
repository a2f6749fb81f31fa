"""URL filter that follows redirects, in DataFrame operations only.

Rules allow or block a host with all its subdomains, from a path prefix on; the
longest rule that fits decides. A URL without a rule shares the fate of its
aliases: URLs that redirects and canonical links connect form a component, and
one blocked URL blocks all others in it, except those that a rule allows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from combofold.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

# (verdict, host, path prefix)
RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

# Declared aliases in a page's head: <link rel="canonical" href="..."> and <meta http-equiv="refresh" content="0; url=...">.
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_form(url: Column) -> Column:
    """The URL by https, without its fragment and its tracking parameters."""
    plain = F.regexp_replace(F.regexp_replace(url, r"^http://", "https://"), r"#.*$", "")
    tracked = F.regexp_replace(plain, r"(?<=[?&])(?:utm_[a-z]+|ref)=[^&]*(?:&|$)", "")
    return F.regexp_replace(tracked, r"[?&]$", "")


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Aliases of pages as (``src``, ``dst``): redirects and canonical links in the HTML, and canonical forms."""
    found = F.array(F.regexp_extract(html_col, _CANONICAL, 1), F.regexp_extract(html_col, _REFRESH, 1), canonical_form(F.col(url_col)))
    return (pages.select(F.col(url_col).alias("src"), F.explode(found).alias("dst"))
            .where("src is not null and instr(dst, '://') > 0 and src <> dst"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    rows = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path")) for v, h, p in rules))
    return spark.range(1).select(F.inline(rows))


def _fitting_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` and the ``rule`` and ``verdict`` that decide on it, for URLs with a rule."""
    labels = F.split("host", r"\.")
    longest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fits = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .select("url", "path", F.explode(ends).alias("rule_host")).join(rules, "rule_host")
            .where(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == ALLOW).alias("allows"), rule.alias("rule"), "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``links`` has pairs of equivalent URLs, ``src`` and ``dst``; ``rules`` the
    columns of ``rule_table``. ``rule`` is null where none fits. Null URLs and
    those without ``://`` have an empty host and path, no rule and no aliases,
    and are allowed. Of equally long rules one that allows wins. Columns named
    like the results are replaced, all others and repeated rows stay.
    """
    known = (pages.select(F.col(url_col).alias("url")).unionByName(links.select(F.col("src").alias("url")))
             .unionByName(links.select(F.col("dst").alias("url"))).where("instr(url, '://') > 0").distinct())
    ruled = _fitting_rule(known, rules)
    node = F.xxhash64("url")
    groups = connected_components(links.select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst")))
    blocked = (ruled.where(F.col("verdict") == BLOCK).select(node.alias("node")).join(groups, "node")
               .select("component").distinct())
    aliases = groups.join(blocked, "component", "left_semi").select("node", F.lit(BLOCK).alias("_inherited"))
    verdicts = (known.withColumn("node", node).join(ruled, "url", "left").join(aliases, "node", "left")
                .where("rule is not null or _inherited is not null")
                .select(F.col("url").alias("_url"), "rule", F.coalesce("verdict", "_inherited").alias("verdict")))
    url = F.coalesce(F.col(url_col), F.lit(""))
    kept = pages.drop("rule", "verdict", "host", "path")
    return (kept.join(verdicts, F.col(url_col) == F.col("_url"), "left").drop("_url")
            .withColumns({"host": host_of(url), "path": path_of(url), "verdict": F.coalesce("verdict", F.lit(ALLOW))}))
