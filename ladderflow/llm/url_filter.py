"""Allow or block web pages by url, following redirects and canonical links.

A blocked page is often also served under other addresses: with tracking
parameters, under another scheme or a `www.` host, or behind a redirect. Urls
are therefore joined into groups of aliases, the connected components over
redirects, canonical links and equal normal forms. A page that no rule fits is
blocked if an alias is blocked, unless a rule explicitly allows an alias. The
rules judge aliases that are no pages of the table too.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.components import components
from ladderflow.llm.words import stored

#: Host, path prefix and verdict. A policy has at most some hundred rules, since they become one expression.
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Names of query parameters that say where a visitor came from, not which page is asked for.
TRACKING = (
    r"(?i)^(utm_\w+|mtm_\w+|ga_\w+|_ga|_gl|gclid|gclsrc|gbraid|wbraid|dclid|fbclid|fb_action_ids|msclkid|yclid|twclid|ttclid|li_fat_id|igshid|igsh|"
    r"mc_cid|mc_eid|mkt_tok|_hsenc|_hsmi|_openstat|vero_id|oly_\w+_id|wickedid|spm|cmpid|ref|ref_src|referrer)(=|$)"
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?` or `#`, in lower case; empty without `://` or url."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to `?` or `#`; empty without `://` or url."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def normal_form(url: Column) -> Column:
    """Host, path and sorted query without what doesn't tell pages apart; null without a host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|/index\.html?|\.html?)$", "")
    parameters = F.split(F.regexp_extract(url, r"^(?s)[^#]*?://[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(parameters, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit(""))))


def _aliases(html: Column) -> Column:
    """Addresses, as written, that a page names as its canonical one or redirects to."""
    tag = lambda pattern: F.regexp_extract_all(html, F.lit(pattern), F.lit(0))
    canonical = F.transform(
        tag(r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*>"""), lambda t: F.regexp_extract(t, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    )
    redirect = F.transform(
        tag(r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*>"""), lambda t: F.regexp_extract(t, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    )
    return F.filter(F.concat(canonical, redirect), lambda u: u != "")


def resolved(url: str, base: str, target: str) -> str:
    """A link target as a full url; `base` is what the page's base element names, or empty."""
    target = unescape(target)
    try:
        return urljoin(urljoin(url, unescape(base)), target)
    except ValueError:  # a malformed host
        return target


def _links(pages: DataFrame) -> DataFrame:
    """`url` of each page with aliases, and each alias as a full url (`other`)."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [resolved(*row) for row in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(others, pa.string())], ["url", "other"])

    base = F.regexp_extract("html", r"""(?i)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    named = pages.where("url is not null").select(F.col("url").cast("string"), base.alias("base"), F.explode(_aliases(F.col("html"))).alias("target"))
    return named.mapInArrow(resolve, "url string, other string")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`page_id`, `host`, `path`, fitting `rule` (or null), `verdict` and `alias_group` of every page.

    The longest rule that fits decides. Pages without a fitting rule get the
    verdict of their aliases, and `allow` if these have none. A null url, or one
    without `://`, has an empty host and path and no aliases. Extra columns are
    ignored; repeated rows give repeated results.
    """
    rule = verdict = F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    parts = pages.select("page_id", F.col("url").cast("string").alias("url"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumns({"rule": rule, "own": verdict, "address": normal_form(F.col("url"))})
    links = stored(
        _links(pages).select(normal_form(F.col("url")).alias("a"), normal_form(F.col("other")).alias("b"), url_host(F.col("other")).alias("host"), url_path(F.col("other")).alias("path")),
        "aliases",
    )
    groups = components(links.where("a <> b")).toDF("address", "alias_group")
    decisions = (
        judged.select("address", "own")
        .union(links.select("b", verdict))
        .where("own is not null and address is not null")
        .groupBy("address")
        .agg(F.max(F.col("own") == "block").alias("blocked"), F.max(F.col("own") == "allow").alias("allowed"))
        .join(groups, "address", "left")
        .groupBy(F.coalesce("alias_group", "address").alias("alias_group"))
        .agg((F.max("blocked") & ~F.max("allowed")).alias("blocked"))
        .where("blocked")
    )
    return (
        judged.join(groups, "address", "left")
        .withColumn("alias_group", F.coalesce("alias_group", "address"))
        .join(decisions, "alias_group", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("own", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"), "alias_group")
    )
