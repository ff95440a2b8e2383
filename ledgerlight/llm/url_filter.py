"""Allow and block pages by rules on their address, aliases included.

A rule names a host and the beginning of a path. It fits the host and all hosts
below it. A page that no rule fits follows its aliases: addresses tied to its own by
redirects and canonical links, over any number of steps. If one of them is
allowed by a rule, the page is allowed; otherwise it is blocked if one is blocked.
Addresses that differ in their query are different pages, so one is no alias of the
other by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlight.llm.components import components, dealt_anew
from ledgerlight.llm.storage import stored

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_TAGS = r"(?i)<(?:link|meta)\b[^>]*"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between :// and the path, in lower case; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """The ? after the path and what follows it, up to a #; empty without one."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)


def resolved(link: Column, page: Column) -> Column:
    """The address that `link` means on `page`. Steps like ../ are followed."""
    link = F.regexp_replace(link, "(?i)&(amp|#38|#x26);", "&")
    part = lambda pattern: F.regexp_extract(page, pattern, 0)
    site = part(r"(?s)^.*?://[^/?#]*")
    whole = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
             .when(link.startswith("//"), F.concat(part(r"(?s)^.*?:(?=//)"), link))
             .when(link.startswith("/"), F.concat(site, link))
             .when(link.startswith("?"), F.concat(part(r"(?s)^[^?#]*"), link))
             .when(link.startswith("#") | (link == ""), page)
             .otherwise(F.concat(site, F.coalesce(F.nullif(F.regexp_extract(page, r"(?s)^.*?://[^/?#]*(/[^?#]*/|/)", 1), F.lit("")),
                                                  F.lit("/")), link)))
    steps = F.split(path_of(whole), "/")
    last = F.element_at(steps, -1)
    kept = F.aggregate(F.slice(steps, 2, F.greatest(F.size(steps) - 1, F.lit(0))), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.array_append(done, step))))
    path = F.concat(F.lit("/"), F.array_join(F.when(last.isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept), "/"))
    return F.when(path_of(whole).rlike(r"/\.\.?(/|$)"), F.concat(
        F.regexp_extract(whole, r"(?s)^.*?://[^/?#]*", 0), path, query_of(whole))).otherwise(whole)


def links_named(pages: DataFrame, url_col: str, html_col: str | None) -> DataFrame:
    """Columns `from` and `to`: each page's address with itself without a final slash, its canonical
    link and its refresh header, as written; empty if the page has none.

    Pages are long, so they are searched once for all tags that may hold a link."""
    named = [F.regexp_replace("from", r"^([^?#]*?)/+(?=$|[?#])", "$1")]
    read = [F.col(url_col).alias("from")]
    if html_col:
        read.append(F.array_join(F.regexp_extract_all(html_col, F.lit(_TAGS), F.lit(0)), ">").alias("tags"))
        named += [F.regexp_extract("tags", pattern, 1) for pattern in (_CANONICAL, _REFRESH)]
    return pages.select(*read).select("from", F.explode(F.array(*named)).alias("to"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str | None = "html") -> DataFrame:
    """One row per page: `id_col`, `host`, `path`, `rule` and `verdict`.

    `rules` has columns `host`, `path` and `verdict` (allow or block). The longest
    fitting rule wins, allow before block. `redirects` may hold pairs of addresses;
    others are read from the pages' canonical links and refresh headers, which may be
    relative to the page, and an address also redirects to itself without a final slash. Pages that neither a rule
    nor an alias decides are allowed. Null addresses and those without :// have no
    host, fit no rule and have no alias. Repeated pages are returned as they come."""
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), query_of(url).alias("query"))
    links = links_named(pages, url_col, html_col)
    if redirects is not None:
        links = links.union(redirects)
    links = links.select("from", resolved(F.col("to"), F.col("from")).alias("to"))
    parts = lambda url, name: [part(F.col(url)).alias(name + end) for part, end in ((host_of, "host"), (path_of, "path"), (query_of, "query"))]
    links = (links.select(*parts("from", ""), *parts("to", "to_"))
             .where("host != '' and to_host != '' and (host != to_host or path != to_path or query != to_query)").distinct())
    links = stored(links, "address-links")
    places = judged.select("host", "path", "query").union(links.select("to_host", "to_path", "to_query")).where("host != ''").distinct()
    placed = stored(_fitting(places, rules), "address-rules")

    node = lambda side="": F.xxhash64(*(side + part for part in ("host", "path", "query")))
    groups = components(links.select(node(), node("to_")))
    grouped = (placed.withColumn("own", node())
               .join(groups, dealt_anew("own") == dealt_anew("node"), "left").withColumn("group", F.coalesce("component", "own")))
    told = (grouped.groupBy("group").agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"),
                                         F.bool_or(F.col("verdict") == "block").alias("blocked"))
            .select(F.col("group").alias("of"), F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow").alias("alias")))
    verdicts = (grouped.join(told, dealt_anew("group") == dealt_anew("of"))
                .select("own", "rule", F.coalesce("verdict", "alias").alias("verdict")))
    return (judged.join(verdicts, dealt_anew(node()) == dealt_anew("own"), "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))


def _fitting(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each address's longest fitting `rule` and its `verdict`, or nulls."""
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("says"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    name = F.concat("rule_host", "rule_path")
    best = F.max(F.when(F.col("rule_host").isNotNull(), F.struct(
        F.length(name).alias("length"), (F.col("says") == "allow").alias("first"), name.alias("rule"), F.col("says").alias("verdict"))))
    return (places.withColumn("above", F.explode(above))
            .join(rules, (F.col("above") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path")), "left")
            .groupBy("host", "path", "query").agg(best.alias("best")).select("host", "path", "query", "best.rule", "best.verdict"))
