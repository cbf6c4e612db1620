"""URL filtering that propagates allow and block rules to a page's aliases.

Blocked sites reappear under other URLs: short links, mirrors and moved pages. Redirects and
canonical links identify URLs that refer to the same page, so rules are applied per connected
component of the alias graph.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.columns import ascii_lower
from flightloom.llm.steps import stored_steps
from flightloom.operators.graph import connected_components, map_to_representatives
from flightloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)(?<=^|&)(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*&?"
# Captures link and meta tags. Also matches comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs such as ``("block", "example.com/en/")`` as ``verdict``, ``host`` and ``path``."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must allow or block, not {verdict!r}.")
        host, slash, path = rule.partition("/")
        rows.append({"verdict": verdict, "host": host.lower(), "path": slash + path})
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the lowercase host (after the first ``://``, up to ``/``, ``?`` or ``#``), or ``""``."""
    return ascii_lower(_extract_or_empty(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or ``""``."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def normalise_url(url: Column) -> Column:
    """Return the normalised URL, or null if it has no host.

    Ignores the scheme, user info, default port, trailing host dot, fragment and tracking parameters.
    """
    host = F.regexp_replace(url_host(url), r"^.*@|\.?(?::(?:80|443)?)?\z", "")
    path = F.regexp_replace(url_path(url), r"^\z", "/")
    query = F.regexp_replace(
        _extract_or_empty(url, r"://[^?#]*\??([^#]*)"), _TRACKING_PARAM_PATTERN, ""
    )
    normalised = F.concat(
        F.lit("https://"), F.nullif(host, F.lit("")), path, F.lit("?"), query
    )
    return F.regexp_replace(normalised, r"[?&]\z", "")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"[^/]+/\z", "")
        return (
            F.when(segment == "../", parent)
            .when(segment == "./", acc)
            .otherwise(F.concat(acc, segment))
        )

    path = F.aggregate(F.split(url_path(url), "(?<=/)"), F.lit(""), apply_segment)
    return F.concat(
        _extract_or_empty(url, r"^(.*?://[^/?#]*)"),
        path,
        _extract_or_empty(url, r"://[^?#]*(.*)"),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve a possibly relative link against the ``base`` URL, without removing dot segments."""
    prefix = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), "https:")
        .when(link.startswith("/"), _extract_or_empty(base, r"^(.*?://[^/?#]*)"))
        .when(link.startswith("?"), _extract_or_empty(base, r"^([^?#]*)"))
        .when(link.rlike(r"^(#|\z)"), _extract_or_empty(base, r"^([^#]*)"))
        .otherwise(
            F.concat(
                _extract_or_empty(base, r"^(.*?://[^/?#]*(?:[^?#]*(?=/))?)"), F.lit("/")
            )
        )
    )
    return F.concat(prefix, link)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = _extract_or_empty(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""")
    return F.btrim(value, F.lit("\"' \t\r\n"))


def extract_alias_links(url: Column, html: Column) -> Column:
    """Extract a page's canonical links and meta refresh targets as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = _extract_or_empty(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?(.*)""",
        )
        link = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(html, F.lit(_HTML_TAG_PATTERN), 1)
    links = F.transform(
        F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh")), extract_target
    )
    links = F.transform(
        F.filter(links, lambda link: link != ""), lambda link: resolve_url(url, link)
    )
    return F.transform(links, _remove_dot_segments)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match.

    A rule matches its host and all subdomains, by path prefix. The longest rule takes precedence,
    and allow rules win ties. Host suffixes are used as the join key, so this scales to rule lists
    of any size.
    """
    rules = rules.select(
        F.col("host").alias("suffix"),
        F.col("path").alias("prefix"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    suffixes = [
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    best_match = F.min(F.struct(-F.length("rule"), "verdict", "rule"))
    return (
        urls.withColumn("suffix", F.explode(F.array_distinct(F.array(*suffixes))))
        .join(rules, "suffix")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("host", "path")
        .agg(best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict"))
    )


def _host_and_path(url: Column) -> list[Column]:
    return [url_host(url).alias("host"), url_path(url).alias("path")]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block ``pages`` (``page_id``, ``url``, ``html``) using ``build_rule_table`` rules.

    URLs are aliases if they are equal after ``normalise_url``, or connected by ``extract_alias_links``
    or crawler ``redirects`` (``url``, ``target``), including through URLs that were never fetched.

    1. If a rule matches the page's own URL, its verdict applies (see ``match_rules``).
    2. Otherwise, the page is allowed if a rule allows one of its aliases.
    3. Otherwise, it is blocked if a rule blocks one of its aliases.
    4. Otherwise, it is allowed.

    Returns ``page_id``, ``host``, ``path``, the directly matched ``rule``, the ``verdict``, and the
    ``alias_rule`` applied in step 2 or 3. There is one row per input row, regardless of its id.
    A URL that is null or lacks ``://`` has an empty host and path, no aliases and no rule. Null
    HTML yields no links. Other columns are ignored, and empty input produces empty output.
    """
    url, node = F.col("url"), F.col("node")
    with stored_steps(pages.sparkSession) as persist_result:
        links = extract_alias_links(url, F.col("html")).alias("links")
        pages = pages.select(
            "page_id", *_host_and_path(url), normalise_url(url).alias("node"), links
        )
        pages = materialize(pages, "addresses")

        edges = pages.select(node.alias("url"), F.explode("links").alias("target"))
        if redirects is not None:
            edges = edges.union(redirects.select("url", "target"))
        endpoints = normalise_url(url).alias("a"), normalise_url(F.col("target")).alias(
            "b"
        )
        components = connected_components(
            materialize(edges.select(*endpoints), "alias-links")
        )

        nodes = pages.select(node).union(components.select(node))
        url_variants = pages.select("host", "path", node).union(
            nodes.select(*_host_and_path(node), node)
        )
        url_variants = materialize(url_variants.distinct(), "spellings")
        matches = materialize(match_rules(url_variants, rules), "matches")

        # "allow" sorts before "block", so taking the minimum per component gives it precedence.
        component_matches = map_to_representatives(
            url_variants.join(matches, ["host", "path"]), components, "node"
        )
        component_verdicts = component_matches.groupBy(node).agg(
            F.min(F.struct("verdict", "rule")).alias("shared")
        )
        pages_with_verdicts = (
            map_to_representatives(pages.drop("links"), components, "node")
            .join(materialize(component_verdicts, "decisions"), "node", "left")
            .join(matches, ["host", "path"], "left")
        )
        verdict = F.coalesce("verdict", "shared.verdict", F.lit(ALLOW)).alias("verdict")
        alias_rule = F.when(F.col("rule").isNull(), F.col("shared.rule")).alias(
            "alias_rule"
        )
        return persist_result(
            pages_with_verdicts.select(
                "page_id", "host", "path", "rule", verdict, alias_rule
            )
        )
