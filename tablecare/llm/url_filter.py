"""Rule-based URL filtering that propagates blocks to a URL's aliases.

URLs connected by redirects or canonical links refer to the same content, so each connected component of that link
graph is a group of aliases. A matching rule always determines a URL's verdict, so an explicit allow takes precedence
over a block inherited from an alias. A URL with no matching rule is blocked if a rule blocks any of its aliases,
crawled or not. Allows are not propagated; otherwise any page could bypass a block by declaring an allowed URL as
canonical.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from tablecare.functions.text import ascii_lower
from tablecare.llm.components import connected_components
from tablecare.operators.joins import lookup_join
from tablecare.sources.working import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Patterns for markup to ignore, and for the two tags that declare an alias: canonical links and meta refreshes.
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?\s*canonical\b)[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)"""


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK} and a host in lower case, unlike {self}"
            )

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_pages(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, URL ``host`` and ``path``, matching ``rule`` and ``verdict``.

    Links come from the pages' ``html`` and from a crawler's ``redirects`` (``url``, ``target``). If a page inherits
    a block, ``blocked_alias`` is its lexicographically smallest alias that a rule blocks.

    The longest matching rule takes precedence; ties go to the longer host, then to an allow. A URL that is null or
    has no ``://`` has an empty host and path and no aliases, and is allowed. Null or empty links are ignored, and
    cycles are safe. Duplicate rows get the same verdict.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    resolved_links = links.select(
        "url", _resolve_url(col("target"), col("url")).alias("target")
    )
    aliases = connected_components(
        resolved_links.select(
            _normalize_url("url").alias("left"), _normalize_url("target").alias("right")
        )
    )

    directly_blocked = _with_matching_rule(aliases, "node", rules).filter(
        col("ruling.verdict") == BLOCK
    )
    blocked_components = directly_blocked.groupBy("component").agg(
        F.min("node").alias("blocked_alias")
    )
    propagated_blocks = materialize(
        lookup_join(aliases, blocked_components, ["component"], "inner").select(
            "node", "blocked_alias"
        )
    )

    pages_with_rules = _with_matching_rule(
        pages.select("page_id", "url", _normalize_url("url").alias("node")),
        "url",
        rules,
    )
    inherits_block = isnull("ruling") & isnotnull("blocked_alias")
    return lookup_join(pages_with_rules, propagated_blocks, ["node"]).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        when(inherits_block, BLOCK)
        .otherwise(coalesce("ruling.verdict", lit(ALLOW)))
        .alias("verdict"),
        when(inherits_block, col("blocked_alias")).alias("blocked_alias"),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and unresolved ``target`` of each canonical link and meta refresh."""

    def extract_targets(tag_pattern: str, target_pattern: str) -> Column:
        tags = regexp_extract_all("markup", lit(tag_pattern), 0)
        return transform(
            tags,
            lambda tag: regexp_replace(
                regexp_extract(tag, target_pattern, 1), "&amp;", "&"
            ),
        )

    markup_df = pages.select(
        "url", regexp_replace("html", _COMMENT_OR_SCRIPT, "").alias("markup")
    )
    targets = concat(
        extract_targets(_CANONICAL_TAG, _CANONICAL_TARGET),
        extract_targets(_REFRESH_TAG, _REFRESH_TARGET),
    )
    return markup_df.select("url", explode(targets).alias("target"))


def _with_matching_rule(
    df: DataFrame, url_col: str, rules: Sequence[UrlRule]
) -> DataFrame:
    """Add ``host``, ``path`` and ``ruling``: the name and verdict of the highest-priority matching rule, or null."""
    host, path = (
        coalesce(regexp_extract(url_col, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), -len(rule.host), rule.verdict),
    ):
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(rule.fits(col("host"), col("path")), rule_struct)
    return df.withColumns({"host": ascii_lower(host), "path": path}).withColumn(
        "ruling", best_match
    )


def _normalize_url(url_col: str) -> Column:
    """Strip the fragment, lowercase the scheme and host, and default the path to ``/``. Return null without a host."""
    origin, path_and_query = (
        regexp_extract(url_col, r"(?s)^(.*?://[^/?#]+)/?([^#]*)", group)
        for group in (1, 2)
    )
    return when(origin != "", concat(ascii_lower(origin), lit("/"), path_and_query))


def _resolve_url(target: Column, base_url: Column) -> Column:
    """Resolve ``target`` against ``base_url`` to get an absolute URL."""

    def extract_base_prefix(pattern: str) -> Column:
        return regexp_extract(base_url, pattern, 0)

    origin = extract_base_prefix(r"^[^:/?#]+://[^/?#]*")
    base_dir = regexp_extract(base_url, r"://[^/?#]*([^?#]*)/", 1)
    path, query = (
        regexp_extract(target, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    full_path = when(path.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"), concat(extract_base_prefix(r"^[^:/?#]+:"), target)
        )
        .when(target.startswith("?"), concat(extract_base_prefix(r"^[^?#]*"), target))
        .when(path != "", concat(origin, _remove_dot_segments(full_path), query))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_case = when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
        return parent_case.when(segment == ".", acc).otherwise(
            concat(acc, lit("/"), segment)
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), apply_segment)
