"""URL filtering: explicit rules first, then trust and distrust propagation over the host graph.

Trust propagates forward from trusted hosts, because good sites rarely link to bad ones.
Distrust propagates backward from blocked hosts, because a site controls its outbound links
but not its inbound links. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from propensity.functions.names import as_column
from propensity.llm.columns import lower_ascii, text_or_empty
from propensity.llm.link_graph import personalised_pagerank
from propensity.operators.joins import enrich_with_dimension
from propensity.sources.scratch import checkpoint

# Hostname keywords that indicate adult content, gambling, pharmacy spam or tracking.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


class UrlRule(NamedTuple):
    """Allow or block URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    A-Z is lower-cased. Returns an empty string if there is no match.
    """
    return lower_ascii(regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def extract_host_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return one (``source``, ``target``) host edge per page and external host it links to."""
    linked_hosts = regexp_extract_all(text_or_empty(html), lit(_LINKED_HOST_PATTERN), 1)
    targets = explode(array_distinct(transform(linked_hosts, lower_ascii)))
    links = pages.select(url_host(url).alias("source"), targets.alias("target"))
    return links.where("source != '' AND source != target")


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached by either propagation.

    `seeds` has ``host`` and ``trusted``, which is false for a blocked host. Each seed contributes
    one unit of PageRank mass, so the scores are comparable regardless of how many seeds each side
    has. The residual mass on each side is less than `tolerance` of one unit.
    """
    forward_edges = links.select(
        lit(True).alias("graph"), col("source").alias("node"), col("target")
    )
    reverse_edges = links.select(lit(False), "target", "source")
    seed_nodes = seeds.select(
        col("trusted").alias("graph"), col("host").alias("node")
    ).distinct()
    ranks = personalised_pagerank(
        forward_edges.union(reverse_edges), seed_nodes, damping, tolerance
    )
    n_trusted, n_blocked = seed_nodes.agg(
        count_if("graph"), count_if(~col("graph"))
    ).first()
    return ranks.groupBy(col("node").alias("host")).agg(
        F.sum(when(col("graph"), col("rank") * n_trusted).otherwise(0.0)).alias(
            "trust"
        ),
        F.sum(when(col("graph"), 0.0).otherwise(col("rank") * n_blocked)).alias(
            "distrust"
        ),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    min_distrust: float = 1e-3,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is
    blocked if its host is a blocked seed, or is not a trusted seed and has distrust that is at
    least `min_distrust` and exceeds its trust. All other pages are allowed, even without a host.

    Seeds are the hosts listed in `seeds` (``host``, ``trusted``), hosts where the rules allow or
    block a majority of pages, and hosts with one of `blocked_words` in their name (as blocked
    seeds). A host seeded as both trusted and blocked is blocked. A null `html` has no links.
    """
    pages_with_rules = pages.select(
        as_column(id_column).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    ).withColumn("fit", _match_longest_rule(rules))
    all_seeds = _infer_seeds(pages_with_rules, blocked_words)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(lower_ascii(col("host")), "trusted"))
    all_seeds = all_seeds.where("host != '' AND trusted IS NOT NULL").groupBy("host")
    all_seeds = checkpoint(all_seeds.agg(bool_and("trusted").alias("trusted")))

    # The residual mass must be too small to block a host that propagation has not reached.
    if min_distrust > 0:
        tolerance = min(tolerance, min_distrust)
    reputation = compute_host_reputation(
        extract_host_links(pages, url, html), all_seeds, damping, tolerance
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    hosts = reputation.join(all_seeds, "host", "left").select(
        "host",
        "trust",
        "distrust",
        coalesce(~col("trusted"), is_distrusted).alias("blocked"),
    )
    enriched = enrich_with_dimension(
        pages_with_rules.withColumn("spread", F.hash("id", "path")),
        checkpoint(hosts),
        ["host"],
        "spread",
    )
    host_verdict = when(col("blocked"), "block").otherwise("allow")
    return enriched.select(
        col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", host_verdict).alias("verdict"),
        zeroifnull("trust").alias("trust"),
        zeroifnull("distrust").alias("distrust"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``rule`` and ``verdict`` of the longest match on ``host`` and ``path``, or null."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _infer_seeds(
    pages_with_rules: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Infer ``trusted`` per ``host`` from its name and rule verdicts; null if inconclusive."""

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("fit.verdict") == verdict) > count("*")

    words = lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = arrays_overlap(split("host", "[^a-z]+"), words)
    trusted = when(has_blocked_word | has_majority("block"), False).when(
        has_majority("allow"), True
    )
    return pages_with_rules.groupBy("host").agg(trusted.alias("trusted"))
