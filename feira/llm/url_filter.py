"""URL filtering by explicit rules, falling back to host reputation in the link graph. Implemented in Spark SQL.

Trust propagates from trusted hosts along outgoing links (TrustRank, Gyöngyi et al. 2004). Distrust propagates
backwards from blocked hosts to the hosts that link to them (Anti-TrustRank, Krishnan and Raj 2006).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.corpus import stepwise
from feira.operators.joins import salted_join
from feira.sources.scratch import materialize

# Keywords that indicate a gambling, adult, pharmacy or spam site when they appear as a whole word in a host name.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A rule to ``allow`` or ``block`` URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    block_threshold: float = 0.2,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and host ``trust`` and ``distrust``.

    The longest matching rule applies, with ties broken by list order. If none matches, seed hosts use their seed
    label, and other hosts are blocked if their distrust reaches ``block_threshold`` and exceeds their trust.
    ``seeds`` has the columns ``host`` and ``trusted``, and defaults to ``seeds_from_rules``. URLs that are null or
    lack ``://`` get an empty host and path, and are allowed. Pages with null HTML have no links.
    """
    rule_results = apply_rules(pages, rules)
    with stepwise(pages.sparkSession) as persist_result:
        seeds = (seeds_from_rules(rule_results) if seeds is None else seeds).filter(
            "host != '' AND trusted IS NOT NULL"
        )
        seeds = materialize(
            seeds.groupBy("host").agg(F.bool_and("trusted").alias("trusted"))
        )
        host_scores = propagate_trust(extract_host_links(pages), seeds).join(
            seeds, "host", "left"
        )
        is_distrusted = (F.col("distrust") >= block_threshold) & (
            F.col("distrust") > F.col("trust")
        )
        is_blocked = F.coalesce(~F.col("trusted"), is_distrusted)
        hosts = persist_result(
            host_scores.select("host", "trust", "distrust", is_blocked.alias("blocked"))
        )
    scored_pages = salted_join(
        rule_results, hosts, ["host"], ["page_id"], "left"
    ).fillna(0, ["trust", "distrust"])
    verdict = "coalesce(verdict, if(blocked, 'block', 'allow')) AS verdict"
    return scored_pages.selectExpr(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none)."""
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    url_parts = pages.select(
        "page_id",
        _lowercase_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return url_parts.withColumn("longest", longest_match).select(
        "page_id", "host", "path", "longest.*"
    )


def seeds_from_rules(
    rule_results: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Label seed hosts: untrusted if mostly blocked or named with an abuse word, else ``trusted`` if mostly allowed."""
    verdict_rates = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
        for verdict in ("allow", "block")
    )
    has_abuse_word = F.exists(
        F.split("host", "[^a-z]+"), lambda word: word.isin(*abuse_words)
    )
    trusted = F.when(has_abuse_word | (F.col("block") > 0.5), False).when(
        F.col("allow") > 0.5, True
    )
    return (
        rule_results.groupBy("host")
        .agg(*verdict_rates)
        .select("host", trusted.alias("trusted"))
        .filter("trusted IS NOT NULL")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct host-to-host links as ``source`` and ``target``, excluding self-links."""
    linked_host = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1))
    )
    links = pages.select(
        _lowercase_ascii(_extract_url_part(1)).alias("source"),
        linked_host.alias("target"),
    )
    return (
        links.withColumn("target", _lowercase_ascii(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds.

    Runs personalised PageRank over forward and reversed ``links``. Each seed starts with unit mass, so scores are
    comparable across graph sizes. In each iteration a host splits a ``damping`` fraction of the mass it just received
    evenly among its neighbours, until all remaining iterations together would add less than ``tolerance``.
    Every score is then within ``tolerance`` of its limit, regardless of the number of seeds.
    """
    bidirectional_expr = (
        "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
    )
    edges = materialize(links.selectExpr(bidirectional_expr))
    degrees = materialize(edges.groupBy("trusted", "host").count())
    deltas = [seeds.select("trusted", "host", F.lit(1.0).alias("mass"))]
    # Check convergence on the total mass, because small amounts on many hosts can still accumulate on one.
    while any(
        damping * mass >= (1 - damping) * tolerance
        for mass in _sum_mass_by_trust(deltas[-1]).values()
    ):
        contribs = deltas[-1].join(degrees, ["trusted", "host"])
        contribs = contribs.withColumn("mass", damping * F.col("mass") / F.col("count"))
        incoming = salted_join(edges, contribs, ["trusted", "host"], ["next"]).groupBy(
            "trusted", F.col("next").alias("host")
        )
        deltas.append(materialize(incoming.agg(F.sum("mass").alias("mass"))))
    totals = F.expr("sum(if(trusted, mass, 0)) AS trust"), F.expr(
        "sum(if(trusted, 0, mass)) AS distrust"
    )
    return reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*totals)


def _sum_mass_by_trust(delta: DataFrame) -> dict[bool, float]:
    return dict(delta.groupBy("trusted").sum("mass").collect())


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
