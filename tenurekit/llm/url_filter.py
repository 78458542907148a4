"""URL filtering using allow/block rules and trust and distrust scores propagated over the host link graph.

Trust propagates along links from trusted seeds using personalised PageRank. Distrust propagates in reverse from
blocked seeds, because a host controls its outbound links but not its inbound ones. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from tenurekit.llm.columns import ascii_lower, url_host, url_path
from tenurekit.operators.joins import lookup_join
from tenurekit.runtime import stage, compute_num_tasks

ALLOW, BLOCK = "allow", "block"

STEPS_PER_PART = 100_000
STEPS_PER_TASK = 2_000_000

_PARTITION_KEY = ["walk", "host", "part"]

# Comments and scripts also match, with an empty capture group, so that links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Propagation:
    """Settings for trust propagation. Each host forwards the fraction `damping` of the mass it receives.

    A fully weighted seed has mass 1, regardless of graph size. A host is blocked when its distrust is at least
    `min_distrust` and more than `distrust_ratio` times its trust. Iteration continues until each walk's total score
    error is below `tolerance` times `min_distrust`, regardless of the number of seeds.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01
    distrust_ratio: float = 2.0

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0 and self.min_distrust > 0):
            raise ValueError(
                "Propagation ends only with a damping below 1 and a positive tolerance and min_distrust."
            )


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    config: Propagation = Propagation(),
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust` per (page_id, url, html) row.

    The longest matching rule applies, with ties broken by list order. If no rule matches, the host's scores determine
    the verdict. A host's trust and distrust seed weights are the fractions of its pages that rules allow and block.
    A host whose name contains one of the `blocked_words` is a fully weighted distrust seed.

    A URL that is null or lacks `://` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Every row gets a verdict, including rows with null or duplicate ids.
    """
    rule_results = _apply_rules(pages, rules)
    scores = propagate_trust(
        extract_host_links(pages),
        _compute_seed_scores(rule_results, blocked_words),
        config,
    )
    trust = coalesce("trust", lit(0.0))
    distrust = coalesce("distrust", lit(0.0))
    is_distrusted = (distrust >= config.min_distrust) & (
        distrust > config.distrust_ratio * trust
    )
    return lookup_join(rule_results, scores, ["host"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (host, target) edges from anchor tags that link to a different host."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    links = pages.select(
        url_host(col("url")).alias("host"), explode(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower(col("target")))
    return links.filter("host <> '' AND target <> '' AND host <> target").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: Propagation = Propagation()
) -> DataFrame:
    """Propagate (host, trust, distrust) seeds over (host, target) links and return scores for every host reached.

    Both walks share one join per iteration. The edges are partitioned and sorted by the join key once, so each
    iteration shuffles only the per-host mass. Mass that reaches a dangling node is not redistributed.
    """
    edges, degrees = _steps(links)
    seed_mass = seeds.unpivot("host", ["trust", "distrust"], "walk", "mass").filter(
        col("mass") > 0
    )
    try:
        visits = list(
            _propagate_mass(
                stage(seed_mass, "host-mass"), edges.persist(), degrees, config
            )
        )
    finally:
        edges.unpersist()

    def aggregate_score(walk: str) -> Column:
        mass = when(col("walk") == walk, col("mass")).otherwise(0.0)
        return ((1 - config.damping) * F.sum(mass)).alias(walk)

    all_visits = reduce(DataFrame.unionByName, visits)
    return stage(
        all_visits.groupBy("host").agg(
            aggregate_score("trust"), aggregate_score("distrust")
        ),
        "host-scores",
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    def match_rule(rule: UrlRule) -> Column:
        result = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(col("host"), col("path")), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    best_match = coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    parsed_urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    return parsed_urls.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _compute_seed_scores(
    rule_results: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    def verdict_fraction(verdict: str) -> Column:
        return count_if(col("verdict") == verdict) / count("*")

    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    by_host = rule_results.filter(col("host") != "").groupBy("host")
    return by_host.agg(
        when(has_blocked_word, 0.0).otherwise(verdict_fraction(ALLOW)).alias("trust"),
        when(has_blocked_word, 1.0)
        .otherwise(verdict_fraction(BLOCK))
        .alias("distrust"),
    )


def _steps(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges (forward for trust, reversed for distrust) and each source's `degree` and salt count, `parts`.

    Edges from high-degree hosts are salted into buckets of bounded size to spread them across tasks and avoid skew.
    """
    links = stage(links, "host-links")
    forward_edges = links.select(lit("trust").alias("walk"), "host", "target")
    edges = forward_edges.union(links.select(lit("distrust"), "target", "host"))
    degrees = edges.groupBy("walk", "host").agg(count("*").alias("degree"))
    degrees = stage(
        degrees.withColumn("parts", ceil(col("degree") / STEPS_PER_PART)),
        "host-degrees",
    )
    salt = pmod(xxhash64("target"), coalesce("parts", lit(1)))
    salted = lookup_join(
        edges, degrees.filter("parts > 1"), ["walk", "host"]
    ).withColumn("part", salt)
    num_tasks = compute_num_tasks(links.sparkSession, edges.count(), STEPS_PER_TASK)
    return (
        salted.select(*_PARTITION_KEY, "target")
        .repartition(num_tasks, *_PARTITION_KEY)
        .sortWithinPartitions(_PARTITION_KEY),
        degrees,
    )


def _propagate_mass(
    residual: DataFrame, edges: DataFrame, degrees: DataFrame, config: Propagation
) -> Iterator[DataFrame]:
    """Yield the residual (host, walk, mass) at the start and after each iteration, until convergence.

    The residual mass bounds what further iterations could add to the scores. Verdicts depend on absolute scores, so
    the convergence threshold is also absolute.
    """
    yield residual
    while any(
        mass > config.tolerance * config.min_distrust
        for mass in _mass_by_walk(residual).values()
    ):
        contributions = residual.join(degrees, ["walk", "host"]).select(
            "walk",
            "host",
            explode(sequence(lit(0), col("parts") - 1)).alias("part"),
            (config.damping * col("mass") / col("degree")).alias("share"),
        )
        by_target = edges.join(contributions, _PARTITION_KEY).groupBy(
            col("target").alias("host"), "walk"
        )
        residual = stage(by_target.agg(F.sum("share").alias("mass")), "host-mass")
        yield residual


def _mass_by_walk(residual: DataFrame) -> dict[str, float]:
    return dict(residual.groupBy("walk").sum("mass").collect())
