"""Rule-based URL filtering that falls back to host reputation from the link graph.

Good sites seldom link to bad ones. Trust therefore propagates from trusted seed hosts along links,
as in personalised PageRank, and distrust propagates backwards from blocked seed hosts to the hosts
that link to them. A host is blocked when its distrust reaches a threshold and exceeds its trust.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.operators.frames import explode_non_null
from reviewtone.operators.skew import join_salted
from reviewtone.sources.storage import materialize, pinned

ALLOW, BLOCK = "allow", "block"
# Rules are inlined in the query plan. Put long host lists in the seeds table instead.
MAX_RULES = 1_000

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT = r"<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_NOFOLLOW_REL = r"""[^<>]*?\srel\s*+=\s*+["']?[\w\s]*?\b(?:nofollow|sponsored|ugc)\b"""
_HREF = r"""\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^\s"'<>]++)"""
# Comments and scripts match with an empty capture group, so links inside them are skipped.
_LINK_TARGET = f"(?is){_COMMENT_OR_SCRIPT}|<a(?!{_NOFOLLOW_REL}){_HREF}"
_EDGES_PER_PARTITION = 256
_MAX_PENDING_ROUNDS = 16


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs with the prefix ``path`` on ``host`` or any of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """Host and path, as in ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for reputation propagation and blocking.

    Each seed starts with a score of 1 regardless of graph size, and a host forwards the fraction
    ``damping`` of the score it receives. Iteration stops once every host's trust and distrust are
    within ``tolerance`` of convergence. ``threshold`` is the minimum distrust to block a host.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    threshold: float = 0.05

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "propagation only ends with a damping under 1 and a tolerance over 0"
            )


def compute_host_reputation(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` from links in ``pages`` (url, html); see :func:`propagate`.

    ``seeds`` (host, verdict) lists trusted or blocked hosts. A host is also a seed if the rules
    assign the same verdict to a majority of its linked or crawled URLs. Null or empty HTML yields
    no links, long pages are scanned in full, and repeated links between two hosts are deduplicated
    into one edge.
    """
    links = materialize(extract_host_links(pages, rules))
    host_counts = links.groupBy(F.col("target").alias("host")).agg(
        *[F.sum(name).alias(name) for name in ("n_urls", ALLOW, BLOCK)]
    )
    majority_verdicts = [
        F.when(2 * F.col(name) > F.col("n_urls"), name) for name in (ALLOW, BLOCK)
    ]
    all_seeds = host_counts.select(
        "host", F.coalesce(*majority_verdicts).alias("verdict")
    )
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("host", "verdict"))
    return propagate(links, all_seeds, settings)


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    reputation: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each ``url``.

    The longest matching rule applies, with block rules winning ties. If no rule matches, the
    host's ``reputation`` is used, and unknown hosts are allowed. A null URL, or one without
    ``://``, has an empty host and path. All rows are preserved, including duplicates, and existing
    columns with the output names are overwritten. Empty input produces empty output. To avoid
    skew, the join is salted with a hash of the whole row and its input partition id, so null or
    duplicate URLs do not all land in one task.
    """
    parsed_df = _with_matching_rule(df.drop("trust", "distrust"), rules)
    host_stats = parsed_df.groupBy("host").agg(F.count("*").alias("n_rows"))
    host_stats = materialize(host_stats.join(reputation, "host", "left").fillna(0.0))
    row_hash = F.xxhash64(F.col("row").cast("string"), F.spark_partition_id())
    hashed_df = parsed_df.select("host", F.struct("*").alias("row")).withColumn(
        "identity", row_hash
    )
    joined_df = join_salted(hashed_df, host_stats, ["host"], "n_rows", "identity")
    is_distrusted = (F.col("distrust") >= settings.threshold) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return joined_df.select("row.*", "trust", "distrust").withColumn("verdict", verdict)


def extract_host_links(pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Aggregate links by ``source`` and ``target`` host, counting each page's URL as a self-link.

    ``n_urls`` counts links and pages; ``allow`` and ``block`` count those given that verdict by a
    rule. Links in comments and scripts are ignored, as are those marked ``nofollow``, ``sponsored``
    or ``ugc``, so that user-generated spam neither penalises a site nor inherits its trust.
    """
    matches = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK_TARGET))
    targets = F.array_remove(matches, "")
    urls = F.array_append(
        F.transform(targets, lambda target: F.concat(F.lit("://"), target)),
        F.col("url"),
    )
    links = _with_matching_rule(
        explode_non_null(
            pages, urls, "url", _extract_host(F.col("url")).alias("source")
        ),
        rules,
    )
    verdict_counts = [
        F.count_if(F.col("verdict") == name).alias(name) for name in (ALLOW, BLOCK)
    ]
    by_host_pair = links.groupBy("source", F.col("host").alias("target"))
    return by_host_pair.agg(F.count("*").alias("n_urls"), *verdict_counts)


def propagate(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` for the ``seeds`` and the hosts their scores reach.

    ``links`` holds distinct ``(source, target)`` pairs. Self-links and links with an empty host
    are ignored. A host splits its outgoing score evenly among its neighbours, and the scores of
    dangling nodes are not redistributed. Trust and distrust propagate together, and each round
    forwards only the previous round's delta. Edges are partitioned once, with high-degree hosts
    split into multiple buckets, and are not reshuffled between rounds.

    Each round's total delta is at most ``damping`` times the previous one, so no host can gain
    more than the current total times ``damping / (1 - damping)`` from all remaining rounds.
    Iteration stops once this bound is within the tolerance.
    """
    cross_host_links = links.where("source != target AND source != '' AND target != ''")
    bidirectional_expr = (
        f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source)"
    )
    edges = cross_host_links.selectExpr(
        f"{bidirectional_expr} AS (verdict, host, heir)"
    )
    join_keys = ["verdict", "host"]
    partition_keys = ["verdict", "host", "part"]
    degrees = materialize(edges.groupBy(*join_keys).agg(F.count("*").alias("degree")))
    n_buckets = F.ceil(F.col("degree") / _EDGES_PER_PARTITION)
    salted_edges = join_salted(edges, degrees, join_keys, "degree", "heir").select(
        *join_keys, F.pmod(F.xxhash64("heir"), n_buckets).alias("part"), "heir"
    )

    seeds = seeds.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    delta, delta_total = _materialize_round(
        seeds.select(*join_keys).distinct().withColumn("amount", F.lit(1.0))
    )
    deltas = [delta]
    contribution = (settings.damping * F.col("amount") / F.col("degree")).alias("share")
    all_buckets = F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("part")
    with pinned(
        salted_edges.repartition(*partition_keys).sortWithinPartitions(*partition_keys)
    ) as partitioned_edges:
        while (
            delta_total * settings.damping / (1 - settings.damping) > settings.tolerance
        ):
            messages = delta.join(degrees, join_keys).select(
                *join_keys, all_buckets, contribution
            )
            by_destination = partitioned_edges.join(messages, partition_keys).groupBy(
                "verdict", F.col("heir").alias("host")
            )
            delta, delta_total = _materialize_round(
                by_destination.agg(F.sum("share").alias("amount"))
            )
            previous_deltas = (
                deltas
                if len(deltas) < _MAX_PENDING_ROUNDS
                else [materialize(_sum_rounds(deltas))]
            )
            deltas = [*previous_deltas, delta]

    totals = (
        reduce(DataFrame.unionByName, deltas)
        .groupBy("host")
        .pivot("verdict", [ALLOW, BLOCK])
    )
    return totals.sum("amount").toDF("host", "trust", "distrust").fillna(0.0)


def _materialize_round(delta: DataFrame) -> tuple[DataFrame, float]:
    """Materialize a round's delta and return it with the larger of its trust and distrust totals."""
    materialized_df = materialize(delta)
    totals = materialized_df.groupBy("verdict").sum("amount").collect()
    return materialized_df, max((total for _, total in totals), default=0.0)


def _sum_rounds(deltas: Sequence[DataFrame]) -> DataFrame:
    by_host = reduce(DataFrame.unionByName, deltas).groupBy("verdict", "host")
    return by_host.agg(F.sum("amount").alias("amount"))


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _with_matching_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and any matching ``rule`` with its ``verdict``."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"there must not be more than {MAX_RULES:,} rules")
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed_df = df.withColumns(
        {
            "host": _extract_host(F.col("url")),
            "path": _extract_url_part(F.col("url"), 2),
        }
    )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})
