"""Resample sources to target weights using pivotal dependent rounding.

A source's target gives each of its documents an expected number of copies, such as 1.4. The integer
part is guaranteed. Fractional parts are rounded pairwise: two documents' expected extra words are
randomly reallocated, preserving both expectations, until one has a full extra copy or none. The
other is paired with the next document. Small groups are rounded in parallel, and each passes its
unresolved document to the next level of a tree reduction, until one remains per source.

Each step preserves the total word count, so a source misses its target by at most half a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.operators.ordered import running_totals
from reviewtone.operators.skew import join_salted
from reviewtone.sources.storage import materialize


@dataclass(frozen=True)
class MixSettings:
    """Configuration for the source mix.

    ``weights`` is either a mapping by source name, with unlisted sources weighted 0, or a sequence
    assigned cyclically to the sources in code point order, nulls last. The word budget is
    ``volume`` times the corpus word count and is split by weight. Each source is capped at
    ``max_copies`` times its own word count, and the excess is redistributed to the others. Each
    node of the reduction tree processes about ``fan_in`` documents.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_copies: int = 2
    fan_in: int = 256
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0 or self.fan_in < 2:
            raise ValueError(
                "a mix needs weights and a volume of 0 or more, and a fan_in over 1"
            )


def count_words(text: Column) -> Column:
    """Count the words in the full text, delimited by ASCII whitespace. Returns 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Compute the number of copies of each document in ``docs`` (doc_id, source, text).

    Returns ``(doc_id, source, size, source_size, target, copies)``, with sizes and targets in
    words. Null is treated as a valid source. Documents with no words get no copies, and long
    documents are never truncated. Rows with the same id and source, including null ids, are
    aggregated into one document with their total size. The plan is deterministic for a given seed
    and input, regardless of row order or partitioning. Empty input produces an empty plan.
    """
    # Use a struct as a null-safe key: structs compare equal even when their fields are null.
    by_document = docs.groupBy(F.struct("source").alias("origin"), "doc_id")
    doc_sizes = materialize(
        by_document.agg(F.sum(count_words(F.col("text"))).alias("size"))
    )
    totals = [F.sum("size").alias("source_size"), F.count("*").alias("n_docs")]
    sources = _with_target_sizes(
        _with_source_weights(doc_sizes.groupBy("origin").agg(*totals), settings),
        settings,
    )

    size = F.col("size")
    rate = F.when(size > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    n_leaves = F.ceil(F.col("n_docs") / settings.fan_in)
    leaves = join_salted(doc_sizes, sources, ["origin"], "n_docs", "doc_id").select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (rate % 1 * size).alias("extra_words"),
        F.pmod(F.xxhash64("doc_id", F.lit(settings.seed)), n_leaves).alias("node"),
        n_leaves.alias("n_nodes"),
    )
    max_nodes = sources.agg(F.max(n_leaves)).first()[0] or 1
    copies = F.floor(rate) + (2 * F.col("extra_words") > size).cast("int")
    return _reduce_tree(leaves, max_nodes, settings).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its :func:`plan_mix` copy count, preserving all columns."""
    join_key = F.struct("doc_id", "source").alias("document")
    keyed_docs = docs.select(join_key, F.struct("*").alias("doc"))
    sampled = keyed_docs.join(
        plan.where("copies > 0").select(join_key, "copies"), "document"
    )
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc.*"
    )


def pivotal_round(
    sizes: Sequence[int], extra_words: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Reallocate ``extra_words`` until all but at most one document have 0 or their full size.

    Each document's expected value is preserved if ``draws`` are uniform on [0, 1).
    """
    extra, pivot = list(extra_words), None
    for i, size in enumerate(sizes):
        if not 0 < extra[i] < size:
            continue
        if pivot is not None:
            total = extra[pivot] + extra[i]
            pivot_max = min(total, sizes[pivot])
            current_max = min(total, size)
            pivot_min = total - current_max
            if draws[i] * (pivot_max - pivot_min) < extra[pivot] - pivot_min:
                extra[pivot], extra[i] = pivot_max, total - pivot_max
            else:
                extra[pivot], extra[i] = pivot_min, current_max
        if pivot is None or not 0 < extra[pivot] < sizes[pivot]:
            pivot = i if 0 < extra[i] < size else None
    return extra


def _with_source_weights(sources: DataFrame, settings: MixSettings) -> DataFrame:
    name = F.col("origin.source")
    if isinstance(settings.weights, Mapping):
        cases = [
            F.when(name.eqNullSafe(key), value)
            for key, value in settings.weights.items()
        ]
        weighted = sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    else:
        weight_cycle = F.lit([float(weight) for weight in settings.weights])
        counted = sources.withColumn("sources", F.lit(1))
        weight_index = F.pmod(F.col("sources_so_far") - 1, len(settings.weights)).cast(
            "int"
        )
        numbered = running_totals(counted, [], [name.asc_nulls_last()], ["sources"])
        weighted = numbered.withColumn("weight", F.get(weight_cycle, weight_index))
    return materialize(weighted.select(*sources.columns, "weight"))


def _with_target_sizes(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` word counts by weight, redistributing capped sources' excess to the rest."""
    cap = F.col("source_size") * settings.max_copies
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * scale >= cap
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        scale = (settings.volume * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _reduce_tree(
    pending: DataFrame, max_nodes: int, settings: MixSettings
) -> DataFrame:
    """Round each node and promote its unresolved document until every source reaches its root."""

    def round_node(node: pa.Table) -> pa.Table:
        # Process long documents first, so the unresolved one tends to be short.
        node = node.sort_by([("size", "descending"), ("draw", "ascending")])
        columns = [node[name].to_pylist() for name in ("size", "extra_words", "draw")]
        rounded = pa.array(pivotal_round(*columns), pa.float64())
        return node.drop_columns(["extra_words", "draw"]).append_column(
            "extra_words", rounded
        )

    should_promote = F.expr("extra_words > 0 AND extra_words < size AND n_nodes > 1")
    resolved = []
    while True:
        hashed = F.xxhash64("doc_id", F.lit(settings.seed), F.lit(len(resolved)))
        nodes = pending.withColumn("draw", F.pmod(hashed, 2**53) / 2**53).groupBy(
            "source", "node"
        )
        level = materialize(nodes.applyInArrow(round_node, pending.schema))
        resolved.append(level.where(~should_promote))
        if max_nodes == 1:
            return reduce(DataFrame.unionByName, resolved)
        max_nodes = math.ceil(max_nodes / settings.fan_in)
        pending = level.where(should_promote).withColumns(
            {
                "node": F.floor(F.col("node") / settings.fan_in),
                "n_nodes": F.ceil(F.col("n_nodes") / settings.fan_in),
            }
        )
