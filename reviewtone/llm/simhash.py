"""SimHash near-duplicate detection using a range join on the bit counts of fingerprint segments.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
bit counts. A differing bit changes one coordinate by at most 1, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints.

The range join buckets the points into several grids. Each grid has cells of width 1 along some
axes and leaves the others undivided. Points within distance ``d`` differ along at most ``d`` axes,
and the grids are chosen so that at least one divides none of those axes. The two points share a
cell in that grid, so neighbouring cells need not be searched. Candidate pairs in a cell are
filtered by the Manhattan bound and then verified by exact Hamming distance.

Bit counts concentrate around their mean, so with billions of fingerprints the central cells become
skewed. These are subdivided along the same axes using single-bit segments. Only a dense cluster of
near duplicates can skew a fine cell, which is then split across tasks. No matches are lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtone.llm.batches import map_texts
from reviewtone.llm.components import connected_components
from reviewtone.operators.skew import join_salted
from reviewtone.sources.storage import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000
_SAMPLED_PER_FULL_CELL = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria and search tuning parameters.

    Only ``shingle_words`` and ``max_distance`` affect the result. Bit counts of wide segments
    concentrate around their mean, so a low ``segment_bits`` keeps cells small. The axes form
    ``max_distance + divided_groups`` groups, of which each grid divides ``divided_groups``; higher
    values give more grids with sparser cells. Cells above ``max_cell_points`` count as skewed.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    divided_groups: int = 3
    max_cell_points: int = 2_048

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")

    def grid_masks(self) -> list[int]:
        """Return one bitmask per grid, selecting the axes that the grid divides."""
        n_groups = self.max_distance + self.divided_groups
        return [
            sum(
                1 << bit
                for bit in range(64)
                if bit // self.segment_bits % n_groups in groups
            )
            for groups in combinations(range(n_groups), self.divided_groups)
        ]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, duplicates included. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank texts have fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_compute_simhash(doc, shingle_words) for doc in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, fingerprint_batch, "bigint")


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs`` (doc_id, text).

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest id
    in the connected component. Null and empty texts are matched like any others, so they form one
    group. Duplicate rows are preserved. ``component_id`` is null only if all ids in the group are
    null. Empty input produces empty output.
    """
    fingerprint_col = fingerprint(F.col("text"), settings.shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(docs.select("doc_id", fingerprint_col))
    groups = _group_by_fingerprint(fingerprints, F.col("doc_id"), settings)
    connected = groups.where(F.isnotnull("root"))
    components = connected.groupBy("root").agg(
        F.min("first").alias("component_id"), F.count("*").alias("n_classes")
    )
    isolated = groups.where(F.isnull("root")).withColumn("component_id", F.col("first"))
    labelled = join_salted(
        connected, materialize(components), ["root"], "n_classes", "fingerprint"
    )
    labelled = materialize(
        isolated.unionByName(labelled.drop("n_classes")).drop("root", "first")
    )
    members = join_salted(fingerprints, labelled, ["fingerprint"], "n_rows", "doc_id")
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`group_near_duplicates` group.

    The row with the smallest id is kept (nulls last), and exact duplicates are removed too.
    Empty input produces empty output.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    fingerprint_col = fingerprint(F.col("text"), settings.shingle_words).alias(
        "fingerprint"
    )
    groups = _group_by_fingerprint(
        docs.select(row_key.alias("row"), fingerprint_col), F.col("row"), settings
    )
    representatives = groups.groupBy(F.coalesce("root", "fingerprint")).agg(
        F.min("first").alias("row")
    )

    # Flat, non-null keys let the window and the join share a single shuffle of the texts. The
    # one-row limit is also applied before that shuffle, so duplicate rows do not create a hot key.
    key_exprs = ["coalesce(string(row.doc_id), '') AS id", "row.digest"]
    join_keys = ["id", "digest"]
    keyed_docs = docs.select(
        row_key.alias("row"), F.struct("*").alias("doc")
    ).selectExpr(*key_exprs, "doc")
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy("id"))
    deduplicated = keyed_docs.withColumn("repeat", row_number).where("repeat = 1")
    return deduplicated.join(representatives.selectExpr(*key_exprs), join_keys).select(
        "doc.*"
    )


def segment_counts(column: str, segment_bits: int) -> Column:
    """Map a fingerprint to a point by replacing each segment with its unary-encoded bit count.

    With this encoding, masking a point gives its grid cell, and the Manhattan distance between two
    points is the number of bits in which they differ.
    """
    segment = f"shiftright({column}, {{start}}) & {2**segment_bits - 1}"
    unary = f"shiftleft(shiftleft(1L, bit_count({segment})) - 1, {{start}})"
    return F.expr(
        " | ".join(unary.format(start=start) for start in range(0, 64, segment_bits))
    )


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges that span each connected component of near-duplicate fingerprints.

    The input must be a materialized table of distinct ``fingerprint`` values. Each task emits one
    edge per fingerprint it merges into a component rather than every verified pair, which keeps
    the output small for dense clusters.
    """

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, points, hashes in _rebatch_by_cell(batches):
            roots = _find_cell_components(cells, points, hashes, settings.max_distance)
            is_non_root = hashes[roots] != hashes
            edges = {"one": hashes[is_non_root], "other": hashes[roots[is_non_root]]}
            yield pa.record_batch(
                {name: nodes.view(np.int64) for name, nodes in edges.items()}
            )

    return (
        _split_skewed_cells(fingerprints, settings)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .select(
            "cell", segment_counts("fingerprint", settings.segment_bits), "fingerprint"
        )
        .toDF("cell", "point", "fingerprint")
        .mapInArrow(find_partition_edges, "one bigint, other bigint")
    )


def _group_by_fingerprint(
    fingerprints: DataFrame, sort_key: Column, settings: SimHashSettings
) -> DataFrame:
    """Return ``n_rows``, the ``first`` sort key and ``root`` (null if isolated) per fingerprint."""
    aggregations = [F.count("*").alias("n_rows"), F.min(sort_key).alias("first")]
    groups = materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))
    roots = connected_components(find_spanning_edges(groups, settings))
    return groups.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")


def _assign_grid_cells(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each ``fingerprint`` a ``cell`` and a nested ``fine_cell`` in every grid.

    Near duplicates differ in at most ``max_distance`` segments. In the grid that divides none of
    those, they also share the fine cell. Cell hash collisions only add extra candidates.
    """
    masks = np.array(settings.grid_masks(), np.uint64).view(np.int64)
    point = segment_counts("fingerprint", settings.segment_bits).alias("point")
    return (
        fingerprints.select("fingerprint", point)
        .withColumn("mask", F.explode(F.lit(masks)))
        .withColumn("cell", F.expr("xxhash64(mask, point & mask)"))
        .selectExpr(
            "cell", "xxhash64(cell, fingerprint & mask) AS fine_cell", "fingerprint"
        )
    )


def _split_skewed_cells(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``(cell, fingerprint)`` for every grid, splitting skewed cells to bound their size.

    A skewed cell is replaced by its fine cells, and a skewed fine cell is split into slices that
    are compared pairwise. Sizes are estimated from a sample, which only affects where a pair is
    compared and cannot cause missed matches.
    """
    sampling_factor = max(1, settings.max_cell_points // _SAMPLED_PER_FULL_CELL)
    sample = fingerprints.where(F.pmod(F.hash("fingerprint"), sampling_factor) == 0)
    n_slices = F.ceil(F.count("*") * sampling_factor / settings.max_cell_points).alias(
        "n_slices"
    )

    def find_skewed_cells(sampled_cells: DataFrame) -> DataFrame:
        return materialize(
            sampled_cells.groupBy("cell").agg(n_slices).where("n_slices > 1")
        )

    skewed_cells = find_skewed_cells(_assign_grid_cells(sample, settings))

    def assign_refined_cells(df: DataFrame) -> DataFrame:
        flagged = _assign_grid_cells(df, settings).join(skewed_cells, "cell", "left")
        return flagged.selectExpr(
            "if(n_slices IS NULL, cell, fine_cell) AS cell", "fingerprint"
        )

    return (
        assign_refined_cells(fingerprints)
        .join(find_skewed_cells(assign_refined_cells(sample)), "cell", "left")
        .fillna(1, ["n_slices"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "n_slices"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)))
        .selectExpr(
            "xxhash64(cell, least(own, met), greatest(own, met)) AS cell", "fingerprint"
        )
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the three columns of cell-sorted batches, rebatched so that no cell spans batches."""
    remainder = np.empty((3, 0), np.uint64)
    for batch in filter(len, batches):
        buffer = np.hstack([remainder, np.stack(batch.columns).view(np.uint64)])
        last_cell_start = np.argmax(buffer[0] == buffer[0, -1])
        yield buffer[:, :last_cell_start]
        remainder = buffer[:, last_cell_start:]
    yield remainder


def _find_cell_components(
    cells: np.ndarray, points: np.ndarray, hashes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each row with the lowest row index in its connected component within the cell."""
    roots = np.arange(len(cells))
    rows, offset = roots.copy(), 1
    while len(rows := rows[: rows.searchsorted(len(cells) - offset)]):
        rows = rows[cells[rows] == cells[rows + offset]]
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
            <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            edge_roots = roots[matches], roots[matches + offset]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        offset += 1
    return roots


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - len(batch)
    return np.packbits(votes > 0).tobytes()
