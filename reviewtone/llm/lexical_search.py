"""Exact BM25 keyword search using integer arithmetic and a length-stratified inverted index.

Each term contributes ``weight * impact`` to a document's score. The impact depends only on the
term frequency ``tf`` and the document's length normaliser ``m``. The index therefore groups
documents with equal ``m`` into strata, and a term's postings within a stratum into runs of equal
``tf``, so the impact is computed once per run. The highest-impact runs of the query terms give an
upper bound on the score of any document in the stratum. A query scans strata in descending order
of that bound and stops at the first one that cannot reach the current ``k``-th best score.

Size-bounded shards are built within each input partition, so building them shuffles no text and
the postings of a frequent term are never collected in a single task.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, digits
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtone.llm.batches import map_texts
from reviewtone.operators.frames import ensure_min_partitions, explode_non_null
from reviewtone.operators.ordered import top_per_group
from reviewtone.sources.storage import materialize

POSTINGS = """
    shard bigint, term binary, df bigint,
    runs array<struct<m: bigint, tf: int, docs: array<bigint>>>
"""

# Lowercase A-Z and treat every non-alphanumeric ASCII character as a term separator.
_SEPARATORS = bytes(set(range(128)) - set((ascii_letters + digits).encode()))
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
# Sentinel term (real terms are never empty). Its postings list a shard's doc ids by local index.
_DIRECTORY_TERM = b""
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SearchSettings:
    """BM25 parameters (``k1`` in tenths, ``b`` in hundredths) and performance tuning options.

    Each shard indexes about ``shard_bytes`` of text, and queries are broadcast in blocks of about
    ``block_bytes``. Neither size affects the results, and texts are never truncated or split.
    """

    k1_tenths: int = 12
    b_percent: int = 25
    shard_bytes: int = 16 * 2**20
    block_bytes: int = 8 * 2**20

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    def normalisers(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the normaliser ``m`` for each length: 100 at the average, higher above it."""
        distinct, inverse = np.unique_inverse(lengths)
        scaled = [
            self.b_percent * n * n_documents // max(n_terms, 1)
            for n in distinct.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled, np.int64)[inverse]

    def impacts(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Return ``tf / (tf + k1 * m / 100)`` in millionths, rounded down."""
        tf = tf.astype(np.int64)
        return 10**9 * tf // (1_000 * tf + self.k1_tenths * m).clip(1)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index held in two DataFrames, which can be saved and reloaded as normal tables.

    ``postings`` has one row per shard and term, with the :data:`POSTINGS` schema. ``lexicon`` maps
    each ``term`` to its IDF ``weight``: 1,000 times ``ln((N + 1) / (df + 0.5))``, rounded down.
    """

    postings: DataFrame
    lexicon: DataFrame
    settings: SearchSettings = SearchSettings()

    @classmethod
    def build(
        cls, docs: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> Self:
        """Build an index over every term in the full text of ``docs`` (doc_id, text).

        Rows with a null id or a null or empty text are excluded from all statistics. Every other
        row counts as a document, including duplicates. Empty input produces an empty index.
        """
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(string(text)) AS text"
        )
        texts = ensure_min_partitions(texts.dropna())
        length = map_texts(
            F.col("text"), lambda batch: split_terms(batch).value_lengths(), "int"
        )
        totals = texts.select(length.alias("n")).selectExpr(
            "count_if(n > 0)", "nvl(sum(n), 0)"
        )
        n_documents, n_terms = totals.first()

        def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_shards(batches, settings.shard_bytes):
                terms = split_terms(shard["text"].to_pylist())
                m = settings.normalisers(
                    terms.value_lengths().to_numpy(), n_documents, n_terms
                )
                postings = build_postings(shard["doc_id"].to_numpy(), terms, m)
                table = postings.add_column(
                    0, "shard", pa.repeat(shard["row"][0], len(postings))
                )
                yield from table.to_batches(_ROWS_PER_BATCH)
                pa.default_memory_pool().release_unused()

        numbered = texts.withColumn("row", F.monotonically_increasing_id())
        postings = materialize(numbered.mapInArrow(index_shards, POSTINGS))
        weight = F.floor(1_000 * F.ln((2 * n_documents + 2) / (2 * F.sum("df") + 1)))
        terms = postings.where(F.col("term") != _DIRECTORY_TERM).groupBy("term")
        return cls(postings, materialize(terms.agg(weight.alias("weight"))), settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` documents as ``(query_id, rank, doc_id, score)``.

        ``queries`` has columns ``(query_id, text)``, and terms are weighted by their frequency in
        the query. Only scores above 0 are returned, and ties are broken by the smaller id. Queries
        are deduplicated, a null id is treated as a valid id, and null or empty text has no matches.
        """
        distinct = queries.select("query_id", "text").distinct()
        numbered = materialize(
            distinct.withColumn("query", F.monotonically_increasing_id())
        )
        terms = map_texts(F.col("text"), split_terms, "array<binary>")
        occurrences = explode_non_null(numbered, terms, "term", "query")
        query_terms = materialize(occurrences.groupBy("query", "term").count())
        n_bytes = query_terms.agg(F.sum(F.length("term") + 16)).first()[0] or 1
        n_blocks = math.ceil(n_bytes / self.settings.block_bytes)
        block_id = F.pmod(F.xxhash64("query"), n_blocks)
        hits = [
            self._search_block(query_terms.where(block_id == i), k)
            for i in range(n_blocks)
        ]
        results = reduce(DataFrame.union, hits).join(numbered, "query")
        return results.select("query_id", "rank", "doc_id", "score")

    def _search_block(self, block: DataFrame, k: int) -> DataFrame:
        """Search one block of queries, shuffling only its terms' postings by shard."""
        settings = self.settings
        terms = block.groupBy("term").agg(
            F.collect_list(F.struct("query", "count")).alias("uses")
        )
        directory = block.sparkSession.range(1).select(
            F.lit(_DIRECTORY_TERM).alias("term")
        )
        lookup = terms.join(self.lexicon, "term").unionByName(
            directory, allowMissingColumns=True
        )

        def search_shard(postings: pa.Table) -> pa.Table:
            return Shard(postings, settings).search(
                postings["uses"], postings["weight"], k
            )

        hits = (
            self.postings.join(F.broadcast(lookup), "term")
            .repartition(_get_num_partitions(block), "shard")
            .groupBy("shard")
            .applyInArrow(search_shard, "query bigint, doc_id bigint, score bigint")
        )
        return materialize(
            top_per_group(hits, ["query"], [F.desc("score"), "doc_id"], k)
        )


class Shard:
    """A searchable in-memory view of one shard's postings for a subset of terms."""

    def __init__(self, postings: pa.Table, settings: SearchSettings):
        runs = postings["runs"].combine_chunks()
        m, tf, docs = runs.flatten().flatten()
        self._n_runs, self._n_docs = (
            lists.value_lengths().to_numpy() for lists in (runs, docs)
        )
        self._first_run, self._first_doc = _start_offsets(self._n_runs), _start_offsets(
            self._n_docs
        )
        self._docs = docs.flatten().to_numpy()
        self._impact = settings.impacts(tf.to_numpy(), m.to_numpy())
        strata, self._stratum = np.unique_inverse(m.to_numpy())
        self.n_strata = len(strata)
        # Runs are sorted by ascending tf, so a term's last run in a stratum has the highest impact.
        self._is_highest = np.diff(self._stratum, append=-1) != 0
        self._is_highest[self._first_run + self._n_runs - 1] = True
        directory = runs[pc.index(postings["term"], _DIRECTORY_TERM).as_py()]
        self._doc_ids = directory.values.field("docs").flatten().to_numpy()

    def search(
        self, query_counts: pa.ChunkedArray, weights: pa.ChunkedArray, k: int
    ) -> pa.Table:
        """Return ``(query, doc_id, score)`` from per-term ``(query, count)`` lists and weights."""
        query_counts = query_counts.combine_chunks()
        terms = pc.list_parent_indices(query_counts).to_numpy()
        query, count = (
            column.to_numpy() for column in query_counts.flatten().flatten()
        )
        query_weights = count * weights.fill_null(0).to_numpy()[terms]
        order = query.argsort()
        query_ids, starts = np.unique(query[order], return_index=True)
        hits = [np.empty((3, 0), np.int64)]
        for query_id, indices in zip(query_ids, np.split(order, starts[1:])):
            doc_ids, scores, _ = self.best(terms[indices], query_weights[indices], k)
            hits.append([np.full_like(scores, query_id), doc_ids, scores])
        return pa.table(list(np.hstack(hits)), ["query", "doc_id", "score"])

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return one query's top ``k`` doc ids, their scores and the number of strata scanned.

        Strata are scanned in batches that double in size. A stratum whose upper bound equals the
        score threshold is still scanned, because it may contain a tie with a smaller id.
        """
        runs = _expand_ranges(self._first_run[terms], self._n_runs[terms])
        run_scores = weights.repeat(self._n_runs[terms]) * self._impact[runs]
        stratum = self._stratum[runs]
        is_highest = self._is_highest[runs]
        upper_bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(upper_bounds, stratum[is_highest], run_scores[is_highest])
        order = (-upper_bounds).argsort()
        stratum_rank = order.argsort()[stratum]

        scores = np.zeros(len(self._doc_ids), np.int64)
        threshold = 1
        n_scanned = 0
        while n_scanned < (n_eligible := np.count_nonzero(upper_bounds >= threshold)):
            batch_end = min(2 * n_scanned + 1, n_eligible)
            batch = np.flatnonzero(
                (n_scanned <= stratum_rank) & (stratum_rank < batch_end)
            )
            sizes = self._n_docs[runs[batch]]
            docs = self._docs[_expand_ranges(self._first_doc[runs[batch]], sizes)]
            np.add.at(scores, docs, run_scores[batch].repeat(sizes))
            if len(candidate_scores := scores[scores >= threshold]) >= k > 0:
                threshold = np.partition(candidate_scores, -k)[-k]
            n_scanned = batch_end

        candidates = np.flatnonzero(scores >= threshold)
        top_k = candidates[
            np.lexsort((self._doc_ids[candidates], -scores[candidates]))[:k]
        ]
        return self._doc_ids[top_k], scores[top_k], n_scanned


def split_terms(texts: Sequence[bytes]) -> pa.ListArray:
    """Tokenize UTF-8 texts into runs of lowercased ASCII alphanumerics and non-ASCII characters."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_term = data != ord(" ")
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_term])]
    terms = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return pa.ListArray.from_arrays(starts.searchsorted(text_starts), terms)


def build_postings(doc_ids: np.ndarray, terms: pa.ListArray, m: np.ndarray) -> pa.Table:
    """Build one shard's ``(term, df, runs)`` postings, numbering documents in stratum order."""
    stratum_order = m.argsort(stable=True)
    encoded = terms.values.dictionary_encode()
    m = m[stratum_order]
    doc_indices = stratum_order.argsort().repeat(terms.value_lengths().to_numpy())
    term_doc_keys = (encoded.indices.to_numpy() + np.int64(1)) << 32 | doc_indices
    unique_keys, tf = np.unique(
        np.append(np.arange(len(m)), term_doc_keys), return_counts=True
    )
    term = unique_keys >> 32
    docs = unique_keys & 0xFFFFFFFF
    m, docs[: len(doc_ids)] = m[docs], doc_ids[stratum_order]

    run_keys = (
        np.cumsum((np.diff(term, prepend=0) | np.diff(m, prepend=0)) != 0) << 32 | tf
    )
    order = run_keys.argsort(stable=True)
    starts = np.flatnonzero(np.diff(run_keys[order], prepend=-1))
    doc_lists = pa.ListArray.from_arrays(np.append(starts, len(docs)), docs[order])
    fields = [m[starts], tf[order[starts]].astype(np.int32), doc_lists]
    runs = pa.StructArray.from_arrays(fields, ["m", "tf", "docs"])
    term_runs = pa.ListArray.from_arrays(
        np.append(0, np.bincount(term[starts]).cumsum()), runs
    )
    vocabulary = pa.concat_arrays([pa.array([_DIRECTORY_TERM]), encoded.dictionary])
    return pa.table({"term": vocabulary, "df": np.bincount(term), "runs": term_runs})


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into shards, flushing each after the row that reaches ``shard_bytes``."""
    pending, bytes_left = [], shard_bytes
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 8, dtype=np.int64
            )
            n_rows = min(end_offsets.searchsorted(bytes_left) + 1, len(batch))
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            bytes_left = bytes_left - end_offsets[n_rows - 1]
            if bytes_left <= 0:
                yield pa.Table.from_batches(pending)
                pending, bytes_left = [], shard_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def _get_num_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + size)`` ranges."""
    return np.arange(sizes.sum()) + (starts - _start_offsets(sizes)).repeat(sizes)
