"""Token lookups against a table keyed by word.

A small table is broadcast, so the documents are processed without a shuffle. A large table stays
distributed and is joined. Both strategies give the same result.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtone.functions.arrays import constant, total
from reviewtone.functions.vectors import stored_values
from reviewtone.operators.frames import explode_non_null
from reviewtone.operators.mllib import count_vectors, multiply_vectors
from reviewtone.sources.storage import materialize

# Broadcast size limit. A key longer than MAX_BROADCAST_KEY_BYTES counts as multiple entries.
MAX_BROADCAST_ENTRIES = 200_000
MAX_BROADCAST_KEY_BYTES = 256

_HOT_KEY_SAMPLE_SIZE = 1_000_000


class Lookup:
    """Maps token arrays through a ``(key, value)`` table with unique keys, preserving order."""

    def __init__(self, lookup_df: DataFrame, max_entries: int = MAX_BROADCAST_ENTRIES):
        self._table = lookup_df.toDF("key", "value")
        self._max_entries = max_entries
        self._value_type = self._table.schema["value"].dataType.simpleString()
        entries = _collect_if_small(
            self._table.withColumn("hash", F.hash("key")), max_entries
        )
        self._buckets = None if entries is None else _build_hash_buckets(entries)

    @property
    def is_shipped(self) -> bool:
        """Whether the table is broadcast, in which case streaming input is supported."""
        return self._buckets is not None

    def attach(
        self, df: DataFrame, keys: Column, output_col: str, or_key: bool = False
    ) -> DataFrame:
        """Add the array column ``output_col`` with the lookup value for each element of ``keys``.

        An unmatched key maps to null, or to the key itself if ``or_key`` is set.
        """
        if self._buckets is None:
            return self._attach_by_join(df, keys, output_col, or_key)
        buckets = constant(self._buckets, f"array<map<string,{self._value_type}>>")

        def get_value(key: Column) -> Column:
            value = F.try_element_at(
                F.get(buckets, F.pmod(F.hash(key), len(self._buckets))), key
            )
            return F.coalesce(value, key) if or_key else value

        # Spark evaluates projections over local relations before constant folding, which would
        # re-parse the table for each token. offset(0) defers that and is later optimized away.
        df = df if df.isStreaming else df.offset(0)
        return df.withColumn(output_col, F.transform(keys, get_value))

    def _attach_by_join(
        self, df: DataFrame, keys: Column, output_col: str, or_key: bool
    ) -> DataFrame:
        """Join and regroup only the matched keys, then pad the unmatched positions with nulls."""
        indexed_df, matches = _explode_and_join_keys(
            df, keys, self._table, self._max_entries
        )
        matches_by_row = matches.groupBy("_row").agg(
            F.sort_array(F.collect_list(F.struct("at", "value"))).alias("_found")
        )
        null_expr = f"CAST(NULL AS {self._value_type})"
        fallback_expr = "_keys" if or_key else f"array_repeat({null_expr}, size(_keys))"
        aligned_expr = f"""
            flatten(transform(coalesce(_found, array()), (hit, i) -> array_append(
                array_repeat({null_expr}, hit.at - coalesce(get(_found, i - 1).at + 1, 0)), hit.value)))
        """
        return (
            indexed_df.withColumn("_keys", F.expr(fallback_expr))
            .join(matches_by_row, "_row", "left")
            .withColumn(
                output_col,
                F.expr(f"zip_with({aligned_expr}, _keys, (a, b) -> coalesce(a, b))"),
            )
            .drop("_row", "_keys", "_found")
        )


class TokenSums:
    """Sums per-word values for each document, given a table of a word column and double columns."""

    def __init__(self, lookup_df: DataFrame, max_entries: int = MAX_BROADCAST_ENTRIES):
        self._numbers = lookup_df.columns[1:]
        self._table = lookup_df.toDF("key", *self._numbers)
        self._max_entries = max_entries
        self._entries = _collect_if_small(self._table, max_entries)

    @property
    def is_shipped(self) -> bool:
        """Whether the table is broadcast, in which case streaming input is supported."""
        return self._entries is not None

    def attach(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add the matched token count ``n_known`` and each value column's sum under its name."""
        if self._entries is None:
            return self._attach_by_join(df, tokens)
        df = count_vectors(df, tokens, self._entries["key"].to_pylist(), "n_known")
        for name in self._numbers:
            df = multiply_vectors(df, "n_known", self._entries[name].to_numpy(), name)
        sums = {
            name: total(stored_values(F.col(name)))
            for name in ("n_known", *self._numbers)
        }
        return df.withColumns(sums | {"n_known": sums["n_known"].cast("long")})

    def _attach_by_join(self, df: DataFrame, tokens: Column) -> DataFrame:
        indexed_df, matches = _explode_and_join_keys(
            df, tokens, self._table, self._max_entries
        )
        sums = matches.groupBy("_row").agg(
            F.count("*").alias("n_known"),
            *[F.sum(name).alias(name) for name in self._numbers],
        )
        return (
            indexed_df.join(sums, "_row", "left")
            .fillna(0, sums.columns)
            .drop("_row", "_keys")
        )


def key_size_in_entries(key_col: str) -> Column:
    """Return how many entries a key counts as toward the broadcast size limit."""
    return F.greatest(
        F.ceil(F.octet_length(key_col) / MAX_BROADCAST_KEY_BYTES), F.lit(1)
    )


def find_hot_keys(df: DataFrame, keys: str, limit: int) -> DataFrame:
    """Return the most frequent elements of the array ``keys`` as ``key``, up to ``limit`` entries.

    Frequencies are estimated from a sample. This only affects which join strategy is used for a
    key, never the lookup result.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_SIZE / max(df.count(), 1))
    counts = (
        explode_non_null(df.sample(fraction=fraction, seed=0), keys, "key")
        .groupBy("key")
        .count()
    )
    order_by = [(F.col("count") / key_size_in_entries("key")).desc(), "key"]
    cumulative_size = F.sum(key_size_in_entries("key")).over(Window.orderBy(*order_by))
    top_keys = (
        counts.orderBy(*order_by).limit(limit).withColumn("taken", cumulative_size)
    )
    return top_keys.where(F.col("taken") <= limit).select("key")


def _collect_if_small(lookup_df: DataFrame, max_entries: int) -> pa.Table | None:
    """Collect the table sorted by key, or return ``None`` if it exceeds ``max_entries``.

    Long keys are not collected to the driver until the table is known to fit.
    """
    key_size = key_size_in_entries("key")
    masked_df = lookup_df.withColumns(
        {"key": F.when(key_size == 1, F.col("key")), "_taken": key_size}
    )
    entries = masked_df.limit(max_entries + 1).toArrow()
    if entries["_taken"].to_numpy().sum() > max_entries:
        return None
    full_table = (
        lookup_df.toArrow()
        if entries["key"].null_count
        else entries.drop_columns("_taken")
    )
    return full_table.sort_by("key")


def _build_hash_buckets(entries: pa.Table) -> list[dict]:
    """Build hash buckets of about two entries each, because Spark map lookups are linear scans."""
    buckets = [{} for _ in range(entries.num_rows // 2 + 1)]
    for key, value, key_hash in zip(*entries.to_pydict().values()):
        buckets[key_hash % len(buckets)][key] = value
    return buckets


def _explode_and_join_keys(
    df: DataFrame, keys: Column, lookup_df: DataFrame, max_hot_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with ``_row`` and ``_keys``, and the lookup matches keyed by ``(_row, at)``.

    Hot keys use a broadcast join, whether or not they are in the lookup table. Only the remaining
    keys are shuffled, which avoids skew.
    """
    df = materialize(
        df.withColumns({"_row": F.monotonically_increasing_id(), "_keys": keys})
    )
    hot_keys = materialize(find_hot_keys(df, "_keys", max_hot_keys))
    exploded_df = df.select("_row", F.posexplode("_keys").alias("at", "key"))
    hot_matches = exploded_df.join(
        F.broadcast(lookup_df.join(F.broadcast(hot_keys), "key")), "key"
    )
    cold_matches = exploded_df.join(F.broadcast(hot_keys), "key", "left_anti").join(
        lookup_df, "key"
    )
    return df, hot_matches.unionByName(cold_matches)
