"""Salted join that keeps partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1_000
_ROWS_PER_SALT = 128
_MAX_SALTS = 4_096


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    salt_by: str,
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, which must have unique keys, salting the hot keys.

    ``count_col`` in ``lookup_df`` holds the number of rows per key. Rows of ``df`` with a hot key
    are salted by a hash of their ``salt_by`` column, and the matching lookup row is replicated for
    each salt value. Only the hot keys are broadcast, at most :data:`MAX_HOT_KEYS` of them.
    ``lookup_df`` is read twice, so it should be materialized.
    """
    n_salts = F.least(F.ceil(F.col(count_col) / _ROWS_PER_SALT), F.lit(_MAX_SALTS))
    ranked_keys = lookup_df.where(F.col(count_col) > _ROWS_PER_SALT).orderBy(
        F.desc(count_col), *join_keys
    )
    hot_keys = F.broadcast(
        ranked_keys.limit(MAX_HOT_KEYS).select(*join_keys, n_salts.alias("_salts"))
    )
    salts_per_key = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, list(join_keys), "left").select(
        *df.columns, F.pmod(F.xxhash64(salt_by), salts_per_key).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys, list(join_keys), "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), salts_per_key - 1)).alias("_salt"),
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")
