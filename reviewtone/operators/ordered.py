"""Order-dependent operations on groups that may be too large for a single task.

A regular window function sends an entire group to one task. Here the rows are range-partitioned
into similarly sized partitions instead. Windows are evaluated within each partition, and the
results are combined using just one row of totals per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtone.sources.storage import checkpoint

RANGE = "_range"


def cut_into_ranges(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as the column :data:`RANGE`.

    Within a group, the ID is non-decreasing along ``order_by``.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        RANGE, F.spark_partition_id()
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum ``<name>_so_far`` and ``<name>_total`` for each count column.

    ``order_by`` must be unique within each group, and ``group_cols`` must not contain nulls.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses below.
    partitioned_df = checkpoint(cut_into_ranges(df, group_cols, order_by))
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy(*group_cols, RANGE)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *group_cols,
            RANGE,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in count_cols
            ],
            *[
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    range_window = Window.partitionBy(*group_cols, RANGE).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{name}_so_far": F.zeroifnull(f"{name}_so_far")
        + F.sum(name).over(running_window)
        for name in count_cols
    }
    return (
        partitioned_df.join(offsets, [*group_cols, RANGE])
        .withColumns(running_sums)
        .drop(RANGE)
    )


def median_of_counted(value_col: str, count_col: str) -> Column:
    """Return an exact median aggregate over the :func:`running_totals` of a frequency table."""
    running_sum = F.col(f"{count_col}_so_far")
    total = F.col(f"{count_col}_total")
    is_median_row = (2 * running_sum >= total) & (
        2 * (running_sum - F.col(count_col)) <= total
    )
    return F.avg(F.when(is_median_row, F.col(value_col)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``k``
    rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)
