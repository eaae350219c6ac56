"""Row numbering that never puts a whole group, or the whole table, in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task, and without ``PARTITION BY`` the entire table.  Here the
rows are range-partitioned and sorted on the full sort key instead, so a hot
group is spread over many partitions.  Within a partition the rows of a group
are contiguous, so a row's position there is its distance from the group's
first row.  A small table of per-(partition, group) counts gives each piece of
a group its offset.  The partitioned rows are checkpointed in the shared
folder so that positions and counts come from one and the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbill.session import cut_lineage

_PID = "_part"
_MID = "_row_id"
_FIRST = "_first_row_id"
_COUNT = "_part_rows"
_OFFSET = "_offset"
_TOTAL = "_group_rows"


def numbered(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
             name: str = "row_number", group_size: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order`` must be a total order of the rows (end it with a unique column)
    so that numbering is deterministic when a task is retried.  Groups compare
    NULL-safely: NULL values form one group.  ``group_size``, if given, names a
    column holding the group's row count.  Rows come back partitioned and
    sorted by group, then ``order``.
    """
    group_cols = list(group_cols)
    sort_key = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(*sort_key)
              .sortWithinPartitions(*sort_key)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    # The counts and the rows must see the same partitions.  Range bounds come
    # from a sample whose input can differ between two evaluations of the plan,
    # so the numbered rows are materialised once in the shared folder.
    ranged = cut_lineage(ranged)

    keys = [f"_g{i}" for i in range(len(group_cols))]
    counts = ranged.groupBy(F.col(_PID).alias("_p"), *[F.col(c).alias(k) for c, k in zip(
        group_cols, keys)]).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_MID).alias(_FIRST))
    before = (Window.partitionBy(*keys).orderBy("_p")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
    if group_size:
        counts = counts.withColumn(_TOTAL, F.sum(_COUNT).over(Window.partitionBy(*keys)))
    counts = counts.drop(_COUNT)
    if not group_cols:
        # One row per partition: a table bounded by the partition count.
        counts = F.broadcast(counts)

    cond = [F.col(_PID) == F.col("_p")] + [F.col(c).eqNullSafe(F.col(k))
                                           for c, k in zip(group_cols, keys)]
    joined = ranged.join(counts, cond, "inner")
    position = F.col(_OFFSET) + (F.col(_MID) - F.col(_FIRST)) + F.lit(1)
    return joined.select(
        *df.columns,
        position.cast("int").alias(name),
        *([F.col(_TOTAL).cast("long").alias(group_size)] if group_size else []))
