"""Cursor scans and paging: keyset pages, offset pages and global positions.

Keyset and offset pages are top-k reads (``orderBy().limit()`` plans as a per-partition
top-k merged in one task, never a full sort). A full listing with a global position is
range-partitioned and sorted in parallel; each partition's offset comes from a per-partition
row count, a table with one row per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_root


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def since_cursor(df: DataFrame, col: str, cursor) -> DataFrame:
    """Rows strictly after ``cursor`` on ``col``; pushed down to the scan when ``col`` is stored."""
    return df.where(F.col(col) > F.lit(cursor))


def keyset_page(df: DataFrame, col: str, cursor, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``col`` greater than ``cursor``, ascending."""
    return since_cursor(df, col, cursor).orderBy(F.col(col).asc()).limit(n)


def offset_page(df: DataFrame, order_by: Sequence[Column | str], skip: int, n: int,
                position: str = "position") -> DataFrame:
    """Rows ``skip`` .. ``skip + n - 1`` (0-based) under a total order, with their position."""
    order = _cols(order_by)
    page = df.orderBy(*order).offset(skip).limit(n) if skip else df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return page.withColumn(position, (F.row_number().over(w) - 1 + F.lit(skip)).cast("bigint"))


def with_global_position(df: DataFrame, order_by: Sequence[str], position: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of each row under ``order_by`` (which must be a total order).

    The rows are range-partitioned on the order and sorted within partitions in parallel;
    ``monotonically_increasing_id`` then numbers rows inside each partition, and the
    offset of a partition is the sum of the counts of the partitions before it. The numbered
    rows are written once under ``spark.checkpoint.dir``: range bounds come from a sample, so
    counts and numbers agree only if both are taken from the same written rows.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id()))
    path = f"{checkpoint_root(df.sparkSession)}/larder/positions/{uuid.uuid4().hex}"
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.schema).parquet(path)
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).select("__pid", "__off")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    # one row per partition, so the offsets table is bounded by the partition count
    return (ordered.join(F.broadcast(offsets), "__pid")
            .withColumn(position, (F.col("__off") + local).cast("bigint"))
            .drop("__pid", "__mid", "__off"))


class SortedPages:
    """Rows sorted once into ranges of known size, so that any page reads only its own ranges.

    The ranges are written under ``spark.checkpoint.dir``, and the index holds one row count for
    each. A deep page then costs as much as the first one.
    """

    def __init__(self, df: DataFrame, order_by: Sequence[str], ranges: int = 64):
        self.order = list(order_by)
        self.path = f"{checkpoint_root(df.sparkSession)}/larder/pages/{uuid.uuid4().hex}"
        ranged = df.repartitionByRange(ranges, *self.order).withColumn("__range", F.spark_partition_id())
        ranged.write.partitionBy("__range").parquet(self.path)
        self.rows = df.sparkSession.read.schema(ranged.schema).parquet(self.path)
        self.sizes = sorted((r[0], r[1]) for r in self.rows.groupBy("__range").count().collect())

    def page(self, skip: int, n: int, position: str = "position") -> DataFrame:
        """Rows ``skip`` .. ``skip + n - 1`` (0-based) with their position."""
        before, first, chosen = 0, 0, []
        for part, size in self.sizes:
            if before < skip + n and before + size > skip:
                first = first if chosen else before
                chosen.append(part)
            before += size
        page = offset_page(self.rows.where(F.col("__range").isin(chosen)), self.order, skip - first, n, position)
        return page.withColumn(position, F.col(position) + first).drop("__range")
