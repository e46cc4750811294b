"""Sorting, numbering, top-k and best-row-per-key operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.session import new_output_dir
from kindred.sources.sinks import store


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_by(df: DataFrame, order: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    Rows are range-partitioned on the ordering, sorted within partitions and written to the
    shared folder with their partition and their position in it; a row's rank is its position
    plus the sizes of all earlier partitions. Positions and sizes come from the same written
    table, so no row is lost or counted twice however Spark plans the rest. The size table has
    one row per partition, so broadcasting it is safe at any data size. ``order`` must be a
    total order (end it with a unique column) for ranks to be repeatable.
    """
    keys = [_sort_key(c) for c in order]
    positioned = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.col("_part").cast("long"), 33)))
    numbered = store(positioned, new_output_dir(df.sparkSession, "rank_by"))
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))


def top_k(df: DataFrame, order: list[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (fewer if fewer rows).

    ``orderBy().limit()`` plans as a per-partition top-k merged in one small task
    (TakeOrderedAndProject), so only ``k`` rows per partition move.
    """
    keys = [_sort_key(c) for c in order]
    best = df.orderBy(*keys).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("long"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked from 1.

    Spark plans this with a per-partition group limit before the shuffle, so a large group
    sends at most ``k`` rows per partition.
    """
    keys = [_sort_key(c) for c in order]
    w = Window.partitionBy(*group).orderBy(*keys)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_per_key(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``key``: the first in ``order`` (highest score first, for example)."""
    return top_k_per_group(df, key, order, 1, rank_col="_best").drop("_best")
