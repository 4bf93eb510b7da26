"""Order checks: values that drop (or rise) against their predecessor.

Rows are ordered within each partition (rows equal in the partition columns)
by the order columns ascending, NULLs first, then by the checked value
(ascending for the increasing check, descending for the decreasing one).

Ties in the order key are broken by the value itself, so inside a group of
equal order keys the values never violate the order; only the first row of
each group can fail, against the last row of the previous group.  The check
therefore first aggregates to one row per (partition, order key) with the
group's minimum and maximum (partial aggregation absorbs hot keys), and then
compares neighbouring groups.

Neighbours are found without funnelling a partition through one task: the
grouped rows are range-partitioned on the full (partition, order) key, which
splits even one huge partition across many tasks; a window finds
predecessors inside each range; and the first group of each range is paired
with the last group of the previous range from a table with one row per
range.  The result does not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import nan_to_null
from tidemark.session import shared_root


def _key_cols(partition_by, order_by):
    return [f"p{i}" for i in range(len(partition_by))], [f"o{i}" for i in range(len(order_by))]


def order_breaks(df: DataFrame, column: str, order_by: list[str], partition_by: list[str],
                 increasing: bool = True, ranges: int | None = None) -> DataFrame:
    """One row per failing row: the partition and order key values of its group.

    Columns: p0.., o0.. (the key), ``v`` (the failing value).  Each failing row
    is the first row of its group; one group contributes at most one row.
    """
    spark = df.sparkSession
    shared_root(spark)
    pk, ok = _key_cols(partition_by, order_by)
    dtype = df.schema[column].dataType
    base = df.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(partition_by, pk)],
                     *[F.col(f"`{c}`").alias(k) for c, k in zip(order_by, ok)],
                     nan_to_null(F.col(f"`{column}`"), dtype).alias("v")).filter(F.col("v").isNotNull())
    keys = pk + ok
    groups = base.groupBy(*keys).agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    # The first row of a group is its smallest value (increasing) or largest
    # (decreasing); the last row of a group is the opposite end.
    first, last = ("vmin", "vmax") if increasing else ("vmax", "vmin")
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys]
    ranged = groups.repartitionByRange(n, *sort_cols).withColumn("r", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    w = Window.partitionBy("r").orderBy(*sort_cols)
    prev_last = F.lag(F.col(last)).over(w)
    same_part = F.lit(True)
    for k in pk:
        same_part = same_part & F.lag(F.col(k)).over(w).eqNullSafe(F.col(k))
    has_prev = F.row_number().over(w) > 1
    inner = ranged.select(*keys, F.col(first).alias("v"), "r",
                          (has_prev & same_part & (F.col(first) < prev_last if increasing else F.col(first) > prev_last)).alias("bad"))
    inner = inner.filter("bad").drop("bad", "r")

    # Range boundaries: first and last group of each non-empty range.
    key_struct = F.struct(*[F.col(k) for k in keys])
    ends = ranged.groupBy("r").agg(
        F.min_by(F.struct(*[F.col(k) for k in keys], F.col(first).alias("v")), key_struct).alias("head"),
        F.max_by(F.struct(*[F.col(k) for k in keys], F.col(last).alias("v")), key_struct).alias("tail"))
    wr = Window.orderBy("r")
    ends = ends.withColumn("prev_tail", F.lag("tail").over(wr))
    cond = F.col("prev_tail").isNotNull()
    for k in pk:
        cond = cond & F.col(f"prev_tail.{k}").eqNullSafe(F.col(f"head.{k}"))
    cmp = (F.col("head.v") < F.col("prev_tail.v")) if increasing else (F.col("head.v") > F.col("prev_tail.v"))
    edge = ends.filter(cond & cmp).select(*[F.col(f"head.{k}").alias(k) for k in keys], F.col("head.v").alias("v"))
    return inner.unionByName(edge)


def count_order_breaks(df: DataFrame, column: str, order_by, partition_by, increasing=True) -> DataFrame:
    """A one-row DataFrame with ``failed_rows``."""
    return order_breaks(df, column, order_by, partition_by, increasing).agg(F.count("*").alias("failed_rows"))


def order_break_rows(df: DataFrame, column: str, order_by, partition_by, increasing=True,
                     id_col: str | None = None, breaks: DataFrame | None = None) -> DataFrame:
    """The failing rows themselves: for each failing group, its first row.

    Exact copies of that row share key and value; the one with the smallest
    ``id_col`` stands for them.  ``breaks`` reuses an ``order_breaks`` result.
    """
    pk, ok = _key_cols(partition_by, order_by)
    if breaks is None:
        breaks = order_breaks(df, column, order_by, partition_by, increasing)
    dtype = df.schema[column].dataType
    id_col = id_col or df.columns[0]
    rows = df.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(partition_by, pk)],
                     *[F.col(f"`{c}`").alias(k) for c, k in zip(order_by, ok)],
                     nan_to_null(F.col(f"`{column}`"), dtype).alias("v"),
                     F.col(f"`{id_col}`").alias("_id"))
    cond = None
    for k in pk + ok + ["v"]:
        c = rows[k].eqNullSafe(breaks[k])
        cond = c if cond is None else cond & c
    joined = rows.join(breaks, cond, "left_semi")
    return joined.groupBy(*(pk + ok + ["v"])).agg(F.min("_id").alias("_id"))
