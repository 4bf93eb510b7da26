"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_folder

BROADCAST_BYTES = 16 << 20  # as text


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    work behind the table.  It also fixes values that a retried task could
    compute differently, such as row numbers.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs``, stored, with a ``row_key`` that tells rows apart whose ids are null or repeated.

    Keys sort like the ids in their field ``id``, null ids last.
    """
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    return stored(docs.withColumn("row_key", key), "keyed-rows")


def join_dealt(rows: DataFrame, few: DataFrame, keys: list[str], how: str = "left", parts: int = 16) -> DataFrame:
    """Joins ``rows``, many of which may share a key, with ``few``, which has each key once.

    ``few`` is broadcast if it takes at most ``BROADCAST_BYTES``.  Otherwise rows of one key are dealt into ``parts``, and
    ``few`` is repeated for each.
    """
    few = stored(few, "few")
    if (few.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(few), keys, how)
    dealt = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    return rows.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int")).join(dealt, [*keys, "_part"], how).drop("_part")


def running_starts(totals: DataFrame, key: str, value: str, block: int = 4096) -> DataFrame:
    """For one row per non-negative integer ``key``: the sum of ``value`` over all smaller keys.

    Returns (key, start).  Sums run inside blocks of ``block`` keys, and over
    the block totals, so that no task sorts all keys.
    """
    from pyspark.sql import Window
    rows = totals.select(key, F.col(value).alias("_v"), F.floor(F.col(key) / block).alias("_block"))
    before = F.sum("_v").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = rows.groupBy("_block").agg(F.sum("_v").alias("_v")).select("_block", F.coalesce(before, F.lit(0)).alias("_b"))
    inside = F.sum("_v").over(Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1))
    return (rows.select(key, "_block", F.coalesce(inside, F.lit(0)).alias("_i"))
            .join(blocks, "_block").select(key, (F.col("_i") + F.col("_b")).alias("start")))
