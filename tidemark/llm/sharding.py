"""Shuffles a corpus that fits in no memory, in two passes, into shards of equal row counts.

The first pass scatters records by a seeded hash into buckets that each fit in
memory.  The second shuffles every bucket by Fisher-Yates, which is what Spark's
``shuffle`` function does to an array, and writes it.  Buckets follow one another in
one random order of all records, which is then cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import running_starts, stored


def shuffle_into_shards(records: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                        bucket_bytes: int = 8 << 20) -> DataFrame:
    """Every record with its ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Row counts of two shards differ by one at most.  The order is random, and
    the same seed and table, read in the same partitions, give the same order.  A bucket holds about ``bucket_bytes`` of
    text.  Nulls in any column, empty texts and copies of a text are records
    like any other; rows that share an id are scattered like others.  An empty table
    gives no rows.  Columns named like the result's own are replaced.
    """
    kept = [c for c in records.columns if c not in ("shard", "slot")]
    bytes_, rows = records.agg(F.sum(F.octet_length(F.col(text_col)) + 64), F.count("*")).first()
    buckets = max(1, -(-(bytes_ or 0) // bucket_bytes))
    # The number of the row keeps rows apart that share an id; it is stored, as a task that runs again could number rows anew.
    numbered = stored(records.select(F.struct(*kept).alias("_record"), F.xxhash64(F.lit(seed), F.col(id_col), F.monotonically_increasing_id()).alias("_order")), "scattered")
    scattered = numbered.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    starts = running_starts(scattered.groupBy("_bucket").agg(F.count("*").alias("_n")), "_bucket", "_n")
    shuffled = (scattered.repartition("_bucket").sortWithinPartitions("_bucket", "_order")
                .groupBy("_bucket").agg(F.collect_list("_record").alias("_records"))
                .select("_bucket", F.shuffle("_records", F.lit(seed)).alias("_records")))
    rank = F.col("start") + F.col("_at")
    return (shuffled.join(starts, "_bucket").select("start", F.posexplode("_records").alias("_at", "_record"))
              .withColumn("shard", F.expr(f"(({shards} * (start + _at)) div {max(rows, 1)})").cast("int"))
              .select("_record.*", "shard", (rank - F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")).alias("slot")))
