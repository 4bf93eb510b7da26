"""Keyed merges into a stored table that holds the newest version of every record.

The table is kept in buckets by a hash of its key.  A load rewrites only the buckets that its keys fall into
and then switches the table's version, so a merge that stops half-way changes nothing and can be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.lake import Lake


def newest_versions(rows: DataFrame, key: str, loaded: str, ties: str, first: str) -> DataFrame:
    """One row for each key: the one with the latest time ``loaded``, and in ``first`` the key's earliest time.

    Among rows of one time the smallest ``ties`` wins, NULL last; rows that are still equal are told apart by a
    hash of all columns, so the order in which rows arrive never matters.  Rows without a time are the oldest.
    """
    columns = [c for c in rows.columns if c != first]
    row = F.struct(*(F.col(f"`{c}`") for c in columns))
    order = F.struct(F.coalesce(-F.unix_micros(loaded), F.lit((1 << 63) - 1)), F.col(ties).isNull(), F.col(ties), F.xxhash64(F.to_json(row)))
    earliest = F.least(F.min(loaded), F.min(first)) if first in rows.columns else F.min(loaded)
    return rows.groupBy(key).agg(F.min_by(row, order).alias("_row"), earliest.alias(first)).select("_row.*", first)


def merge_newest(lake: Lake, rows: DataFrame, layer: str, name: str, key: str, loaded: str, ties: str,
                 first: str = "first_loaded_at", buckets: int = 16) -> DataFrame:
    """Merge ``rows`` into a table that keeps ``newest_versions``, and return the table.

    ``buckets`` counts when the table is made; choose it so that a bucket is a few files.  New columns are added.  Merging a
    load again, or an older one later, gives the same table as one merge of everything.
    """
    old = lake.version(layer, name) or {"parts": {}, "buckets": buckets, "number": None}
    bucket = _bucket(F.col(key), old["buckets"])
    touched = {str(r[0]) for r in rows.select(bucket).distinct().collect()}  # at most one for each bucket
    if not touched and old["number"]:
        return lake.read(layer, name)
    kept = sorted(touched & set(old["parts"]))
    if kept:
        rows = rows.unionByName(lake.read_parts(layer, name, old, kept), allowMissingColumns=True)
    merged = newest_versions(rows, key, loaded, ties, first)
    folder = lake.new_folder(layer, name)
    (merged.withColumn("bucket_no", bucket).repartition("bucket_no").write.partitionBy("bucket_no").format(lake.fmt)
     .save(f"{lake.path(layer, name)}/{folder}"))
    parts = old["parts"] | {b: f"{folder}/bucket_no={b}" for b in touched}
    lake.switch(layer, name, merged.schema, parts, old["number"], buckets=old["buckets"])
    return lake.read(layer, name)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def upsert_shipments(lake: Lake, load: DataFrame) -> DataFrame:
    """Merge one load of shipments into ``silver.current_shipments``, one row per shipment with all its columns."""
    return merge_newest(lake, load, "silver", "current_shipments", "shipment_id", "loaded_at", "status")
