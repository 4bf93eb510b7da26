"""Checks against reference data: master tables, schema contracts, baselines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import short_key, value_text

# Master tables up to this many keys are broadcast to the orphan check.
BROADCAST_KEYS = 1_000_000


def orphan_values(child: DataFrame, child_col: str, master: DataFrame, master_col: str,
                  check_name: str | None = None) -> DataFrame:
    """Values of ``child_col`` absent from ``master_col``, with the rows carrying each.

    Values match exactly (case and spaces count); NULL is never an orphan.
    The child side is reduced to (value, rows) with partial aggregation
    before it meets the distinct master keys, so hot values cost nothing
    extra.  The master side is broadcast only when its key count is proven
    small.
    """
    name = check_name or child_col
    ctype = child.schema[child_col].dataType
    counts = (child.select(F.col(f"`{child_col}`").alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy("_v").agg(F.count(F.lit(1)).cast("long").alias("rows")))
    keys = master.select(F.col(f"`{master_col}`").cast(ctype).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    orphans = counts.join(keys, F.col("_v") == F.col("_k"), "left_anti")
    return orphans.select(F.lit(name).alias("check_name"), value_text(F.col("_v"), ctype).alias("value"), "rows")


def schema_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's columns as rows (table_name, column_name, position, data_type)."""
    rows = [(t, f.name, i, f.dataType.simpleString()) for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def schema_contract_failures(spark: SparkSession, tables: dict[str, DataFrame], contract: DataFrame) -> DataFrame:
    """Required contract columns missing from a table, or tables that do not exist, as Schema failures."""
    inv = schema_inventory(spark, tables)
    present = spark.createDataFrame([(t,) for t in tables], "table_name string")
    req = contract.filter(F.col("required")).select("table_name", "column_name").distinct()
    missing = req.join(inv, ["table_name", "column_name"], "left_anti")
    flagged = missing.join(present.withColumn("_exists", F.lit(True)), "table_name", "left")
    return flagged.select(
        F.col("table_name").alias("Table"), F.col("column_name").alias("Column"),
        F.lit("Schema").alias("Failure_Type"),
        F.when(F.col("_exists"), F.concat(F.lit("Column "), F.col("column_name"), F.lit(" does not exist")))
         .otherwise(F.concat(F.lit("Table "), F.col("table_name"), F.lit(" does not exist"))).alias("Failed_Value"))


def baseline_value_sets(df: DataFrame, columns: list[str], time_col: str, before: _dt.datetime) -> DataFrame:
    """Approved sets learned from a baseline period: distinct values with their row counts.

    One scan: the columns are unpivoted to (column_name, value) and counted
    with partial aggregation.  Values are kept exactly as stored.
    """
    base = df.filter(F.col(f"`{time_col}`") < F.lit(before))
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]
    return (base.select(F.inline(F.array(*items))).filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows")))


# Columns per bit mask.
MASK_BITS = 63


def shared_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Which text and bigint columns share values with the first column of each table, of the same type.

    One grouping finds, for every distinct value, the set of columns that hold it, as bit masks.  Few different sets occur;
    pairs of columns are counted from those.
    """
    columns = [(name, f.name, f.dataType.simpleString()) for name, df in tables.items() for f in df.schema.fields
               if f.dataType.simpleString() in ("string", "bigint")]
    masks = [f"m{i}" for i in range(len(columns) // MASK_BITS + 1)]
    values = None
    for name, df in tables.items():
        items = []
        for i, (_, column, kind) in enumerate(columns):
            if columns[i][0] == name:
                text = F.col(f"`{column}`").cast("string")
                bits = [F.lit(1 << i % MASK_BITS if i // MASK_BITS == k else 0).cast("long").alias(m) for k, m in enumerate(masks)]
                items.append(F.struct(F.lit(kind).alias("kind"), short_key(text).alias("value"), *bits))
        if items:
            cells = df.select(F.inline(F.array(*items))).filter("value IS NOT NULL")
            values = cells if values is None else values.unionByName(cells)
    spark = next(iter(tables.values())).sparkSession
    out = "table_name string, column_name string, key_table string, key_column string, distinct_values long, matched_values long"
    if values is None:
        return spark.createDataFrame([], out + ", matched_share double")
    sets = values.groupBy("kind", "value").agg(*(F.bit_or(m).alias(m) for m in masks)).groupBy(*masks).agg(F.count("*").alias("n"))
    holds = lambda i: F.col(masks[i // MASK_BITS]).bitwiseAND(F.lit(1 << i % MASK_BITS).cast("long")) != 0
    firsts = {(name, df.columns[0]) for name, df in tables.items()}
    pairs = [(i, k) for k, key in enumerate(columns) if key[:2] in firsts for i, c in enumerate(columns) if i != k and c[2] == key[2]]
    held = lambda i, k: F.struct(*(F.lit(x).alias(n) for n, x in zip(("table_name", "column_name", "key_table", "key_column"), columns[i][:2] + columns[k][:2])),
                                 holds(k).alias("matched"))
    if not pairs:
        return spark.createDataFrame([], out + ", matched_share double")
    found = F.filter(F.array(*(F.when(holds(i), held(i, k)) for i, k in pairs)), lambda p: p.isNotNull())
    return (sets.select("n", F.explode(found).alias("p")).groupBy("p.table_name", "p.column_name", "p.key_table", "p.key_column")
            .agg(F.sum("n").alias("distinct_values"), F.coalesce(F.sum(F.when(F.col("p.matched"), F.col("n"))), F.lit(0)).alias("matched_values"))
            .filter("matched_values > 0").withColumn("matched_share", F.col("matched_values") / F.col("distinct_values")))
