"""Follows every column from month to month: missing values, new values and shifted distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions.dates import utc_date
from tidemark.functions.text import nan_to_null
from tidemark.session import fresh_folder, read_table

LONG_TEXT = 64  # texts of this length and more are compared by their SHA-256, which is as long


def month_cells(df: DataFrame, time: str, first: int = 0) -> tuple[DataFrame, list[str]]:
    """(column number, month, text or number) of every string, int and double value, and the columns' names."""
    names, cells = [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            text, number = F.when(F.length(c) < LONG_TEXT, c).otherwise(F.sha2(c, 256)), F.lit(None).cast("double")
        elif isinstance(f.dataType, (T.IntegerType, T.DoubleType)):
            text, number = F.lit(None).cast("string"), nan_to_null(c, f.dataType).cast("double")
        else:
            continue
        cells.append(F.struct(F.lit(first + len(names)).alias("c"), text.alias("s"), number.alias("x")))
        names.append(f.name)
    month = F.trunc(utc_date(F.col(f"`{time}`")), "month").alias("month")
    cells = F.array(*cells) if cells else F.array().cast("array<struct<c:int,s:string,x:double>>")
    return df.select(month, F.inline(cells)).filter("month IS NOT NULL"), names


def _largest_gap(pairs: DataFrame, folder: str) -> DataFrame:
    """Per column and month, the largest difference between the shares of numbers at or below x.

    Counts are summed up within ranges of values, then ranges are added up, so that no month has to fit one task.
    """
    pairs.repartitionByRange("c", "month", "x").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    ranged = pairs.sparkSession.read.parquet(folder)
    earlier = Window.partitionBy("c", "month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("c", "month", "part").agg(F.sum("now").alias("now"), F.sum("then").alias("then")).select(
        "c", "month", "part", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in ("now", "then")))
    so_far = Window.partitionBy("c", "month", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.select("c", "month", "part", "values", "values_then", *(F.sum(n).over(so_far).alias(n) for n in ("now", "then")))
    gap = F.abs((F.col("now") + F.col("now_before")) / F.col("values") - (F.col("then") + F.col("then_before")) / F.col("values_then"))
    return inside.join(before, ["c", "month", "part"]).groupBy("c", "month").agg(F.max(gap).alias("shift"))


def monthly_drift(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per table, column and month of ``tables``, given as name: (rows, time column).

    ``shift`` compares the values' shares with those of the calendar month before: half the summed differences for
    text, the largest difference of cumulative shares for numbers; NULL where either month has no values.
    Rows without a time are left out.
    """
    columns, cells, spark = [], None, None
    for table, (df, time) in tables.items():
        found, names = month_cells(df, time, len(columns))
        columns += [(len(columns) + i, table, name) for i, name in enumerate(names)]
        cells, spark = found if cells is None else cells.unionByName(found), df.sparkSession
    folder = fresh_folder(spark, "drift")
    cells.groupBy("c", "month", "s", "x").agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = counts.filter("s IS NOT NULL OR x IS NOT NULL")

    gone = F.when(F.col("s").isNull() & F.col("x").isNull(), F.col("n")).otherwise(0)
    months = counts.groupBy("c", "month").agg(F.sum("n").alias("rows"), F.sum(gone).alias("nulls"))
    new = known.groupBy("c", "s", "x").agg(F.min("month").alias("month")).groupBy("c", "month").agg(F.count("*").alias("new_values"))

    sizes = months.select("c", "month", (F.col("rows") - F.col("nulls")).alias("values")).filter("values > 0")
    before = sizes.select("c", F.add_months("month", 1).alias("month"), F.col("values").alias("values_then"))
    zero = F.lit(0).cast("long")
    both = known.select("c", "month", "s", "x", F.col("n").alias("now"), zero.alias("then")).unionByName(
        known.select("c", F.add_months("month", 1).alias("month"), "s", "x", zero.alias("now"), F.col("n").alias("then")))
    pairs = (both.groupBy("c", "month", "s", "x").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
             .join(sizes.join(before, ["c", "month"]), ["c", "month"]))
    apart = F.abs(F.col("now") / F.col("values") - F.col("then") / F.col("values_then"))
    texts = pairs.filter("s IS NOT NULL").groupBy("c", "month").agg(F.least(F.sum(apart) / 2, F.lit(1.0)).alias("shift"))
    shifts = texts.unionByName(_largest_gap(pairs.filter("x IS NOT NULL").drop("s"), f"{folder}/ranges"))

    named = spark.createDataFrame(columns, "c int, table_name string, column_name string")
    return (months.join(new, ["c", "month"], "left").join(shifts, ["c", "month"], "left").join(F.broadcast(named), "c")  # one row per column
            .select("table_name", "column_name", "month", "rows", "nulls", F.coalesce("new_values", zero).alias("new_values"), "shift"))


def detect_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every code, text and measure column of shipments (by booking) and scans changes from month to month."""
    return monthly_drift({"shipments": (read_table(spark, data_dir, "shipments", spread_out=True), "booked_at"),
                          "tracking_scans": (read_table(spark, data_dir, "tracking_scans", spread_out=True), "scan_ts")})
