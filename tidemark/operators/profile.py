"""Column profiling and sampling.

Statistics for all columns of a table come from one scan: cells are
unpivoted to (column, typed cell) and grouped, which gives exact distinct
counts without the row expansion of many distinct aggregates.  The
approximate profile uses HyperLogLog++ sketches, which merge across tasks
in any order, and recounts exactly only the columns the sketch shows small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import value_text

def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.MapType, T.BinaryType)) and not (
        isinstance(dtype, (T.ArrayType, T.StructType)) and "map" in dtype.simpleString())


def profile_value(c: Column, dtype: T.DataType) -> Column:
    """The value as profiled: NaN is NULL, -0.0 is 0.0, maps compared as JSON."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c + F.lit(0.0).cast(dtype))
    if isinstance(dtype, T.MapType):
        return F.to_json(c)
    return c


def _cell(v: Column, dtype: T.DataType) -> Column:
    """A cell as (d, l, s): exactly one field set for a present value, all NULL for a missing one.

    Doubles go to d, integral, temporal and boolean values to l (exact), and
    everything else to s as text.  Grouping and ordering on this struct is
    cheap and follows each column's own order.
    """
    none_d, none_l, none_s = F.lit(None).cast("double"), F.lit(None).cast("long"), F.lit(None).cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.struct(v.cast("double").alias("d"), none_l.alias("l"), none_s.alias("s"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.struct(none_d.alias("d"), v.cast("long").alias("l"), none_s.alias("s"))
    if isinstance(dtype, T.TimestampType):
        return F.struct(none_d.alias("d"), F.unix_micros(v).alias("l"), none_s.alias("s"))
    if isinstance(dtype, T.DateType):
        return F.struct(none_d.alias("d"), F.unix_date(v).cast("long").alias("l"), none_s.alias("s"))
    if isinstance(dtype, T.BooleanType):
        return F.struct(none_d.alias("d"), v.cast("long").alias("l"), none_s.alias("s"))
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.struct(none_d.alias("d"), none_l.alias("l"), F.to_json(v).alias("s"))
    if isinstance(dtype, T.DecimalType):
        return F.struct(none_d.alias("d"), none_l.alias("l"), _ordered_decimal(v, dtype).alias("s"))
    return F.struct(none_d.alias("d"), none_l.alias("l"), v.cast("string").alias("s"))


def _ordered_decimal(v: Column, dtype: T.DecimalType) -> Column:
    """Text that sorts as the decimal does and holds its own text after a colon.

    Digits are padded to one width; those of negative numbers are replaced by their complements to nine.
    """
    padded = F.lpad(F.abs(v).cast("string"), dtype.precision + 2, "0")
    return F.concat(F.when(v < 0, F.concat(F.lit("0"), F.translate(padded, "0123456789", "9876543210"))).otherwise(F.concat(F.lit("1"), padded)),
                    F.lit(":"), v.cast("string"))


def _cell_text(cell: Column, dtype: T.DataType, time_zone: str) -> Column:
    """The text of a cell struct built by ``_cell`` for a column of ``dtype``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return value_text(cell["d"], T.DoubleType(), time_zone)
    if isinstance(dtype, T.TimestampType):
        return value_text(F.timestamp_micros(cell["l"]), dtype, time_zone)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(cell["l"].cast("int")).cast("string")
    if isinstance(dtype, T.BooleanType):
        return (cell["l"] == 1).cast("string")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return cell["l"].cast("string")
    if isinstance(dtype, T.DecimalType):
        return F.substring_index(cell["s"], ":", -1)
    return cell["s"]


def value_counts(df: DataFrame) -> DataFrame:
    """Rows per (column position i, distinct cell c), missing cells included.

    Partial aggregation before the shuffle keeps hot values cheap."""
    items = [F.struct(F.lit(i).alias("i"), _cell(profile_value(F.col(f"`{f.name}`"), f.dataType), f.dataType).alias("c"))
             for i, f in enumerate(df.schema.fields)]
    return df.select(F.inline(F.array(*items))).groupBy("i", "c").agg(F.count(F.lit(1)).alias("n"))


def _present(c: str = "c") -> Column:
    return F.col(f"{c}.d").isNotNull() | F.col(f"{c}.l").isNotNull() | F.col(f"{c}.s").isNotNull()


def _texts(per: DataFrame, fields, time_zone: str) -> DataFrame:
    """Turn the lo/hi cell structs of each column into text, by the column's type."""
    lo_txt, hi_txt = F.lit(None).cast("string"), F.lit(None).cast("string")
    for i, f in enumerate(fields):
        lo_txt = F.when(F.col("i") == i, _cell_text(F.col("lo"), f.dataType, time_zone)).otherwise(lo_txt)
        hi_txt = F.when(F.col("i") == i, _cell_text(F.col("hi"), f.dataType, time_zone)).otherwise(hi_txt)
    return per.withColumn("min", lo_txt).withColumn("max", hi_txt)


def column_stats(tables: dict[str, DataFrame], exact: bool = True, time_zone: str = "UTC",
                 rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """One row per column: count, distinct, nulls, min and max (as text).

    Exact: one scan per table.  Every cell becomes (column, typed cell); a
    grouping on (column, cell) -- partially aggregated before the shuffle --
    yields per column the non-NULL count, NULL count, distinct count, and the
    minimum and maximum in the column's own order.  This avoids the row
    expansion that many distinct aggregates in one aggregate would cause.

    Approximate (``exact=False``): one aggregate of HyperLogLog++ sketches
    (relative standard deviation ``rsd``) with exact counts and extremes;
    columns whose estimate is under twice ``exact_below`` are then counted
    exactly, so small cardinalities are exact.
    """
    out = None
    for tname, df in tables.items():
        fields = df.schema.fields
        if not fields:
            continue
        lookup = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "i int, column_name string")
        if exact:
            present = _present()
            per = value_counts(df).groupBy("i").agg(
                F.sum(F.when(present, F.col("n"))).cast("long").alias("count"),
                F.count_if(present).cast("long").alias("distinct"),
                F.sum(F.when(~present, F.col("n"))).cast("long").alias("nulls"),
                F.min(F.when(present, F.col("c"))).alias("lo"),
                F.max(F.when(present, F.col("c"))).alias("hi"))
        else:
            per = _approx_stats(df, time_zone, rsd, exact_below)
        per = _texts(per, fields, time_zone)
        long = per.join(F.broadcast(lookup), "i").select(  # one row per column
            F.lit(tname).alias("table_name"), "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"), F.col("distinct").cast("long").alias("distinct"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"), "min", "max")
        out = long if out is None else out.unionByName(long)
    return out


CELL_TYPE = "struct<d:double,l:bigint,s:string>"


def _approx_stats(df: DataFrame, time_zone, rsd, exact_below) -> DataFrame:
    """Counts, extremes and a HyperLogLog++ distinct estimate per column, from one scan.

    Cells are unpivoted and aggregated per column, so each aggregation buffer
    holds one column's sketch; partial aggregation leaves one small buffer
    per task and column before the shuffle.  Columns estimated under twice
    ``exact_below`` are then recounted exactly.  Both results have one row
    per column, so they are gathered and returned as a small DataFrame.
    """
    fields = df.schema.fields
    items = [F.struct(F.lit(i).alias("i"), _cell(profile_value(F.col(f"`{f.name}`"), f.dataType), f.dataType).alias("c"))
             for i, f in enumerate(fields)]
    present = _present()
    per = {r["i"]: r.asDict() for r in df.select(F.inline(F.array(*items))).groupBy("i").agg(
        F.count_if(present).cast("long").alias("count"),
        F.approx_count_distinct(F.when(present, F.col("c")), rsd).alias("distinct"),
        F.count_if(~present).cast("long").alias("nulls"),
        F.min(F.when(present, F.col("c"))).alias("lo"),
        F.max(F.when(present, F.col("c"))).alias("hi")).collect()}  # one row per column
    small = [i for i, r in per.items() if r["distinct"] is not None and r["distinct"] <= 2 * exact_below]
    if small:
        sub = df.select(*[F.col(f"`{fields[i].name}`") for i in small])
        exact = value_counts(sub).filter(_present()).groupBy("i").agg(F.count(F.lit(1)).alias("x")).collect()
        for r in exact:  # one row per small column
            per[small[r["i"]]]["distinct"] = int(r["x"])
    rows = [(i, r["count"], r["distinct"], r["nulls"], r["lo"], r["hi"]) for i, r in sorted(per.items())]
    return df.sparkSession.createDataFrame(
        rows, f"i int, count long, distinct long, nulls long, lo {CELL_TYPE}, hi {CELL_TYPE}")


def _cell_literal(m) -> Column:
    return F.struct(F.lit(m["d"]).cast("double").alias("d"), F.lit(m["l"]).cast("long").alias("l"),
                    F.lit(m["s"]).cast("string").alias("s"))


def _cell_field(dtype: T.DataType) -> str:
    """Which field of a ``_cell`` struct holds a present value of this type."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "d"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.TimestampType, T.DateType, T.BooleanType)):
        return "l"
    return "s"


def _smallest_values(df: DataFrame, n: int) -> list[list]:
    """The n smallest distinct present cells of every column, by n rounds of one fused aggregate.

    Each column is compared on the one primitive field its type uses, so the
    minima stay in generated code.
    """
    fields = df.schema.fields
    keys = []
    for f in fields:
        cell = _cell(profile_value(F.col(f"`{f.name}`"), f.dataType), f.dataType)
        keys.append((_cell_field(f.dataType), cell[_cell_field(f.dataType)]))
    found: list[list] = [[] for _ in fields]
    for _ in range(n):
        aggs = []
        for i, (_field, v) in enumerate(keys):
            above = v.isNotNull() if not found[i] else (v > F.lit(found[i][-1]))
            aggs.append(F.min(F.when(above, v)).alias(f"m{i}"))
        row = df.agg(*aggs).first()
        grew = False
        for i in range(len(fields)):
            m = row[f"m{i}"]
            if m is not None:
                found[i].append(m)
                grew = True
        if not grew:
            break
    return [[{"d": None, "l": None, "s": None, keys[i][0]: m} for m in found[i]] for i in range(len(fields))]


def sample_values(tables: dict[str, DataFrame], n: int = 3, time_zone: str = "UTC") -> DataFrame:
    """Up to ``n`` distinct non-NULL values per column, as text: its n smallest values.

    Found by n rounds of one fused aggregate per table: round k takes each
    column's minimum above the (k-1)-th value.  Each round is a single scan
    whose only shuffle is one aggregation buffer per task, so no column's
    distinct values are ever gathered; the choice is repeatable.  Tables are
    processed concurrently.
    """
    from tidemark.session import run_concurrently
    names = [t for t, df in tables.items() if df.schema.fields]
    if not names:
        return None
    spark = tables[names[0]].sparkSession
    results = run_concurrently([lambda df=tables[t]: _smallest_values(df, n) for t in names])
    out = None
    for tname, found in zip(names, results):
        fields = tables[tname].schema.fields
        rows = [(tname, f.name, i, k, v["d"], v["l"], v["s"]) for i, f in enumerate(fields) for k, v in enumerate(found[i])]
        got = spark.createDataFrame(rows, "table_name string, column_name string, i int, k int, d double, l long, s string")
        text = F.lit(None).cast("string")
        cell = F.struct("d", "l", "s")
        for i, f in enumerate(fields):
            text = F.when(F.col("i") == i, _cell_text(cell, f.dataType, time_zone)).otherwise(text)
        got = got.select("table_name", "column_name", text.alias("value"))
        out = got if out is None else out.unionByName(got)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table (repeated rows included)."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def table_preview(tables: dict[str, DataFrame], time_zone: str = "UTC") -> DataFrame:
    """One example row per table, as (table_name, column_name, value) text rows."""
    out = None
    for name, df in tables.items():
        items = [F.struct(F.lit(f.name).alias("column_name"), value_text(F.col(f"`{f.name}`"), f.dataType, time_zone).alias("value"))
                 for f in df.schema.fields]
        if not items:
            continue
        one = df.limit(1).select(F.inline(F.array(*items))).withColumn("table_name", F.lit(name))
        out = one if out is None else out.unionByName(one)
    return out


def with_row_id(df: DataFrame, key: list[str] | None = None, time_zone: str = "UTC") -> DataFrame:
    """Add ``row_id``: the key columns' values as text (by default the first column).

    A key keeps ids stable across runs and splits, unlike generated positions.
    """
    key = key or [df.columns[0]]
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [value_text(F.col(f"`{k}`"), fields[k], time_zone) for k in key]
    return df.withColumn("row_id", parts[0] if len(parts) == 1 else F.concat_ws("|", *parts))


def _unit(seed: int, *cols: Column) -> Column:
    """A repeatable uniform number in [0, 1) from a hash of the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53))


def dynamic_sample(df: DataFrame, fraction: float = 0.01, cap: int = 10_000, seed: int = 42) -> DataFrame:
    """A repeatable sample without replacement at ``min(fraction, cap / n)``, at most ``cap`` rows.

    Rows carry no key, so a row is identified by its content.  Every distinct
    content gets a 128-bit hash; the copies of a content are counted with a
    shuffle of hashes only (partial aggregation absorbs hot copies).  A content
    held once is drawn with a hash-derived uniform number, in generated code;
    only contents with copies need a Binomial(copies, f) draw, made with NumPy
    seeded by (seed, hash).  The chosen hashes -- at most ``cap`` after
    capping -- are broadcast to pick one representative row each, repeated as
    often as drawn.  The result depends only on the data and the seed, never
    on how the table is split.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    cols += [c.isNull() for c in cols]  # the hash passes over NULL, so its place has to be told apart
    h1 = F.xxhash64(F.lit(seed), *cols)
    h2 = F.xxhash64(F.lit(seed + 7919), *cols)
    counts = df.select(h1.alias("_h1"), h2.alias("_h2")).groupBy("_h1", "_h2").count()
    n = counts.agg(F.sum("count")).first()[0] or 0
    if n == 0:
        return df.limit(0)
    f = min(float(fraction), cap / float(n))

    single = (counts.filter(F.col("count") == 1)
              .select("_h1", "_h2", (_unit(seed + 1, "_h1", "_h2") < F.lit(f)).cast("long").alias("k"),
                      _unit(seed + 2, "_h1", "_h2").alias("u")))

    def draw(batches):
        for pdf in batches:
            ks, us = [], []
            for a, b, c in zip(pdf["_h1"].tolist(), pdf["_h2"].tolist(), pdf["count"].tolist()):
                rng = np.random.default_rng([seed & 0xFFFFFFFF, a & 0xFFFFFFFFFFFFFFFF, b & 0xFFFFFFFFFFFFFFFF])
                ks.append(int(rng.binomial(int(c), f)))
                us.append(float(rng.random()))
            yield pd.DataFrame({"_h1": pdf["_h1"], "_h2": pdf["_h2"], "k": ks, "u": us})

    multi = counts.filter(F.col("count") > 1).mapInPandas(draw, "_h1 long, _h2 long, k long, u double")
    drawn = single.unionByName(multi).filter(F.col("k") > 0)
    copies = drawn.select("_h1", "_h2", "u", F.explode(F.sequence(F.lit(1).cast("long"), F.col("k"))).alias("i"))
    # The cap is the feature: keep the cap draws with the smallest (u, i).
    kept = copies.orderBy("u", "_h1", "_h2", "i").limit(cap).groupBy("_h1", "_h2").agg(F.count("*").alias("k"))
    picks = F.broadcast(kept)  # at most `cap` rows
    rows = df.withColumn("_h1", h1).withColumn("_h2", h2).join(picks, ["_h1", "_h2"], "inner")
    one = rows.dropDuplicates(["_h1", "_h2"])
    return one.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("k")))).drop("_h1", "_h2", "k", "_i")
