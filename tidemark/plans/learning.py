"""Learns checks from a baseline period, to judge what came after it."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import missing
from tidemark.operators.quantiles import kth_values_of_many
from tidemark.session import fresh_folder, read_table
from tidemark.sources.lake import Lake

NOT_NULL, LENGTHS, BETWEEN = ("expect_column_values_to_not_be_null", "expect_column_value_lengths_to_be_between", "expect_column_values_to_be_between")


def learn_checks(df: DataFrame, baseline: Column, bad: int = 100) -> list[tuple[str, str, float | None, float | None, int]]:
    """(column, rule, lo, hi, failed_rows) learned from rows where ``baseline`` is true, and the other rows that break them.

    One value in ``bad`` may be wrong at either end, and one in ``bad`` may be missing.  Lengths of text and numbers of type int
    and double get bounds; NULL and NaN count as missing.  Bounds of all columns are found in the same few scans.
    """
    early = F.coalesce(baseline, F.lit(False))
    ranged, missed = {}, {}
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missed[i] = missing(c, f.dataType)
        if isinstance(f.dataType, T.StringType):
            ranged[i] = F.length(c).cast("double")
        elif isinstance(f.dataType, (T.IntegerType, T.DoubleType)):
            ranged[i] = F.when(~missed[i], c.cast("double"))
    base = df.filter(early)
    present = base.agg(F.count("*").alias("rows"), *(F.count_if(~m).alias(f"n{i}") for i, m in missed.items())).first()
    rows, found = present["rows"], []
    counts = {i: present[f"n{i}"] for i in missed}
    # The smallest value with at least n / bad values at or below it, and the one with at least n - n / bad.
    ranks = {i: (-(-n // bad) - 1, -(-n * (bad - 1) // bad) - 1) for i, n in counts.items() if i in ranged and n}
    values = base.select(F.inline(F.array(*(F.struct(F.lit(i).alias("c"), ranged[i].alias("v")) for i in ranks)))).filter("v IS NOT NULL") if ranks else None
    bounds = kth_values_of_many(values, {i: list(r) for i, r in ranks.items()}) if ranks else {}
    for i, f in enumerate(df.schema.fields):
        if rows and counts[i] * bad >= rows * (bad - 1):
            found.append((f.name, NOT_NULL, None, None, missed[i]))
        if i in ranks:
            lo, hi = (bounds[i, k] for k in ranks[i])
            found.append((f.name, LENGTHS if isinstance(f.dataType, T.StringType) else BETWEEN, lo, hi, ~ranged[i].between(_number(lo), _number(hi))))
    if not found:
        return []
    broken = df.filter(~early).agg(*(F.count_if(check[4]).alias(f"b{k}") for k, check in enumerate(found))).first()
    return [(*check[:4], broken[f"b{k}"]) for k, check in enumerate(found)]


def _number(x: float) -> Column:
    return F.lit(x) if math.isfinite(x) else F.lit(str(x)).cast("double")


def learn_check_specs(spark: SparkSession, data_dir: str, lake: Lake | None = None, until: str = "2025-07-01 00:00:00+00:00") -> DataFrame:
    """Learn checks of shipments and scans from the time before ``until``, and write them as ``metadata.learned_check_specs``.

    That table has the form of ``check_specs``, so validation can run it.
    """
    lake = lake or Lake(spark, fresh_folder(spark, "learned"))
    learned = []
    for table, time in (("shipments", "booked_at"), ("tracking_scans", "scan_ts")):
        df = read_table(spark, data_dir, table, spread_out=True)
        learned += [(table, *check) for check in learn_checks(df, F.col(time) < F.lit(until).cast("timestamp"))]
    specs = [(i, table, column, rule, json.dumps({"lo": lo, "hi": hi} if lo is not None else {}), True) for i, (table, column, rule, lo, hi, _) in enumerate(learned, 1)]
    lake.write(spark.createDataFrame(specs, "spec_id long, table_name string, column_name string, rule string, args string, enabled boolean"), "metadata", "learned_check_specs")
    return spark.createDataFrame(learned, "table_name string, column_name string, rule string, lo double, hi double, failed_rows long")
