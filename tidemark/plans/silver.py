"""Cleaning jobs: single transforms, a given plan, and profile-driven cleaning to silver.

A plan is a small table of (column, transform, arguments).  Applying it is a
single ``select`` that replaces columns in place; every expression is first
resolved against the schema, and a transform that fails keeps the original
column and is logged as ``Failed``.  The log compares statistics of the
bronze input with those of the silver table as written.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import text as tx
from tidemark.functions.dates import DEFAULT_DATE_FORMATS, parse_date_any
from tidemark.functions.types import type_name
from tidemark.operators import cleaning, inference
from tidemark.session import BRONZE_TABLES, fresh_folder, read_table, read_tables, run_concurrently
from tidemark.sources.lake import Lake


# -- single transforms over the shipments and accounts tables ----------------

def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy company names: trim and collapse white space, case unchanged."""
    a = read_table(spark, data_dir, "accounts")
    return a.select("account_id", tx.clean_text(F.col("company_name")).alias("company_name"))


def clean_contact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise consignee e-mails (invalid ones become NULL) and phone numbers."""
    s = read_table(spark, data_dir, "shipments")
    return s.select("shipment_id", tx.clean_email(F.col("consignee_email")).alias("consignee_email"),
                    tx.clean_phone(F.col("consignee_phone")).alias("consignee_phone"))


def clean_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and upper-case account reference keys."""
    a = read_table(spark, data_dir, "accounts")
    return a.select("account_id", tx.clean_key(F.col("account_ref")).alias("account_ref"))


def clean_boolean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spellings of the fragile flag to true, false or NULL."""
    s = read_table(spark, data_dir, "shipments")
    return s.select("shipment_id", tx.clean_boolean(F.col("fragile_flag")).alias("fragile"))


def clean_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge case and spacing variants of service levels into each group's most frequent spelling."""
    s = read_table(spark, data_dir, "shipments").select("shipment_id", "service_level")
    return cleaning.clean_category(s, "service_level")


def parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read mixed-format pickup date text as dates."""
    s = read_table(spark, data_dir, "shipments")
    return s.select("shipment_id", parse_date_any(F.col("pickup_date_text"), DEFAULT_DATE_FORMATS).alias("pickup_date"))


def fill_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup dates from text, or else the UTC date of the booking."""
    s = read_table(spark, data_dir, "shipments").select("shipment_id", "pickup_date_text", "booked_at")
    out = cleaning.fill_dates(s, "pickup_date_text", from_col="booked_at", out="pickup_date")
    return out.select("shipment_id", "pickup_date")


def fill_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weights with the median and missing declared values with the mean."""
    s = read_table(spark, data_dir, "shipments").select("shipment_id", "weight_kg", "declared_value_eur")
    s = cleaning.fill_numeric(s, "weight_kg", "median")
    return cleaning.fill_numeric(s, "declared_value_eur", "mean")


def treat_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip weights to the interquartile fences (k = 1.5)."""
    s = read_table(spark, data_dir, "shipments").select("shipment_id", "weight_kg")
    return cleaning.treat_outliers(s, "weight_kg", 1.5, "clip")


def fix_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute weights rounded half away from zero to one decimal."""
    s = read_table(spark, data_dir, "shipments").select("shipment_id", "weight_kg")
    return cleaning.fix_numeric(s, "weight_kg", 1, "abs")


def scale_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights scaled to [0, 1] by min-max; declared values as z-scores."""
    s = read_table(spark, data_dir, "shipments").select("shipment_id", "weight_kg", "declared_value_eur")
    return s.select("shipment_id", cleaning.scale_expr(s, "weight_kg", "minmax").alias("weight_scaled"),
                    cleaning.scale_expr(s, "declared_value_eur", "zscore").alias("value_z"))


# -- plans -------------------------------------------------------------------

def transform_expr(df: DataFrame, column: str, transform: str, args: dict | None = None) -> Column:
    """The Column a named transform produces for ``column``."""
    args = args or {}
    c = F.col(f"`{column}`")
    if transform == "clean_text":
        return tx.clean_text(c, args.get("case", "none"), args.get("strip_pattern"))
    if transform == "trim_upper":
        return F.upper(tx.strip_ws(c))
    if transform == "clean_contact":
        return tx.clean_phone(c) if args["kind"] == "phone" else tx.clean_email(c)
    if transform == "trim_lower_blank":
        e = F.lower(tx.strip_ws(c))
        return F.when(e != "", e)
    if transform == "clean_boolean":
        return tx.clean_boolean(c)
    if transform == "parse_dates":
        return parse_date_any(c, tuple(args.get("formats") or DEFAULT_DATE_FORMATS))
    if transform == "clean_key":
        return tx.clean_key(c, args.get("width"))
    if transform == "fix_numeric":
        return cleaning.fix_numeric_expr(c, args.get("decimals", 1), args.get("negatives", "abs"))
    if transform == "scale_numeric":
        return cleaning.scale_expr(df, column, args.get("method", "minmax"))
    raise ValueError(f"unknown transform {transform!r}")


def apply_plan(df: DataFrame, plan: list[dict]) -> tuple[DataFrame, dict[str, str]]:
    """Apply a plan in one select; returns the cleaned frame and a status per planned column.

    Each step is {column, transform, rule, args}.  Steps are resolved against
    the schema first; a step that fails to resolve keeps the original column.
    Category merging needs a learned mapping and is joined in after the select.
    """
    status: dict[str, str] = {}
    exprs = {}
    category_cols = []
    for step in plan:
        col = step["column"]
        if col not in df.columns:
            status[col] = "Failed"
            continue
        if step["transform"] == "clean_category":
            category_cols.append(col)
            status[col] = "Cleaned"
            continue
        try:
            e = transform_expr(df, col, step["transform"], step.get("args"))
            df.select(e.alias("_probe")).schema  # resolve without running
            exprs[col] = e
            status[col] = "Cleaned"
        except Exception:
            status[col] = "Failed"
    out = df.select(*[exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns])
    for col in category_cols:
        try:
            out = cleaning.clean_category(out, col)
        except Exception:
            status[col] = "Failed"
    return out, status


# A task that counts distinct values holds those of its rows.  Columns are counted together up to so many cells of a table.
CELLS_TOGETHER = 8_000_000


def _profile(df: DataFrame) -> dict[str, tuple[int, int]]:
    """NULL count (NaN is not NULL here) and distinct non-NULL count per column; each column is read once.

    The columns of a small table share one grouping.  A large one's are grouped a few at a time, down to one by one,
    so that what a task holds doesn't grow with the number of columns.
    """
    fields = df.schema.fields
    width = max(1, CELLS_TOGETHER // max(1, df.count()))
    parts = [range(i, min(i + width, len(fields))) for i in range(0, len(fields), width)]
    rows = [r for part in run_concurrently([lambda p=p: _count_cells(df, p).collect() for p in parts]) for r in part]  # one row per column
    got = {r["i"]: (int(r["nulls"] or 0), int(r["distinct"])) for r in rows}
    return {f.name: got.get(i, (0, 0)) for i, f in enumerate(fields)}


def _count_cells(df: DataFrame, places: range) -> DataFrame:
    """(i, nulls, distinct) of the columns at some places, from one grouping.

    A cell is a number (``d`` or ``l``) or the short key of its text (``s``), so that a task holds few bytes for each.
    """
    items = []
    for i in places:
        f = df.schema.fields[i]
        c, kind = F.col(f"`{f.name}`"), f.dataType
        d, l, s = F.lit(None).cast("double"), F.lit(None).cast("long"), F.lit(None).cast("binary")
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            d = c.cast("double")
        elif isinstance(kind, T.TimestampType):
            l = F.unix_micros(c)
        elif isinstance(kind, T.DateType):
            l = F.unix_date(c).cast("long")
        elif isinstance(kind, (T.IntegralType, T.BooleanType)):
            l = c.cast("long")
        else:
            s = tx.short_key(F.to_json(c) if isinstance(kind, (T.MapType, T.ArrayType, T.StructType)) else c.cast("string"))
        items.append(F.struct(F.lit(i).alias("i"), d.alias("d"), l.alias("l"), s.alias("s")))
    held = F.col("d").isNotNull() | F.col("l").isNotNull() | F.col("s").isNotNull()
    return (df.select(F.inline(F.array(*items))).groupBy("i", "d", "l", "s").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("i").agg(F.sum(F.when(~held, F.col("n"))).alias("nulls"), F.count_if(held).alias("distinct")))


LOG_SCHEMA = ("table_name string, saved_table_name string, column_name string, data_type string, status string, "
              "rule string, pre_nulls long, post_nulls long, pre_distinct long, post_distinct long, "
              "pre_stats string, post_stats string, run_at string")


def clean_table(spark: SparkSession, lake: Lake, table_name: str, df: DataFrame, plan: list[dict],
                run_at: str) -> list[tuple]:
    """Apply a plan, overwrite silver.<table> with every row, and return its log rows."""
    pre = _profile(df)
    cleaned, status = apply_plan(df, plan)
    lake.write(cleaned, "silver", table_name)
    written = lake.read("silver", table_name)
    post = _profile(written)
    rules = {s["column"]: s.get("rule", s["transform"]) for s in plan}
    out = []
    for f in written.schema.fields:
        st = status.get(f.name, "Skipped")
        (pn, pd_), (qn, qd) = pre.get(f.name, (None, None)), post[f.name]
        out.append((table_name, f"silver.{table_name}", f.name, type_name(f.dataType), st,
                    rules.get(f.name) if st != "Skipped" else None, pn, qn, pd_, qd,
                    json.dumps({"nulls": pn, "distinct": pd_}), json.dumps({"nulls": qn, "distinct": qd}), run_at))
    return out


# The fixed plan for shipments: codes tidied, e-mails normalised, flags and
# pickup dates typed.
SHIPMENTS_PLAN = [
    {"column": "service_level", "transform": "trim_upper", "rule": "clean_text"},
    {"column": "status", "transform": "trim_upper", "rule": "clean_text"},
    {"column": "consignee_email", "transform": "trim_lower_blank", "rule": "clean_contact"},
    {"column": "fragile_flag", "transform": "clean_boolean", "rule": "clean_boolean"},
    {"column": "pickup_date_text", "transform": "parse_dates", "rule": "parse_dates"},
]


def clean_with_given_plan(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Apply the fixed shipments plan, write silver.shipments and the cleaning log."""
    lake = lake or Lake(spark, fresh_folder(spark, "silver-plan"))
    run_at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    rows = clean_table(spark, lake, "shipments", read_table(spark, data_dir, "shipments", spread_out=True), SHIPMENTS_PLAN, run_at)
    lake.write(spark.createDataFrame(rows, LOG_SCHEMA), "metadata", "cleaning_log")
    return lake.read("metadata", "cleaning_log")


def clean_to_silver(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                    table_names=BRONZE_TABLES) -> DataFrame:
    """Profile each bronze table, plan a cleaning per column, write silver tables and one log."""
    lake = lake or Lake(spark, fresh_folder(spark, "silver"))
    run_at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    def one(tname: str, df: DataFrame) -> list[tuple]:
        suggestions = inference.plan_cleaning(df)
        plan = [{"column": c, "transform": t, "rule": t, "args": args} for c, _, t, _, _, args in suggestions if t]
        log = clean_table(spark, lake, tname, df, plan, run_at)
        reasons = {c: (d, r) for c, _, _, d, r, _ in suggestions}
        return [row + reasons.get(row[2], (None, None)) for row in log]

    tables = read_tables(spark, data_dir, table_names, spread_out=True)
    rows = [r for part in run_concurrently([lambda t=t, df=df: one(t, df) for t, df in tables.items()]) for r in part]
    schema = LOG_SCHEMA + ", description string, reason_if_skipped string"
    lake.write(spark.createDataFrame(rows, schema), "metadata", "cleaning_log")
    return lake.read("metadata", "cleaning_log")
