"""Which checks each row fails: to part bad rows from good ones, and to see what cleaning changed.

A row is tagged with all specs that it fails, also those that have to look at other rows (uniqueness, z-scores)
or at a large approved set.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import nan_to_null, value_text
from tidemark.operators import rules
from tidemark.operators.rules import Spec, ValueSets
from tidemark.plans import silver
from tidemark.session import BRONZE_TABLES, fresh_folder, read_table, read_tables, run_concurrently, session_time_zone
from tidemark.sources.lake import Lake

# Rules whose verdict on a row doesn't depend on an order of rows.
TAGGING_RULES = (
    "expect_column_values_to_not_be_null", "expect_column_values_to_be_unique", "expect_column_values_to_be_in_type_list",
    "expect_column_values_to_be_in_set", "expect_column_distinct_values_to_be_in_set", "expect_column_value_lengths_to_be_between",
    "expect_column_values_to_match_regex", "expect_column_values_to_not_match_regex", "expect_column_values_to_be_dateutil_parseable",
    "expect_column_values_to_be_between", "expect_column_value_z_scores_to_be_less_than")


def tagging_specs(check_specs: DataFrame) -> list[Spec]:
    """The enabled specs that judge single rows (type lists only where they judge values)."""
    return [s for s in rules.load_specs(check_specs, TAGGING_RULES) if not s.rule.endswith("type_list") or s.arg("mode") == "values"]


def tag_failures(df: DataFrame, specs: list[Spec], sets: ValueSets) -> tuple[DataFrame, dict[int, str]]:
    """``df`` with ``failed_specs``, the ids of the specs that each row fails, and why some specs could not run."""
    out, items, faults = df, [], {}
    fit = [s for s in specs if s.column_name in df.columns and not s.fault]
    faults.update({s.spec_id: s.fault or f"Column {s.column_name} does not exist" for s in specs if s not in fit})
    stats = rules.zscore_stats(df, fit) if fit else {}
    for i, s in enumerate(fit):
        dtype, flag, key = df.schema[s.column_name].dataType, f"_flag{i}", f"_key{i}"
        try:
            failed = rules.row_failure(s, df, sets, stats)
            if failed is not None:
                df.select(failed).schema  # resolve without running
            elif s.rule == "expect_column_values_to_be_unique":
                value = nan_to_null(F.col(f"`{s.column_name}`"), dtype).alias(key)
                repeated = df.select(value).filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key, F.lit(True).alias(flag))
                out, failed = out.select("*", value).join(repeated, key, "left"), F.col(flag).isNotNull()
            else:
                value = value_text(F.col(f"`{s.column_name}`"), dtype).alias(key)
                approved = sets.frame(s.arg("value_set")).select(F.col("_approved").alias(key), F.lit(True).alias(flag))
                out, failed = out.select("*", value).join(approved, key, "left"), F.col(key).isNotNull() & F.col(flag).isNull()
        except Exception as exc:  # this spec is reported, and the others go on
            faults[s.spec_id] = str(exc)
            continue
        items.append(F.when(failed, F.lit(s.spec_id).cast("long")))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*items)))) if items else F.array().cast("array<bigint>")
    return out.select(*(F.col(f"`{c}`") for c in df.columns), failed.alias("failed_specs")), faults


def split_table(lake: Lake, name: str, df: DataFrame, specs: list[Spec], sets: ValueSets) -> dict[int, str]:
    """Write ``validation.<name>_accepted`` and ``validation.<name>_quarantined`` in one pass; return specs that could not run.

    Accepted rows have the columns of ``df``; quarantined ones also ``failed_specs``.  Both tables name folders of one
    write, so every row is in exactly one of them.
    """
    tagged, faults = tag_failures(df, specs, sets)
    folder = lake.write(tagged.withColumn("quarantined", F.size("failed_specs") > 0), "validation", f"{name}_split", partition_by=("quarantined",))
    found = {r[0] for r in lake.spark.read.format(lake.fmt).schema("quarantined boolean").load(folder).distinct().collect()}
    for kept, table, schema in ((False, f"{name}_accepted", df.schema), (True, f"{name}_quarantined", tagged.schema)):
        after = lake.version("validation", table)
        part = f"../{name}_split/{folder.rsplit('/', 1)[-1]}/quarantined={str(kept).lower()}"
        lake.switch("validation", table, schema, {"all": part} if kept in found else {}, after and after["number"])
    return faults


def quarantine_failing_rows(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Split every bronze table into accepted and quarantined rows; list the latter with the specs that they fail.

    Specs that could not run are written to ``validation.skipped_specs`` with the reason.
    """
    lake = lake or Lake(spark, fresh_folder(spark, "quarantine"))
    specs, sets = tagging_specs(read_table(spark, data_dir, "check_specs")), ValueSets(read_table(spark, data_dir, "approved_values"))
    tables = read_tables(spark, data_dir, BRONZE_TABLES, spread_out=True)
    faults = run_concurrently([lambda n=n, df=df: split_table(lake, n, df, [s for s in specs if s.table_name == n], sets) for n, df in tables.items()])
    skipped = {s.spec_id: f"Table {s.table_name} does not exist" for s in specs if s.table_name not in tables}
    for part in faults:
        skipped |= part
    lake.write(spark.createDataFrame(sorted(skipped.items()), "spec_id long, reason string"), "validation", "skipped_specs")
    out = None
    for name, df in tables.items():
        first = df.schema[0]
        rows = lake.read("validation", f"{name}_quarantined").select(
            F.lit(name).alias("table_name"), value_text(F.col(f"`{first.name}`"), first.dataType, session_time_zone(spark)).alias("row_id"), "failed_specs")
        out = rows if out is None else out.unionByName(rows)
    return out


def failure_sources(df: DataFrame, specs: list[Spec], sets: ValueSets, source_columns: tuple[str, ...]) -> DataFrame:
    """Per spec and source column, the groups of rows with failures, and how their share compares with the whole table's.

    A group is all rows with one value in the source column, NULL included.  One shuffle counts rows and failures of
    all groups; its result is written, as the table's totals are read from it too.
    """
    spark = df.sparkSession
    tagged, faults = tag_failures(df, specs, sets)
    ids = [s.spec_id for s in specs if s.spec_id not in faults]
    tz = session_time_zone(spark)
    groups = F.array(*(F.struct(F.lit(c).alias("source_column"), value_text(F.col(f"`{c}`"), df.schema[c].dataType, tz).alias("source_value")) for c in source_columns))
    folder = fresh_folder(spark, "failure-sources")
    counted = tagged.select("failed_specs", F.inline(groups)).groupBy("source_column", "source_value").agg(
        F.count("*").alias("rows"), *(F.count_if(F.array_contains("failed_specs", F.lit(i).cast("long"))).alias(f"f{i}") for i in ids))
    counted.write.parquet(folder)
    counted = spark.read.parquet(folder)
    whole = counted.filter(F.col("source_column") == source_columns[0]).agg(F.sum("rows").alias("rows"), *(F.sum(f"f{i}").alias(f"f{i}") for i in ids)).first()
    per_spec = [F.struct(F.lit(i).cast("long").alias("spec_id"), F.col(f"f{i}").alias("failed_rows"), F.lit(whole[f"f{i}"] / whole["rows"]).alias("usual"))
                for i in ids if whole[f"f{i}"]]
    failures = F.array(*per_spec) if per_spec else F.array().cast("array<struct<spec_id:bigint,failed_rows:bigint,usual:double>>")
    share = F.col("failed_rows") / F.col("rows")
    return counted.select("source_column", "source_value", "rows", F.inline(failures)).filter("failed_rows > 0").select(
        "spec_id", "source_column", "source_value", "rows", "failed_rows", share.alias("failed_share"), (share / F.col("usual")).alias("lift"))


# Where rows of a table come from: files, depots, shippers and scanners.
SOURCE_COLUMNS = {"shipments": ("source_file", "origin_depot", "shipper_id"), "tracking_scans": ("depot_code", "scanner_id")}


def find_failure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files, depots, shippers and scanners bring more failing shipments and scans than their share."""
    specs, sets = tagging_specs(read_table(spark, data_dir, "check_specs")), ValueSets(read_table(spark, data_dir, "approved_values"))
    jobs = [lambda t=t, columns=columns: failure_sources(read_table(spark, data_dir, t, spread_out=True), [s for s in specs if s.table_name == t], sets, columns)
            for t, columns in SOURCE_COLUMNS.items()]
    first, second = run_concurrently(jobs)
    return first.unionByName(second)


def cleaning_effect(df: DataFrame, plan: list[dict], specs: list[Spec], sets: ValueSets) -> DataFrame:
    """Per spec: rows that fail before and after cleaning by ``plan``, and values that cleaning blanked.

    Each row carries its values of before beside the cleaned ones, so repeated rows and rows without a key count right.
    Dates and booleans that cleaning made are judged as text.
    """
    specs = [s for s in specs if s.column_name in df.columns]
    both, _ = silver.apply_plan(df.select("*", *(F.col(f"`{c}`").alias(f"before {c}") for c in df.columns)), plan)
    typed = [f.name for f in both.schema.fields if isinstance(f.dataType, (T.DateType, T.BooleanType)) and f.name in df.columns and df.schema[f.name].dataType != f.dataType]
    both = both.withColumns({c: F.col(f"`{c}`").cast("string") for c in typed})
    earlier = [dataclasses.replace(s, spec_id=-1 - i, column_name=f"before {s.column_name}") for i, s in enumerate(specs)]
    later = [dataclasses.replace(s, spec_id=i) for i, s in enumerate(specs)]
    tagged, faults = tag_failures(both, earlier + later, sets)
    fails = lambda i: F.count_if(F.array_contains("failed_specs", F.lit(i).cast("long")))
    blanked = lambda c: F.count_if(F.col(f"`before {c}`").isNotNull() & F.col(f"`{c}`").isNull())
    counts = tagged.agg(F.array(*(F.struct(fails(-1 - i).alias("before"), fails(i).alias("after"), blanked(s.column_name).alias("blanked"))
                                  for i, s in enumerate(specs))).alias("counts")).first()["counts"] if specs else []
    rows = [(s.spec_id, s.column_name, s.rule, None if -1 - i in faults else c["before"], None if i in faults else c["after"], c["blanked"])
            for i, (s, c) in enumerate(zip(specs, counts))]
    return df.sparkSession.createDataFrame(rows, "spec_id long, column_name string, rule string, failed_before long, failed_after long, blanked_rows long")


def measure_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the fixed plan for shipments repairs, and which values it loses."""
    specs = [s for s in tagging_specs(read_table(spark, data_dir, "check_specs")) if s.table_name == "shipments"]
    return cleaning_effect(read_table(spark, data_dir, "shipments", spread_out=True), silver.SHIPMENTS_PLAN, specs, ValueSets(read_table(spark, data_dir, "approved_values")))
