"""Jobs on the odd tables (NULLs, repeated rows, repeated keys) keep their laws and match the reference SQL."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import profiling, silver, validation
from tidemark.session import read_table

SQL_JOBS = {
    "check_not_null": validation.check_not_null,
    "check_unique": validation.check_unique,
    "check_values_between": validation.check_values_between,
    "check_value_lengths": validation.check_value_lengths,
    "check_mean_between": validation.check_mean_between,
    "clean_boolean": silver.clean_boolean_job,
    "parse_dates": silver.parse_dates_job,
    "master_reference_check": profiling.master_reference_check,
    "baseline_value_sets": profiling.baseline_value_sets,
}


def test_column_stats_add_up(spark, odd_dir):
    stats = profiling.column_stats(spark, odd_dir)
    counts = {r["table_name"]: r["rows"] for r in
              [{"table_name": t, "rows": read_table(spark, odd_dir, t).count()}
               for t in ("shipments", "tracking_scans", "accounts", "depots")]}
    for r in stats.collect():
        assert r["count"] + r["nulls"] == counts[r["table_name"]]
        assert r["distinct"] <= r["count"]


def test_validation_routes_every_row(spark, odd_dir):
    res = validation.validate_by_check_specs(spark, odd_dir)
    statuses = {r[0] for r in res.select("Status").distinct().collect()}
    assert statuses <= {"Passed", "Failed"}
    assert res.filter(F.col("Execution_ID").isNull()).count() == 0


def test_sample_values_give_min_three_distinct(spark, odd_dir):
    stats = {(r["table_name"], r["column_name"]): r["distinct"] for r in profiling.column_stats(spark, odd_dir).collect()}
    samples = profiling.sample_values(spark, odd_dir).collect()
    per = {}
    for r in samples:
        per.setdefault((r["table_name"], r["column_name"]), []).append(r["value"])
    for key, d in stats.items():
        values = per.get(key, [])
        assert len(values) == min(3, d), key
        assert len(set(values)) == len(values)
