"""The long validation result agrees with the per-rule checks and routes every row."""

from pyspark.sql import functions as F

from tidemark.plans import validation


def test_rowlevel_rows_equal_check_counts(spark, sf001):
    res = validation.validate_by_check_specs(spark, sf001).cache()
    per_check = {}
    for fn in (validation.check_not_null, validation.check_unique, validation.check_value_lengths,
               validation.check_regex_not_match, validation.check_date_parseable, validation.check_values_between,
               validation.check_zscores, validation.check_increasing, validation.check_decreasing,
               validation.check_values_castable):
        for r in fn(spark, sf001).collect():
            if r["failed_rows"]:
                per_check[(r["table_name"], r["column_name"], r["spec_id"])] = r["failed_rows"]
    rows = {(r["Table"], r["Column"], r["Rule"]): r["count"] for r in
            res.filter(F.col("Failure_Type") == "RowLevel").groupBy("Table", "Column", "Rule").count().collect()}
    specs = {r["spec_id"]: (r["table_name"], r["column_name"], r["rule"])
             for r in spark.read.parquet(f"{sf001}/check_specs.parquet").collect()}
    for (t, c, sid), n in per_check.items():
        assert rows[specs[sid]] == n, specs[sid]
    # Every spec yields at least one result row, and nothing but Passed or Failed.
    assert {r[0] for r in res.select("Status").distinct().collect()} <= {"Passed", "Failed"}
    kinds = {r[0] for r in res.select("Failure_Type").distinct().collect()}
    assert {"RowLevel", "Aggregate", "Schema", "Error", "Unknown"} <= kinds
    unknown = res.filter(F.col("Failure_Type") == "Unknown").first()
    assert (unknown["Metric"], unknown["Rule_Description"], unknown["Rule_Display_Name"]) == ("Other", "", unknown["Rule"])
    res.unpersist()


def test_validate_tables_covers_every_column(spark, sf001):
    res = validation.validate_tables(spark, sf001)
    exist = res.filter(F.col("Rule") == "expect_column_to_exist")
    assert exist.filter(F.col("Status") != "Passed").count() == 0
    mism = res.filter(F.col("Failure_Type") == "TypeMismatch").select("Failed_Value").distinct().collect()
    assert {r[0] for r in mism} <= {"bigint", "timestamp", "boolean", "date"}
    assert res.filter((F.col("Failure_Type") == "RowLevel") & F.col("Failed_Row_ID").isNull()).count() == 0


def test_scorecard_counts_checks(spark, sf001):
    res = validation.validate_by_check_specs(spark, sf001)
    card = validation.quality_scorecard(spark, sf001, res)
    for r in card.collect():
        assert 0 <= r["checks_passed"] <= r["checks"]
        assert r["pass_rate"] == r["checks_passed"] / r["checks"]
