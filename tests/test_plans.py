"""Physical plans: one pruned scan for fused checks, no Python in the check path."""

from tidemark.operators import rules
from tidemark.operators.rules import ValueSets
from tidemark.plans import validation
from tidemark.session import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fused_checks_scan_once_with_pruned_columns(spark, sf001):
    shipments = read_table(spark, sf001, "shipments")
    specs = [s for s in rules.load_specs(read_table(spark, sf001, "check_specs")) if s.table_name == "shipments"]
    sets = ValueSets(read_table(spark, sf001, "approved_values"))
    simple = [s for s in specs if s.column_name in shipments.columns and rules._fusable(s, shipments, sets)]
    assert len(simple) >= 8
    agg, _ = rules.fused_aggregate(shipments, simple, sets)
    plan = plan_text(agg)
    assert plan.count("FileScan parquet") == 1
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "loaded_at" not in read_schema and "source_file" not in read_schema
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_failing_rows_of_simple_rules_come_from_one_pass(spark, sf001):
    tables, specs_df, sets = validation._inputs(spark, sf001)
    specs = [s for s in rules.load_specs(specs_df) if s.table_name == "accounts"]
    outcomes = rules.evaluate(tables, specs, sets)
    rows = validation.failing_rows(tables, outcomes, sets)
    plan = plan_text(rows)
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan


def test_between_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    df = read_table(spark, sf001, "shipments").filter(F.col("weight_kg") > 1500).select("shipment_id")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(weight_kg), GreaterThan(weight_kg,1500.0)]" in plan
