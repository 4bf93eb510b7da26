"""The layers in catalogue schemas of the caller's choice, refreshed twice."""

import tempfile

from tidemark.plans import catalogue
from tidemark.sources.lake import Lake


def test_a_second_run_only_lengthens_the_gold_history(spark):
    schemas = {layer: f"own_{layer}" for layer in catalogue.SCHEMAS}
    folder = tempfile.mkdtemp(prefix="bronze-test-") + "/parcels"
    spark.createDataFrame([(1, "a "), (2, "B"), (3, None)], "id bigint, code string").write.parquet(folder)
    before = {d.name for d in spark.catalog.listDatabases()}
    spark.sql("CREATE SCHEMA own_bronze")
    catalogue.name_folder(spark, "own_bronze", "parcels", folder)
    specs = spark.createDataFrame([(1, "parcels", "code", "expect_column_values_to_be_in_set", '{"value_set": "codes"}', True)],
                                  "spec_id long, table_name string, column_name string, rule string, args string, enabled boolean")
    approved = spark.createDataFrame([("codes", "A")], "set_name string, value string")
    rules = spark.createDataFrame([(1, "no code", "", '{"col": "code", "op": "is_null"}'), (2, "unknown", "", '{"col": "code", "op": "sounds_like", "value": "x"}')],
                                  "rule_id long, rule_name string, description string, spec string")
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    counts = []
    for _ in range(2):
        catalogue.refresh_layers(spark, lake, specs, approved, rules, {"parcels": [{"column": "code", "transform": "trim_upper"}]}, schemas)
        counts.append({(r.schema_name, r.table_name): r.rows for r in catalogue.layer_counts(spark, schemas).collect()})
    history = ("own_gold", "user_generated_rule_for_logging")
    assert counts[1] == counts[0] | {history: 2 * counts[0][history]}
    assert counts[0][history] == 2  # one bad row, and one rule that could not be evaluated
    assert counts[0]["own_validation", "gx_dq_validation_failed"] == 2 and counts[0]["own_metadata", "data_cleaning_log"] == 2
    assert spark.table("own_gold.user_generated_rule_for_logging").select("Execution_ID").distinct().count() == 2
    assert [r.code for r in spark.table("own_silver.parcels").orderBy("id").collect()] == ["A", "B", None]
    assert {d.name for d in spark.catalog.listDatabases()} - before == set(schemas.values())
