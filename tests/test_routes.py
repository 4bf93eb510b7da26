from tidemark.operators.rules import Spec, ValueSets, evaluate
from tidemark.plans import validation
from tidemark.sources.lake import Lake


def test_failing_rows_are_written_without_a_sort_and_computed_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(i, None if i % 3 else "a") for i in range(30)], "id long, v string").write.parquet(f"{tmp_path}/t")
    tables = {"t": spark.read.parquet(f"{tmp_path}/t")}
    specs = [Spec(1, "t", "v", "expect_column_values_to_not_be_null"), Spec(2, "t", "id", "expect_column_values_to_not_be_null"),
             Spec(3, "t", "w", "expect_column_values_to_not_be_null")]
    sets = ValueSets(None)
    results = validation.long_results(spark, tables, evaluate(tables, specs, sets), sets, "run", "now")
    written = {}
    write = Lake.write_split

    def watched(self, parts, *rest):
        written.update(parts)
        return write(self, parts, *rest)

    monkeypatch.setattr(Lake, "write_split", watched)
    lake = Lake(spark, f"{tmp_path}/lake")
    back = validation.route_results(lake, results)
    assert sorted(map(str, back.collect())) == sorted(map(str, results.collect()))
    assert {r["route"]: r["count"] for r in lake.read("validation", "dq_validation").groupBy("route").count().collect()} == {"passed": 1, "failed": 20, "errors": 1}
    assert "Sort" not in written["failed"]._jdf.queryExecution().executedPlan().toString()
    assert written["failed"].inputFiles() and not written["passed"].inputFiles() and not written["errors"].inputFiles()
