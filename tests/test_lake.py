"""Layered storage: whole-run commits, schema growth, snapshots."""

import datetime as dt
import random
import tempfile

import pytest

from tidemark.sources.lake import Lake
from tidemark.sources.merge import merge_newest


def test_history_admits_new_columns_and_commits_each_run_once(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    first = spark.createDataFrame([("a", 1)], "Table string, n int")
    second = spark.createDataFrame([("b", 2, "new")], "Table string, n int, extra string")
    assert lake.commit_run(first, "gold", "log", "run-1")
    assert not lake.commit_run(first, "gold", "log", "run-1")  # a rerun adds nothing
    # A stopped run leaves only a staging folder, which readers never see.
    second.write.parquet(lake.path("gold", "log") + "/_staging/run-2-stopped")
    assert lake.read_history("gold", "log").count() == 1
    assert lake.commit_run(second, "gold", "log", "run-2")
    rows = sorted((r["Table"], r["n"], r["extra"], r["run_id"]) for r in lake.read_history("gold", "log").collect())
    assert rows == [("a", 1, None, "run-1"), ("b", 2, "new", "run-2")]
    assert lake.runs("gold", "log") == ["run-1", "run-2"]


def test_snapshots_replace_and_count(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    lake.provision()
    assert lake.committed("gold", "dashboard_log")
    assert lake.write_counted(spark.range(5), "silver", "t") == 5
    assert lake.write_counted(spark.range(2), "silver", "t") == 2
    assert lake.read("silver", "t").count() == 2
    assert lake.write_counted(spark.range(0), "silver", "empty") == 0
    assert lake.read("silver", "empty").count() == 0
    lake.write_marker("bronze/_commits/t.json", {"file": "t.csv", "records": 5})
    assert lake.read_marker("bronze/_commits/t.json") == {"file": "t.csv", "records": 5}
    assert lake.read_marker("bronze/_commits/none.json") is None


def test_a_failed_write_keeps_the_earlier_rows(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake test's "))
    lake.write(spark.range(5), "silver", "t")
    with pytest.raises(Exception):
        lake.write(spark.range(9).selectExpr("raise_error('broken') AS id"), "silver", "t")
    assert lake.read("silver", "t").count() == 5
    lake.write(lake.read("silver", "t").filter("id > 2"), "silver", "t")  # a table can be rewritten from itself
    assert lake.read("silver", "t").count() == 2


def test_merges_in_any_order_and_cut_equal_one_merge(spark):
    r = random.Random(3)
    rows = [(r.randrange(40), dt.datetime(2025, 1, 1 + r.randrange(9)) if r.random() > .1 else None, r.choice(["A", "B", "é", None]), r.randrange(3)) for _ in range(400)]
    schema = "id int, at timestamp, status string, other int"
    key = lambda row: (row[1] is None, -(row[1] or dt.datetime(2025, 1, 1)).timestamp(), row[2] is None, row[2] or "")
    expected = {}
    for i in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == i]
        expected[i] = (*min(own, key=key)[1:3], min((row[1] for row in own if row[1]), default=None))
    tables = []
    for seed, cuts in ((1, 1), (2, 4), (3, 5)):
        lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
        mixed = random.Random(seed).sample(rows, len(rows))
        loads = [mixed[i::cuts] for i in range(cuts)]
        for load in [*loads, loads[0]]:
            merge_newest(lake, spark.createDataFrame(load, schema), "silver", "now", "id", "at", "status", buckets=4)
        # A merge that stopped before its version was switched leaves files that nobody reads.
        spark.createDataFrame(rows[:3], schema).write.parquet(lake.path("silver", "now") + "/data-stopped")
        tables.append(sorted(tuple(x) for x in lake.read("silver", "now").collect()))
        assert {row[0]: (row[1], row[2], row[4]) for row in tables[-1]} == expected
    assert tables[0] == tables[1] == tables[2]
    before = lake.version("silver", "now")["parts"]
    merge_newest(lake, spark.createDataFrame([(7, dt.datetime(2026, 1, 1), "C", 1, "new")], schema + ", extra string"), "silver", "now", "id", "at", "status")
    after = lake.version("silver", "now")["parts"]
    assert sum(before[k] != after[k] for k in before) == 1  # only the touched bucket was written
    assert lake.read("silver", "now").filter("id = 7").select("status", "extra").collect() == [("C", "new")]
