"""Rows tagged with the checks they fail, before and after cleaning; learned checks; the running scorecard."""

import math
import random
import tempfile

from tidemark.operators import rules
from tidemark.operators.rules import Spec, ValueSets
from tidemark.plans import learning, quarantine
from tidemark.sources.lake import Lake
from tidemark.streaming import scan_checks, scorecard

P = "expect_column_"
SPECS = [Spec(1, "t", "id", P + "values_to_be_unique"), Spec(2, "t", "code", P + "values_to_be_in_set", {"value_set": "codes"}),
         Spec(3, "t", "kg", P + "values_to_be_between", {"lo": 0, "hi": 10}), Spec(4, "t", "kg", P + "values_to_not_be_null"),
         Spec(5, "t", "code", P + "distinct_values_to_be_in_set", {"value_set": "codes"}), Spec(6, "t", "kg", P + "value_z_scores_to_be_less_than", {"threshold": 2}),
         Spec(7, "t", "nowhere", P + "values_to_not_be_null"), Spec(8, "t", "code", P + "values_to_match_regex", {"pattern": "^[A-Z$]$"})]
ROWS = [(1, "A", 1.0), (1, "A", 1.0), (2, "a ", 2.0), (None, None, None), (None, "B", math.nan), (3, "$", -1.0), (4, "A", 99.0), (5, "A\n", 3.0)] + [(i, "B", 2.0) for i in range(10, 20)]
FAILED = [[1], [1], [2, 5, 8], [4], [4], [2, 3, 5], [3, 6], [2, 5, 8]] + [[]] * 10


def inputs(spark):
    approved = spark.createDataFrame([("codes", "A"), ("codes", "B"), ("codes", None)], "set_name string, value string")
    return spark.createDataFrame(ROWS, "id bigint, code string, kg double"), approved


def test_every_row_lands_in_one_of_two_tables_with_what_it_fails(spark):
    df, approved = inputs(spark)
    for limit in (10_000, 0):  # an approved set inside the expression, and one that is joined
        lake, sets = Lake(spark, tempfile.mkdtemp(prefix="lake-test-")), ValueSets(approved, inline_limit=limit)
        for _ in range(2):  # a rerun replaces both tables
            assert set(quarantine.split_table(lake, "t", df, SPECS, sets)) == {7}
        bad = lake.read("validation", "t_quarantined")
        good = lake.read("validation", "t_accepted")
        key = lambda r: repr(tuple(r))
        assert sorted(map(key, bad.collect())) == sorted(repr((*row, failed)) for row, failed in zip(ROWS, FAILED) if failed)
        assert sorted(map(key, good.collect())) == sorted(repr(row) for row, failed in zip(ROWS, FAILED) if not failed)
        outcomes = rules.evaluate({"t": df}, SPECS, sets)
        assert {o.spec.spec_id: o.failed_rows for o in outcomes if o.status == "ok"} == {i: sum(i in f for f in FAILED) for i in range(1, 9) if i != 7}
        quarantine.split_table(lake, "t", df, [], sets)
        assert lake.read("validation", "t_quarantined").count() == 0 and lake.read("validation", "t_accepted").count() == len(ROWS)


def test_cleaning_effect_counts_repeated_rows(spark):
    rows = [(1, " a", "01.02.2025"), (1, " a", "01.02.2025"), (2, "B", "soon"), (2, "B", "soon"), (3, "?", None)]
    df = spark.createDataFrame(rows, "id bigint, code string, day string")
    specs = [Spec(1, "t", "code", P + "values_to_be_in_set", {"value_set": "codes"}), Spec(2, "t", "day", P + "values_to_match_regex", {"pattern": "^....-..-..$"}),
             Spec(3, "t", "id", P + "values_to_be_unique")]
    plan = [{"column": "code", "transform": "trim_upper"}, {"column": "day", "transform": "parse_dates"}]
    found = quarantine.cleaning_effect(df, plan, specs, ValueSets(inputs(spark)[1])).collect()
    assert [tuple(r)[0:1] + tuple(r)[3:] for r in found] == [(1, 3, 1, 0), (2, 4, 0, 2), (3, 4, 4, 0)]


def test_learned_bounds_equal_sorted_values(spark):
    r = random.Random(6)
    number = lambda: r.choice([None, math.nan, 0.0, -1e300, math.inf, r.gauss(5, 3), float(r.randrange(9))])
    rows = [(r.random() < .7, number(), None if r.random() < .005 else r.randrange(50), "é" * r.randrange(30) if r.random() < .9 else None) for _ in range(3000)]
    got = {(c, rule): (lo, hi, n) for c, rule, lo, hi, n in learning.learn_checks(spark.createDataFrame(rows, "old boolean, x double, k int, s string"), learning.F.col("old"))}
    gone = lambda v: v is None or v != v
    want = {}
    for i, column in enumerate(("old", "x", "k", "s")):
        early, late = [row[i] for row in rows if row[0]], [row[i] for row in rows if not row[0]]
        if sum(not gone(v) for v in early) >= .99 * len(early):
            want[column, learning.NOT_NULL] = (None, None, sum(map(gone, late)))
        if column != "old":
            size = len if column == "s" else float
            known = sorted(size(v) for v in early if not gone(v))
            at_least = lambda share: next(v for k, v in enumerate(known, 1) if 100 * k >= share * len(known))
            lo, hi = at_least(1), at_least(99)
            want[column, learning.LENGTHS if column == "s" else learning.BETWEEN] = (lo, hi, sum(not gone(v) and not lo <= size(v) <= hi for v in late))
    assert got == want
    assert learning.learn_checks(spark.createDataFrame([], "x double"), learning.F.lit(True)) == []


def test_running_scorecard_survives_restarts(spark):
    df, approved = inputs(spark)
    df = df.withColumn("received_at", learning.F.expr("timestamp'2025-01-01' + make_interval(0, 0, 0, cast(coalesce(id, 0) * 30 AS INT))"))
    source, checkpoint, lake = (tempfile.mkdtemp(prefix="scorecard-test-") for _ in range(3))
    lake = Lake(spark, lake)
    specs = [s for s in SPECS if s.spec_id in (2, 3, 5)]
    for part in (df.filter("id >= 10"), df.filter("id < 10"), df.filter("id IS NULL")):  # later rows come first
        part.coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # a restart with nothing new changes nothing
            stream = scan_checks.scan_stream(spark, source, df.schema)
            scorecard.start_scorecard(stream, "t", specs, ValueSets(approved), lake, checkpoint).awaitTermination()
    found = {r.Metric: tuple(r)[2:] for r in lake.read(*scorecard.SCORECARD).collect()}
    assert found == {"Uniqueness": (1, 0, 3, 0.0, 17, 14 / 17), "Validity": (2, 0, 5, 0.0, 33, 28 / 33)}
