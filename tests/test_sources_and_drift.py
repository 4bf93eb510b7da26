"""Where failing rows come from, and how columns shift from month to month."""

import datetime as dt
import math
import random

from tidemark.operators.rules import Spec, ValueSets
from tidemark.plans import drift, quarantine

P = "expect_column_values_to_"


def test_groups_of_failing_rows(spark):
    rows = [(1, None, 1), (1, None, 1), (2, "a", 1), (2, "a ", None), (3, "a", None), (None, "a", 2)]
    df = spark.createDataFrame(rows, "id bigint, file string, depot int")
    specs = [Spec(1, "t", "id", P + "be_unique"), Spec(2, "t", "id", P + "be_between", {"lo": 0, "hi": 9}), Spec(3, "t", "gone", P + "not_be_null"), Spec(4, "t", "depot", P + "not_be_null")]
    found = quarantine.failure_sources(df, specs, ValueSets(None), ("file", "depot")).collect()
    fails = {1: lambda r: r[0] in (1, 2), 4: lambda r: r[2] is None}
    want = []
    for i, failed in fails.items():
        for k, column in ((1, "file"), (2, "depot")):
            for value in {r[k] for r in rows}:
                group = [r for r in rows if r[k] == value]
                bad = sum(map(failed, group))
                if bad:
                    share = bad / len(group)
                    want.append((i, column, value if value is None else str(value), len(group), bad, share, share / (sum(map(failed, rows)) / len(rows))))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert quarantine.failure_sources(df.limit(0), specs, ValueSets(None), ("file",)).collect() == []


def test_drift_equals_plain_python(spark):
    r = random.Random(8)
    text, number = lambda: r.choice([None, "", "a", "A", "é" * 70, "é" * 71]), lambda: r.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0, r.gauss(0, 1)])
    rows = [(dt.datetime(2025, r.choice([1, 2, 3, 5, 6]), 28, 23, 59, tzinfo=dt.timezone.utc), text(), number(), r.randrange(5)) for _ in range(900)]
    rows += [(dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), None, None, None), (None, "x", 1.0, 1)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # several ranges, also of few values
    try:
        got = {(x.column_name, x.month.month): tuple(x)[3:] for x in drift.monthly_drift({"t": (spark.createDataFrame(rows, "at timestamp, s string, x double, k int"), "at")}).collect()}
    finally:
        spark.conf.unset(key)
    known = lambda k, m: [row[k] for row in rows if row[0] and row[0].month == m and row[k] is not None and row[k] == row[k]]
    assert set(got) == {(c, m) for c in "sxk" for m in (1, 2, 3, 5, 6, 7)}
    for (column, month), (count, nulls, new, shift) in got.items():
        k = " sxk".index(column)
        now, then = known(k, month), known(k, month - 1)
        assert count == sum(bool(row[0]) and row[0].month == month for row in rows) and nulls == count - len(now)
        assert new == len(set(now) - {v for m in range(1, month) for v in known(k, m)})
        if not now or not then:
            assert shift is None
        elif column == "s":
            assert math.isclose(shift, sum(abs(now.count(v) / len(now) - then.count(v) / len(then)) for v in {*now, *then}) / 2, abs_tol=1e-12)
        else:
            assert math.isclose(shift, max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in then) / len(then)) for x in {*now, *then}), abs_tol=1e-12)
