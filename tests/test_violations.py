"""User rules followed from run to run, compared with judging everything anew in plain Python."""

import datetime as dt
import json
import random
import tempfile

import pytest

from tidemark.plans import violations
from tidemark.sources.lake import Lake

UTC = dt.timezone.utc
RULES = [{"rule_id": 1, "spec": '{"col": "kg", "op": "<", "value": 0}'}, {"rule_id": 2, "spec": '{"col": "status", "op": "is_null_or_empty"}'},
         {"rule_id": 3, "spec": '{"col": "elsewhere", "op": "is_null"}'}, {"rule_id": 4, "spec": '{"col": "kg", "op": "like", "value": 0}'}]
BAD = {1: lambda kg, status: kg is not None and kg == kg and kg < 0, 2: lambda kg, status: not status}
SCHEMA = "shipment_id bigint, kg double, status string, loaded_at timestamp"


def some_rows():
    r = random.Random(4)
    days = [dt.datetime(2024, 11, 1, tzinfo=UTC) + dt.timedelta(days=d) for d in range(0, 130, 5)]
    rows = [(r.choice([None, *range(30)]), r.choice([None, -1.0, 2.0, float("nan")]), r.choice([None, "", "OK"]), r.choice(days)) for _ in range(300)]
    return rows + rows[:20]


def expected(rows):
    out, before = [], {i: set() for i in BAD}
    for run in (dt.datetime(2024, 12, 1, tzinfo=UTC), *(dt.datetime(2025, m, 1, tzinfo=UTC) for m in (1, 2, 3, 4))):
        seen = [row for row in rows if row[3] < run]
        last = {key: max(row[3] for row in seen if row[0] == key) for key in {row[0] for row in seen}}
        for i, bad in BAD.items():
            now = {row[0] for row in seen if row[3] == last[row[0]] and bad(row[1], row[2])}
            out.append((i, run, len(now), len(now - before[i]), len(before[i] - now)))
            before[i] = now
    return sorted(out)


def found(lake, rules):
    return sorted((r[0], r[1].astimezone(UTC), *r[2:]) for r in violations.violation_counts(lake, rules).collect())


def test_runs_add_up_and_stand_once(spark, monkeypatch):
    rows = some_rows()
    df, lake = spark.createDataFrame(rows, SCHEMA), Lake(spark, tempfile.mkdtemp(prefix="violations-test-"))
    rules = violations.judgeable(df, RULES)
    assert [r["rule_id"] for r in rules] == [1, 2]
    runs = violations.month_starts(min(r[3] for r in rows), max(r[3] for r in rows))
    commit = Lake.commit_run
    for i, run_at in enumerate(runs):
        if i == 2:  # this run stops half-way, before its rows count
            monkeypatch.setattr(Lake, "commit_run", lambda *a: (_ for _ in ()).throw(IOError("stopped")))
            with pytest.raises(IOError):
                violations.track_run(lake, df, RULES, run_at)
            monkeypatch.setattr(Lake, "commit_run", commit)
        assert violations.track_run(lake, df, RULES, run_at)
        assert not violations.track_run(lake, df, RULES, run_at)
    assert found(lake, rules) == expected(rows)


def test_changed_rules_judge_all_rows_anew(spark):
    first, second = (dt.datetime(2025, m, 1, tzinfo=UTC) for m in (2, 3))
    df = spark.createDataFrame([(1, -1.0, "OK", dt.datetime(2025, 1, 5, tzinfo=UTC)), (2, 5.0, "", dt.datetime(2025, 1, 6, tzinfo=UTC))], SCHEMA)
    lake = Lake(spark, tempfile.mkdtemp(prefix="violations-test-"))
    violations.track_run(lake, df, RULES[:1], first)
    stricter = [{"rule_id": 1, "spec": json.dumps({"col": "kg", "op": ">", "value": 0})}, RULES[1]]
    violations.track_run(lake, df, stricter, second)
    assert found(lake, stricter) == [(1, first, 1, 1, 0), (1, second, 1, 1, 1), (2, first, 0, 0, 0), (2, second, 1, 1, 0)]


def test_no_rows_and_no_runs(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="violations-test-"))
    assert found(lake, RULES[:1]) == []
    violations.track_run(lake, spark.createDataFrame([], SCHEMA), RULES[:1], dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert found(lake, RULES[:1]) == [(1, dt.datetime(2025, 1, 1, tzinfo=UTC), 0, 0, 0)]
