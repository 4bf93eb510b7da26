"""Operators on small hand-built rows, checked against brute force or by their laws."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import text as tx
from tidemark.functions.dates import parse_date_any, parse_date_strict
from tidemark.functions.types import fits_type
from tidemark.operators import distributions, ordering, profile, quantiles, replies


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_double_text_is_plain_and_shortest(spark):
    vals = [12000.0, 1e7, 0.1, 2.25, 123456789.123, None, -3.5e8]
    got = [r[0] for r in one_col(spark, vals, "double").select(tx.double_text(F.col("x"))).collect()]
    assert got == ["12000.0", "10000000.0", "0.1", "2.25", "123456789.123", None, "-350000000.0"]


def test_clean_text_collapses_and_is_idempotent(spark):
    vals = ["  Grünwald   Logistik ", "Øresund\tTrans", "   ", None, "Łódź  Cargo"]
    df = one_col(spark, vals).select(tx.clean_text(F.col("x")).alias("y"))
    once = [r[0] for r in df.collect()]
    twice = [r[0] for r in df.select(tx.clean_text(F.col("y"))).collect()]
    assert once == ["Grünwald Logistik", "Øresund Trans", "", None, "Łódź Cargo"]
    assert once == twice


def test_contacts(spark):
    # Made-up addresses and numbers for the test.
    mails = [" Anna.K@Example.COM ", "", "no-at-sign", "a@b", "x@@y.com", None, "bad @x.com"]
    got = [r[0] for r in one_col(spark, mails).select(tx.clean_email(F.col("x"))).collect()]
    assert got == ["anna.k@example.com", None, None, None, None, None, None]
    phones = ["+49 (0)30 1234567", "0049 30 1234", "030-123 45", "n/a", None]
    got = [r[0] for r in one_col(spark, phones).select(tx.clean_phone(F.col("x"))).collect()]
    assert got == ["+490301234567", "+49301234", "03012345", None, None]


def test_boolean_tokens(spark):
    vals = ["Y", " yes ", "TRUE", "t", "1", "n", "No", "false", "F", "0", "maybe", "", None]
    got = [r[0] for r in one_col(spark, vals).select(tx.clean_boolean(F.col("x"))).collect()]
    assert got == [True] * 5 + [False] * 5 + [None, None, None]


def test_dates_are_strict(spark):
    vals = ["2025-02-28", "2025-02-30", "2025-2-28", " 2025/03/01 ", "01.04.2025", "n/a", "", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_date_any(F.col("x"))).collect()]
    assert [str(g) if g else None for g in got] == ["2025-02-28", None, None, "2025-03-01", "2025-04-01", None, None, None]
    strict = [r[0] for r in one_col(spark, [" 2025-02-28"]).select(parse_date_strict(F.col("x"), "yyyy-MM-dd")).collect()]
    assert strict == [None]


def test_fits_type(spark):
    vals = ["12", " -7 ", "3000000000", "1.5e3", "2025-02-30", "2025-02-28T10:00:00.5", "TRUE", "x"]
    df = one_col(spark, vals)
    row = lambda t: [r[0] for r in df.select(fits_type(F.col("x"), t)).collect()]
    assert row("int") == [True, True, False, False, False, False, False, False]
    assert row("bigint")[:3] == [True, True, True]
    assert row("double")[:4] == [True, True, True, True]
    assert row("date")[4] is False
    assert row("timestamp")[5] is True
    assert row("boolean")[6] is True


def brute_breaks(rows, increasing):
    groups = {}
    for p, o, v in rows:
        if v is None:
            continue
        groups.setdefault(p, []).append((o, v))
    n = 0
    for items in groups.values():
        items.sort(key=lambda t: ((t[0] is not None, t[0] if t[0] is not None else 0), t[1] if increasing else -t[1]))
        for a, b in zip(items, items[1:]):
            if (b[1] < a[1]) if increasing else (b[1] > a[1]):
                n += 1
    return n


@pytest.mark.parametrize("increasing", [True, False])
def test_order_breaks_match_brute_force_and_ignore_splitting(spark, increasing):
    rnd = random.Random(7)
    rows = []
    for _ in range(600):
        p = rnd.choice([1, 2, 3, None]) if rnd.random() > 0.5 else 1  # one hot partition
        o = rnd.choice([None] + list(range(40)))
        v = rnd.choice([None] + list(range(25)))
        rows.append((p, o, v))
    rows += rows[:30]  # exact copies
    df = spark.createDataFrame(rows, "p int, o int, v int")
    want = brute_breaks(rows, increasing)
    for parts in (1, 7):
        got = ordering.count_order_breaks(df.repartition(parts), "v", ["o"], ["p"], increasing).first()[0]
        assert got == want
    unpartitioned = [(None, o, v) for _, o, v in rows]
    df2 = spark.createDataFrame(unpartitioned, "p int, o int, v int")
    assert ordering.count_order_breaks(df2, "v", ["o"], [], increasing).first()[0] == brute_breaks(unpartitioned, increasing)


def test_exact_quantiles_by_narrowing(spark, monkeypatch):
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.normal(size=3000), np.full(900, 2.5), rnd.integers(0, 5, 400).astype(float)])
    df = spark.createDataFrame([(float(x),) for x in vals] + [(None,), (float("nan"),)], "x double")
    clean = quantiles.clean_numbers(df, "x")
    ps = [0.0, 0.1, 0.5, 0.77, 0.95, 1.0]
    got = quantiles.interpolated_quantiles(clean, "v", ps, clean.count())
    for p in ps:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_dynamic_sample_is_repeatable_and_bounded(spark):
    rows = [(i % 50, f"r{i % 400}") for i in range(20000)]  # many exact copies
    df = spark.createDataFrame(rows, "a int, b string")
    s1 = sorted(map(tuple, profile.dynamic_sample(df, 0.05, 600, 42).collect()))
    s2 = sorted(map(tuple, profile.dynamic_sample(df.repartition(9), 0.05, 600, 42).collect()))
    assert s1 == s2
    e = min(0.05 * 20000, 600)
    assert abs(len(s1) - e) <= 3 * math.sqrt(e) + 1 and len(s1) <= 600
    assert profile.dynamic_sample(df.limit(0), 0.01, 10, 42).count() == 0


def test_kl_divergence(spark):
    df = one_col(spark, ["a"] * 6 + ["b"] * 3 + ["c"] + [None])
    exp = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "category string, weight double")
    p = {"a": 0.6, "b": 0.3, "c": 0.1}
    q = {"a": 0.5, "b": 0.3, "c": 0.2}
    want = sum(p[k] * math.log(p[k] / q[k]) for k in p)
    assert distributions.kl_divergence(df, "x", exp) == pytest.approx(want)
    exp0 = spark.createDataFrame([("a", 0.5), ("b", 0.5), ("c", 0.0)], "category string, weight double")
    assert distributions.kl_divergence(df, "x", exp0) == math.inf


def test_extract_json_replies(spark):
    # Made-up model replies for the test.
    rows = [(1, "roles", '```json\n[{"label": "pii"}, {"label": "Measure"}]\n```'),
            (2, "anomaly", 'Sure: {"severity": "High"} done'),
            (3, "types", '[{"a": 1}, {"a": '),
            (4, "types", "no json here"),
            (5, "roles", None)]
    df = spark.createDataFrame(rows, "reply_id long, task string, text string")
    got = {r[0]: tuple(r[2:]) for r in replies.extract_json_replies(df).collect()}
    assert got == {1: ("parsed", 2, 1), 2: ("parsed", 1, 0), 3: ("malformed", None, None),
                   4: ("none", None, None), 5: ("none", None, None)}


def test_column_stats_on_odd_values(spark):
    df = spark.createDataFrame([(1, -0.0, "b"), (2, 0.0, " b"), (2, float("nan"), None), (None, 5.5, "a")],
                               "k long, x double, s string")
    got = {r["column_name"]: r for r in profile.column_stats({"t": df}).collect()}
    assert (got["k"]["count"], got["k"]["distinct"], got["k"]["nulls"], got["k"]["min"], got["k"]["max"]) == (3, 2, 1, "1", "2")
    assert (got["x"]["count"], got["x"]["distinct"], got["x"]["nulls"], got["x"]["min"], got["x"]["max"]) == (3, 2, 1, "0.0", "5.5")
    assert (got["s"]["distinct"], got["s"]["min"], got["s"]["max"]) == (3, " b", "b")
    approx = {r["column_name"]: r for r in profile.column_stats({"t": df}, exact=False).collect()}
    assert {k: approx[k]["distinct_approx" if "distinct_approx" in approx[k] else "distinct"] for k in approx} == {"k": 2, "x": 2, "s": 3}


def test_table_preview_has_one_row_per_column(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "id long, s string, x double")
    got = {(r["column_name"], r["value"]) for r in profile.table_preview({"t": df}).collect()}
    assert got == {("id", "1"), ("s", "a"), ("x", "2.5")}


def test_a_bad_spec_does_not_stop_the_others(spark):
    from tidemark.operators import rules
    df = spark.createDataFrame([(1, "a1"), (2, "b2")], "id long, s string")
    specs = [rules.Spec(1, "t", "s", "expect_column_values_to_match_regex", {"pattern": "([unclosed"}),
             rules.Spec(2, "t", "s", "expect_column_values_to_match_regex", {"pattern": "^[a-z][0-9]$"}),
             rules.Spec(3, "t", "s", "expect_column_value_lengths_to_be_between", {"lo": "x", "hi": 1})]
    out = {o.spec.spec_id: o for o in rules.evaluate({"t": df}, specs, rules.ValueSets(None))}
    assert out[1].status == "error" and out[1].failure_type == "Error"
    assert out[2].passed and out[2].failed_rows == 0
    assert out[3].failed_rows == 2


def test_bootstrap_ks_accepts_matching_and_rejects_shifted_data(spark):
    bins = [(0.0, 1.0, 0.2), (1.0, 2.0, 0.5), (2.0, 5.0, 0.3)]
    expected = spark.createDataFrame([(None, lo, hi, w) for lo, hi, w in bins],
                                     "category string, lo double, hi double, weight double")
    rng = np.random.default_rng(5)
    which = rng.choice(3, size=3000, p=[b[2] for b in bins])
    matching = [float(rng.uniform(bins[k][0], bins[k][1])) for k in which]
    shifted = [x + 0.8 for x in matching]
    good = distributions.bootstrap_ks(one_col(spark, matching, "double"), "x", expected, replicates=200, seed=1)
    bad = distributions.bootstrap_ks(one_col(spark, shifted, "double"), "x", expected, replicates=200, seed=1)
    again = distributions.bootstrap_ks(one_col(spark, matching, "double"), "x", expected, replicates=200, seed=1)
    assert good["p_value"] > 0.05 and bad["p_value"] < 0.01
    assert good == again
    assert 0 < bad["p_value"] <= 1
