"""Values at the edges of single operators: NaN, rounding, repeated JSON keys, tiny numbers, broken arguments."""

import json
import math
import random

from pyspark.sql import functions as F

from tidemark.functions.text import double_text
from tidemark.operators import  profile, quantiles, replies, rules
from tidemark.operators.quantiles import interpolated_quantiles
from tidemark.operators.rules import regex_for_java


def test_whole_reply_has_to_be_json(spark):
    texts = ['{"a":1} or {"b":2}', '{"a":1,"a":2}', "[1, 2, 3]", "say [] now", "{", "none"]
    df = spark.createDataFrame([(i, "types", t) for i, t in enumerate(texts)], "reply_id int, task string, text string")
    found = {r.reply_id: (r.outcome, r["items"]) for r in replies.extract_json_replies(df).collect()}
    assert found == {0: ("malformed", None), 1: ("parsed", 1), 2: ("parsed", 3), 3: ("parsed", 0), 4: ("none", None), 5: ("none", None)}


def test_small_numbers_are_written_out(spark):
    xs = [1e-4, -2.5e-7, 1.234e-10, 0.001, 0.5, 1e7, 0.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double").select(double_text(F.col("x"))).collect()]
    assert got == ["0.0001", "-0.00000025", "0.0000000001234", "0.001", "0.5", "10000000.0", "0.0"]


def test_broken_arguments_give_error_rows(spark):
    bad = [("expect_column_values_to_match_regex", "{oops"), ("expect_column_values_to_match_regex", "{}"),
           ("expect_column_quantile_values_to_be_between", "{}"), ("expect_column_max_to_be_between", json.dumps({"lo": "low"}))]
    specs = spark.createDataFrame([(i, "t", "x", r, a, True) for i, (r, a) in enumerate(bad)],
                                  "spec_id long, table_name string, column_name string, rule string, args string, enabled boolean")
    out = rules.evaluate({"t": spark.createDataFrame([("1",)], "x string")}, rules.load_specs(specs), rules.ValueSets(None))
    assert [(o.spec.spec_id, o.failure_type, bool(o.passed)) for o in out] == [(i, "Error", False) for i in range(4)]


def test_decimals_compare_as_numbers(spark):
    df = spark.sql("SELECT cast(x AS decimal(10,2)) AS x FROM VALUES ('10.50'), ('9.50'), ('-3.00'), ('-20.10') AS t(x)")
    row = profile.column_stats({"t": df}).first().asDict()
    assert "-20.10" in row.values() and "10.50" in row.values()


def test_quantiles_of_any_size_and_spread(spark):
    r = random.Random(1)
    for n in (1, 2, 40_000):
        xs = [r.choice((-1, 1)) * 10 ** r.uniform(-250, 250) for _ in range(n)] + [0.0] * (n // 10)
        df = spark.createDataFrame([(x,) for x in xs], "v double")
        ranks = [0, len(xs) // 3, len(xs) // 2, len(xs) - 1]
        assert quantiles.kth_values(df, "v", ranks) == {k: sorted(xs)[k] for k in ranks}


def test_infinite_values_have_quantiles(spark):
    rows = [(float("inf"),), (float("-inf"),), *((float(i),) for i in range(9))]
    values = spark.createDataFrame(rows, "v double")
    assert interpolated_quantiles(values, "v", [0.0, 0.25, 0.5, 1.0], 11) == {0.0: float("-inf"), 0.25: 1.5, 0.5: 4.0, 1.0: float("inf")}


def test_rows_that_differ_only_in_the_place_of_null_are_told_apart(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    assert sorted(map(repr, profile.dynamic_sample(rows, fraction=1.0).collect())) == sorted(map(repr, rows.collect()))


def test_every_dollar_sign_ends_the_value():
    assert [regex_for_java(p) for p in ("(^ab$)", r"a\$|b$", "[$a]$", "x")] == [r"(^ab\z)", r"a\$|b\z", r"[$a]\z", "x"]


def test_large_numbers_are_written_out(spark):
    rows = spark.createDataFrame([(1e20,), (-1.5e22,), (1e7,), (0.5,)], "x double")
    assert [r[0] for r in rows.select(double_text(F.col("x"))).collect()] == ["100000000000000000000.0", "-15000000000000000000000.0", "10000000.0", "0.5"]
