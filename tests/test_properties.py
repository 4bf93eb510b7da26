"""Properties over generated values: cleaners are idempotent, checks ignore how data is split."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import text as tx
from tidemark.operators import ordering, rules

# Generated text mixes letters, digits, punctuation and several kinds of white space.
TEXT = st.text(alphabet=st.sampled_from(list("aAzZ09@.+-_ \t 　éÖł()/")), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_cleaners_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    for fn in (tx.clean_text, tx.clean_email, tx.clean_phone, tx.clean_key):
        once = df.select(fn(F.col("x")).alias("x"))
        twice = once.select(fn(F.col("x")).alias("x"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


@SETTINGS
@given(st.lists(st.sampled_from(["y", "Yes", " TRUE ", "t", "1", "n", "No", "false", "F", "0", "maybe", ""]),
                min_size=1, max_size=30))
def test_boolean_ignores_case_and_spaces(spark, values):
    df = spark.createDataFrame([(v, f"  {v.swapcase()} ") for v in values], "a string, b string")
    got = df.select(tx.clean_boolean(F.col("a")), tx.clean_boolean(F.col("b"))).collect()
    assert all(a == b for a, b in got)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 9)),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60),
       st.integers(1, 9))
def test_checks_do_not_depend_on_splitting(spark, rows, parts):
    df = spark.createDataFrame(rows, "p int, o int, v int")
    split = df.repartition(parts)
    for inc in (True, False):
        a = ordering.count_order_breaks(df, "v", ["o"], ["p"], inc).first()[0]
        b = ordering.count_order_breaks(split, "v", ["o"], ["p"], inc).first()[0]
        assert a == b
    specs = [rules.Spec(1, "t", "v", "expect_column_values_to_be_unique"),
             rules.Spec(2, "t", "v", "expect_column_values_to_be_between", {"lo": -2, "hi": 2}),
             rules.Spec(3, "t", "v", "expect_column_stdev_to_be_between", {"lo": 0, "hi": 3})]
    one = [(o.failed_rows, o.observed, o.passed) for o in rules.evaluate({"t": df}, specs, rules.ValueSets(None))]
    two = [(o.failed_rows, o.observed, o.passed) for o in rules.evaluate({"t": split}, specs, rules.ValueSets(None))]
    assert [x[0] for x in one] == [x[0] for x in two]
    assert [x[2] for x in one] == [x[2] for x in two]
