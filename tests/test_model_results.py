"""Stored model replies put to use.  All replies here are made up for the test."""

import datetime as dt
import json

import pytest

from tidemark.functions.expressions import ExpressionError, cleaning_expression
from tidemark.plans import model_results

DAY = dt.datetime(2025, 1, 1)


def replies(spark, rows):
    rows = [(i, task, table, column, DAY + dt.timedelta(days=day), text if text is None or isinstance(text, str) else json.dumps(text))
            for i, (task, table, column, day, text) in enumerate(rows)]
    return spark.createDataFrame(rows, "reply_id bigint, task string, table_name string, column_name string, requested_at timestamp, text string")


@pytest.mark.parametrize("text, want", [
    ("trim(lower(col('s')))", ["a b", None, "", "7"]), ("upper(trim(col(\"s\")))", ["A B", None, "", "7"]),
    ("regexp_replace(col('s'), '[^A-Z]', '')", ["AB", None, "", ""]), ("coalesce(col('s'), lit('none'))", [" A B ", "none", "", "7"]),
    ("when(col('s') == '', lit(None)).when(col('s') == '7', 'seven').otherwise(col('s'))", [" A B ", None, None, "seven"])])
def test_allowed_expressions(spark, text, want):
    df = spark.createDataFrame([(" A B ",), (None,), ("",), ("7",)], "s string").coalesce(1)
    assert [r[0] for r in df.select(cleaning_expression(text, "s")).collect()] == want


@pytest.mark.parametrize("text", [
    "col('other')", "__import__('os').getcwd()", "expr('1')", "trim(col('s')).cast('int')", "lower(col('s')", "[col('s')]", "s", "", "lit(open('x'))",
    "trim(col('s'), col('s'))", "when(col('s') == '')", "lower(x=col('s'))", "lit(lit)", "(" * 5000, "lower(" * 3000 + "col('s')" + ")" * 3000])
def test_everything_else_is_refused(spark, text):
    with pytest.raises(ExpressionError):
        cleaning_expression(text, "s")


def test_one_failing_expression_leaves_its_column_and_the_others_go_on(spark):
    df = spark.createDataFrame([(" A", "1.26", 2.0, "x"), (" A", "1.26", 2.0, "x"), ("b", "many", None, None)], "s string, n string, x double, t string")
    given = {"s": "trim(lower(col('s')))", "n": "round(col('n'), 1)", "x": "trim(col('x'))", "t": "regexp_replace(col('t'), '(', '')"}
    cleaned, status = model_results.clean_by_expressions(df, given)
    assert status == {"s": ("Cleaned", 2), "n": ("Failed", 0), "x": ("Cleaned", None), "t": ("Failed", 0)}
    assert sorted(map(tuple, cleaned.collect())) == [("a", "1.26", "2.0", "x")] * 2 + [("b", "many", None, None)]


def test_newest_valid_cleaning_reply_counts(spark):
    df = spark.createDataFrame([], "a string, b string, c string")
    found = model_results.given_expressions({"t": df}, replies(spark, [
        ("cleaning", "t", "a", 1, {"cleaning_expression": "lower(col('a'))"}), ("cleaning", "t", "a", 2, {"cleaning_expression": "upper(col('a'))"}),
        ("cleaning", "t", "a", 3, '{"cleaning_expression": "trim('), ("cleaning", "t", "b", 1, {"cleaning_expression": "x"}), ("cleaning", "t", "b", 1, {"cleaning_expression": "NONE"}),
        ("cleaning", "t", "c", 1, None), ("types", "t", "c", 1, {"cleaning_expression": "x"}), ("cleaning", "u", "c", 1, {"cleaning_expression": "x"})]))
    assert found == {("t", "a"): "upper(col('a'))"}


def test_metadata_of_every_column(spark):
    df = spark.createDataFrame([], "Id bigint, name string, at timestamp")
    found = model_results.model_metadata({"t": df, "u": df.select("name")}, replies(spark, [
        ("types", "t", None, 1, [{"column_name": "ID", "inferred_data_type": "BIGINT"}, {"column_name": "id", "inferred_data_type": "date"}, {"column_name": "name"}]),
        ("types", "t", None, 2, "Sure: " + json.dumps({"column_name": "at", "inferred_data_type": "date"})), ("types", "t", None, 3, "[{"), ("types", "t", None, 4, []),
        ("roles", "t", None, 1, [{"column_name": "Id", "label": "primary_key"}, {"column_name": "name", "label": "PII"}]), ("roles", "T", None, 9, [{"column_name": "Id", "label": "pii"}]),
        ("anomaly", "t", "NAME", 1, {"severity": "Low", "reason": "old"}), ("anomaly", "t", "name", 1, {"severity": "grave", "reason": "new"})]))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("t", "Id", "bigint", "bigint", True, "primary_key", None, None), ("t", "name", "string", None, False, None, None, "new"),
        ("t", "at", "timestamp", "date", False, None, None, None), ("u", "name", "string", None, False, None, None, None)], key=repr)
