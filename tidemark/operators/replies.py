"""Parsing JSON out of free-text model replies, at table scale.

Replies arrive bare, fenced in code blocks, wrapped in prose, truncated, or
with no JSON at all.  The candidate is the text from the first '{' or '['
to the last '}' or ']'; Spark's variant parser decides whether it is valid
JSON.  Everything runs as column expressions -- no Python per reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Closed label sets per reply task: the field that must hold one of the labels.
CLOSED_SETS = {
    "roles": ("label", ("primary_key", "pii", "timestamp", "measure", "category")),
    "anomaly": ("severity", ("Low", "Medium", "High")),
}


def json_candidate(text: Column) -> Column:
    """Substring from the first '{' or '[' to the last '}' or ']' (NULL when there is none)."""
    return F.regexp_extract(text, r"(?s)([\[{].*[\]}])", 1)


def _with_json(df: DataFrame, name: str, text: str) -> DataFrame:
    """Adds the parsed text as a variant.  JSON allows an object to repeat a key; the parser does so by a setting, read here."""
    conf, key = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key, None)
    conf.set(key, "true")
    try:
        parsed = df.withColumn(name, F.expr(f"try_parse_json({text})"))
        parsed.schema
        return parsed
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def classified_replies(replies: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``outcome`` (none, malformed or parsed), the parsed value ``_v`` and, where it is an array, its items ``_arr``."""
    cand = json_candidate(F.col(text_col))
    df = replies.withColumn("_cand", F.when(cand != "", cand))
    # In brackets the whole candidate has to be one JSON value; without them text after the first value is ignored.
    df = _with_json(df, "_one", "concat('[', _cand, ']')")
    df = df.withColumn("_v", F.expr("CASE WHEN size(try_variant_get(_one, '$', 'array<variant>')) = 1 THEN try_variant_get(_one, '$[0]', 'variant') END"))
    df = df.withColumn("_arr", F.expr("try_variant_get(_v, '$', 'array<variant>')"))
    return df.withColumn("outcome", F.when(F.col("_cand").isNull(), F.lit("none"))
                         .when(F.col("_v").isNull(), F.lit("malformed")).otherwise(F.lit("parsed")))


def reply_records(replies: DataFrame, task: str, fields: tuple[str, ...]) -> DataFrame:
    """The records of a task's parsed replies with their place in the reply (``pos``) and the given fields as text."""
    df = classified_replies(replies.filter(F.col("task") == task)).filter("outcome = 'parsed'")
    df = df.select("reply_id", "requested_at", "table_name", F.col("column_name").alias("asked_column"),
                   F.posexplode_outer(F.expr("coalesce(_arr, array(_v))")).alias("pos", "record"))
    return df.select("reply_id", "requested_at", "table_name", "asked_column", "pos",
                     *(F.expr(f"try_variant_get(record, '$.{f}', 'string')").alias(f) for f in fields))


def extract_json_replies(replies: DataFrame, text_col: str = "text", task_col: str = "task") -> DataFrame:
    """Classify each reply (none / malformed / parsed), count records and out-of-set labels."""
    df = classified_replies(replies, text_col)
    items = F.when(F.col("_arr").isNotNull(), F.size("_arr")).when(F.col("_v").isNotNull(), F.lit(1))
    bad = F.lit(0)
    for task, (field, labels) in CLOSED_SETS.items():
        allowed = ", ".join(f"'{x}'" for x in labels)
        count_bad = F.expr(
            f"size(filter(coalesce(_arr, array(_v)), "
            f"x -> NOT coalesce(try_variant_get(x, '$.{field}', 'string') IN ({allowed}), false)))")
        bad = F.when(F.col(task_col) == task, count_bad).otherwise(bad)
    return df.select(
        "reply_id", F.col(task_col).alias("task"), "outcome",
        F.when(F.col("_v").isNotNull(), items).cast("int").alias("items"),
        F.when(F.col("_v").isNotNull(), bad).cast("int").alias("bad_labels"))
