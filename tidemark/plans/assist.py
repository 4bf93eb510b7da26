"""Model-assisted judgements: requests built from the data, replies parsed at scale.

A language model can propose column types, cleaning expressions, anomaly
explanations and column roles.  These jobs do the data work around such a
model: Spark builds one request per column (name, type, sample values and
statistics), and the model's replies -- written by whatever service calls
the model into a reply table (reply_id, task, table_name, column_name,
requested_at, text) -- are parsed, checked against closed label sets, and
joined back, keeping each column's latest reply.  No model is called here and
no reply is ever evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.types import type_name
from tidemark.operators import profile
from tidemark.operators.replies import CLOSED_SETS, json_candidate
from tidemark.session import read_table, read_tables, session_time_zone

# The shape of each task's reply.
REPLY_SCHEMAS = {
    "types": "array<struct<column_name:string, inferred_data_type:string>>",
    "roles": "array<struct<column_name:string, label:string>>",
    "cleaning": "struct<column_name:string, cleaning_expression:string, description:string, reason_if_skipped:string>",
    "anomaly": "struct<reason:string, severity:string, confidence_score:double>",
}

# Type names a type proposal may use.
TYPE_NAMES = ("string", "bigint", "int", "double", "timestamp", "date", "boolean")

# What each task asks, per column.
QUESTIONS = {
    "types": "Propose the most suitable Spark SQL type",
    "roles": "Label the column as one of primary_key, pii, timestamp, measure, category",
    "cleaning": "Propose one cleaning expression with a description, or a reason to skip",
    "anomaly": "Name the main anomaly with severity (Low, Medium, High) and a confidence score in [0, 1]",
}


def column_requests(spark: SparkSession, tables: dict[str, DataFrame], task: str) -> DataFrame:
    """One request per column: table_name, column_name, data_type, prompt."""
    tz = session_time_zone(spark)
    samples = (profile.sample_values(tables, 3, tz).groupBy("table_name", "column_name")
               .agg(F.array_sort(F.collect_list("value")).alias("samples")))  # at most three per column
    stats = profile.column_stats(tables, exact=False, time_zone=tz)
    schema = spark.createDataFrame([(t, f.name, type_name(f.dataType)) for t, df in tables.items() for f in df.schema.fields],
                                   "table_name string, column_name string, data_type string")
    joined = (schema.join(samples, ["table_name", "column_name"], "left")
              .join(stats.withColumnRenamed("distinct", "distinct_values"), ["table_name", "column_name"], "left"))
    prompt = F.format_string(
        "%s. Table %s, column %s, type %s; %d values, %d NULL, about %d distinct, from %s to %s; samples: %s.",
        F.lit(QUESTIONS[task]), F.col("table_name"), F.col("column_name"), F.col("data_type"),
        F.coalesce("count", F.lit(0)), F.coalesce("nulls", F.lit(0)), F.coalesce("distinct_values", F.lit(0)),
        F.coalesce("min", F.lit("-")), F.coalesce("max", F.lit("-")),
        F.coalesce(F.to_json("samples"), F.lit("[]")))
    return joined.select("table_name", "column_name", "data_type", prompt.alias("prompt"))


def latest_replies(replies: DataFrame, task: str) -> DataFrame:
    """Parsed replies of one task, one record per (table_name, column_name), the latest reply winning.

    Columns: table_name, column_name, reply_id, r (the parsed record).
    Replies that hold no valid JSON of the task's shape are dropped.
    """
    schema = REPLY_SCHEMAS[task]
    base = replies.filter(F.col("task") == task).withColumn(
        "_parsed", F.from_json(json_candidate(F.col("text")), schema, {"mode": "PERMISSIVE"}))
    if schema.startswith("array"):
        recs = base.select("reply_id", "table_name", "requested_at", F.explode("_parsed").alias("r"))
        recs = recs.withColumn("column_name", F.col("r.column_name"))
    else:
        recs = base.select("reply_id", "table_name", "column_name", "requested_at", F.col("_parsed").alias("r"))
    recs = recs.filter(F.col("r").isNotNull() & F.col("column_name").isNotNull())
    order = F.struct("requested_at", "reply_id")
    return recs.groupBy("table_name", "column_name").agg(
        F.max_by("reply_id", order).alias("reply_id"), F.max_by("r", order).alias("r"))


def _assisted(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    tables = read_tables(spark, data_dir, spread_out=True)
    requests = column_requests(spark, tables, task)
    replies = latest_replies(read_table(spark, data_dir, "model_replies"), task)
    return requests.join(replies, ["table_name", "column_name"], "left")


def model_suggest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: the model's type proposal (closed set of type names) against the actual type."""
    df = _assisted(spark, data_dir, "types")
    proposed = F.lower(F.trim(F.col("r.inferred_data_type")))
    inferred = F.when(proposed.isin(*TYPE_NAMES), proposed)
    return df.select("table_name", "column_name", F.col("data_type").alias("actual_data_type"),
                     inferred.alias("inferred_data_type"),
                     F.coalesce(inferred == F.col("data_type"), F.lit(False)).alias("is_matched"),
                     "reply_id", "prompt")


def model_label_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: the model's role, kept only when it is one of the five labels exactly."""
    df = _assisted(spark, data_dir, "roles")
    _, labels = CLOSED_SETS["roles"]
    raw = F.col("r.label")
    return df.select("table_name", "column_name", F.when(raw.isin(*labels), raw).alias("label"),
                     raw.alias("reply_label"), "reply_id", "prompt")


def model_suggest_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: the model's cleaning expression and description, or its reason to skip.

    Expressions are kept as text for review; they are never evaluated.
    """
    df = _assisted(spark, data_dir, "cleaning")
    return df.select("table_name", "column_name", "data_type",
                     F.col("r.cleaning_expression").alias("cleaning_expression"),
                     F.col("r.description").alias("description"),
                     F.col("r.reason_if_skipped").alias("reason_if_skipped"), "reply_id", "prompt")


def model_explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: the model's main anomaly, severity checked, confidence clipped to [0, 1]."""
    df = _assisted(spark, data_dir, "anomaly")
    _, levels = CLOSED_SETS["anomaly"]
    answered = F.col("reply_id").isNotNull()  # columns without a reply stay NULL
    sev = F.col("r.severity")
    conf = F.least(F.greatest(F.col("r.confidence_score"), F.lit(0.0)), F.lit(1.0))
    return df.select(F.col("table_name").alias("table"), F.col("column_name").alias("column"),
                     F.when(answered, F.coalesce(F.col("r.reason"), F.lit("No anomaly detected"))).alias("reason"),
                     F.when(answered & F.col("r").isNull(), F.lit("Low")).when(sev.isin(*levels), sev).alias("severity"),
                     F.when(answered & F.col("r").isNull(), F.lit(0.0)).otherwise(conf).alias("confidence_score"),
                     "reply_id", "prompt")
