"""Puts a language model's stored replies to use: column metadata, and cleaning expressions applied to silver tables.

Of several replies the newest that holds valid JSON counts.  Reply text is never run as code
(see ``functions.expressions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.expressions import cleaning_expression
from tidemark.functions.text import value_text
from tidemark.functions.types import type_name
from tidemark.operators.replies import CLOSED_SETS, reply_records
from tidemark.session import fresh_folder, read_table, read_tables, run_concurrently, session_time_zone
from tidemark.sources.lake import Lake


def _newest(records: DataFrame, column: Column, fields: tuple[str, ...]) -> DataFrame:
    """Per table and column, the first record about it in the newest reply."""
    order = F.struct("requested_at", "reply_id", -F.col("pos"))
    return (records.withColumn("about", column).filter("about IS NOT NULL").groupBy("table_name", "about")
            .agg(F.max_by(F.struct(*fields), order).alias("r")).select("table_name", "about", "r.*"))


def model_metadata(tables: dict[str, DataFrame], replies: DataFrame) -> DataFrame:
    """Per column of ``tables``: the type that the model proposed against the actual one, its role and main anomaly.

    Column names in replies match in any case.  Labels and severities outside their closed sets are NULL, as is
    everything that no reply tells.
    """
    columns = [(t, f.name, type_name(f.dataType)) for t, df in tables.items() for f in df.schema.fields]
    out = replies.sparkSession.createDataFrame(columns, "table_name string, column_name string, actual_data_type string")
    out = out.withColumn("about", F.lower("column_name"))
    named = F.lower("column_name")
    for task, column, fields in (("types", named, ("inferred_data_type",)), ("roles", named, ("label",)),
                                 ("anomaly", F.lower("asked_column"), ("severity", "reason"))):
        records = reply_records(replies, task, (*fields, "column_name"))
        out = out.join(_newest(records, column, fields), ["table_name", "about"], "left")
    closed = {field: F.when(F.col(field).isin(*labels), F.col(field)).alias(field) for field, labels in CLOSED_SETS.values()}
    inferred = F.lower("inferred_data_type")
    return out.select("table_name", "column_name", "actual_data_type", inferred.alias("inferred_data_type"),
                      F.coalesce(inferred == F.col("actual_data_type"), F.lit(False)).alias("is_matched"), closed["label"], closed["severity"], "reason")


def publish_model_metadata(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Replace ``metadata.column_metadata`` by what the newest replies say about every bronze column."""
    lake = lake or Lake(spark, fresh_folder(spark, "model-metadata"))
    lake.write(model_metadata(read_tables(spark, data_dir), read_table(spark, data_dir, "model_replies")), "metadata", "column_metadata")
    return lake.read("metadata", "column_metadata")


def given_expressions(tables: dict[str, DataFrame], replies: DataFrame) -> dict[tuple[str, str], str]:
    """The newest cleaning expression per (table, column); at most one for each column of ``tables`` is collected."""
    newest = _newest(reply_records(replies, "cleaning", ("cleaning_expression",)), F.col("asked_column"), ("cleaning_expression",))
    columns = replies.sparkSession.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, about string")
    found = newest.join(columns, ["table_name", "about"], "left_semi").collect()
    return {(r[0], r[1]): r[2] for r in found if r[2] and r[2].strip() and r[2].strip().lower() != "none"}


def clean_by_expressions(df: DataFrame, given: dict[str, str], time_zone: str = "UTC") -> tuple[DataFrame, dict[str, tuple[str, int | None]]]:
    """``df`` cleaned by an expression per column, and (status, changed rows) of each.

    An expression that is not allowed, doesn't fit its column or fails on some value leaves the column as it was.
    Changes are counted in text columns only, by one scan unless an expression fails.
    """
    fields, status, cleaned = {f.name: f.dataType for f in df.schema.fields}, {}, {}
    for name, text in given.items():
        try:
            made = cleaning_expression(text, name)
            cleaned[name] = made, df.select(made.alias("made")).schema["made"].dataType
        except Exception:  # reported, and the others go on
            status[name] = "Failed", 0

    def changed(names: list[str]) -> None:
        counts = []
        for i, name in enumerate(names):
            made, dtype = cleaned[name]
            before, after = value_text(F.col(f"`{name}`"), fields[name], time_zone), value_text(made, dtype, time_zone)
            counts.append(F.count_if(~before.eqNullSafe(after)).alias(f"n{i}"))
        try:
            row = df.agg(*counts).first()
        except Exception:  # some value can't be cleaned: find out which expression it is
            if len(names) == 1:
                status[names[0]] = "Failed", 0
                return
            for part in (names[:len(names) // 2], names[len(names) // 2:]):
                changed(part)
            return
        status.update({n: ("Cleaned", row[f"n{i}"] if isinstance(fields[n], T.StringType) else None) for i, n in enumerate(names)})

    if cleaned:
        changed(list(cleaned))
    good = {n: made for n, (made, _) in cleaned.items() if status[n][0] == "Cleaned"}
    return df.select(*(good[c].alias(c) if c in good else F.col(f"`{c}`") for c in df.columns)), status


def apply_model_cleaning(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write silver tables cleaned by the model's expressions, and replace ``metadata.cleaning_log`` by what each did."""
    lake = lake or Lake(spark, fresh_folder(spark, "model-cleaning"))
    tables = read_tables(spark, data_dir, spread_out=True)
    given = given_expressions(tables, read_table(spark, data_dir, "model_replies"))

    def one(table: str, df: DataFrame) -> list[tuple]:
        rules = {c: given[table, c] for c in df.columns if (table, c) in given}
        cleaned, status = clean_by_expressions(df, rules, session_time_zone(spark))
        lake.write(cleaned, "silver", table)
        return [(table, c, *(status.get(c, ("Skipped", 0))[:1]), rules.get(c), status.get(c, ("Skipped", 0))[1]) for c in df.columns]

    rows = [r for part in run_concurrently([lambda t=t, df=df: one(t, df) for t, df in tables.items()]) for r in part]
    lake.write(spark.createDataFrame(rows, "table_name string, column_name string, status string, rule string, changed_rows long"), "metadata", "cleaning_log")
    return lake.read("metadata", "cleaning_log")
