"""Row checks and user-rule alerts over a stream of tracking scans.

Both jobs are stateless per row, so any order, batching or lateness gives
the same final result as running the checks over the whole table.  Results
go to a Parquet file sink, whose commit log together with the checkpoint
makes a restart resume without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from tidemark.functions.predicates import rule_predicate
from tidemark.functions.text import nan_to_null, value_text
from tidemark.operators import rules
from tidemark.plans.gold import applicable

STREAM_RULES = ("expect_column_values_to_be_in_set", "expect_column_distinct_values_to_be_in_set",
                "expect_column_values_to_be_between")


def scan_row_failures(scans: DataFrame, specs: list[rules.Spec], sets: rules.ValueSets,
                      id_col: str = "scan_id") -> DataFrame:
    """One row per failing row and spec: spec_id, <id_col>, rule.

    Specs are the row-level set and range specs on this table.  Approved sets
    that are proven small are inlined; larger ones are joined (a stream-static
    anti join).
    """
    inline, joined = [], []
    for s in specs:
        if s.column_name not in scans.columns:
            continue
        pred = rules.row_failure(s, scans, sets)
        (inline if pred is not None else joined).append((s, pred))
    parts = []
    if inline:
        items = [F.when(p, F.struct(F.lit(s.spec_id).cast("long").alias("spec_id"), F.lit(s.rule).alias("rule")))
                 for s, p in inline]
        parts.append(scans.select(F.col(id_col), F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("f"))
                     .select("f.spec_id", id_col, "f.rule"))
    for s, _ in joined:
        dtype = scans.schema[s.column_name].dataType
        v = F.col(f"`{s.column_name}`")
        v = v if isinstance(dtype, T.StringType) else value_text(v, dtype)
        rows = scans.select(id_col, v.alias("_v")).filter(F.col("_v").isNotNull())
        bad = rows.join(sets.frame(s.arg("value_set")), F.col("_v") == F.col("_approved"), "left_anti")
        parts.append(bad.select(F.lit(s.spec_id).cast("long").alias("spec_id"), id_col, F.lit(s.rule).alias("rule")))
    if not parts:
        return scans.select(F.lit(None).cast("long").alias("spec_id"), id_col, F.lit(None).cast("string").alias("rule")).filter(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_alerts(scans: DataFrame, user_rules: list[dict], table_name: str = "tracking_scans",
                id_col: str = "scan_id", time_zone: str = "UTC") -> DataFrame:
    """One row per bad row and rule column: rule_id, <id_col>, Column, Failed_Value."""
    fits = [(r, cols) for r, cols, t in applicable(user_rules, {table_name: scans})]
    if not fits:
        return scans.select(F.lit(None).cast("long").alias("rule_id"), id_col,
                            F.lit(None).cast("string").alias("Column"), F.lit(None).cast("string").alias("Failed_Value")).filter(F.lit(False))
    items = []
    for r, cols in fits:
        pred = rule_predicate(r["spec"], scans.schema)
        for c in cols:
            dtype = scans.schema[c].dataType
            items.append(F.when(pred, F.struct(F.lit(int(r["rule_id"])).cast("long").alias("rule_id"), F.lit(c).alias("Column"),
                                               value_text(nan_to_null(F.col(f"`{c}`"), dtype), dtype, time_zone).alias("Failed_Value"))))
    return (scans.select(F.col(id_col), F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("a"))
            .select("a.rule_id", id_col, "a.Column", "a.Failed_Value"))


def start_to_parquet(results: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a streaming result to a Parquet folder, exactly once across restarts."""
    w = results.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def scan_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Tracking scans arriving as Parquet files in ``source_dir``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
