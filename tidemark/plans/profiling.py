"""Profiling, inference and reference jobs over a folder of bronze tables."""

from __future__ import annotations

import uuid

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog, inference, profile, references, replies
from tidemark.session import BRONZE_TABLES, fresh_folder, read_table, read_tables, run_concurrently, session_time_zone
from tidemark.sources.lake import Lake


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact distinct count, NULL count, minimum and maximum of every bronze column."""
    return profile.column_stats(read_tables(spark, data_dir, spread_out=True), exact=True, time_zone=session_time_zone(spark))


def column_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As column_stats with a sketch-based distinct estimate (exact for small cardinalities)."""
    out = profile.column_stats(read_tables(spark, data_dir, spread_out=True), exact=False, time_zone=session_time_zone(spark))
    return out.withColumnRenamed("distinct", "distinct_approx")


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three distinct example values per bronze column, as text."""
    return profile.sample_values(read_tables(spark, data_dir, spread_out=True), 3, session_time_zone(spark))


def dynamic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1 % sample of shipments, capped at 10,000 rows, seed 42."""
    return profile.dynamic_sample(read_table(spark, data_dir, "shipments"), 0.01, 10_000, 42)


def load_layer_tables(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Register the bronze tables as a layer, open them with a row id, and count rows.

    The layer is a catalogue database; listing it skips temporary views.
    """
    lake = lake or Lake(spark, fresh_folder(spark, "layer"))
    db = f"bronze_{uuid.uuid5(uuid.NAMESPACE_URL, lake.root).hex[:12]}"  # a lake's folder may hold any characters
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name in BRONZE_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet LOCATION '{data_dir.rstrip('/')}/{name}.parquet'")
    listed = [t.name for t in spark.catalog.listTables(db) if not t.isTemporary]
    opened = {n: profile.with_row_id(spark.table(f"{db}.{n}"), time_zone=session_time_zone(spark)) for n in sorted(listed)}
    counts = profile.table_counts(opened)
    found = spark.createDataFrame(counts.collect(), counts.schema)  # one row per table
    spark.sql(f"DROP DATABASE {db} CASCADE")  # made above; the tables' files stay
    return found


def infer_and_compare_types(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Propose a type per bronze column from its values; compare with the actual type."""
    out = inference.compare_types(spark, read_tables(spark, data_dir, spread_out=True))
    lake = lake or Lake(spark, fresh_folder(spark, "types"))
    lake.write(out, "metadata", "schema_type_comparison")
    return lake.read("metadata", "schema_type_comparison")


def detect_column_anomalies(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The main anomaly of each column of each non-empty bronze table, into an anomaly log."""
    detected_at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    tables = read_tables(spark, data_dir, spread_out=True)
    found = run_concurrently([lambda df=df: inference.detect_anomalies(df) for df in tables.values()])
    rows = [(tname, col, reason, sev, float(conf), detected_at)
            for tname, per in zip(tables, found) for col, reason, sev, conf in per]
    out = spark.createDataFrame(rows, "table string, column string, reason string, severity string, "
                                      "confidence_score double, detected_at string")
    lake = lake or Lake(spark, fresh_folder(spark, "anomalies"))
    lake.write(out, "metadata", "anomaly_log")
    return lake.read("metadata", "anomaly_log")


def classify_column_roles(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Exactly one role per bronze column: primary_key, pii, timestamp, measure or category."""
    tables = read_tables(spark, data_dir, spread_out=True)
    found = run_concurrently([lambda df=df: inference.classify_roles(df) for df in tables.values()])
    rows = [(t, c, label) for t, per in zip(tables, found) for c, label in per]
    out = spark.createDataFrame(rows, "table_name string, column_name string, label string")
    lake = lake or Lake(spark, fresh_folder(spark, "roles"))
    lake.write(out, "metadata", "column_roles")
    return lake.read("metadata", "column_roles")


def suggest_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cleaning plan: one meaning-preserving transform or a reason to skip, per bronze column."""
    tables = read_tables(spark, data_dir, spread_out=True)
    found = run_concurrently([lambda df=df: inference.suggest_cleaning(df) for df in tables.values()])
    rows = [(t, *r) for t, per in zip(tables, found) for r in per]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, transform string, "
                                       "description string, reason_if_skipped string")


def baseline_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved sets for shipment codes, learned from bookings before 2025-07-01 UTC."""
    before = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)
    return references.baseline_value_sets(read_table(spark, data_dir, "shipments"),
                                           ["status", "service_level", "dest_country"], "booked_at", before)


def master_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values absent from their master table, with the rows carrying each."""
    t = read_tables(spark, data_dir)
    parts = [
        references.orphan_values(t["shipments"], "shipper_id", t["accounts"], "account_id", "shipments.shipper_id"),
        references.orphan_values(t["shipments"], "origin_depot", t["depots"], "depot_code", "shipments.origin_depot"),
        references.orphan_values(t["tracking_scans"], "depot_code", t["depots"], "depot_code", "tracking_scans.depot_code"),
        references.orphan_values(t["tracking_scans"], "shipment_id", t["shipments"], "shipment_id", "tracking_scans.shipment_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required contract columns a bronze table lacks, and missing tables, as Schema failures."""
    return references.schema_contract_failures(spark, read_tables(spark, data_dir),
                                               read_table(spark, data_dir, "contract_columns"))


def extract_json_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw model replies and count records and out-of-set labels."""
    return replies.extract_json_replies(read_table(spark, data_dir, "model_replies"))


def rule_catalog(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The 24 quality rules, each with the number of enabled check specs that use it; replaces the catalogue table."""
    used = (read_table(spark, data_dir, "check_specs").filter("enabled").groupBy("rule")
            .agg(F.count("*").alias("enabled_specs")))
    lake = lake or Lake(spark, fresh_folder(spark, "rule-catalog"))
    found = catalog.rule_catalog(spark).join(used, "rule", "left").withColumn("enabled_specs", F.coalesce("enabled_specs", F.lit(0)))
    lake.write(found, "metadata", "rule_catalog")
    return lake.read("metadata", "rule_catalog")


def model_reply_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and task: is the latest readable model reply older than the table's last finished load?"""
    asked = read_table(spark, data_dir, "model_replies")
    parsed = replies.extract_json_replies(asked).filter("outcome = 'parsed'").select("reply_id", F.lit(True).alias("parsed"))
    latest = (asked.select("reply_id", "table_name", "task", "requested_at").join(parsed, "reply_id", "left")
              .groupBy("table_name", "task").agg(F.expr("max(CASE WHEN parsed THEN requested_at END)").alias("last_reply_at")))
    loads = read_table(spark, data_dir, "load_log").filter("status = 'Success'").groupBy("table_name").agg(F.max("ended_at").alias("last_load_at"))
    micros = F.unix_micros("last_load_at") - F.unix_micros("last_reply_at")
    return (latest.join(loads, "table_name", "left").select(
        "table_name", "task", "last_reply_at", "last_load_at", (micros / 1_000_000).alias("age_seconds"),
        (F.col("last_load_at").isNotNull() & F.coalesce(F.col("last_reply_at") < F.col("last_load_at"), F.lit(True))).alias("stale")))


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that share values with another table's key column, with the share of their distinct values found there."""
    return references.shared_keys(read_tables(spark, data_dir))
