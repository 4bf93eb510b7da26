"""Runs the layers through schemas of the session's catalogue.

Rows are written to a lake; catalogue tables name the lake's finished folders.  So a table is replaced by naming
another folder, and keeps its rows until then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rules import ValueSets
from tidemark.plans import gold, silver, validation
from tidemark.session import run_concurrently
from tidemark.sources.lake import DASHBOARD_SCHEMA, Lake

# The schema of each layer; callers may choose other names.
SCHEMAS = {"bronze": "bronze", "silver": "silver", "gold": "gold", "validation": "dq_validation", "metadata": "dq_metadata"}
ROUTES = {"passed": "gx_dq_validation_passed", "failed": "gx_dq_validation_failed", "errors": "gx_dq_validation_errors"}


def name_folder(spark: SparkSession, schema: str, table: str, folder: str, like: DataFrame | None = None, fmt: str = "parquet") -> None:
    """Let the catalogue table ``schema.table`` be the files in ``folder``, in place of what it was.

    The earlier table's files stay.  ``like`` gives the columns where the folder may hold no file.
    """
    name = f"`{schema}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source=fmt, schema=like.schema if like is not None else None)
    if spark.table(name).columns and any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def open_layer(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """All tables of a catalogue schema, without temporary views."""
    return {t.name: spark.table(f"`{schema}`.`{t.name}`") for t in spark.catalog.listTables(f"`{schema}`") if not t.isTemporary}


def refresh_layers(spark: SparkSession, lake: Lake, check_specs: DataFrame, approved_values: DataFrame, user_rules: DataFrame,
                   plans: dict[str, list[dict]], schemas: dict[str, str] = SCHEMAS) -> str:
    """Validate and clean every bronze table and run the user rules on the cleaned ones; return the run's execution id.

    ``plans`` holds a cleaning plan for some tables; the others go to silver unchanged.  Missing schemas and the dashboard
    table are made.  Only the gold history grows from run to run; a run's rows join it whole or not at all.
    """
    for schema in schemas.values():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    bronze = open_layer(spark, schemas["bronze"])
    results = validation.validate_table_frames(spark, bronze, check_specs, ValueSets(approved_values), lake)
    folder = lake.folder("validation", "gx_dq_validation")
    for route, table in ROUTES.items():
        name_folder(spark, schemas["validation"], table, f"{folder}/route={route}", results, lake.fmt)

    moment = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    cleaning = [lambda name=name, df=df: silver.clean_table(spark, lake, name, df, plans.get(name, []), moment) for name, df in bronze.items()]
    log = [row for rows in run_concurrently(cleaning) for row in rows]
    lake.write(spark.createDataFrame(log, silver.LOG_SCHEMA), "metadata", "cleaning_log")
    name_folder(spark, schemas["metadata"], "data_cleaning_log", lake.folder("metadata", "cleaning_log"), fmt=lake.fmt)
    for name in bronze:
        name_folder(spark, schemas["silver"], name, lake.folder("silver", name), fmt=lake.fmt)

    cleaned = {name: spark.table(f"`{schemas['silver']}`.`{name}`") for name in bronze}
    exec_id = gold.execution_id_for(lake, None)
    gold.apply_user_rules(spark, cleaned, user_rules, lake, exec_id=exec_id)
    name_folder(spark, schemas["gold"], "user_generated_rule_for_logging", lake.path(*gold.HISTORY), fmt=lake.fmt)
    dashboard = f"`{schemas['validation']}`.`user_generated_rule_saved_data_for_dashboard`"
    if not spark.catalog.tableExists(dashboard):
        spark.createDataFrame([], DASHBOARD_SCHEMA).write.format(lake.fmt).saveAsTable(dashboard)
    return exec_id


def layer_counts(spark: SparkSession, schemas: dict[str, str] = SCHEMAS) -> DataFrame:
    """(schema_name, table_name, rows) of every table in the five schemas."""
    rows = [(schema, name, df.agg(F.count("*")).first()[0]) for schema in schemas.values() for name, df in open_layer(spark, schema).items()]
    return spark.createDataFrame(rows, "schema_name string, table_name string, rows long")
