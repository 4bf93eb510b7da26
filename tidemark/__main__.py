"""Run one job from the command line, e.g. with spark-submit.

    spark-submit -m tidemark validate_by_check_specs /data/logistics /out/results
    python -m tidemark column_stats /data/logistics /out/stats --format json

    python -m tidemark ingest_folder /data/landing /out/audit --lake /data/lake
    python -m tidemark apply_user_rules_gold /data/logistics /out/log --lake /data/lake

The job reads ``<data_dir>/<table>.parquet`` tables (``ingest_folder``: the files of a landing
folder) and its result is written to the output folder (Parquet by default).  Jobs
that keep tables write them to ``--lake``, so that histories grow from run to run.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import assist, drift, gold, learning, model_results, profiling, quarantine, silver, validation, violations
from tidemark.session import fresh_folder
from tidemark.sources.lake import Lake
from tidemark.sources.landing import ingest_folder

def _ingest(spark: SparkSession, folder: str, lake: Lake | None = None):
    return ingest_folder(spark, folder, lake or Lake(spark, fresh_folder(spark, "lake")))


JOBS = {
    "ingest_folder": _ingest,
    "quarantine_failing_rows": quarantine.quarantine_failing_rows,
    "measure_cleaning_effect": quarantine.measure_cleaning_effect,
    "find_failure_sources": quarantine.find_failure_sources,
    "detect_monthly_drift": drift.detect_monthly_drift,
    "track_rule_violations": violations.track_rule_violations,
    "publish_model_metadata": model_results.publish_model_metadata,
    "apply_model_cleaning": model_results.apply_model_cleaning,
    "learn_check_specs": learning.learn_check_specs,
    "validate_by_check_specs": validation.validate_by_check_specs,
    "validate_tables": validation.validate_tables,
    "failure_summary": validation.failure_summary,
    "quality_scorecard": validation.quality_scorecard,
    "check_not_null": validation.check_not_null,
    "check_unique": validation.check_unique,
    "check_values_between": validation.check_values_between,
    "check_increasing": validation.check_increasing,
    "check_decreasing": validation.check_decreasing,
    "check_quantiles_between": validation.check_quantiles_between,
    "check_kl_divergence": validation.check_kl_divergence,
    "check_bootstrap_ks": validation.check_bootstrap_ks,
    "column_stats": profiling.column_stats,
    "column_stats_approx": profiling.column_stats_approx,
    "sample_values": profiling.sample_values,
    "dynamic_sample": profiling.dynamic_sample,
    "load_layer_tables": profiling.load_layer_tables,
    "infer_and_compare_types": profiling.infer_and_compare_types,
    "detect_column_anomalies": profiling.detect_column_anomalies,
    "classify_column_roles": profiling.classify_column_roles,
    "suggest_cleaning": profiling.suggest_cleaning,
    "baseline_value_sets": profiling.baseline_value_sets,
    "master_reference_check": profiling.master_reference_check,
    "schema_contract_check": profiling.schema_contract_check,
    "extract_json_replies": profiling.extract_json_replies,
    "clean_with_given_plan": silver.clean_with_given_plan,
    "clean_to_silver": silver.clean_to_silver,
    "apply_user_rules_gold": gold.apply_user_rules_gold,
    "model_suggest_types": assist.model_suggest_types,
    "model_suggest_cleaning": assist.model_suggest_cleaning,
    "model_explain_anomalies": assist.model_explain_anomalies,
    "model_label_roles": assist.model_label_roles,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark data-quality job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the job's result to")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv", "orc"))
    parser.add_argument("--lake", help="folder of the layered tables that the job adds to")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.lake and "lake" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables, so --lake has no use")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **({"lake": Lake(spark, args.lake)} if args.lake else {}))
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
