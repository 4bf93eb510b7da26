"""Validation jobs: check specs and default column rules into long results.

Result rows follow one layout (``RESULT_COLUMNS``): one Passed row per
passing check; one Failed ``RowLevel`` row per failing row of a row rule;
one Failed row per failing aggregate, type, schema, unknown-rule or error
check.  Results are routed into passed, failed and errors tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import value_text
from tidemark.operators import catalog, rules
from tidemark.operators.rules import Outcome, Spec, ValueSets
from tidemark.session import BRONZE_TABLES, fresh_folder, read_table, session_time_zone
from tidemark.sources.lake import Lake

RESULT_COLUMNS = ["Table", "Column", "Rule", "Rule_Display_Name", "Rule_Description", "Metric", "Status",
                  "Failure_Type", "Failed_Value", "Failed_Row_ID", "Execution_ID", "Run_Timestamp"]
RESULT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RESULT_COLUMNS])

# Largest set of duplicated values that is broadcast when listing duplicate rows.
BROADCAST_ROW_LIMIT = 100_000


def run_stamp() -> tuple[str, str]:
    """A fresh execution id and the run time as text."""
    return str(uuid.uuid4()), _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _observed_text(o: Outcome) -> str | None:
    if o.observed_text is not None:
        return o.observed_text
    if o.observed is None:
        return None
    x = float(o.observed)
    if x != x or x in (float("inf"), float("-inf")):
        return "Infinity" if x == float("inf") else ("-Infinity" if x == float("-inf") else "NaN")
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


def verdict_rows(outcomes: list[Outcome], exec_id: str, run_ts: str) -> list[tuple]:
    """Result rows for every verdict except the individual failing rows."""
    rows = []
    seen_quantile_spec = set()
    for o in outcomes:
        s = o.spec
        base = (s.table_name, s.column_name, s.rule)
        if o.status in ("unknown_rule",):
            rows.append(base + (s.rule, "", "Other", "Failed", "Unknown", o.message, "N/A", exec_id, run_ts))
            continue
        meta = (catalog.display_name(s.rule), catalog.description(s.rule), catalog.dimension(s.rule))
        if o.status in ("missing_table", "missing_column", "error"):
            rows.append(base + meta + ("Failed", "Error", o.message, "N/A", exec_id, run_ts))
            continue
        if o.p is not None:
            # One verdict per quantile spec; the failed value lists the quantiles.
            if s.spec_id in seen_quantile_spec:
                continue
            seen_quantile_spec.add(s.spec_id)
            parts = [x for x in outcomes if x.spec.spec_id == s.spec_id]
            if o.passed:
                rows.append(base + meta + ("Passed", None, None, None, exec_id, run_ts))
            else:
                text = ", ".join(f"{x.p}: {_observed_text(x)}" for x in parts)
                rows.append(base + meta + ("Failed", "Aggregate", text, "Aggregate", exec_id, run_ts))
            continue
        if o.passed:
            rows.append(base + meta + ("Passed", None, None, None, exec_id, run_ts))
        elif o.failure_type == "RowLevel":
            continue  # individual failing rows come from failing_rows()
        elif o.failure_type == "Schema":
            rows.append(base + meta + ("Failed", "Schema", o.message, "N/A", exec_id, run_ts))
        elif o.failure_type == "TypeMismatch":
            rows.append(base + meta + ("Failed", "TypeMismatch", o.observed_text, "Aggregate", exec_id, run_ts))
        else:
            rows.append(base + meta + ("Failed", "Aggregate", _observed_text(o), "Aggregate", exec_id, run_ts))
    return rows


def failing_rows(tables: dict[str, DataFrame], outcomes: list[Outcome], sets: ValueSets,
                 time_zone: str = "UTC") -> DataFrame | None:
    """One row per failing row and row-rule spec: spec_id, Failed_Value, Failed_Row_ID.

    Simple row predicates of a table are evaluated in a single pass that
    emits an array of failures per row; rules needing a grouping or a join
    add their own branches.  Nothing is collected.
    """
    failing = [o for o in outcomes if o.status == "ok" and o.failure_type == "RowLevel"]
    details = {o.spec.spec_id: o.detail for o in failing}
    by_table: dict[str, list[Spec]] = {}
    for o in failing:
        by_table.setdefault(o.spec.table_name, []).append(o.spec)
    parts: list[DataFrame] = []
    for tname, specs in by_table.items():
        df = tables[tname]
        first = df.columns[0]
        row_id = value_text(F.col(f"`{first}`"), df.schema[first].dataType, time_zone)
        stats = rules.zscore_stats(df, specs)
        items, others = [], []
        for s in specs:
            pred = rules.row_failure(s, df, sets, stats)
            if pred is None:
                others.append(s)
                continue
            dtype = df.schema[s.column_name].dataType
            items.append(F.when(pred, F.struct(F.lit(s.spec_id).cast("long").alias("spec_id"),
                                                 value_text(F.col(f"`{s.column_name}`"), dtype, time_zone).alias("Failed_Value"))))
        if items:
            arr = F.filter(F.array(*items), lambda x: x.isNotNull())
            parts.append(df.select(row_id.alias("Failed_Row_ID"), F.explode(arr).alias("f"))
                         .select("f.spec_id", "f.Failed_Value", "Failed_Row_ID"))
        for s in others:
            parts.append(_other_failing_rows(df, s, sets, row_id, time_zone, details.get(s.spec_id)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _other_failing_rows(df: DataFrame, s: Spec, sets: ValueSets, row_id, time_zone, detail=None) -> DataFrame:
    dtype = df.schema[s.column_name].dataType
    c = F.col(f"`{s.column_name}`")
    text = value_text(c, dtype, time_zone)
    sid = F.lit(s.spec_id).cast("long").alias("spec_id")
    if s.rule == "expect_column_values_to_be_unique":
        v = rules.nan_to_null(c, dtype)
        rows = df.select(v.alias("_v"), text.alias("Failed_Value"), row_id.alias("Failed_Row_ID")).filter(F.col("_v").isNotNull())
        dups = rows.groupBy("_v").count().filter(F.col("count") > 1).select("_v")
        n_dups = dups.count()
        if n_dups <= BROADCAST_ROW_LIMIT:
            dups = F.broadcast(dups)
        return rows.join(dups, "_v", "left_semi").select(sid, "Failed_Value", "Failed_Row_ID")
    if s.rule in ("expect_column_values_to_be_in_set", "expect_column_distinct_values_to_be_in_set"):
        s_val = c if isinstance(dtype, T.StringType) else text
        rows = df.select(s_val.alias("_v"), text.alias("Failed_Value"), row_id.alias("Failed_Row_ID")).filter(F.col("_v").isNotNull())
        return (rows.join(sets.frame(s.arg("value_set")), F.col("_v") == F.col("_approved"), "left_anti")
                .select(sid, "Failed_Value", "Failed_Row_ID"))
    if s.rule in ("expect_column_values_to_be_increasing", "expect_column_values_to_be_decreasing"):
        from tidemark.operators import ordering
        first = df.columns[0]
        br = ordering.order_break_rows(df, s.column_name, list(s.arg("order_by") or []),
                                       list(s.arg("partition_by") or []), s.rule.endswith("increasing"), first,
                                       breaks=detail)
        return br.select(sid, value_text(F.col("v"), dtype, time_zone).alias("Failed_Value"),
                         value_text(F.col("_id"), df.schema[first].dataType, time_zone).alias("Failed_Row_ID"))
    raise ValueError(f"no row listing for rule {s.rule}")


def long_results(spark: SparkSession, tables: dict[str, DataFrame], outcomes: list[Outcome], sets: ValueSets,
                 exec_id: str, run_ts: str) -> DataFrame:
    """Verdict rows plus one row per failing row, in ``RESULT_COLUMNS`` order."""
    tz = session_time_zone(spark)
    verdicts = spark.createDataFrame(verdict_rows(outcomes, exec_id, run_ts), RESULT_SCHEMA)
    rows = failing_rows(tables, outcomes, sets, tz)
    if rows is None:
        return verdicts
    specs = {o.spec.spec_id: o.spec for o in outcomes}
    meta = spark.createDataFrame([(sid, s.table_name, s.column_name, s.rule) for sid, s in specs.items()],
                                 "spec_id long, Table string, Column string, Rule string")
    # One row per spec and one per catalogued rule: size-proven broadcasts.
    detail = catalog.enrich_results(rows.join(F.broadcast(meta), "spec_id"), catalog.rule_catalog(spark)).select(
        "Table", "Column", "Rule", "Rule_Display_Name", "Rule_Description", "Metric",
        F.lit("Failed").alias("Status"), F.lit("RowLevel").alias("Failure_Type"), "Failed_Value",
        "Failed_Row_ID", F.lit(exec_id).alias("Execution_ID"), F.lit(run_ts).alias("Run_Timestamp"))
    return verdicts.unionByName(detail)


def route_results(lake: Lake, results: DataFrame, prefix: str = "dq_validation") -> DataFrame:
    """Write passed, failed (RowLevel) and errors (every other failure) tables.

    They are one table, split by ``route``, so reading one route reads one folder.  Each route is written by itself:
    no task has to sort its rows by route, and Spark leaves out what can't belong to it, so failing rows are computed once.
    Returns all rows.
    """
    route = (F.when(F.col("Status") == "Passed", F.lit("passed"))
             .when(F.col("Failure_Type") == "RowLevel", F.lit("failed"))
             .otherwise(F.lit("errors")))
    lake.write_split({r: results.filter(route == r) for r in ("passed", "failed", "errors")}, "route", "validation", prefix)
    return lake.read("validation", prefix).drop("route")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str, table_names=BRONZE_TABLES):
    tables = {}
    for n in table_names:
        try:
            tables[n] = read_table(spark, data_dir, n)
        except Exception:
            pass  # a table that cannot be opened is reported per spec
    specs_df = read_table(spark, data_dir, "check_specs")
    sets = ValueSets(read_table(spark, data_dir, "approved_values"))
    return tables, specs_df, sets


def evaluate_specs(spark: SparkSession, data_dir: str, rule_ids=None) -> list[Outcome]:
    tables, specs_df, sets = _inputs(spark, data_dir)
    specs = rules.load_specs(specs_df, rule_ids)
    expected = read_table(spark, data_dir, "expected_dists")
    return rules.evaluate(tables, specs, sets, expected)


def check_frame(spark: SparkSession, data_dir: str, rule_id: str, columns: list[str]) -> DataFrame:
    """Per-spec verdicts of one rule, as the named columns of the outcome table."""
    out = rules.outcomes_frame(spark, evaluate_specs(spark, data_dir, [rule_id]))
    return out.select(*columns)


_ROW_COLS = ["spec_id", "table_name", "column_name", "passed", "failed_rows"]
_AGG_COLS = ["spec_id", "table_name", "column_name", "passed", "observed"]


def check_not_null(spark, data_dir):
    """NULL (and NaN) counts per not-null spec; missing tables or columns fail with NULL counts."""
    return check_frame(spark, data_dir, "expect_column_values_to_not_be_null", _ROW_COLS)


def check_unique(spark, data_dir):
    """Rows whose value occurs more than once, and the distinct count, per uniqueness spec."""
    return check_frame(spark, data_dir, "expect_column_values_to_be_unique", _ROW_COLS + ["distinct_values"])


def check_values_castable(spark, data_dir):
    """Text values that read as none of the spec's types (type-list specs in value mode)."""
    tables, specs_df, sets = _inputs(spark, data_dir)
    specs = [s for s in rules.load_specs(specs_df, ["expect_column_values_to_be_in_type_list"])
             if s.arg("mode") == "values"]
    return rules.outcomes_frame(spark, rules.evaluate(tables, specs, sets)).select(*_ROW_COLS)


def check_value_lengths(spark, data_dir):
    """Values whose character length is outside the spec's range."""
    return check_frame(spark, data_dir, "expect_column_value_lengths_to_be_between", _ROW_COLS)


def check_regex_match(spark, data_dir):
    """Values containing no match of the spec's pattern."""
    return check_frame(spark, data_dir, "expect_column_values_to_match_regex", _ROW_COLS)


def check_regex_not_match(spark, data_dir):
    """Values containing a match of a forbidden pattern."""
    return check_frame(spark, data_dir, "expect_column_values_to_not_match_regex", _ROW_COLS)


def check_date_parseable(spark, data_dir):
    """Text values that parse as a date in none of the spec's formats."""
    return check_frame(spark, data_dir, "expect_column_values_to_be_dateutil_parseable", _ROW_COLS)


def check_values_between(spark, data_dir):
    """Numeric values outside the spec's inclusive range."""
    return check_frame(spark, data_dir, "expect_column_values_to_be_between", _ROW_COLS)


def check_zscores(spark, data_dir):
    """Values whose absolute z-score reaches the spec's threshold."""
    return check_frame(spark, data_dir, "expect_column_value_z_scores_to_be_less_than", _ROW_COLS)


def check_increasing(spark, data_dir):
    """Rows whose value drops below its predecessor in the spec's order."""
    return check_frame(spark, data_dir, "expect_column_values_to_be_increasing", _ROW_COLS)


def check_decreasing(spark, data_dir):
    """Rows whose value rises above its predecessor in the spec's order."""
    return check_frame(spark, data_dir, "expect_column_values_to_be_decreasing", _ROW_COLS)


def check_min_between(spark, data_dir):
    """Column minimum against the spec's bounds."""
    return check_frame(spark, data_dir, "expect_column_min_to_be_between", _AGG_COLS)


def check_max_between(spark, data_dir):
    """Column maximum against the spec's bounds."""
    return check_frame(spark, data_dir, "expect_column_max_to_be_between", _AGG_COLS)


def check_mean_between(spark, data_dir):
    """Column mean against the spec's bounds."""
    return check_frame(spark, data_dir, "expect_column_mean_to_be_between", _AGG_COLS)


def check_sum_between(spark, data_dir):
    """Column total against the spec's bounds."""
    return check_frame(spark, data_dir, "expect_column_sum_to_be_between", _AGG_COLS)


def check_stdev_between(spark, data_dir):
    """Sample standard deviation against the spec's bounds."""
    return check_frame(spark, data_dir, "expect_column_stdev_to_be_between", _AGG_COLS)


def check_unique_share(spark, data_dir):
    """Share of distinct non-NULL values among all rows against the spec's bounds."""
    return check_frame(spark, data_dir, "expect_column_proportion_of_unique_values_to_be_between", _AGG_COLS)


def check_unique_share_approx(spark, data_dir, rsd: float = 0.01):
    """As check_unique_share, with a HyperLogLog++ distinct estimate (relative error ~1 %)."""
    tables, specs_df, _ = _inputs(spark, data_dir)
    specs = rules.load_specs(specs_df, ["expect_column_proportion_of_unique_values_to_be_between"])
    rows = []
    for s in specs:
        df = tables.get(s.table_name)
        if df is None or s.column_name not in df.columns:
            rows.append((s.spec_id, s.table_name, s.column_name, False, None))
            continue
        dtype = df.schema[s.column_name].dataType
        v = rules.nan_to_null(F.col(f"`{s.column_name}`"), dtype)
        r = df.agg(F.approx_count_distinct(v, rsd).alias("d"), F.count(F.lit(1)).alias("n")).first()
        obs = None if not r["n"] else float(r["d"]) / float(r["n"])
        rows.append((s.spec_id, s.table_name, s.column_name, rules.within(obs, s.arg("lo"), s.arg("hi")), obs))
    return spark.createDataFrame(rows, "spec_id long, table_name string, column_name string, passed boolean, observed double")


def check_mode_in_set(spark, data_dir):
    """The most common value (ties to the smallest) and whether it is approved."""
    out = rules.outcomes_frame(spark, evaluate_specs(spark, data_dir, ["expect_column_most_common_value_to_be_in_set"]))
    return out.select("spec_id", "table_name", "column_name", "passed", F.col("observed_text").alias("observed"))


def check_kl_divergence(spark, data_dir):
    """KL divergence of a column's observed shares from its expected distribution."""
    return check_frame(spark, data_dir, "expect_column_kl_divergence_to_be_less_than", _AGG_COLS)


def check_quantiles_between(spark, data_dir):
    """Exact interpolated quantiles, each checked against its bounds."""
    out = rules.outcomes_frame(spark, evaluate_specs(spark, data_dir, ["expect_column_quantile_values_to_be_between"]))
    return out.select("spec_id", "p", "table_name", "column_name", "observed", "quantile_passed", "passed")


def check_quantiles_approx(spark, data_dir):
    """Sketch-based quantiles (rank error well under 1 % of n), checked against bounds."""
    tables, specs_df, sets = _inputs(spark, data_dir)
    specs = rules.load_specs(specs_df, ["expect_column_quantile_values_to_be_between"])
    for s in specs:
        s.args = dict(s.args, exact=False)
    out = rules.outcomes_frame(spark, rules.evaluate(tables, specs, sets))
    return out.select("spec_id", "p", "table_name", "column_name", "observed", "quantile_passed", "passed")


def check_bootstrap_ks(spark, data_dir):
    """Bootstrapped Kolmogorov-Smirnov p-value of a column against expected binned weights."""
    from tidemark.operators import distributions
    tables, specs_df, _ = _inputs(spark, data_dir)
    expected = read_table(spark, data_dir, "expected_dists")
    rows = []
    for s in rules.load_specs(specs_df, ["expect_column_bootstrapped_ks_test_p_value_to_be_greater_than"]):
        df = tables.get(s.table_name)
        if df is None or s.column_name not in df.columns:
            rows.append((s.spec_id, s.table_name, s.column_name, False, None, None, None))
            continue
        res = distributions.bootstrap_ks(df, s.column_name, distributions.expected_for(expected, s.table_name, s.column_name),
                                         replicates=int(s.arg("replicates", 200)), seed=int(s.arg("seed", 42)))
        pv = res["p_value"]
        rows.append((s.spec_id, s.table_name, s.column_name, pv is not None and pv > float(s.arg("threshold", 0.05)),
                     res["d"], pv, res["n"]))
    return spark.createDataFrame(rows, "spec_id long, table_name string, column_name string, passed boolean, "
                                       "ks_statistic double, p_value double, n long")


def validate_by_check_specs(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every enabled spec (but the bootstrap test) with its own rule, as one long result.

    Results are routed into passed, failed and errors tables of the lake.
    """
    tables, specs_df, sets = _inputs(spark, data_dir)
    expected = read_table(spark, data_dir, "expected_dists")
    specs = [s for s in rules.load_specs(specs_df)
             if s.rule != "expect_column_bootstrapped_ks_test_p_value_to_be_greater_than"]
    outcomes = rules.evaluate(tables, specs, sets, expected)
    exec_id, run_ts = run_stamp()
    results = long_results(spark, tables, outcomes, sets, exec_id, run_ts)
    lake = lake or Lake(spark, fresh_folder(spark, "validate-specs"))
    return route_results(lake, results, "spec_validation").select(*RESULT_COLUMNS)


def default_column_specs(tables: dict[str, DataFrame], specs_df: DataFrame) -> list[Spec]:
    """The four default rules: existence and type for every column; approved sets
    where a spec names the column."""
    out: list[Spec] = []
    set_specs = rules.load_specs(specs_df, ["expect_column_values_to_be_in_set",
                                            "expect_column_distinct_values_to_be_in_set"])
    next_id = -1
    schema_rules = [r for r in catalog.DEFAULT_COLUMN_RULES
                    if r in ("expect_column_to_exist", "expect_column_values_to_be_in_type_list")]
    for tname, df in tables.items():
        for col in df.columns:
            for rule in schema_rules:
                out.append(Spec(next_id, tname, col, rule, {"mode": "schema", "types": list(catalog.DEFAULT_TYPE_LIST)}))
                next_id -= 1
    out += [s for s in set_specs if s.table_name in tables and s.rule in catalog.DEFAULT_COLUMN_RULES]
    return out


def validate_table_frames(spark: SparkSession, tables: dict[str, DataFrame], specs_df: DataFrame, sets: ValueSets,
                          lake: Lake, missing: list[str] = ()) -> DataFrame:
    """The four default rules over the given tables, routed into passed, failed and errors."""
    specs = default_column_specs(tables, specs_df)
    outcomes = rules.evaluate(tables, specs, sets)
    exec_id, run_ts = run_stamp()
    results = long_results(spark, tables, outcomes, sets, exec_id, run_ts)
    if missing:
        err = spark.createDataFrame(
            [(n, None, None, None, None, "Other", "Failed", "Error", f"Table {n} does not exist", "N/A", exec_id, run_ts)
             for n in missing], RESULT_SCHEMA)
        results = results.unionByName(err)
    return route_results(lake, results, "gx_dq_validation").select(*RESULT_COLUMNS)


def validate_tables(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                    table_names=BRONZE_TABLES) -> DataFrame:
    """Validate every bronze column with the four default rules; route the results.

    Every column gets the existence and type-list rules; approved-set rules
    run where an enabled check spec names the column.  A table that cannot
    be opened gives an Error row and the others go on.
    """
    tables, specs_df, sets = _inputs(spark, data_dir, table_names)
    missing = [n for n in table_names if n not in tables]
    lake = lake or Lake(spark, fresh_folder(spark, "validate-tables"))
    return validate_table_frames(spark, tables, specs_df, sets, lake, missing)


def failure_summary(spark: SparkSession, data_dir: str, sample_size: int = 10) -> DataFrame:
    """Per row-level spec: failing-row count and the ten smallest failing row ids."""
    row_rules = ["expect_column_values_to_not_be_null", "expect_column_values_to_be_unique",
                 "expect_column_values_to_be_in_set", "expect_column_value_lengths_to_be_between",
                 "expect_column_values_to_match_regex", "expect_column_values_to_not_match_regex",
                 "expect_column_values_to_be_dateutil_parseable", "expect_column_values_to_be_between"]
    tables, specs_df, sets = _inputs(spark, data_dir)
    specs = [s for s in rules.load_specs(specs_df, row_rules)
             if s.table_name in tables and s.column_name in tables[s.table_name].columns]
    outcomes = rules.evaluate(tables, specs, sets)
    counts = spark.createDataFrame([(o.spec.spec_id, o.spec.table_name, o.spec.column_name, o.spec.rule,
                                     o.failed_rows or 0 if o.status == "ok" else None, o.message) for o in outcomes],
                                   "spec_id long, table_name string, column_name string, rule string, Failure_Count long, message string")
    parts = []
    by_table: dict[str, list[Outcome]] = {}
    for o in outcomes:
        if o.failure_type == "RowLevel":
            by_table.setdefault(o.spec.table_name, []).append(o)
    for tname, outs in by_table.items():
        rows = failing_rows({tname: tables[tname]}, outs, sets)
        if rows is not None:
            parts.append(rows)
    sample_schema = "spec_id long, sample_row_ids array<string>"
    if parts:
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        samples = _smallest_ids(rows, tables, outs_by_spec={o.spec.spec_id: o.spec for o in outcomes}, n=sample_size)
    else:
        samples = spark.createDataFrame([], sample_schema)
    out = counts.join(samples, "spec_id", "left").select(
        "spec_id", "table_name", "column_name", "rule", "Failure_Count",
        F.coalesce("sample_row_ids", F.array().cast("array<string>")).alias("sample_row_ids"),
        F.when(F.col("Failure_Count").isNull(), F.concat(F.lit("The check could not run: "), F.coalesce("message", F.lit("no reason given"))))
         .when(F.col("Failure_Count") == 0, F.lit("No failing rows"))
         .otherwise(F.concat(F.col("Failure_Count").cast("string"), F.lit(" failing rows; showing up to "),
                             F.lit(str(sample_size)), F.lit(" smallest row ids"))).alias("Comments"))
    return out


def _smallest_ids(rows: DataFrame, tables, outs_by_spec, n: int) -> DataFrame:
    """Up to n smallest distinct row ids per spec, ordered by the id's own type.

    Row ids arrive as text of the first column and are compared in that
    column's type.  The top-n is taken in two steps: first per spec and
    hash bucket of the id, then per spec over the bucket winners, so a spec
    with a huge number of failures never lands in one task whole.
    """
    from pyspark.sql import Window
    numeric_specs = [sid for sid, s in outs_by_spec.items()
                     if isinstance(tables[s.table_name].schema[tables[s.table_name].columns[0]].dataType, T.NumericType)]
    is_num = F.col("spec_id").isin(*numeric_specs) if numeric_specs else F.lit(False)
    distinct = (rows.select("spec_id", "Failed_Row_ID").filter(F.col("Failed_Row_ID").isNotNull()).distinct()
                .withColumn("_kn", F.when(is_num, F.col("Failed_Row_ID").try_cast("double")))
                .withColumn("_b", F.abs(F.xxhash64("Failed_Row_ID")) % 64))
    order = [F.col("_kn").asc_nulls_last(), F.col("Failed_Row_ID")]
    w1 = Window.partitionBy("spec_id", "_b").orderBy(*order)
    local = distinct.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n).drop("_r")
    w2 = Window.partitionBy("spec_id").orderBy(*order)
    top = local.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= n)
    return top.groupBy("spec_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "Failed_Row_ID"))), lambda x: x["Failed_Row_ID"]).alias("sample_row_ids"))


def quality_scorecard(spark: SparkSession, data_dir: str, results: DataFrame | None = None) -> DataFrame:
    """Per table and quality dimension: checks run, checks passed, failing rows, pass rate."""
    res = results if results is not None else validate_by_check_specs(spark, data_dir)
    pairs = res.groupBy("Table", "Metric", "Column", "Rule").agg(
        F.max((F.col("Status") == "Passed").cast("int")).alias("ok"),
        F.count_if(F.col("Failure_Type") == "RowLevel").alias("rl"))
    return pairs.groupBy("Table", "Metric").agg(
        F.count("*").alias("checks"), F.sum("ok").cast("long").alias("checks_passed"),
        F.sum("rl").cast("long").alias("failed_rows")).withColumn(
        "pass_rate", F.col("checks_passed") / F.col("checks"))
