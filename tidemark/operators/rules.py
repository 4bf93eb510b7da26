"""The quality-rule engine.

A check spec names a table, a column, a catalogued rule and its arguments.
Specs are evaluated per table: every rule that reduces to a per-row
predicate or a plain aggregate is fused into ONE aggregate over the table,
so a table is scanned once no matter how many simple checks it carries.
Rules that need their own shape of work (uniqueness and the most common
value need a grouping, order checks a range-partitioned comparison, exact
quantiles a few narrowing rounds, distribution checks a join with the
expected weights) run as separate, column-pruned jobs.

Only control data reaches the driver: the spec rows, approved sets that are
proven small, and one-row aggregates.  Failing rows are produced lazily as
DataFrames and never collected.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import parse_date_strict
from tidemark.functions.text import missing, nan_to_null, value_text
from tidemark.functions.types import fits_any, type_name
from tidemark.operators import catalog
from tidemark.operators.quantiles import clean_numbers, interpolated_quantiles
from tidemark.operators import ordering

# Rules whose failures are individual rows.
ROW_RULES = (
    "expect_column_values_to_not_be_null",
    "expect_column_values_to_be_unique",
    "expect_column_values_to_be_in_set",
    "expect_column_distinct_values_to_be_in_set",
    "expect_column_value_lengths_to_be_between",
    "expect_column_values_to_match_regex",
    "expect_column_values_to_not_match_regex",
    "expect_column_values_to_be_dateutil_parseable",
    "expect_column_values_to_be_between",
    "expect_column_values_to_be_increasing",
    "expect_column_values_to_be_decreasing",
    "expect_column_value_z_scores_to_be_less_than",
)


# Rules judged from the counts of a column's distinct values.
COUNTING_RULES = ("expect_column_values_to_be_unique", "expect_column_proportion_of_unique_values_to_be_between")

# Approved sets up to this size are inlined as literal IN-lists (a hash set
# in generated code); larger ones are joined.
INLINE_SET_LIMIT = 10_000

# Independent check jobs submitted to Spark at once.
PARALLEL_JOBS = 4


@dataclass
class Spec:
    spec_id: int
    table_name: str
    column_name: str
    rule: str
    args: dict = field(default_factory=dict)
    fault: str | None = None  # why the arguments cannot be used

    def arg(self, name, default=None):
        v = self.args.get(name, default)
        return default if v is None and default is not None else v


def argument_fault(rule: str, args: dict) -> str | None:
    """Why a check could not judge anything by these arguments, or None."""
    for name in ("lo", "hi", "threshold"):
        if args.get(name) is not None and _num(args[name]) is None and rule.endswith(("between", "than")):
            return f"Argument {name} is not a number: {args[name]}"
    if rule.endswith("match_regex") and not args.get("pattern"):
        return "Argument pattern is missing"
    if rule == "expect_column_quantile_values_to_be_between" and not args.get("quantiles"):
        return "Argument quantiles is missing"
    return None


def load_specs(check_specs: DataFrame, rules=None, enabled_only: bool = True) -> list[Spec]:
    """Read the (small, fixed) spec table into Spec objects."""
    df = check_specs
    if enabled_only:
        df = df.filter(F.col("enabled"))
    if rules is not None:
        df = df.filter(F.col("rule").isin(*rules))
    out = []
    for r in df.select("spec_id", "table_name", "column_name", "rule", "args").orderBy("spec_id").collect():
        try:
            args = json.loads(r["args"]) if r["args"] else {}
        except ValueError:
            args = None
        readable = isinstance(args, dict)
        out.append(Spec(int(r["spec_id"]), r["table_name"], r["column_name"], r["rule"], args if readable else {},
                        fault=argument_fault(r["rule"], args) if readable else f"Arguments are not a JSON object: {r['args']}"))
    return out


class ValueSets:
    """Approved value sets, NULLs dropped, exact values."""

    def __init__(self, approved_values: DataFrame | None, inline_limit: int = INLINE_SET_LIMIT):
        self.df = approved_values
        self.limit = inline_limit
        self._sizes = None
        self._inline: dict[str, list[str]] = {}

    def sizes(self) -> dict[str, int]:
        if self._sizes is None:
            if self.df is None:
                self._sizes = {}
            else:
                rows = (self.df.filter(F.col("value").isNotNull()).groupBy("set_name")
                        .agg(F.countDistinct("value").alias("n")).collect())
                self._sizes = {r["set_name"]: int(r["n"]) for r in rows}
        return self._sizes

    def frame(self, name: str) -> DataFrame:
        return (self.df.filter((F.col("set_name") == name) & F.col("value").isNotNull())
                .select(F.col("value").alias("_approved")).distinct())

    def inline(self, name: str):
        """The set's values when it is proven small, else None."""
        n = self.sizes().get(name, 0)
        if n > self.limit:
            return None
        if name not in self._inline:
            self._inline[name] = [] if n == 0 else [r[0] for r in self.frame(name).collect()]
        return self._inline[name]


def _num(x):
    if x is None:
        return None
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


def within(observed, lo, hi) -> bool:
    if observed is None or (isinstance(observed, float) and math.isnan(observed)):
        return False
    lo, hi = _num(lo), _num(hi)
    return (lo is None or observed >= lo) and (hi is None or observed <= hi)


def regex_for_java(pattern: str) -> str:
    """Make each '$' mean the very end of the value; Java's also stands before a final line feed.

    Escaped ones and those in brackets are plain characters and stay.
    """
    out, depth, chars = [], 0, iter(pattern)
    for c in chars:
        if c == "\\":
            c += next(chars, "")
        elif c == "$" and not depth:
            c = r"\z"
        else:
            depth += (c == "[") - (c == "]" and depth > 0)
        out.append(c)
    return "".join(out)


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def row_failure(spec: Spec, df: DataFrame, sets: ValueSets, stats: dict | None = None) -> Column | None:
    """A predicate true on rows failing ``spec``, for rules that need nothing but the row.

    Returns None for rules that need grouping or a join (uniqueness, order,
    large approved sets) or that are not row rules.
    """
    dtype = df.schema[spec.column_name].dataType
    c = _col(spec.column_name)
    r = spec.rule
    if r == "expect_column_values_to_not_be_null":
        return missing(c, dtype)
    if r in ("expect_column_values_to_be_in_set", "expect_column_distinct_values_to_be_in_set"):
        values = sets.inline(spec.arg("value_set"))
        if values is None:
            return None
        s = c if isinstance(dtype, T.StringType) else value_text(c, dtype)
        return s.isNotNull() & ~s.isin(*values) if values else s.isNotNull()
    if r == "expect_column_value_lengths_to_be_between":
        n = F.length(c.cast("string"))
        lo, hi = _num(spec.arg("lo")), _num(spec.arg("hi"))
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (n < F.lit(lo))
        if hi is not None:
            bad = bad | (n > F.lit(hi))
        return c.isNotNull() & bad
    if r == "expect_column_values_to_match_regex":
        return c.isNotNull() & ~c.cast("string").rlike(regex_for_java(spec.arg("pattern", "")))
    if r == "expect_column_values_to_not_match_regex":
        return c.isNotNull() & c.cast("string").rlike(regex_for_java(spec.arg("pattern", "")))
    if r == "expect_column_values_to_be_dateutil_parseable":
        formats = spec.arg("formats") or ["yyyy-MM-dd"]
        s = c.cast("string")
        ok = F.lit(False)
        for f in formats:
            ok = ok | F.coalesce(parse_date_strict(s, f).isNotNull(), F.lit(False))
        return c.isNotNull() & ~ok
    if r == "expect_column_values_to_be_between":
        v = nan_to_null(c, dtype)
        lo, hi = _num(spec.arg("lo")), _num(spec.arg("hi"))
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < F.lit(lo))
        if hi is not None:
            bad = bad | (v > F.lit(hi))
        return v.isNotNull() & bad
    if r == "expect_column_values_to_be_in_type_list" and spec.arg("mode") == "values":
        types = spec.arg("types") or list(catalog.DEFAULT_TYPE_LIST)
        return c.isNotNull() & ~fits_any(c, types)
    if r == "expect_column_value_z_scores_to_be_less_than":
        st = (stats or {}).get(spec.spec_id)
        if st is None:
            return None
        mean, std = st
        if std is None or std == 0 or (isinstance(std, float) and math.isnan(std)):
            return F.lit(False)
        v = nan_to_null(c, dtype).cast("double")
        return v.isNotNull() & (F.abs((v - F.lit(mean)) / F.lit(std)) >= F.lit(float(spec.arg("threshold", 3))))
    return None


def zscore_stats(df: DataFrame, specs: list[Spec]) -> dict:
    """Mean and sample deviation per z-score spec, from one fused aggregate."""
    zs = [s for s in specs if s.rule == "expect_column_value_z_scores_to_be_less_than"]
    if not zs:
        return {}
    aggs = []
    for i, s in enumerate(zs):
        v = nan_to_null(_col(s.column_name), df.schema[s.column_name].dataType).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {s.spec_id: (row[f"m{i}"], row[f"s{i}"]) for i, s in enumerate(zs)}


@dataclass
class Outcome:
    """The verdict of one spec (one per quantile for quantile specs)."""
    spec: Spec
    status: str                 # ok | missing_table | missing_column | unknown_rule | error
    passed: bool = False
    failed_rows: int | None = None
    observed: float | None = None
    observed_text: str | None = None
    distinct_values: int | None = None
    p: float | None = None
    quantile_passed: bool | None = None
    failure_type: str | None = None
    message: str | None = None
    detail: object = None       # reusable intermediate result, e.g. the order breaks


def _sum_expr(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegralType):
        return F.sum(v.cast("decimal(38,0)")).cast("double")
    return F.sum(v.cast("double"))


def evaluate(tables: dict[str, DataFrame], specs: list[Spec], sets: ValueSets,
             expected: DataFrame | None = None) -> list[Outcome]:
    """Evaluate every spec; one fused aggregate per table plus jobs for the rest."""
    from tidemark.operators import distributions

    out: list[Outcome] = []
    by_table: dict[str, list[Spec]] = {}
    for s in specs:
        if s.rule not in catalog.BY_ID:
            out.append(Outcome(s, "unknown_rule", failure_type="Unknown", message=f"Unknown rule {s.rule}"))
            continue
        if s.table_name not in tables:
            out.append(Outcome(s, "missing_table", failure_type="Error",
                               message=f"Table {s.table_name} does not exist"))
            continue
        if s.fault:
            out.append(Outcome(s, "error", failure_type="Error", message=s.fault))
            continue
        df = tables[s.table_name]
        if s.column_name not in df.columns:
            if s.rule == "expect_column_to_exist":
                out.append(Outcome(s, "ok", passed=False, failure_type="Schema",
                                   message=f"Column {s.column_name} does not exist"))
            else:
                out.append(Outcome(s, "missing_column", failure_type="Error",
                                   message=f"Column {s.column_name} does not exist"))
            continue
        by_table.setdefault(s.table_name, []).append(s)

    jobs = []  # independent Spark jobs; each returns a list of outcomes
    for tname, tspecs in by_table.items():
        df = tables[tname]
        fused_specs, rest = [], []
        for s in tspecs:
            if s.rule == "expect_column_to_exist":
                out.append(Outcome(s, "ok", passed=True))
            elif s.rule == "expect_column_values_to_be_in_type_list" and s.arg("mode", "schema") != "values":
                types = [t.lower() for t in (s.arg("types") or catalog.DEFAULT_TYPE_LIST)]
                actual = type_name(df.schema[s.column_name].dataType)
                ok = actual in types or (actual == "integer" and "int" in types)
                out.append(Outcome(s, "ok", passed=ok, observed_text=actual,
                                   failure_type=None if ok else "TypeMismatch"))
            elif _fusable(s, df, sets):
                fused_specs.append(s)
            else:
                rest.append(s)
        if fused_specs:
            jobs.append(lambda df=df, fs=fused_specs: _evaluate_fused(df, fs, sets))
        counted: dict[str, list[Spec]] = {}
        for s in [s for s in rest if s.rule in COUNTING_RULES]:
            counted.setdefault(s.column_name, []).append(s)
        for ss in counted.values():
            jobs.append(lambda df=df, ss=ss: _evaluate_counts(df, ss))
        for s in [s for s in rest if s.rule not in COUNTING_RULES]:
            jobs.append(lambda df=df, s=s: _guarded(df, s, sets, expected, distributions))
    # Independent jobs run concurrently; Spark interleaves their tasks on idle cores.
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        for result in pool.map(lambda job: job(), jobs):
            out.extend(result)
    order = {id(s): i for i, s in enumerate(specs)}
    out.sort(key=lambda o: order.get(id(o.spec), 0))
    return out


def _fusable(s: Spec, df: DataFrame, sets: ValueSets) -> bool:
    if s.rule in ROW_RULES or s.rule == "expect_column_values_to_be_in_type_list":
        if s.rule == "expect_column_value_z_scores_to_be_less_than":
            return False
        try:
            return row_failure(s, df, sets) is not None
        except Exception:  # malformed arguments: evaluated alone, reported as an Error row
            return False
    return s.rule in ("expect_column_min_to_be_between", "expect_column_max_to_be_between",
                      "expect_column_mean_to_be_between", "expect_column_sum_to_be_between",
                      "expect_column_stdev_to_be_between")


def fused_aggregate(df: DataFrame, specs: list[Spec], sets: ValueSets) -> tuple[DataFrame, list]:
    """The ONE aggregate evaluating all simple row predicates and plain aggregates of a table.

    Returns the (lazy) one-row DataFrame and the (spec, kind) of each column a<i>.
    """
    fused = []
    for s in specs:
        dtype = df.schema[s.column_name].dataType
        c = _col(s.column_name)
        v = nan_to_null(c, dtype)
        r = s.rule
        pred = row_failure(s, df, sets) if r in ROW_RULES or r == "expect_column_values_to_be_in_type_list" else None
        if pred is not None:
            fused.append((s, "failed", F.count_if(pred)))
        elif r == "expect_column_min_to_be_between":
            fused.append((s, "obs", F.min(v).cast("double")))
        elif r == "expect_column_max_to_be_between":
            fused.append((s, "obs", F.max(v).cast("double")))
        elif r == "expect_column_mean_to_be_between":
            fused.append((s, "obs", F.avg(v.cast("double"))))
        elif r == "expect_column_sum_to_be_between":
            fused.append((s, "obs", _sum_expr(v, dtype)))
        elif r == "expect_column_stdev_to_be_between":
            fused.append((s, "obs", F.stddev_samp(v.cast("double"))))
    agg = df.agg(*[a.alias(f"a{i}") for i, (_, _, a) in enumerate(fused)])
    return agg, [(s, key) for s, key, _ in fused]


def _evaluate_fused(df: DataFrame, specs: list[Spec], sets: ValueSets) -> list[Outcome]:
    """All simple row predicates and plain aggregates of one table in ONE aggregate."""
    agg, keys = fused_aggregate(df, specs, sets)
    try:
        row = agg.first()
    except Exception as exc:  # a failing fused aggregate: retry each check alone
        if len(keys) == 1:
            return [Outcome(keys[0][0], "error", failure_type="Error", message=str(exc))]
        return [o for s, _ in keys for o in _evaluate_fused(df, [s], sets)]
    out = []
    for i, (s, key) in enumerate(keys):
        val = row[f"a{i}"]
        if key == "failed":
            n = int(val)
            out.append(Outcome(s, "ok", passed=n == 0, failed_rows=n, failure_type=None if n == 0 else "RowLevel"))
        else:
            obs = None if val is None else float(val)
            ok = within(obs, s.arg("lo"), s.arg("hi"))
            out.append(Outcome(s, "ok", passed=ok, observed=obs, failure_type=None if ok else "Aggregate"))
    return out


def _evaluate_counts(df: DataFrame, specs: list[Spec]) -> list[Outcome]:
    """All checks of one column that need its distinct values, from one grouping."""
    name = specs[0].column_name
    v = nan_to_null(_col(name), df.schema[name].dataType)
    try:
        row = df.groupBy(v.alias("v")).count().agg(
            F.count("v").alias("distinct"), F.sum("count").alias("rows"),
            F.sum(F.when(F.col("v").isNotNull() & (F.col("count") > 1), F.col("count"))).alias("repeated")).first()
    except Exception as exc:  # e.g. a type that cannot be grouped
        return [Outcome(s, "error", failure_type="Error", message=str(exc)) for s in specs]
    out = []
    for s in specs:
        if s.rule == "expect_column_values_to_be_unique":
            n = int(row["repeated"] or 0)
            out.append(Outcome(s, "ok", passed=n == 0, failed_rows=n, distinct_values=int(row["distinct"]), failure_type=None if n == 0 else "RowLevel"))
        else:
            share = row["distinct"] / row["rows"] if row["rows"] else None
            ok = within(share, s.arg("lo"), s.arg("hi"))
            out.append(Outcome(s, "ok", passed=ok, observed=share, failure_type=None if ok else "Aggregate"))
    return out


def _guarded(df, s, sets, expected, distributions) -> list[Outcome]:
    try:
        return _evaluate_alone(df, s, sets, expected, distributions)
    except Exception as exc:  # one failing spec does not stop the others
        return [Outcome(s, "error", failure_type="Error", message=str(exc))]


def _evaluate_alone(df: DataFrame, s: Spec, sets: ValueSets, expected, distributions) -> list[Outcome]:
    dtype = df.schema[s.column_name].dataType
    c = _col(s.column_name)
    r = s.rule
    if r in ("expect_column_value_lengths_to_be_between", "expect_column_values_to_match_regex",
             "expect_column_values_to_not_match_regex", "expect_column_values_to_be_dateutil_parseable",
             "expect_column_values_to_be_between", "expect_column_values_to_not_be_null",
             "expect_column_values_to_be_in_type_list"):
        n = int(df.agg(F.count_if(row_failure(s, df, sets))).first()[0])
        return [Outcome(s, "ok", passed=n == 0, failed_rows=n, failure_type=None if n == 0 else "RowLevel")]
    if r in ("expect_column_values_to_be_in_set", "expect_column_distinct_values_to_be_in_set"):
        s_val = c if isinstance(dtype, T.StringType) else value_text(c, dtype)
        vals = df.select(s_val.alias("_v")).filter(F.col("_v").isNotNull())
        n = vals.join(sets.frame(s.arg("value_set")), F.col("_v") == F.col("_approved"), "left_anti").count()
        return [Outcome(s, "ok", passed=n == 0, failed_rows=n, failure_type=None if n == 0 else "RowLevel")]
    if r in ("expect_column_values_to_be_increasing", "expect_column_values_to_be_decreasing"):
        inc = r.endswith("increasing")
        order_by = list(s.arg("order_by") or [])
        part = list(s.arg("partition_by") or [])
        missing_cols = [x for x in order_by + part if x not in df.columns]
        if missing_cols:
            raise ValueError(f"Column {missing_cols[0]} does not exist")
        breaks = ordering.order_breaks(df, s.column_name, order_by, part, inc)
        n = breaks.count()
        return [Outcome(s, "ok", passed=n == 0, failed_rows=int(n), failure_type=None if n == 0 else "RowLevel",
                        detail=breaks)]
    if r == "expect_column_most_common_value_to_be_in_set":
        v = value_text(nan_to_null(c, dtype), dtype)
        counts = df.select(v.alias("v")).filter(F.col("v").isNotNull()).groupBy("v").count()
        row = counts.agg(F.min(F.struct((-F.col("count")).alias("k"), F.col("v"))).alias("m")).first()
        mode = None if row["m"] is None else row["m"]["v"]
        approved = sets.inline(s.arg("value_set"))
        if approved is None:
            ok = mode is not None and sets.frame(s.arg("value_set")).filter(F.col("_approved") == mode).limit(1).count() > 0
        else:
            ok = mode is not None and mode in approved
        return [Outcome(s, "ok", passed=ok, observed_text=mode, failure_type=None if ok else "Aggregate")]
    if r == "expect_column_quantile_values_to_be_between":
        qs = s.arg("quantiles") or []
        values = clean_numbers(df, s.column_name)
        n = values.count()
        if s.arg("exact", True) is False:
            obs = approx_quantiles(values, [float(q[0]) for q in qs])
        else:
            obs = interpolated_quantiles(values, "v", [float(q[0]) for q in qs], n)
        res = []
        for q in qs:
            p = float(q[0])
            lo, hi = (q[1] if len(q) > 1 else None), (q[2] if len(q) > 2 else None)
            res.append((p, obs.get(p), within(obs.get(p), lo, hi)))
        all_ok = bool(res) and all(x[2] for x in res)
        return [Outcome(s, "ok", passed=all_ok, observed=o, p=p, quantile_passed=ok,
                        failure_type=None if all_ok else "Aggregate") for p, o, ok in res]
    if r == "expect_column_kl_divergence_to_be_less_than":
        obs = distributions.kl_divergence(df, s.column_name, distributions.expected_for(expected, s.table_name, s.column_name))
        ok = obs is not None and obs < float(s.arg("threshold", 0))
        return [Outcome(s, "ok", passed=ok, observed=obs, failure_type=None if ok else "Aggregate")]
    if r == "expect_column_bootstrapped_ks_test_p_value_to_be_greater_than":
        res = distributions.bootstrap_ks(df, s.column_name,
                                         distributions.expected_for(expected, s.table_name, s.column_name),
                                         replicates=int(s.arg("replicates", 200)), seed=int(s.arg("seed", 42)))
        pv = res["p_value"]
        ok = pv is not None and pv > float(s.arg("threshold", 0.05))
        return [Outcome(s, "ok", passed=ok, observed=pv, failure_type=None if ok else "Aggregate")]
    if r == "expect_column_value_z_scores_to_be_less_than":
        pred = row_failure(s, df, sets, zscore_stats(df, [s]))
        n = int(df.agg(F.count_if(pred)).first()[0])
        return [Outcome(s, "ok", passed=n == 0, failed_rows=n, failure_type=None if n == 0 else "RowLevel")]
    raise ValueError(f"rule {r} cannot be evaluated on column {s.column_name}")


def approx_quantiles(values: DataFrame, ps: list[float], accuracy: int = 10_000) -> dict[float, float | None]:
    """Quantiles from a mergeable sketch: rank error at most n / accuracy."""
    if not ps:
        return {}
    row = values.agg(F.percentile_approx("v", ps, accuracy).alias("q")).first()
    q = row["q"]
    return {p: (None if q is None else float(q[i])) for i, p in enumerate(ps)}


OUTCOME_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("failed_rows", T.LongType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("observed_text", T.StringType()),
    T.StructField("distinct_values", T.LongType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("quantile_passed", T.BooleanType()),
    T.StructField("failure_type", T.StringType()),
    T.StructField("message", T.StringType()),
])


def outcomes_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """The verdicts as a DataFrame, one row per spec (per quantile for quantile specs)."""
    rows = [(o.spec.spec_id, o.spec.table_name, o.spec.column_name, o.spec.rule, o.status,
             bool(o.passed), o.failed_rows, o.observed, o.observed_text, o.distinct_values, o.p,
             o.quantile_passed, o.failure_type, o.message) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)
