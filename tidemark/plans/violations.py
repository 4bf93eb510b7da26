"""Follows violations of user rules from run to run: which are new, still open or resolved.

Each run adds one snapshot of the open violations to a stored history.  The next run reads that snapshot and only the
rows loaded since, as a shipment that was not loaded again keeps its verdict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.gold import applicable, load_user_rules, rule_on
from tidemark.session import fresh_folder, read_table
from tidemark.sources.lake import Lake

SNAPSHOTS = ("gold", "rule_violations")
RULE_LIST = "array<bigint>"


def _run_id(run_at: dt.datetime) -> str:
    return run_at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def _at(run_id: str):
    return F.lit(f"{run_id[:4]}-{run_id[4:6]}-{run_id[6:8]} {run_id[9:11]}:{run_id[11:13]}:{run_id[13:15]}+00:00").cast("timestamp")


def _snapshot(lake: Lake, run_id: str) -> DataFrame:
    return lake.spark.read.format(lake.fmt).load(f"{lake.path(*SNAPSHOTS)}/run_id={run_id}")


def judgeable(df: DataFrame, rules: list[dict]) -> list[dict]:
    """The rules that name columns, only ones of ``df``, and that can be evaluated."""
    found = []
    for rule, _, _ in applicable(rules, {"": df}):
        try:
            df.select(rule_on(rule, df)[0]).schema  # resolve without running
            found.append(rule)
        except Exception:  # such a rule has no verdict on any row
            continue
    return found


def track_run(lake: Lake, df: DataFrame, rules: list[dict], run_at: dt.datetime, key: str = "shipment_id", loaded: str = "loaded_at") -> bool:
    """Add the run at ``run_at`` to the history, unless it stands there already.

    A run sees rows loaded before it, and of each key those loaded last; the key is open if any of these is bad.  After a
    change of rules, all rows are judged anew.
    """
    run, done = _run_id(run_at), lake.runs(*SNAPSHOTS)
    if run in done:
        return False
    last = max((r for r in done if r < run), default=None)
    rules = judgeable(df, rules)
    used = {str(r["rule_id"]): r["spec"] for r in rules}
    seen = df.filter(F.col(loaded) < _at(run))
    if last and lake.read_marker(f"gold/_violation_rules/{last}.json") == used:
        seen = seen.filter(F.col(loaded) >= _at(last))
    # The largest of 2 * time + badness tells whether any of the rows loaded last is bad.
    verdicts = [F.max(F.unix_micros(loaded) * 2 + F.coalesce(rule_on(r, df)[0], F.lit(False)).cast("long")) for r in rules]
    judged = seen.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("rows"), *(v.alias(f"v{i}") for i, v in enumerate(verdicts)))
    bad = [F.when(F.pmod(F.col(f"v{i}"), F.lit(2)) == 1, F.lit(r["rule_id"]).cast("long")) for i, r in enumerate(rules)]
    judged = judged.select("key", F.array_compact(F.array(*bad)).cast(RULE_LIST).alias("bad"))
    none = F.array().cast(RULE_LIST)
    if last:
        before = _snapshot(lake, last).filter(F.size("open") > 0).select(F.col("key").alias("key_before"), F.col("open").alias("open_before"))
        both = judged.join(before, F.col("key").eqNullSafe(F.col("key_before")), "full")
    else:
        both = judged.withColumns({"key_before": F.col("key"), "open_before": none})
    now, then = F.coalesce("bad", "open_before"), F.coalesce("open_before", none)
    snapshot = both.select(_at(run).alias("run_at"), F.coalesce("key", "key_before").alias("key"), now.alias("open"),
                           F.array_except(now, then).alias("opened"), F.array_except(then, now).alias("resolved"))
    lake.write_marker(f"gold/_violation_rules/{run}.json", used)
    return lake.commit_run(snapshot.filter((F.size("open") > 0) | (F.size("resolved") > 0)), *SNAPSHOTS, run)


def violation_counts(lake: Lake, rules: list[dict]) -> DataFrame:
    """Open, opened and resolved keys per rule and run of the history."""
    spark, runs = lake.spark, lake.runs(*SNAPSHOTS)
    grid = spark.createDataFrame([(int(r["rule_id"]), run) for r in rules for run in runs], "rule_id long, run string")
    at = F.to_timestamp(F.concat(F.regexp_replace("run", r"^(....)(..)(..)T(..)(..)(..)Z$", "$1-$2-$3 $4:$5:$6"), F.lit("+00:00")))
    grid = grid.select("rule_id", at.alias("run_at"))
    kinds = {"open_shipments": "open", "opened": "opened", "resolved": "resolved"}
    if not runs:
        return grid.select("*", *(F.lit(0).cast("long").alias(k) for k in kinds))
    mark = lambda column, kind: F.transform(column, lambda r: F.struct(r.alias("rule_id"), F.lit(kind).alias("kind")))
    marks = F.flatten(F.array(*(mark(c, k) for k, c in kinds.items())))
    counts = lake.read_history(*SNAPSHOTS).select("run_at", F.inline(marks)).groupBy("run_at", "rule_id").agg(
        *(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    return grid.join(counts, ["rule_id", "run_at"], "left").select("rule_id", "run_at", *(F.coalesce(k, F.lit(0)).alias(k) for k in kinds))


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Midnights UTC that begin a month, from the first after ``first`` to the first after ``last``."""
    month, end = first.year * 12 + first.month, last.year * 12 + last.month
    return [dt.datetime(m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in range(month, end + 1)]


def track_rule_violations(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Run the user rules on shipments at the start of every month that the loads span."""
    lake = lake or Lake(spark, fresh_folder(spark, "violations"))
    df = read_table(spark, data_dir, "shipments")
    rules = judgeable(df, load_user_rules(read_table(spark, data_dir, "user_rules")))
    micros = df.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    if micros[0] is not None:
        for run_at in month_starts(*(dt.datetime.fromtimestamp(m // 1_000_000, dt.timezone.utc) for m in micros)):
            track_run(lake, df, rules, run_at)
    return violation_counts(lake, rules)
