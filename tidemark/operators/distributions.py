"""Distribution checks against an expected distribution.

The expected distribution is a small table: categories with weights, or
numeric bins ``[lo, hi)`` with weights.  Observed frequencies are computed
with distributed aggregates; only per-category or per-bin totals meet the
expected table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import nan_to_null


def expected_for(expected: DataFrame | None, table: str, column: str) -> DataFrame | None:
    if expected is None:
        return None
    return expected.filter((F.col("table_name") == table) & (F.col("column_name") == column))


def kl_divergence(df: DataFrame, column: str, expected: DataFrame | None) -> float | None:
    """KL(p || q), natural log, over the column's non-NULL values.

    p is each distinct value's share of the non-NULL rows; q its expected
    weight.  +Infinity when an observed value has weight 0 or no expected row;
    NULL when the column has no non-NULL value.
    """
    dtype = df.schema[column].dataType
    v = nan_to_null(F.col(f"`{column}`"), dtype).cast("string")
    counts = df.select(v.alias("category")).filter(F.col("category").isNotNull()).groupBy("category").count()
    if expected is None:
        q = counts.sparkSession.createDataFrame([], "category string, q double")
    else:
        q = (expected.filter(F.col("category").isNotNull())
             .groupBy("category").agg(F.sum("weight").alias("q")))
    joined = counts.join(q, "category", "left")
    row = joined.agg(
        F.sum("count").alias("t"),
        F.sum(F.when(F.col("q") > 0, F.col("count") * F.log(F.col("count") / F.col("q")))).alias("s"),
        F.count_if(F.col("q").isNull() | (F.col("q") <= 0)).alias("z"),
    ).first()
    t = row["t"]
    if not t:
        return None
    if row["z"]:
        return math.inf
    return float(row["s"]) / float(t) - math.log(float(t))


def _bins(expected: DataFrame) -> list[tuple[float, float, float]]:
    rows = (expected.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull())
            .select("lo", "hi", "weight").orderBy("lo").collect())
    return [(float(r["lo"]), float(r["hi"]), float(r["weight"])) for r in rows]


def ks_statistic(df: DataFrame, column: str, expected: DataFrame) -> dict:
    """The largest gap between observed and expected cumulative shares at bin edges."""
    bins = _bins(expected)
    v = nan_to_null(F.col(f"`{column}`"), df.schema[column].dataType).cast("double")
    edges = sorted({b[0] for b in bins} | {b[1] for b in bins})
    aggs = [F.count(v).alias("n")] + [F.count_if(v < F.lit(e)).alias(f"e{i}") for i, e in enumerate(edges)]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    total_w = sum(b[2] for b in bins) or 1.0
    exp_cdf = [sum(b[2] for b in bins if b[1] <= e) / total_w for e in edges]
    if n == 0:
        return {"n": 0, "d": None, "edges": edges, "exp_cdf": exp_cdf, "weights": [b[2] / total_w for b in bins]}
    obs_cdf = [row[f"e{i}"] / n for i in range(len(edges))]
    d = max(abs(a - b) for a, b in zip(obs_cdf, exp_cdf)) if edges else 0.0
    return {"n": n, "d": d, "edges": edges, "exp_cdf": exp_cdf, "weights": [b[2] / total_w for b in bins]}


def bootstrap_ks(df: DataFrame, column: str, expected: DataFrame | None, replicates: int = 200,
                 seed: int = 42) -> dict:
    """A bootstrapped Kolmogorov-Smirnov p-value for the column against binned weights.

    The statistic D is the largest gap between observed and expected
    cumulative shares at the bin edges.  Under the hypothesis that the data
    follow the expected weights, each replicate draws n values' bin counts
    from the multinomial distribution of the weights and measures the same
    gap; the p-value is (1 + replicates with a gap >= D) / (1 + replicates).
    Replicates are spread over tasks; each is seeded by (seed, replicate), so
    the p-value is repeatable.
    """
    spark = df.sparkSession
    if expected is None:
        return {"n": 0, "d": None, "p_value": None}
    st = ks_statistic(df, column, expected)
    if st["d"] is None:
        return {"n": 0, "d": None, "p_value": None}
    n, d, weights, exp_cdf = st["n"], st["d"], st["weights"], st["exp_cdf"]
    edges = st["edges"]
    bins = _bins(expected)
    # Cumulative share at each edge = bins whose upper edge is at or below it.
    upto = [[j for j, b in enumerate(bins) if b[1] <= e] for e in edges]

    def replicate_gaps(batches):
        for pdf in batches:
            gaps = []
            for r in pdf["id"].tolist():
                rng = np.random.default_rng([int(seed), int(r)])
                counts = rng.multinomial(n, weights)
                cdf = [counts[idx].sum() / n if idx else 0.0 for idx in upto]
                gaps.append(max(abs(a - b) for a, b in zip(cdf, exp_cdf)))
            yield pd.DataFrame({"id": pdf["id"], "gap": gaps})

    parts = max(1, min(replicates // 50, int(spark.conf.get("spark.sql.shuffle.partitions", "8"))))
    reps = spark.range(0, replicates, numPartitions=parts).mapInPandas(replicate_gaps, "id long, gap double")
    hits = reps.agg(F.count_if(F.col("gap") >= F.lit(d - 1e-12)).alias("k")).first()["k"]
    return {"n": n, "d": d, "p_value": (1 + int(hits)) / (1 + replicates)}
