"""Exact quantiles of columns of any size, without gathering a column in one task.

Spark's exact ``percentile`` keeps every value of a group in one buffer.  Here
values are counted by bucket in one grouping, and the bucket that holds a wanted
rank is divided further until it holds a single value.  The first buckets are
powers of two, so widely spread values need no more rounds than even ones; the
later ones divide a range evenly.  A round is one column-pruned scan with partial
aggregation, and only bucket counts reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def kth_values(values: DataFrame, col: str, ranks: list[int]) -> dict[int, float]:
    """The values at 0-based ``ranks`` of column ``col`` sorted ascending.

    ``values`` must hold only non-NULL, non-NaN numbers; ranks must be valid.
    """
    found = kth_values_of_many(values.select(F.lit(0).alias("c"), F.col(col).cast("double").alias("v")), {0: ranks})
    return {k: value for (_, k), value in found.items()}


def kth_values_of_many(data: DataFrame, ranks: dict[int, list[int]]) -> dict[tuple[int, int], float]:
    """As ``kth_values`` for many columns at once: ``data`` holds (c, v), the number of a column and one of its values.

    All columns share each round, so the number of scans doesn't grow with them.
    """
    v = F.col("v")
    # Zero and both infinities have buckets of their own.
    power = F.when(v == 0, 0).when(F.abs(v) == math.inf, F.signum(v) * 5000).otherwise(F.signum(v) * (F.floor(F.log2(F.abs(v))) + 1100)).cast("long")
    result: dict[tuple[int, int], float] = {}
    # Each open part: its column, the ranks in it, its bounds, and the number of values below it.
    parts = [(c, sorted(set(wanted)), None, None, 0) for c, wanted in ranks.items() if wanted]
    while parts:
        part, bucket = F.lit(None).cast("int"), F.lit(None).cast("long")
        for i, (c, _, lo, hi, _) in enumerate(parts):
            inside = (F.col("c") == c) & (F.lit(True) if lo is None else v.between(lo, hi))
            place = power if lo is None else F.least(F.floor((v - lo) / (hi - lo) * BUCKETS), F.lit(BUCKETS - 1)).cast("long")
            part, bucket = F.when(inside, i).otherwise(part), F.when(inside, place).otherwise(bucket)
        counts: dict[int, list] = {}
        for row in (data.select("v", part.alias("part"), bucket.alias("bucket")).filter("part IS NOT NULL")
                    .groupBy("part", "bucket").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                    .orderBy("part", "bucket").collect()):
            counts.setdefault(row["part"], []).append(row)
        narrower = []
        for i, (c, wanted, _, _, below) in enumerate(parts):
            for row in counts.get(i, ()):
                here = [k for k in wanted if below <= k < below + row["n"]]
                if here and row["lo"] == row["hi"]:
                    result.update(dict.fromkeys(((c, k) for k in here), row["lo"]))
                elif here:
                    narrower.append((c, here, row["lo"], row["hi"], below))
                below += row["n"]
        parts = narrower
    return result


def interpolated_quantiles(values: DataFrame, col: str, ps: list[float], n: int) -> dict[float, float | None]:
    """Linear interpolation at 0-based position p (n - 1), for each p."""
    if n <= 0:
        return {p: None for p in ps}
    need = set()
    pos = {}
    for p in ps:
        x = p * (n - 1)
        lo = int(math.floor(x))
        hi = min(lo + 1, n - 1)
        pos[p] = (x, lo, hi)
        need.update((lo, hi))
    vals = kth_values(values, col, sorted(need))
    out = {}
    for p, (x, lo, hi) in pos.items():
        a, b = vals[lo], vals[hi]
        out[p] = a if a == b or x == lo else a + (b - a) * (x - lo)
    return out


def clean_numbers(df: DataFrame, col: str) -> DataFrame:
    """The non-NULL, non-NaN values of a numeric column as doubles in column ``v``."""
    v = F.col(f"`{col}`").cast("double")
    return df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
