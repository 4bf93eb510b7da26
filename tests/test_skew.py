"""Results stay exact when one key, value or group of copies holds a third of all rows."""

import collections
import math
import random

from tidemark.operators import ordering, profile, references, rules
from tidemark.operators.rules import Spec, ValueSets


def hot_rows(n=9000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:  # a third of the rows are exact copies of one hub scan
            rows.append((1, "DE01", 5, 10.0))
        else:
            rows.append((rnd.randint(2, 400), rnd.choice(["DE01", "FR01", "fr01 ", None, "XX99"]),
                         rnd.randint(0, 30), rnd.choice([None, rnd.random() * 20])))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "shipment_id long, depot string, seq int, temp double").repartition(6)


def test_unique_and_counts_under_a_hot_value(spark):
    rows = hot_rows()
    df = frame(spark, rows)
    out = rules.evaluate({"t": df}, [Spec(1, "t", "depot", "expect_column_values_to_be_unique")], ValueSets(None))[0]
    counts = collections.Counter(r[1] for r in rows if r[1] is not None)
    assert out.failed_rows == sum(c for c in counts.values() if c > 1)
    assert out.distinct_values == len(counts)
    stats = {r["column_name"]: r for r in profile.column_stats({"t": df}).collect()}
    assert stats["depot"]["nulls"] == sum(1 for r in rows if r[1] is None)
    assert stats["depot"]["distinct"] == len(counts)


def test_order_breaks_with_a_hot_partition(spark):
    rows = hot_rows()
    df = frame(spark, rows)
    want = 0
    groups = collections.defaultdict(list)
    for p, _, o, v in rows:
        if v is not None:
            groups[p].append((o, v))
    for items in groups.values():
        items.sort()
        want += sum(1 for a, b in zip(items, items[1:]) if b[1] < a[1])
    got = ordering.count_order_breaks(df, "temp", ["seq"], ["shipment_id"], True).first()[0]
    assert got == want


def test_orphans_with_a_hot_value(spark):
    rows = hot_rows()
    df = frame(spark, rows)
    master = spark.createDataFrame([("DE01",), ("FR01",)], "depot_code string")
    got = {r["value"]: r["rows"] for r in references.orphan_values(df, "depot", master, "depot_code").collect()}
    want = collections.Counter(r[1] for r in rows if r[1] not in (None, "DE01", "FR01"))
    assert got == dict(want)


def test_sample_size_with_a_hot_group_of_copies(spark):
    rows = hot_rows(30000)
    df = frame(spark, rows)
    n = profile.dynamic_sample(df, 0.01, 10_000, 42).count()
    e = 0.01 * 30000
    assert abs(n - e) <= 3 * math.sqrt(e) + 1
