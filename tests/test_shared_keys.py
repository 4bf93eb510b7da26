import hashlib

from tidemark.operators.references import shared_keys


def brute_force(tables):
    found = {}
    for name, df in tables.items():
        for f in df.schema.fields:
            if f.dataType.simpleString() in ("string", "bigint"):
                found[name, f.name, f.dataType.simpleString()] = {r[0] for r in df.select(f"`{f.name}`").collect()} - {None}
    out = set()
    for (t, c, kind), values in found.items():
        for (kt, kc, key_kind), keys in found.items():
            if kc == tables[kt].columns[0] and kind == key_kind and (t, c) != (kt, kc) and values & keys:
                out.add((t, c, kt, kc, len(values), len(values & keys), len(values & keys) / len(values)))
    return out


def test_columns_are_compared_in_one_grouping(spark):
    long_text = "x" * 500
    digest = hashlib.sha256(long_text.encode()).hexdigest()
    wide = spark.createDataFrame([tuple(str(i + j) for i in range(70)) for j in range(3)] + [tuple([None] * 70)], [f"c {i}" for i in range(70)])
    tables = {
        "wide": wide,
        "texts": spark.createDataFrame([(long_text, 1, "5"), (digest, 2, ""), ("#" + digest, None, None)], "note string, n long, ref string"),
        "notes": spark.createDataFrame([(long_text, 3), ("", 1), ("", 1), (None, 2)], "body string, n long"),
        "numbers": spark.createDataFrame([(1, "1"), (2, "x"), (2, "x")], "id long, code string"),
    }
    found = shared_keys(tables)
    assert {tuple(r) for r in found.collect()} == brute_force(tables)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()  # a join would hold all values twice, sorted


def test_tables_without_comparable_columns(spark):
    assert shared_keys({"t": spark.createDataFrame([(1.5,)], "x double")}).collect() == []
    assert shared_keys({"t": spark.createDataFrame([(1.5, "a")], "x double, s string")}).collect() == []
