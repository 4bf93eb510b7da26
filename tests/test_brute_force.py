"""Jobs without reference SQL against plain-Python implementations of their rules."""

import json

import pyarrow.parquet as pq
import pytest

from tidemark.plans import profiling, silver


def py_email(s):
    if s is None:
        return None
    t = s.strip().lower()
    if t.count("@") != 1 or any(ch.isspace() for ch in t):
        return None
    local, dom = t.split("@")
    if not local or not any(dom[i] == "." and 0 < i < len(dom) - 1 for i in range(len(dom))):
        return None
    return t


def py_phone(s):
    if s is None:
        return None
    t = s.lstrip()
    digits = "".join(ch for ch in t if ch.isdigit() and ch.isascii())
    plus = t.startswith("+")
    if not plus and digits.startswith("00"):
        digits, plus = digits[2:], True
    return ("+" if plus else "") + digits if digits else None


def py_reply(task, text):
    if text is None:
        return ("none", None, None)
    starts = [p for p in (text.find("{"), text.find("[")) if p >= 0]
    end = max(text.rfind("}"), text.rfind("]"))
    if not starts or end < min(starts):
        return ("none", None, None)
    try:
        value = json.loads(text[min(starts): end + 1])
    except ValueError:
        return ("malformed", None, None)
    recs = value if isinstance(value, list) else [value]
    closed = {"roles": ("label", {"primary_key", "pii", "timestamp", "measure", "category"}),
              "anomaly": ("severity", {"Low", "Medium", "High"})}
    bad = 0
    if task in closed:
        field, allowed = closed[task]
        bad = sum(1 for x in recs if not (isinstance(x, dict) and x.get(field) in allowed))
    return ("parsed", len(recs) if isinstance(value, list) else 1, bad)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_clean_contact(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/shipments.parquet", columns=["shipment_id", "consignee_email", "consignee_phone"]).to_pylist()
    want = sorted(((r["shipment_id"], py_email(r["consignee_email"]), py_phone(r["consignee_phone"])) for r in rows), key=repr)
    got = sorted((tuple(r) for r in silver.clean_contact_job(spark, data_dir).collect()), key=repr)
    assert got == want


def test_clean_text(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/accounts.parquet", columns=["account_id", "company_name"]).to_pylist()
    want = sorted(((r["account_id"], None if r["company_name"] is None else " ".join(r["company_name"].split())) for r in rows), key=repr)
    got = sorted((tuple(r) for r in silver.clean_text_job(spark, data_dir).collect()), key=repr)
    assert got == want


def test_extract_json_replies(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/model_replies.parquet").to_pylist()
    want = {r["reply_id"]: py_reply(r["task"], r["text"]) for r in rows}
    got = {r["reply_id"]: (r["outcome"], r["items"], r["bad_labels"]) for r in profiling.extract_json_replies(spark, data_dir).collect()}
    assert got == want


def test_clean_category(spark, data_dir):
    import collections
    rows = pq.read_table(f"{data_dir}/shipments.parquet", columns=["shipment_id", "service_level"]).to_pylist()
    groups = collections.defaultdict(collections.Counter)
    for r in rows:
        v = r["service_level"]
        if v is not None:
            groups[" ".join(v.split()).upper()][v] += 1
    form = {g: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for g, c in groups.items()}
    want = sorted(((r["shipment_id"], None if r["service_level"] is None else form[" ".join(r["service_level"].split()).upper()])
                   for r in rows), key=repr)
    got = sorted((tuple(r) for r in silver.clean_category_job(spark, data_dir).collect()), key=repr)
    assert got == want


def test_column_stats_counts(spark, data_dir):
    import math
    for table in ("shipments", "accounts", "depots"):
        t = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        got = {r["column_name"]: r for r in profiling.column_stats(spark, data_dir).collect() if r["table_name"] == table}
        for col in got:
            vals = [r[col] for r in t if r[col] is not None and not (isinstance(r[col], float) and math.isnan(r[col]))]
            assert got[col]["count"] == len(vals), (table, col)
            assert got[col]["nulls"] == len(t) - len(vals), (table, col)
            assert got[col]["distinct"] == len({v + 0.0 if isinstance(v, float) else v for v in vals}), (table, col)


def test_increasing_scan_times(spark, data_dir):
    import collections
    from tidemark.plans import validation
    rows = pq.read_table(f"{data_dir}/tracking_scans.parquet", columns=["shipment_id", "scan_seq", "scan_ts"]).to_pylist()
    parts = collections.defaultdict(list)
    for r in rows:
        if r["scan_ts"] is not None:
            parts[r["shipment_id"]].append((r["scan_seq"] is not None, r["scan_seq"] or 0, r["scan_ts"]))
    want = 0
    for items in parts.values():
        items.sort()
        want += sum(1 for a, b in zip(items, items[1:]) if b[2] < a[2])
    got = [r["failed_rows"] for r in validation.check_increasing(spark, data_dir).collect() if r["column_name"] == "scan_ts"]
    assert got == [want]


def py_rule(node, row):
    """Three-valued evaluation of a structured rule on one row: True, False or None."""
    import math
    if "and" in node:
        vals = [py_rule(n, row) for n in node["and"]]
        return False if False in vals else (None if None in vals else True)
    if "or" in node:
        vals = [py_rule(n, row) for n in node["or"]]
        return True if True in vals else (None if None in vals else False)
    if "not" in node:
        v = py_rule(node["not"], row)
        return None if v is None else not v
    v = row[node["col"]]
    if isinstance(v, float) and math.isnan(v):
        v = None
    op = node["op"]
    if op == "is_null":
        return v is None
    if op == "is_not_null":
        return v is not None
    if op == "is_null_or_empty":
        return v is None or v == ""
    if v is None:
        return None
    c = node["value"]
    if op == "=":
        return v == c
    if op == "<":
        return v < c
    if op == ">":
        return v > c
    if op == "in":
        return v in [x for x in c if x is not None]
    raise ValueError(op)


def test_approximate_answers_stay_within_their_error(spark, data_dir):
    import bisect
    import math
    from tidemark.plans import validation
    weights = sorted(r["weight_kg"] for r in pq.read_table(f"{data_dir}/shipments.parquet", columns=["weight_kg"]).to_pylist()
                     if r["weight_kg"] is not None and not math.isnan(r["weight_kg"]))
    n = len(weights)
    for r in validation.check_quantiles_approx(spark, data_dir).collect():
        lo, hi = bisect.bisect_left(weights, r["observed"]), bisect.bisect_right(weights, r["observed"]) - 1
        assert lo <= hi, "observed is one of the values"
        target = r["p"] * (n - 1)
        assert min(abs(k - target) for k in (lo, hi, min(max(round(target), lo), hi))) <= 0.01 * n
    exact = {r["spec_id"]: r["observed"] for r in validation.check_unique_share(spark, data_dir).collect()}
    for r in validation.check_unique_share_approx(spark, data_dir).collect():
        if exact[r["spec_id"]] is not None:
            assert abs(r["observed"] - exact[r["spec_id"]]) <= 0.05 * exact[r["spec_id"]]


def test_shared_keys_against_sets(spark, odd_dir):
    """Every pair of a column and a key column that share values, counted with Python sets."""
    from tidemark.plans import profiling
    from tidemark.session import BRONZE_TABLES, read_table
    columns, keys = {}, {}
    for t in BRONZE_TABLES:
        df = read_table(spark, odd_dir, t)
        rows = df.collect()
        for f in df.schema.fields:
            if f.dataType.simpleString() in ("string", "bigint"):
                columns[t, f.name] = {r[f.name] for r in rows} - {None}
        keys[t, df.columns[0]] = columns[t, df.columns[0]]
    want = {(*c, *k): (len(v), len(v & w)) for c, v in columns.items() for k, w in keys.items() if c != k and v & w}
    assert {tuple(r)[:4]: tuple(r)[4:6] for r in profiling.discover_references(spark, odd_dir).collect()} == want


def test_reply_freshness_against_a_loop(spark, odd_dir):
    from tidemark.operators.replies import extract_json_replies
    from tidemark.plans import profiling
    from tidemark.session import read_table
    asked = read_table(spark, odd_dir, "model_replies")
    good = {r.reply_id for r in extract_json_replies(asked).collect() if r.outcome == "parsed"}
    last, loads = {}, {}
    for r in asked.collect():
        times = last.setdefault((r.table_name, r.task), [])
        if r.reply_id in good:
            times.append(r.requested_at)
    for r in read_table(spark, odd_dir, "load_log").collect():
        if r.status == "Success" and r.ended_at:
            loads[r.table_name] = max(r.ended_at, loads.get(r.table_name, r.ended_at))
    want = {k: (max(v, default=None), loads.get(k[0]), k[0] in loads and (not v or max(v) < loads[k[0]])) for k, v in last.items()}
    assert {(r.table_name, r.task): (r.last_reply_at, r.last_load_at, r.stale) for r in profiling.model_reply_freshness(spark, odd_dir).collect()} == want


def test_catalogue_lists_every_rule(spark, odd_dir):
    from tidemark.plans import profiling
    from tidemark.session import read_table
    rows = profiling.rule_catalog(spark, odd_dir).collect()
    specs = [r.rule for r in read_table(spark, odd_dir, "check_specs").collect() if r.enabled]
    assert len(rows) == 24 and all(r.enabled_specs == specs.count(r.rule) for r in rows)
