import hashlib
import re

import pytest
from tidemark.llm import components


def exact_groups(texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def near_groups(texts, percent=75):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def as_dict(df):
    rows = [tuple(r) for r in df.collect()]
    out = {r[0]: r[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 3), (3, 5), (9, 9), (250, 4)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    want = {i: 100 for i in range(100, 161)} | {i: 4 for i in range(200, 260)} | {7: 4, 4: 4, 3: 3, 5: 3}
    assert found == want
