import collections
import os
import zlib

import numpy as np
from tidemark.llm import packing, sharding


def test_windows_hold_the_target_mixture(spark, vocabularies):
    rows = [(i, "word " * (50 + i % 300), "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    window = 1 << 15
    tokens = packing.pack(docs, window=window, shares={"a": 2, "b": 1, "c": 1}).collect()
    source = {i: s for i, _, s in rows}
    for w in range(6):  # source a is still there in these windows
        count = collections.Counter()
        for r in tokens:
            if r.sequence_id // 16 == w:
                count[source[r.doc_id]] += r.length
        assert abs(count["a"] / window - 0.5) < 0.05 and abs(count["b"] / window - 0.25) < 0.05


def test_rows_of_one_id_are_scattered(spark):
    df = spark.range(4000).selectExpr("IF(id % 3 = 0, NULL, 7L) AS doc_id", "repeat('x', 500) AS text", "id AS own")
    rows = sharding.shuffle_into_shards(df, 4, bucket_bytes=50_000).collect()
    assert sorted(r.own for r in rows) == list(range(4000))
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(1000)) for k in range(4))
    assert all(400 < sum(r.own < 2000 for r in rows if r.shard == k) < 600 for k in range(4))
