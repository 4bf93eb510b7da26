"""Large CSV files are read alike however they are split; the texts are made up for the test."""

import random

import pytest

from tidemark.sources.large_csv import read_large_csv


def write(path, rows, end="\n"):
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
    path.write_bytes((end.join(["id,text,other", *(",".join(map(quote, r)) for r in rows)]) + end).encode())


@pytest.mark.parametrize("split", ["128m", "97b"])
def test_no_record_is_lost_split_or_merged(spark, tmp_path, split):
    r = random.Random(9)
    parts = ["\n", "\r", "\r\n", '"', '""', ",", "\\", " ", "é", "id,text,other\n", '1,"x",2\n', "word"]
    rows = [(i, r.choice([None, "", "".join(r.choice(parts) for _ in range(r.randint(0, 12)))]), r.choice([None, 7])) for i in range(150)]
    rows.append((150, "line\n" * 100, None))  # over many blocks
    write(tmp_path / "one.csv", rows)
    write(tmp_path / "two.csv", [(-1, "other", 1)], end="\r\n")
    (tmp_path / "empty.csv").write_text("")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = read_large_csv(spark, str(tmp_path), spark.createDataFrame([], "id bigint, text string, other int").schema)
        assert sorted(map(tuple, found.collect())) == sorted([*rows, (-1, "other", 1)])
        assert read_large_csv(spark, str(tmp_path / "two.csv")).collect() == [("-1", "other", "1")]
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_a_value_of_another_type_is_an_error(spark, tmp_path):
    write(tmp_path / "bad.csv", [("x", "y", 1)])
    with pytest.raises(Exception):
        read_large_csv(spark, str(tmp_path), spark.createDataFrame([], "id bigint, text string, other int").schema).collect()
