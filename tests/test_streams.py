"""Streamed scan checks and rule alerts equal the same work on the whole table."""

import tempfile

from tidemark.operators.rules import Spec, ValueSets
from tidemark.streaming import scan_checks


def scans(spark):
    rows = [(1, "DE01", 4.0), (2, "de01", None), (3, None, 9.5), (3, None, 9.5), (4, "XX99", float("nan")), (5, "FR01", 12.0)]
    return spark.createDataFrame(rows, "scan_id long, depot_code string, temperature_c double")


def run_stream(spark, df, build):
    source, sink, cp = (tempfile.mkdtemp(prefix=p) for p in ("scans-", "sink-", "cp-"))
    half = df.filter("scan_id <= 3")
    rest = df.filter("scan_id > 3")
    for part in (half, rest):  # two arrival waves, the stream restarted between them
        part.write.mode("append").parquet(source)
        stream = scan_checks.scan_stream(spark, source, df.schema)
        scan_checks.start_to_parquet(build(stream), sink, cp).awaitTermination()
    return spark.read.parquet(sink)


def test_scan_checks_stream_equals_batch(spark):
    df = scans(spark)
    sets = ValueSets(spark.createDataFrame([("depot", "DE01"), ("depot", "FR01"), ("depot", None)], "set_name string, value string"))
    specs = [Spec(1, "tracking_scans", "depot_code", "expect_column_values_to_be_in_set", {"value_set": "depot"}),
             Spec(2, "tracking_scans", "temperature_c", "expect_column_values_to_be_between", {"lo": None, "hi": 10})]
    batch = sorted(map(tuple, scan_checks.scan_row_failures(df, specs, sets).collect()))
    streamed = sorted(map(tuple, run_stream(spark, df, lambda s: scan_checks.scan_row_failures(s, specs, sets))
                          .select("spec_id", "scan_id", "rule").collect()))
    assert streamed == batch == [(1, 2, "expect_column_values_to_be_in_set"), (1, 4, "expect_column_values_to_be_in_set"),
                                 (2, 5, "expect_column_values_to_be_between")]
