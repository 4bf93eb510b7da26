"""The command-line runner writes a job's result to a folder."""

import tempfile

from tidemark.__main__ import JOBS, main


def test_cli_writes_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/not_null"
    main(["check_not_null", sf001, out, "--format", "json"])
    rows = spark.read.json(out).collect()
    assert {r["spec_id"] for r in rows} == {r["spec_id"] for r in JOBS["check_not_null"](spark, sf001).collect()}
