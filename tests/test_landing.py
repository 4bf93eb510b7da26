"""Landing-folder ingestion over hand-built files, odd ones included."""

import os
import tempfile

from tidemark.sources.lake import Lake


def build_folder(spark) -> str:
    folder = tempfile.mkdtemp(prefix="landing-test-")
    # Made up for the test, including a deliberately broken Parquet file and an empty CSV.
    files = {
        "deliveries.csv": 'id,ref,note\n1,LX1,"a, b"\n2,LX2,"multi\nline"\n',
        "returns.json": '[\n {"id": 1, "nested": {"a": 1}},\n {"id": 2}\n]\n',
        "returns_lines.json": '{"id": 1}\n{"id": 2}\n{"id": 3}\n',
        "header_only.csv": "id,ref\n",
        "empty.csv": "",
        "readme.txt": "not data\n",
        "_staging.csv": "id\n1\n",
        "Tolls.CSV": "id\n1\n",
        "fuel.csv": "id\n1\n",
        "fuel.json": '[{"id": 1}]',
        "broken.parquet": "PAR1 this is not a parquet file",
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    spark.range(4).withColumnRenamed("id", "route_id").coalesce(1).write.parquet(os.path.join(folder, "_tmp_routes"))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_routes")) if f.endswith(".parquet")][0]
    os.link(os.path.join(folder, "_tmp_routes", part), os.path.join(folder, "Routes.parquet"))
    return folder


def test_landing_stream_loads_each_file_once_across_restarts(spark):
    from tidemark.streaming import landing_stream
    folder = tempfile.mkdtemp(prefix="landing-stream-test-")
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    checkpoint = tempfile.mkdtemp(prefix="checkpoint-test-")

    def arrive(name, body):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)

    def run():
        landing_stream.start_landing_stream(spark, folder, lake, checkpoint, files_per_trigger=1).awaitTermination()
        return {r["table_name"]: r["rows"] for r in landing_stream.streamed_bronze_counts(spark, lake).collect()}

    arrive("a.csv", "id\n1\n2\n")
    arrive("b.json", '{"id": 1}\n')
    assert run() == {"bronze.a": 2, "bronze.b": 1}
    assert run() == {"bronze.a": 2, "bronze.b": 1}  # a restart with nothing new adds nothing
    arrive("c.csv", "id\n5\n")
    arrive("a.json", '[{"id": 9}]')  # a later file claiming an existing table adds nothing
    assert run() == {"bronze.a": 2, "bronze.b": 1, "bronze.c": 1}
