"""Continuous landing-folder ingestion with Structured Streaming.

The folder is read as a file stream (``binaryFile``, paths and sizes only),
so the stream's checkpoint remembers which files were seen.  Each
micro-batch loads its files with the same readers as the batch loader and
appends each file's records to its bronze table as one committed unit
(``run_id=<file token>``).  A replayed batch after a restart finds those
units already committed and adds nothing, so every file is loaded exactly
once.  The first file to claim a table name owns it; a later file with the
same table name fails and adds nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import SMALL_JOBS, run_concurrently
from tidemark.sources.lake import Lake
from tidemark.sources.landing import AUDIT_SCHEMA, considered, error_text, read_file, table_for

STREAM_AUDIT = ("metadata", "stream_ingest_audit")


def _file_token(path: str, size: int, mtime: int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{path}|{size}|{mtime}").hex


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def load_batch(spark: SparkSession, lake: Lake, files: list[dict], batch_id: int) -> None:
    """Load one micro-batch of landing files (bounded by the stream's files per trigger)."""
    mine, audit = [], []
    for f in sorted(files, key=lambda x: (x["mtime"], x["name"])):  # in order of arrival, which settles who owns a table
        name = f["name"]
        if not considered(name):
            continue
        table = table_for(name)
        owner_rel = f"bronze/_owners/{table}.json"
        owner = lake.read_marker(owner_rel)
        if owner is None:
            lake.write_marker(owner_rel, {"file": name})
            owner = {"file": name}
        if owner["file"] == name:
            mine.append(f)
        else:
            audit.append((name, f"bronze.{table}", "Failed", 0, f"table bronze.{table} already loaded from {owner['file']}",
                          _now(), _now()))

    def load(f: dict) -> tuple:
        name, table, start = f["name"], table_for(f["name"]), _now()
        try:
            df = read_file(spark, f["path"], name, f["size"])
            token = _file_token(f["path"], f["size"], f["mtime"])
            seen = Observation(f"file-{token[:12]}-{batch_id}")
            if lake.commit_run(df.observe(seen, F.count(F.lit(1)).alias("rows")), "bronze", table, token):
                records = int(seen.get.get("rows", 0))
            else:  # a replayed batch: the file's rows are already in
                records = lake.spark.read.format(lake.fmt).load(f"{lake.path('bronze', table)}/run_id={token}").count()
            return (name, f"bronze.{table}", "Success", int(records), "", start, _now())
        except Exception as exc:  # one bad file does not stop the batch
            return (name, f"bronze.{table}", "Failed", 0, error_text(exc), start, _now())

    audit += run_concurrently([lambda f=f: load(f) for f in mine], SMALL_JOBS)
    if audit:
        lake.commit_run(spark.createDataFrame(audit, AUDIT_SCHEMA).coalesce(1), *STREAM_AUDIT, f"batch-{batch_id}")


def start_landing_stream(spark: SparkSession, folder: str, lake: Lake, checkpoint: str,
                         files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream over ``folder``; restart it with the same checkpoint."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (spark.readStream.format("binaryFile").schema(schema).option("maxFilesPerTrigger", files_per_trigger)
             .load(folder).select("path", "length", "modificationTime"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.collect()  # file metadata only, at most files_per_trigger rows
        listed = [{"path": r["path"], "name": r["path"].rsplit("/", 1)[-1], "size": int(r["length"]),
                   "mtime": int(r["modificationTime"].timestamp() * 1000)} for r in rows]
        load_batch(spark, lake, listed, batch_id)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_bronze_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Records loaded per bronze table across all committed files."""
    rows = run_concurrently([lambda t=t: (f"bronze.{t}", lake.read_history("bronze", t).count())
                             for t in lake.list_tables("bronze") if lake.runs("bronze", t)], SMALL_JOBS)
    return spark.createDataFrame(rows, "table_name string, rows long")
