"""Reads CSV files of any size in many tasks, also when quoted fields hold line breaks.

A task that begins in the middle of a file can't tell from the text alone whether it stands inside quotes.  So a first
pass counts the quotes in each block of the file.  Their running sum says how each block begins: after an odd number of
quotes, inside them.  The second pass puts lines together to records.  What a block's end cuts off is joined
with what the next blocks begin with.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = "path string, block bigint, number bigint, cut boolean, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def _joiner(quoted: dict[tuple[str, int], bool]):
    """Joins lines to records.  Pieces that a block's edge cuts off are marked; number 0 goes on with a record of an earlier block."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, number, inside = None, [], 0, False
        for batch in batches:
            out = []
            for path, block, line in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, block) != now:
                    if held:
                        out.append((*now, number, True, "\n".join(held)))
                    now, held, inside = (path, block), [], quoted[path, block]
                    number = 0 if inside else 1
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    out.append((*now, number, number == 0, "\n".join(held)))
                    held, number = [], number + 1
            if out:
                yield _table(out)
        if held:
            yield _table([(*now, number, True, "\n".join(held))])
    return join


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["path", "block", "number", "cut", "text"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(path, block, number, text): the records of CSV files, as written.  A file's header has block 0 and number 1."""
    lines = _lines(spark, path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = lines.groupBy("path", "block").agg(F.sum(quotes).alias("n")).select("path", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("quoted"))
    quoted = {(r["path"], r["block"]): r["quoted"] for r in starts.collect()}  # one row for each block that a task reads
    pieces = lines.mapInArrow(_joiner(quoted), PIECES)
    order = Window.partitionBy("path").orderBy("block", "number")
    # Of a cut record, the piece that opens it has a number above 0; later blocks go on with it.
    opened = F.last(F.when(F.col("number") > 0, F.struct("block", "number")), ignorenulls=True).over(order)
    mended = (pieces.filter("cut").withColumn("record", opened).groupBy("path", "record")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "number", "text"))), lambda p: p["text"]), "\n").alias("text")))
    return pieces.filter("NOT cut").select("path", "block", "number", "text").unionByName(mended.select("path", "record.block", "record.number", "text"))


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of CSV files with a header, read by as many tasks as Spark splits the files into.

    Fields follow ``schema`` by their order; without one, the header names the columns and all are text.  Quotes inside quotes are
    doubled.  An empty field is NULL, and an empty string if it stands in quotes.  A field that doesn't fit its type is an error.
    """
    records = read_records(spark, path)
    head = (F.col("block") == 0) & (F.col("number") == 1)
    ends = F.regexp_replace("text", r"\r\z", "")  # of files whose lines end with a carriage return, too
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": uuid.uuid4().hex, "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    if schema is None:
        header = records.filter(head).select(ends.alias("text")).first()
        names = next(csv.reader([header["text"]])) if header else []
        schema = T.StructType([T.StructField(n.strip('"'), T.StringType()) for n in names])
    return records.filter(~head & (F.col("text") != "")).select(F.from_csv(ends, _ddl(schema), options).alias("r")).select("r.*")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
