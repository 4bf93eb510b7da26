"""Packs documents into fixed-length token sequences with a controlled mixture of sources.

Each source is a queue of documents in seeded random order.  Deficit
round-robin serves the queues: in every window a source earns a quantum of
tokens, its share of the window, and sends slices while its saved-up deficit
covers them.  What it could not send is carried into the next windows.  As a
queue earns the same quantum in each window, the slice that ends at token ``e``
of its queue leaves in window ``ceil(e / quantum)``.  That closed form needs only
running sums, so windows and deficits cross partitions without one task that
walks through the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import running_starts, stored
from tidemark.llm.word_ids import encoder

BLOCKS = 4096  # parts of one source's queue; each part is summed on its own


def tokenize(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """(doc_id, source, ids, n): packed token ids of every text, closed by ``end_id``.  A null text is empty."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        width, end = np.dtype(words.dtype).itemsize, np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [words.encode(t.as_py() or b"") + end for t in texts.slice(at, 512)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(ids, pa.binary()),
                     pa.array([len(x) // width for x in ids], pa.int64())], names=["doc_id", "source", "ids", "n"])

    return rows.mapInArrow(encode, f"doc_id {kind}, source string, ids binary, n bigint")


def place_slices(tokens: DataFrame, length: int, window: int, shares: Mapping[str, float] | None) -> DataFrame:
    """(row, start, n, position): where each slice of a document lies in the one stream of all windows."""
    queue = (tokens.select("row", F.coalesce("source", F.lit("")).alias("source"), "n", "turn")
             .withColumn("part", F.pmod("turn", F.lit(BLOCKS))))
    parts = queue.groupBy("source", "part").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"),
                         F.sum("n").over(Window.partitionBy("source")).alias("queue_tokens"))
    total = F.lit(tokens.agg(F.sum("n")).first()[0] or 1)
    share = F.col("queue_tokens") / total
    if shares:
        weight = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        share = F.coalesce(F.try_element_at(weight, "source") / float(sum(shares.values())), share)
    inside = Window.partitionBy("source", "part").orderBy("turn", "n", "row").rowsBetween(Window.unboundedPreceding, -1)
    slices = (queue.withColumn("_in", F.coalesce(F.sum("n").over(inside), F.lit(0)))
              .join(parts, ["source", "part"])
              .withColumn("quantum", F.greatest(F.lit(1), F.ceil(share * window)))
              .select("row", "source", "quantum", (F.col("_in") + F.col("ahead")).alias("queued"), F.col("n").alias("doc_n"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(length).cast("long"))).alias("start"))
              .withColumn("n", F.least(F.lit(length), F.col("doc_n") - F.col("start")))
              .withColumn("queued", F.col("queued") + F.col("start"))
              .withColumn("window", F.ceil((F.col("queued") + F.col("n")) / F.col("quantum"))))
    slices = stored(slices.select("row", "source", "queued", "start", "n", "window"), "slices")
    starts = running_starts(slices.groupBy("window").agg(F.sum("n").alias("n")), "window", "n")
    served = Window.partitionBy("window").orderBy("source", "queued", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (slices.withColumn("_w", F.coalesce(F.sum("n").over(served), F.lit(0)))
            .join(starts.withColumnRenamed("start", "_s"), "window")
            .select("row", "start", "n", (F.col("_s") + F.col("_w")).alias("position")))


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = 2048, end_id: int = 1, window: int = 1 << 18,
         shares: Mapping[str, float] | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """Packs every token of every document into sequences of ``length`` tokens.

    ``shares`` gives target proportions by source; sources it does not name,
    and all sources without it, aim at their own share of the corpus.  When a
    queue runs dry, later windows hold what the others send.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids (little-endian 32-bit token ids), doc_tokens, sequence_id,
    offset.  Only the last sequence can be short.  A null or empty text is one
    piece that holds ``end_id`` alone; a null source is a queue of its own;
    rows with null or repeated ids are documents of their own.  An empty table
    gives no rows.  Other columns are not read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The turn in the queue also depends on the tokens, as many rows may share an id.
    tokens = stored(tokenize(docs, path, end_id, id_col, text_col, source_col).withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "ids"))
                    .withColumn("row", F.monotonically_increasing_id()), "tokens")
    places = (place_slices(tokens, length, window, shares).groupBy("row")
              .agg(F.collect_list(F.struct("start", "n", "position")).alias("slices")))
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(path).dtype
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = {n: [] for n in names}
                for doc, ids, slices in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    ids = np.frombuffer(ids, dtype)
                    for start, n, position in pieces(slices, length):
                        for name, x in zip(names, (doc, start, n, ids[start:start + n].astype("<u4").tobytes(), len(ids),
                                                   position // length, position % length)):
                            out[name].append(x)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["doc_id"], batch.schema.field(0).type), pa.array(out["start"], pa.int64()),
                     pa.array(out["length"], pa.int64()), pa.array(out["ids"], pa.binary()),
                     *(pa.array(out[n], pa.int64()) for n in names[4:])], names=names)

    # Both sides grow with the corpus, so neither may be broadcast, however small an estimate makes it look.
    return (tokens.select("row", "doc_id", "ids").join(places.hint("merge"), "row").select("doc_id", "ids", "slices")
            .mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint"))


def pieces(slices: list[dict], length: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, position) of a document's pieces: neighbouring slices joined, then cut where a sequence ends."""
    runs: list[list[int]] = []
    for s in sorted(slices, key=lambda s: s["start"]):
        if runs and runs[-1][2] + runs[-1][1] == s["position"]:
            runs[-1][1] += s["n"]
        else:
            runs.append([s["start"], s["n"], s["position"]])
    for start, n, position in runs:
        while n:
            here = min(n, length - position % length)
            yield start, here, position
            start, n, position = start + here, n - here, position + here
