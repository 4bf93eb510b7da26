"""Finds stretches of text that repeat with a period, such as a sentence written fifty times over.

For periods from Q to 2Q a document is laid out in overlapping tiles of 5Q words with a boundary every Q words, and
so for each doubling of Q.  A tile is solved alone: Z-functions from its boundary, forwards and backwards, tell how
far each period goes on.  That gives fragments, cut off at the tiles' edges; they are shuffled by document and period
and neighbours are joined, as two fragments that share a full period belong together.

Tiles where the words behind the boundary do not come again within the octave hold no such stretch and are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.word_hashes import U, mix

LEAST, TIMES = 24, 3  # words of the shortest run, and periods that it holds at least
FIRST = 8  # periods below this are found with the first octave
BATCH_WORDS = 1 << 19
SPACE, PART = re.compile(rb"[ \t-\r]"), 1 << 20  # long texts are split into words in parts of so many bytes
FOUND = "array<struct<start:bigint,length:bigint,period:bigint>>"


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal the words from the beginning on."""
    n = len(words)
    z = [0] * n
    z[:1] = [n]
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve_tile(words: list[int], boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of each stretch around the boundary whose smallest period is in the octave, as far as the tile goes.

    A stretch counts if it goes on for ``octave`` words beyond the first period behind the boundary.
    """
    ahead = z_function(words[boundary:])
    lowest = 1 if octave == FIRST else octave
    periods = [q for q in range(lowest, min(2 * octave, len(ahead))) if ahead[q] >= octave]
    if not periods:
        return
    back = None
    reach, i = 0, 1  # how far periods of up to an octave go that are smaller than the one looked at
    for q in periods:
        while i <= octave and i < q:
            reach = max(reach, i + ahead[i])
            i += 1
        if reach >= q + octave:  # the stretch has a smaller period, which another tile or octave reports
            continue
        if back is None:
            before = words[:boundary][::-1]
            back = z_function(before + [None] + words[:boundary + 2 * octave][::-1])
            top = len(before) + 1 + min(2 * octave, len(words) - boundary)
        yield q, boundary - back[top - q], boundary + q + ahead[q]


def find_fragments(ids: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) over word numbers of several texts, parted by numbers that come once; ``longest`` is the most words of one text."""
    octave = FIRST
    blocks = mix(ids.astype(np.int64).view(U))
    for width in (1, 2, 4):  # a hash of the FIRST words from each place on
        blocks = mix(blocks[:-width] * U(3) + blocks[width:]) if len(blocks) > width else blocks[:0]
    while len(blocks) and 3 * octave <= max(longest, LEAST):
        padded = np.zeros(-(-len(blocks) // octave + 1) * octave + octave, U)
        padded[:len(blocks)] = blocks
        rows = padded[:len(padded) // octave * octave].reshape(-1, octave)
        again = (rows[1:] == rows[:-1, :1]).any(1)
        if octave == FIRST:
            again |= (rows[:-1, 1:] == rows[:-1, :1]).any(1)
        for boundary in (np.flatnonzero(again) * octave).tolist():
            if boundary < len(blocks):
                lo = max(0, boundary - octave)
                for q, start, end in solve_tile(ids[lo:boundary + 4 * octave].tolist(), boundary - lo, octave):
                    yield q, lo + start, lo + end
        blocks = mix(blocks[:-octave] * U(3) + blocks[octave:]) if len(blocks) > octave else blocks[:0]
        octave *= 2


def _words(text: bytes) -> Iterator[tuple[bytes, pa.Array]]:
    """A text's words joined by one space, and as an array, in parts of bounded size."""
    at = 0
    while at < len(text):
        gap = SPACE.search(text, at + PART)
        to = gap.start() if gap else len(text)
        words = text[at:to].split()
        if words:
            yield b" ".join(words), pa.array(words, pa.binary())
        at = to


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each text's words, joined by one space, their number and the fragments found."""
    for batch in batches:
        texts, at = batch.column(1), 0
        while at < batch.num_rows:
            plain, parts, starts, total = [], [], [], 0
            while at + len(plain) < batch.num_rows and (not plain or total < BATCH_WORDS):
                text = texts[at + len(plain)]
                found = list(_words(text.as_buffer().to_pybytes())) if text.is_valid else []
                plain.append(b" ".join(joined for joined, _ in found))
                starts.append(total)
                parts += [words for _, words in found] + [pa.nulls(1, pa.binary())]
                total += sum(len(words) for _, words in found) + 1
            # Equal words get equal numbers; the null after each text gets a number of its own.
            ids = pa.concat_arrays(parts).dictionary_encode().indices.fill_null(-1).to_numpy().copy()
            starts = np.array(starts)
            ends = np.append(starts[1:], total) - 1
            ids[ends] = -1 - np.arange(len(ends))
            found = [[] for _ in plain]
            for q, start, end in find_fragments(ids, int((ends - starts).max())):
                text = int(np.searchsorted(starts, start, "right")) - 1
                found[text].append({"period": q, "start": start - int(starts[text]), "end": end - int(starts[text])})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(plain)), pa.array(ends - starts, pa.int64()), pa.array(plain, pa.binary()).cast(pa.string()),
                 pa.array(found, pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])))], names=["id", "n_words", "words", "fragments"])
            at += len(plain)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops what runs repeat: all of their words but the first period's."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column(1), batch.column(2)):
            raw = np.frombuffer(text.as_buffer(), np.uint8)
            gaps = np.flatnonzero(raw == 32)
            begins, ends = np.append(0, gaps + 1), np.append(gaps, len(raw))
            edges = np.zeros(len(begins) + 1, np.int64)
            for run in runs.as_py():
                edges[run["start"] + run["period"]] += 1
                edges[run["start"] + run["length"]] -= 1
            kept = np.diff(np.concatenate([[0], np.cumsum(edges[:-1]) == 0, [0]]).astype(np.int8))
            spans = zip(begins[np.flatnonzero(kept == 1)], ends[np.flatnonzero(kept == -1) - 1])
            out.append(b" ".join(raw[lo:hi].tobytes() for lo, hi in spans))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary()).cast(pa.string())], names=["row", "collapsed"])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for each row of ``docs``; runs is an array of (start, length, period) by start and period.

    Words are parted by ASCII white space and numbered from 0.  A run is a stretch of words with smallest period q, as long as
    it goes, of at least 24 words and three periods.  ``collapsed`` is the text, its words joined by one space, without the words
    that a run holds after its first period.  Null and empty texts have no words.  Ids may be null or repeated; rows stay apart.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        _scan, f"id {kind}, n_words bigint, words string, fragments array<struct<period:bigint,start:bigint,end:bigint>>")
    texts = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned-texts")
    pieces = texts.select("row", F.inline("fragments"))
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    so_far = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") + F.col("period") > so_far).cast("int"), F.lit(1))
    stretches = (pieces.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("row", "period", "stretch").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
                 .filter(F.col("length") >= F.greatest(F.lit(LEAST), TIMES * F.col("period"))))
    runs = stored(stretches.groupBy("row").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))), lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
        .cast(FOUND).alias("runs")), "runs")
    marked = texts.filter(F.size("fragments") > 0).join(runs.hint("merge"), "row", "left")
    shorter = stored(marked.filter("runs IS NOT NULL").select("row", "words", "runs").mapInArrow(_collapse, "row bigint, collapsed string"), "collapsed")
    none = F.array().cast(FOUND)
    plain = texts.filter(F.size("fragments") == 0).select("id", "n_words", none.alias("runs"), F.col("words").alias("collapsed"))
    return plain.unionByName(marked.join(shorter.hint("merge"), "row", "left").select("id", "n_words", F.coalesce("runs", none).alias("runs"),
                                                                         F.coalesce("collapsed", "words").alias("collapsed")))
