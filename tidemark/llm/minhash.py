"""Near-duplicate groups by b-bit MinHash, confirmed on full shingle sets.

Every document's word shingles give 128 minima.  Groups of four minima are band keys;
documents that share one are candidates.  Of each minimum only the low four bits are
kept, packed into eight 64-bit words.  Counting equal groups of bits, corrected for those that
agree by chance, estimates the similarity of a pair and settles most candidates without their texts.
Pairs that may reach the threshold are decided on their full sets.

A large group of near copies is not compared pair by pair.  Documents with equal
sets stand for each other.  In every band, members are first compared with one leader;
what that links is one component already.  Where a band still holds several components, random members of
them are compared first, which joins nearly all that belong together.  In the end all pairs that share a
band but lie in different components are compared, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored, with_row_key
from tidemark.llm.word_hashes import U, mix, shingles, texts_in_parts

HASHES, ROWS, BITS = 128, 4, 4  # a pair at similarity 0.75 shares no band once in 190,000 cases
BANDS, WORDS = HASHES // ROWS, HASHES * BITS // 64
TURNS = 1  # comparisons of single members between components, before all their members are compared
MARGIN = 0.22  # over five standard deviations of the estimate
FINE_HASHES, FINE_MARGIN = 4096, 0.05  # one bit each, for documents that are compared across components
FIRST_HASHES, FIRST_MARGIN = 1024, 0.1  # the part of them that is looked at first
_FACTORS = (mix(np.arange(1, FINE_HASHES + 1, dtype=U)) >> U(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(10_001, 10_001 + FINE_HASHES, dtype=U)).astype(np.uint32)


def minima(values: np.ndarray, counts: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """Per text (with a count above 0) the minimum of its shingles under each of the first ``hashes`` functions."""
    starts = np.cumsum(counts) - counts
    small = (values >> U(32)).astype(np.uint32)
    out = np.empty((len(starts), hashes), np.uint32)
    turned = np.empty_like(small)
    for i in range(hashes):
        np.multiply(small, _FACTORS[i], out=turned)
        turned ^= _SHIFTS[i]
        out[:, i] = np.minimum.reduceat(turned, starts)
    return out


def packed(mins: np.ndarray, bits: int) -> np.ndarray:
    """The low ``bits`` of every minimum, packed into signed 64-bit integers."""
    low, per = mix(mins.astype(U)) & U((1 << bits) - 1), 64 // bits
    return (low.reshape(len(mins), -1, per) << (np.arange(per, dtype=U) * U(bits))).sum(axis=2, dtype=U).view(np.int64)


def band_keys(mins: np.ndarray) -> np.ndarray:
    """One key per text and band, as signed 64-bit integers."""
    rows = mins.reshape(-1, BANDS, ROWS).astype(U)
    key = np.tile(np.arange(BANDS, dtype=U), (len(mins), 1))
    for i in range(ROWS):
        key = mix(key * U(31) + rows[:, :, i])
    return key.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, set_key, bits, bands) per document with words; ``set_key`` is equal for equal sets."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, many, hashes, counts in texts_in_parts(batch.column(1)):
                values, per = shingles(hashes, counts, size)
                full = np.flatnonzero(per)
                if not len(full):
                    continue
                owner = np.repeat(np.arange(len(full)), per[full])
                order = np.lexsort((values, owner)) if len(full) > 1 else np.argsort(values)
                values, owner = values[order], owner[order]
                new = np.ones(len(values), bool)
                new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
                values, n = values[new], np.bincount(owner[new], minlength=len(full))
                starts = np.cumsum(n) - n
                mins = minima(values, n)
                sums = [np.add.reduceat(x, starts).view(np.int64) for x in (values, mix(values ^ U(0x5DEECE66D)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, many).take(pa.array(full)), pa.array(n), _lists(np.stack(sums, 1)), _lists(packed(mins, BITS)), _lists(band_keys(mins))],
                    names=["id", "n", "set_key", "bits", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        work, f"id {kind}, n bigint, set_key array<bigint>, bits array<bigint>, bands array<bigint>")


def estimate(a: str, b: str, hashes: int = HASHES, bits: int = BITS) -> Column:
    """Similarity estimated from two packed signatures, corrected for those that agree by chance.  ``bits`` is 1 or 4."""
    lowest = F.lit(0x1111111111111111)  # one bit for each group of four
    differ = F.lit(0)
    for i in range(hashes * bits // 64):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        if bits == 4:
            x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
            x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(lowest)
        differ = differ + F.bit_count(x)
    chance = 1 / (1 << bits)
    return (1 - differ / hashes - chance) / (1 - chance)


def fine_estimate(a: str, b: str) -> Column:
    """Similarity estimated from all ``FINE_HASHES`` bits; slower than ``estimate``, so it comes after it."""
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return 1 - 2 * F.aggregate(differing, F.lit(0), lambda total, x: total + x) / FINE_HASHES


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, members): each document's distinct shingle hashes in order, packed as 64-bit integers."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, many, hashes, counts in texts_in_parts(batch.column(1)):
                values, per = shingles(hashes, counts, size)
                sets = [np.unique(x).tobytes() for x in np.split(values, np.cumsum(per)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, many), pa.array(sets, pa.binary())], names=["id", "members"])

    return docs.select("id", "text").mapInArrow(work, f"id {docs.schema['id'].dataType.simpleString()}, members binary")


def fine_signatures(sets: DataFrame) -> DataFrame:
    """(id, n, bits): signatures of ``FINE_HASHES`` minima from full sets."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                values = [np.frombuffer(x.as_py(), U) for x in part.column(1)]
                n = np.array([len(v) for v in values])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), _lists(packed(minima(np.concatenate(values), n, FINE_HASHES), 1))], names=["id", "n", "bits"])

    return sets.mapInArrow(work, f"id {sets.schema['id'].dataType.simpleString()}, n bigint, bits array<bigint>")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b and other columns) whose full sets reach ``percent`` of similarity."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("_ma")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("_mb")), "b").select("_ma", "_mb", *pairs.columns))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column(0), batch.column(1)):
                x, y = np.frombuffer(x.as_py(), U), np.frombuffer(y.as_py(), U)
                if len(x) > len(y):
                    x, y = y, x
                shared = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
                near.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(batch.schema.names[2:]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(work, pairs.schema)


def _still_mixed(rows: DataFrame) -> DataFrame:
    """The rows (band, component, ...) of bands that hold several components."""
    bands = rows.groupBy("band").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi")).filter("_lo != _hi")
    return rows.join(bands.select("band"), "band", "left_semi")


def _one_by_component(rows: DataFrame, turn: int) -> DataFrame:
    """(a, b, component_a, component_b): in each band, a random member of the largest component with one of each other."""
    member = F.struct(F.xxhash64(F.lit(turn), "band", "id").alias("_draw"), "id")
    drawn = rows.groupBy("band", "component").agg(F.count("*").alias("size"), F.min(member)["id"].alias("id"))
    largest = drawn.groupBy("band").agg(F.max(F.struct("size", "component", "id")).alias("_top"))
    return (drawn.join(largest, "band").filter(F.col("component") != F.col("_top.component"))
            .select(F.col("_top.id").alias("a"), F.col("id").alias("b"), F.col("_top.component").alias("component_a"),
                    F.col("component").alias("component_b")).distinct())


def _merged(rows: DataFrame, merge: DataFrame) -> DataFrame:
    """``rows`` with components replaced by those they were merged into."""
    into = merge.select(F.col("node").alias("component"), F.col("component").alias("_into"))
    return rows.join(into, "component", "left").withColumn("component", F.coalesce("_into", "component")).drop("_into")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: its id, n_shingles, component_id and kept.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A document's set holds
    its distinct runs of ``size`` words; with fewer words, the whole sequence.  Documents whose sets reach
    ``percent`` of similarity are linked; ``component_id`` is the smallest id a document
    reaches over links, and that document is kept.  Null texts and texts without words have an
    empty set and are linked with nothing.  Null ids come after all others, and of rows with one id
    and text one is kept, unless they have no words.  Extra columns are not read; an empty table gives no rows.
    """
    keyed = with_row_key(docs.select(id_col, text_col), id_col)
    return group_keyed(keyed, text_col, size, percent).select(
        F.col("row_key.id").alias(id_col), "n_shingles", F.col("component_key.id").alias("component_id"), "kept")


def group_keyed(keyed: DataFrame, text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """The same for rows with a stored ``row_key``: row_key, n_shingles, component_key, kept."""
    rows = keyed.select(F.col("row_key").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(sketch(rows, size), "sketches")
    classes = stored(sketches.groupBy("set_key", "n").agg(F.min(F.struct("id", "bits", "bands")).alias("first"))
                     .select("set_key", "n", "first.*"), "set-classes")
    banded = classes.select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("members")).filter("members > 1")
    shared = stored(banded.join(leaders.select("band", "leader"), "band"), "shared-bands")
    bits = classes.select("id", "n", "bits")
    side = lambda name: bits.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    led = shared.filter("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    led = stored(led.join(side("a"), "a").join(side("b"), "b").filter(sizes & (estimate("bits_a", "bits_b") >= percent / 100 - MARGIN))
                 .select("a", "b"), "led-pairs")
    sets = stored(shingle_sets(rows.join(shared.select("id").distinct().hint("merge"), "id", "left_semi"), size), "sets")
    links = stored(confirm(led, sets, percent), "links")
    groups = stored(connected_components(links), "groups")
    # Bands that still hold several components: compare one member of each, then all members across what is left.
    placed = shared.select("band", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    rows, merges = stored(_still_mixed(placed), "mixed-bands"), []
    for turn in range(TURNS + 1):
        if turn < TURNS:
            pairs = _one_by_component(rows, turn)
        else:
            # These pairs can be as many as a group's size squared, so they meet on sharper signatures.
            fine = fine_signatures(sets.join(rows.select("id").distinct(), "id", "left_semi"))
            open_ = stored(rows.join(fine.join(classes.select("id", "bands"), "id"), "id"), "open-rows")
            near = estimate("bits_a", "bits_b", FIRST_HASHES, 1) >= percent / 100 - FIRST_MARGIN
            nearer = fine_estimate("bits_a", "bits_b") >= percent / 100 - FINE_MARGIN
            a, b = (open_.select("band", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "component", "n", "bits", "bands"))) for s in "ab")
            # Alike documents share many bands; the first one they share reports the pair.
            first = F.array_intersect("bands_a", "bands_b")[0] == F.col("band")
            pairs = (a.join(b, "band").filter((F.col("component_a") < F.col("component_b")) & sizes & near & first & nearer)
                     .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "component_a", "component_b"))
        found = stored(confirm(pairs, sets, percent), "links-across")
        if not found.isEmpty():
            merges.append(stored(connected_components(found.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))), "merges"))
            if turn < TURNS:
                rows = stored(_still_mixed(_merged(rows, merges[-1])), "mixed-bands")
    member = (sketches.select(F.col("id").alias("doc"), "n", "set_key")
              .join(classes.select("set_key", "n", "id"), ["set_key", "n"])
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("doc", "n", F.coalesce("component", "id").alias("component")))
    for merge in merges:
        member = _merged(member, merge)
    return (keyed.select(F.col("row_key").alias("doc")).join(member, "doc", "left")
            .select(F.col("doc").alias("row_key"), F.coalesce("n", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_key"))
            .withColumn("kept", F.col("row_key") == F.col("component_key")))
