"""Groups spelling variants: words that differ by one character, led by the one that is far more frequent.

Every word's neighbourhood is generated: all words that come from it by deleting or replacing one character
(insertions are the deletions of the longer word).  Nearly all of these are no words at all, so each is
first looked up in Bloom filters of the vocabulary, one filter for each word length.  Only what the filters
let through is shuffled, to a join with the vocabulary that removes their false alarms.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.word_hashes import BASE, INVERSE, U, mix

LETTERS = "A-Za-zÀ-ÿ"
LOWER_RUN, NO_RUN = re.compile("[a-zÀ-ÿ]+"), re.compile("[^a-zÀ-ÿ]")
PART = 1 << 20  # characters of a text whose words are listed at once

LANES = 8  # a block of a filter is eight 32-bit lanes, and a word sets one bit in each
WORDS_A_BLOCK = 12  # about one false alarm in 3,000 look-ups
ROUND_BYTES = 64 << 20  # of filters broadcast at once; a larger vocabulary is searched in several rounds
AT_ONCE = 1 << 21  # generated words held by a task
_SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)  # odd numbers


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word, n): how often each document has each run of Latin letters, in lower case for A to Z only.

    Null texts have no words.  Rows are counted one by one, so an id may come more than once with a word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, counts = [], [], []
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                if not text.is_valid:
                    continue
                low, found, at = text.as_buffer().to_pybytes().lower().decode(), Counter(), 0
                while at < len(low):
                    gap = NO_RUN.search(low, at + PART)
                    to = gap.start() if gap else len(low)
                    found.update(LOWER_RUN.findall(low, at, to))
                    at = to
                ids.append(pa.repeat(batch.column(0)[row], len(found)))
                words.extend(found)
                counts.extend(found.values())
                if len(words) > 1 << 16:
                    yield table(ids, words, counts)
                    ids, words, counts = [], [], []
        if words:
            yield table(ids, words, counts)

    def table(ids: list[pa.Array], words: list[str], counts: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["id", "word", "n"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(count, f"id {kind}, word string, n bigint")


def _codes(points: np.ndarray) -> np.ndarray:
    return mix(points.astype(U) + U(1))


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in ``words``, code points as a matrix) for each length of word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for length, places in itertools.groupby(order.tolist(), key=lengths.__getitem__):
        places = np.array(list(places))
        if length:
            yield int(length), places, np.frombuffer("".join(words[i] for i in places).encode("utf-32-le"), np.uint32).reshape(-1, length)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _hash(codes: np.ndarray) -> np.ndarray:
    """A polynomial in the characters, from which the hashes of edited words follow without reading the word anew."""
    return (codes * _powers(BASE, codes.shape[1])).sum(1, dtype=U)


def _bits(hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.left_shift(np.uint32(1), ((hashes & U(0xFFFFFFFF)).astype(np.uint32) * _SALTS[lane]) >> np.uint32(27))


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> U(32)) * U(blocks) >> U(32)).astype(np.int64)


def _neighbours(points: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, hashes) of all words one deletion or one replacement by a later character away from each row."""
    count, length = points.shape
    codes = _codes(points)
    powers = _powers(BASE, length)
    whole = (codes * powers).sum(1, dtype=U)
    before = np.zeros((count, length + 1), U)
    np.cumsum(codes * powers, axis=1, out=before[:, 1:])
    if length > 1:
        shorter = before[:, :-1] + (whole[:, None] - before[:, 1:]) * U(INVERSE)
        yield length - 1, np.repeat(np.arange(count), length), mix(shorter).ravel()
    others = _codes(alphabet)
    for at in range(length):
        later = alphabet[None, :] > points[:, at:at + 1]
        rows, letters = np.nonzero(later)
        yield length, rows, mix(whole[rows] + (others[letters] - codes[rows, at]) * powers[at])


def _near_candidates(vocabulary: DataFrame) -> DataFrame:
    """(id, length, hash) of generated words that the filters take for words of the vocabulary."""
    spark = vocabulary.sparkSession
    sizes = {r["length"]: -(-r["count"] // WORDS_A_BLOCK) for r in vocabulary.groupBy("length").count().collect()}  # one row for each length
    alphabet = np.array(sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]), np.uint32)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(U)
            blocks = _block(hashes, np.array([sizes[n] for n in lengths.tolist()], U)) if len(lengths) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blocks)] + [pa.array(_bits(hashes, i).view(np.int32)) for i in range(LANES)], names=names)

    names = ["length", "block", *(f"lane{i}" for i in range(LANES))]
    marked = vocabulary.select("length", "hash").mapInArrow(mark, "length int, block bigint, " + ", ".join(f"lane{i} int" for i in range(LANES)))
    filters = stored(marked.groupBy("length", "block").agg(*(F.bit_or(f"lane{i}").alias(f"lane{i}") for i in range(LANES))), "filters")

    most = ROUND_BYTES // (4 * LANES)
    pieces = [(n, lo, min(lo + most, blocks)) for n, blocks in sorted(sizes.items()) for lo in range(0, blocks, most)]
    rounds, room = [[]], most
    for piece in pieces:
        if piece[2] - piece[1] > room:
            rounds.append([])
            room = most
        rounds[-1].append(piece)
        room -= piece[2] - piece[1]
    found = None
    for held in rounds:
        tables = {}
        for length, lo, hi in held:
            tables[length] = (lo, np.zeros((hi - lo, LANES), np.uint32))
        if held:
            wanted = F.lit(False)
            for length, lo, hi in held:
                wanted = wanted | ((F.col("length") == length) & F.col("block").between(lo, hi - 1))
            rows = filters.filter(wanted).toArrow()  # at most ROUND_BYTES of filters
            lengths, blocks = rows["length"].to_numpy(), rows["block"].to_numpy()
            lanes = np.stack([rows[f"lane{i}"].to_numpy().view(np.uint32) for i in range(LANES)], axis=1)
            for length, (lo, lane_table) in tables.items():
                own = lengths == length
                lane_table[blocks[own] - lo] = lanes[own]
        found = (lambda part: part if found is None else found.unionByName(part))(
            vocabulary.select("id", "word").mapInArrow(_prober(spark.sparkContext.broadcast(tables), sizes, alphabet), "id bigint, length int, hash bigint"))
    return found


def _prober(filters, sizes: dict[int, int], alphabet: np.ndarray):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = filters.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for length, places, points in _by_length(batch.column(1).to_pylist()):
                if length not in tables and length - 1 not in tables:
                    continue
                step = max(1, AT_ONCE // (length + len(alphabet)))
                for lo in range(0, len(places), step):
                    for size, rows, hashes in _neighbours(points[lo:lo + step], alphabet):
                        if size not in tables:
                            continue
                        first, lanes = tables[size]
                        block = _block(hashes, sizes[size]) - first
                        here = np.flatnonzero((block >= 0) & (block < len(lanes)))
                        for lane in range(LANES):
                            here = here[lanes[block[here], lane] & _bits(hashes[here], lane) != 0]
                        if len(here):
                            yield pa.RecordBatch.from_arrays([pa.array(ids[places[lo + rows[here]]]), pa.array(np.full(len(here), size, np.int32)),
                                                              pa.array(hashes[here].view(np.int64))], names=["id", "length", "hash"])
    return probe


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        lengths, hashes = np.zeros(len(words), np.int32), np.zeros(len(words), U)
        for length, places, points in _by_length(words):
            lengths[places] = length
            hashes[places] = mix(_hash(_codes(points)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array(hashes.view(np.int64))], names=["word", "n", "length", "hash"])


def group_variants(words: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each distinct word of ``words`` (word, n).

    Counts of repeated words are added up.  Words of fewer than ``shortest`` characters or ``fewest`` occurrences, and null
    words, are left out.  Two words are near if one inserted, deleted or replaced character parts them.  ``form`` is the
    most frequent near word (ties: the smallest by code points) if it is at least ``times`` as frequent as the word, else
    null.  ``root`` is the last word reached by going from form to form, or the word itself.  An empty table gives an empty one.
    """
    totals = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).filter(F.col("n") >= fewest)
    vocabulary = stored(totals.mapInArrow(_hashed, "word string, n bigint, length int, hash bigint").withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    tasks = max(vocabulary.sparkSession.sparkContext.defaultParallelism, vocabulary.count() // 20_000)
    candidates = _near_candidates(vocabulary.repartition(tasks))
    one = vocabulary.select("length", "hash", *(F.col(c).alias(f"a_{c}") for c in ("id", "word", "n")))
    other = vocabulary.select("id", F.col("word").alias("b_word"), F.col("n").alias("b_n"))
    pairs = (candidates.join(one, ["length", "hash"]).join(other, "id").withColumnRenamed("id", "b_id")
             .filter(F.levenshtein("a_word", "b_word", 1) == 1).distinct())
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a_id").alias("id"), (-F.col("b_n")).alias("less"), F.col("b_word").alias("near")),
        F.struct(F.col("b_id").alias("id"), (-F.col("a_n")).alias("less"), F.col("a_word").alias("near")))).alias("e")).select("e.*")
    best = both.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    leads = -F.col("best.less") >= times * F.col("n")
    formed = stored(vocabulary.select("id", "word", "n").join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "forms")
    return formed.join(_roots(formed), "word", "left").withColumn("root", F.coalesce("root", "form", "word"))


def _roots(formed: DataFrame) -> DataFrame:
    """(word, root) of words with a form.  Steps double each round, and counts grow at every step, so few rounds are needed."""
    ends = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(ends.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        ends = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return ends
