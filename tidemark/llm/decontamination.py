"""Finds passages of a benchmark in documents, also changed ones.

A random walk (the CGK embedding) reads a text byte by byte and sometimes stays where it is.  Two texts a few edits
apart soon fall into step again, so that most of what the walks read is equal.  Bytes sampled from a walk form a key.
Walks start at every place of the items, and in documents at a small fixed stride.  A shared key also tells where the
window as long as the item has to lie; windows that share several keys are settled by their exact edit distance.

Nothing depends on words, so items in any script are found.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.word_hashes import PART, U, mix

WALKS, STEPS, SAMPLED = 4, 32, 16  # walks from each place, their steps, and the bytes sampled from each
STRIDE = 8  # bytes between the places in documents where walks start
SHARED = 4  # keys that a window has to share with an item; with 14 % of edits 96 in 100 passages do
LONGEST_PART = 2000  # characters; a longer item is searched in parts
BLOCK_BYTES = 4 << 20  # of benchmark text held by every task; a larger benchmark is searched in several blocks


def fewest_edits(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any part of ``text``, by bit-parallel dynamic programming."""
    m = len(item)
    if not m:
        return 0
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    every, last = (1 << m) - 1, 1 << (m - 1)
    more, less, edits, best = every, 0, m, m
    for c in text:
        same = masks.get(c, 0)
        down = same | less
        across = ((same & more) + more ^ more) | same
        up = less | ~(across | more) & every
        fall = more & across
        edits += bool(up & last) - bool(fall & last)
        best = min(best, edits)
        up, fall = up << 1 & every, fall << 1 & every
        more, less = fall | ~(down | up) & every, up & down
    return best


@functools.cache
def _plan() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each walk and step: a factor and a term that toss a coin for each byte, and whether the step is sampled."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 128, (WALKS, STEPS), dtype=np.uint8) * np.uint8(2) + np.uint8(1)
    picks = np.zeros((WALKS, STEPS), bool)
    for walk in picks:
        walk[rng.choice(STEPS, SAMPLED, replace=False)] = True
    return factors, rng.integers(0, 256, (WALKS, STEPS), dtype=np.uint8), picks


def walk_keys(data: np.ndarray, starts: np.ndarray, walk: int) -> np.ndarray:
    """The key of one walk from each start.  ``data`` goes on for ``STEPS`` bytes behind the last start."""
    factors, terms, picks = _plan()
    here, key = starts.copy(), np.full(len(starts), walk + 1, U)
    for step in range(STEPS):
        char = data.take(here)
        if picks[walk, step]:
            key *= U(0x100000001B3)
            key += char
        here += (char ^ (char >> np.uint8(3))) * factors[walk, step] + terms[walk, step] >> np.uint8(7)
    return mix(key)


class Items:
    """Benchmark items in parts, with the keys of the walks from each of their places."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.parts, found = ids, [], []
        for item, text in enumerate(texts):
            text = text.lower()
            count = -(-len(text) // LONGEST_PART)
            size = -(-len(text) // max(1, count))
            for at in range(0, len(text), max(1, size)):
                part = text[at:at + size]
                raw = np.frombuffer(part.encode(), np.uint8)
                places = np.arange(len(raw) - STEPS)
                if len(places):
                    keys = [walk_keys(raw, places, walk) for walk in range(WALKS)]
                    found.append((np.concatenate(keys), np.full(WALKS * len(places), len(self.parts)), np.tile(places, WALKS)))
                self.parts.append((item, part, len(raw)))
        keys, part, offset = (np.concatenate([f[k] for f in found] or [np.empty(0, U if k == 0 else np.int64)]) for k in range(3))
        order = np.argsort(keys, kind="stable")
        self.keys, self.part, self.offset = keys[order], part[order], offset[order]
        self.sizes = np.array([p[2] for p in self.parts], np.int64)
        self.seen = np.zeros(1 << 24, bool)
        self.seen[(self.keys >> U(40)).astype(np.int64)] = True


def find_windows(data: np.ndarray, items: Items) -> np.ndarray:
    """(first byte, part) of windows of ``data`` that share a key with an item's part."""
    found = []
    starts = np.arange(0, len(data), STRIDE)
    data = np.append(data, np.zeros(STEPS, np.uint8))
    for walk in range(WALKS):
        keys = walk_keys(data, starts, walk)
        maybe = np.flatnonzero(items.seen[(keys >> U(40)).astype(np.int64)])
        left, right = (np.searchsorted(items.keys, keys[maybe], side) for side in ("left", "right"))
        many = right - left
        hit = np.repeat(left - (np.cumsum(many) - many), many) + np.arange(many.sum())
        found.append(np.stack([np.repeat(starts[maybe], many) - items.offset[hit], items.part[hit]], 1))
    return np.concatenate(found)


def find_in(texts: pa.Array, items: Items, share: float) -> Iterator[tuple[int, int, int]]:
    """(text, item, edits) for every item that a text holds with at most ``share`` of its length in edits."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0] or not len(items.keys):
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    best: dict[tuple[int, int], int] = {}
    margin = STEPS + int(items.sizes.max()) * 2
    for lo in range(int(offsets[0]), int(offsets[-1]), PART):  # parts overlap by more than an item
        windows = find_windows(data[lo:min(lo + PART + margin, int(offsets[-1]))], items)
        windows[:, 0] += lo
        middle = np.clip(windows[:, 0] + items.sizes[windows[:, 1]] // 2, offsets[0], offsets[-1] - 1)
        text = np.searchsorted(offsets, middle, "right") - 1
        # Windows of one item that start within 64 bytes count as one; such stretches overlap by half.
        near = np.stack([text, windows[:, 1], windows[:, 0] // 32], 1)
        near, keys = np.unique(np.concatenate([near, near - [0, 0, 1]]), axis=0, return_counts=True)
        near = near[keys >= SHARED]
        for text, part, start in near.tolist():
            item, wanted, size = items.parts[part]
            if best.get((text, item)) == 0:
                continue
            slack = int(share * size) + 64
            own = data[max(start * 32 - slack, offsets[text]):min(start * 32 + 64 + size + slack, offsets[text + 1])].tobytes().decode(errors="ignore")
            edits = fewest_edits(wanted, own)
            if edits <= share * len(wanted):
                best[text, item] = min(edits, best.get((text, item), edits))
    yield from ((text, item, edits) for (text, item), edits in best.items())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.15, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(document id, item id, edits) for every benchmark item that a document holds, capitals or not.

    A passage counts when at most ``share`` of the item's characters have to be edited.  An item of more than 2,000 characters
    is searched in equal parts, and a document that holds one of them holds the item; edits are those of the part.  Items under 40 bytes
    are too short to tell and match nothing; so do null and empty texts.  Repeated items are each
    reported; an empty table gives no rows; other columns are not read.
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")).filter("text IS NOT NULL")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    kinds = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, edits int"
    rows, found = docs.select(id_col, F.col(text_col).cast("string").alias("text")), None
    for block in range(blocks):
        held = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if held:
            shared = docs.sparkSession.sparkContext.broadcast(([r[0] for r in held], [r[1] for r in held]))
            part = rows.mapInArrow(_searcher(shared, share, id_col, to_arrow_type(items.schema["item_id"].dataType)), kinds)
            found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], kinds)


def _searcher(shared, share: float, id_col: str, kind: pa.DataType):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                hits = list(find_in(part.column(1), items, share))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([h[0] for h in hits], pa.int64())), pa.array([items.ids[h[1]] for h in hits], kind),
                     pa.array([h[2] for h in hits], pa.int32())], names=[id_col, "item_id", "edits"])
    return work
