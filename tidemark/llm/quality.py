"""Scores text quality with a small convolutional network over bytes, in NumPy.

Every byte becomes a short learned vector, with one more input that tells whether its word
repeats the word before it.  Learned filters run over eight bytes at a time.  The
whole document is covered by chunks of 1024 bytes that overlap by half; in each chunk a filter's largest response counts.
The mean over all chunks gives one probability, so a text of any length is read to its end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import SPACES, hash_words

STEP, CELL, WIDE, FILTERS = 4, 512, 8, 16  # bytes between windows, bytes in half a chunk, inputs a byte, filters
GROUP = 1 << 19  # bytes of text worked on at once
Model = dict[str, np.ndarray]


def _repeats(data: np.ndarray) -> np.ndarray:
    """1 for the bytes of a word that equals the word before it."""
    hashes, begin, _ = hash_words(data, np.array([0, len(data)]), SPACES)
    flags = np.zeros(len(data), np.float32)
    if len(begin) > 1:
        same = np.zeros(len(begin), np.float32)
        same[1:] = hashes[1:] == hashes[:-1]
        flags[begin[0]:] = np.repeat(same, np.diff(np.append(begin, len(data))))
    return flags


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One buffer in which each text starts on a cell and ends in zeros, and the number of cells of each text."""
    cells = np.array([(len(t) + STEP) // CELL + 1 for t in texts])
    data = np.zeros(cells.sum() * CELL, np.uint8)
    for at, text in zip((np.cumsum(cells) - cells) * CELL, texts):
        data[at:at + len(text)] = np.frombuffer(text, np.uint8)
    return data, cells


def _responses(data: np.ndarray, cells: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Inputs by window start, and each filter's response at each window, by cell."""
    inputs = np.empty((len(data), WIDE), np.float32)
    inputs[:, :-1] = model["bytes"][data]
    inputs[:, -1] = _repeats(data)
    blocks = inputs.reshape(-1, STEP * WIDE)
    out = blocks @ model["near"]
    out[:-1] += (blocks @ model["far"])[1:]
    return blocks, out.reshape(-1, CELL // STEP, FILTERS)


def _chunks(tops: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per chunk its two cells (one and the same for a short text), and its text."""
    ends = np.cumsum(cells)
    many = np.maximum(cells - 1, 1)
    owner = np.repeat(np.arange(len(cells)), many)
    first = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(ends - cells, many)
    return first, np.minimum(first + 1, np.repeat(ends, many) - 1), owner


def _forward(texts: list[bytes], model: Model):
    data, cells = _laid_out(texts)
    blocks, out = _responses(data, cells, model)
    tops = out.max(axis=1)
    a, b, owner = _chunks(tops, cells)
    hidden = np.maximum(np.maximum(tops[a], tops[b]) + model["bias"], 0)
    means = np.zeros((len(texts), FILTERS), np.float32)
    np.add.at(means, owner, hidden)
    means /= np.bincount(owner)[:, None]
    return data, blocks, out, tops, a, b, owner, hidden, means, means @ model["out"] + model["level"]


def score_texts(texts: list[bytes], model: Model) -> np.ndarray:
    """Probability of label 1 for each text."""
    return 1 / (1 + np.exp(-np.clip(_forward(texts, model)[-1], -30, 30)))


def fit(texts: list[bytes], labels: list[int], turns: int = 8, seed: int = 0) -> Model:
    """Fits the network by Adam on small groups of whole texts."""
    rng = np.random.default_rng(seed)
    start = lambda *shape, by=0.1: rng.normal(0, by, shape).astype(np.float32)
    share = float(np.clip(np.mean(labels), 0.01, 0.99)) if labels else 0.5
    model: Model = {"bytes": start(256, WIDE - 1, by=0.5), "near": start(STEP * WIDE, FILTERS), "far": start(STEP * WIDE, FILTERS),
                    "bias": np.zeros(FILTERS, np.float32), "out": start(FILTERS, by=0.3), "level": np.array(np.log(share / (1 - share)), np.float32)}
    if len(set(labels)) < 2:
        return model | {"out": np.zeros(FILTERS, np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    y, step, size = np.array(labels, np.float32), 0, 24
    for turn in range(turns):
        order = rng.permutation(len(texts))
        rate = 0.01 * (1 - turn / turns)
        for at in range(0, len(order), size):
            chosen, step = order[at:at + size], step + 1
            slopes = _slopes([texts[i] for i in chosen], y[chosen], model)
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope * slope
                model[k] = (model[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def _slopes(texts: list[bytes], y: np.ndarray, model: Model) -> Model:
    """Gradient of the mean log loss."""
    data, blocks, out, tops, a, b, owner, hidden, means, z = _forward(texts, model)
    error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
    back = (error / np.bincount(owner))[owner][:, None] * model["out"] * (hidden > 0)
    cell = np.where(tops[a] >= tops[b], a[:, None], b[:, None])
    per_cell = np.zeros_like(tops)
    np.add.at(per_cell, (cell, np.arange(FILTERS)), back)
    top = out.argmax(axis=1) + np.arange(len(out))[:, None] * (CELL // STEP)
    after = np.minimum(top + 1, len(blocks) - 1)
    near, far = np.empty_like(model["near"]), np.empty_like(model["far"])
    by_byte = np.zeros((256, WIDE), np.float32)
    bytes_ = data.reshape(-1, STEP)
    for f in range(FILTERS):
        live = np.flatnonzero(per_cell[:, f])
        g = per_cell[live, f]
        near[:, f], far[:, f] = g @ blocks[top[live, f]], g @ blocks[after[live, f]]
        for rows, weights in ((top[live, f], model["near"]), (after[live, f], model["far"])):
            np.add.at(by_byte, bytes_[rows], g[:, None, None] * weights[:, f].reshape(STEP, WIDE))
    return {"bytes": by_byte[:, :-1], "near": near, "far": far, "bias": back.sum(axis=0), "out": error @ means, "level": error.sum()}


def scorer(model: Model):
    """A column function from text to score.  It reads whole texts; a null text scores as an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores, group, held = [np.empty(0)], [], 0
        for text in texts.cast(pa.binary()):
            text = text.as_py() or b""
            if group and held + len(text) > GROUP:
                scores.append(score_texts(group, model))
                group, held = [], 0
            group.append(text)
            held += len(text) + CELL
        if group:
            scores.append(score_texts(group, model))
        return pa.array(np.concatenate(scores).astype(float))

    return score
