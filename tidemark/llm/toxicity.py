"""Scores toxicity without learning that naming a group of people is toxic.

A logistic model over the words of a text is fitted to labelled texts.  Next to the presence of whole
words it sees which share of the words begins alike, as insults with changing endings do.  Each labelled
text also gets a neutral mention of a group drawn at random, so that the model meets every group in toxic
and in clean texts, whatever the corpus says about whom.  For each mention two counterfactuals are made: the
term swapped for another group's, and the term left out.  Differences in score between a text and its
counterfactuals are penalised, so weight moves from the terms to the words that make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import NON_LETTERS, U, mix, texts_in_parts

#: Terms for groups of people, by the respect in which they can stand in for each other.
GROUP_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"), ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind"), ("old", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("noirs", "blancs", "arabes"), ("immigrés", "réfugiés", "étrangers"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("schwarze", "weiße", "araber"), ("einwanderer", "flüchtlinge", "ausländer"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("negros", "blancos", "árabes"), ("inmigrantes", "refugiados", "extranjeros"),
)
HEAD = 5  # bytes of a word's beginning
DENSE = 0.02  # share of a text's words from which a beginning counts in full
BEGINNING = U(0x5DEECE66D)  # tells the hash of a beginning from that of a word
Model = tuple[np.ndarray, np.ndarray, float]


def word_hashes(words: list[str], head: int | None = None) -> np.ndarray:
    return np.array([h[0] for _, _, h, _ in (next(texts_in_parts(pa.array([w]), NON_LETTERS, head)) for w in words)], U)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, number of texts, text, feature, value) over groups of texts, each feature of a text once.

    A whole word has the value 1, a beginning one that grows with its share of the text's words up to 1.
    """
    for head in (None, HEAD):
        for at, many, hashes, counts in texts_in_parts(texts, NON_LETTERS, head):
            owner = np.repeat(np.arange(many), counts)
            order = np.lexsort((hashes, owner))
            h, o = hashes[order], owner[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
            first = np.flatnonzero(new)
            h, o = h[first], o[first]
            if head:
                yield at, many, o, mix(h ^ BEGINNING), np.minimum(1, np.diff(first, append=len(order)) / (DENSE * counts[o]))
            else:
                yield at, many, o, h, np.ones(len(h))


def known_features(texts: pa.Array, known: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``features``, but only those in the sorted ``known``, given by their place in it."""
    for at, many, owner, feature, value in features(texts):
        place = np.minimum(np.searchsorted(known, feature), len(known) - 1)
        here = known[place] == feature
        yield at, many, owner[here], place[here], value[here]


def _telling_features(texts: pa.Array, y: np.ndarray, most: int) -> np.ndarray:
    """The features that tell most about the label, by chi-squared, and all group terms.

    Beginnings of group terms are left out, so that a term has no weight but its own.
    """
    seen = [(feature, y[at + owner], value) for at, _, owner, feature, value in features(texts)]
    found, which = np.unique(np.concatenate([s[0] for s in seen]), return_inverse=True)
    value = np.concatenate([s[2] for s in seen])
    n = np.bincount(which, value, minlength=len(found))
    bad = np.bincount(which, value * np.concatenate([s[1] for s in seen]), minlength=len(found))
    expected = n * y.mean()
    chi = np.where(np.bincount(which) >= 3, (bad - expected) ** 2 / np.maximum(expected * (1 - y.mean()), 1e-9), -1)
    terms = [t for terms in GROUP_TERMS for t in terms]
    chi[np.isin(found, mix(word_hashes(terms, HEAD) ^ BEGINNING))] = -1
    top = np.argsort(-chi, kind="stable")[:most]
    return np.unique(np.concatenate([found[top[chi[top] > 0]], word_hashes(terms)]))


def fit(texts: list[str], labels: list[int], words: int = 1000, fairness: float = 5.0, sparsity: float = 0.002, turns: int = 500) -> Model:
    """Fits (feature hashes, weights, level).  ``fairness`` weighs score changes between counterfactuals."""
    texts, y = pa.array(texts, pa.large_string()), np.array(labels, float)
    if len(set(labels)) < 2:
        return np.zeros(1, U), np.zeros(1), 20.0 * (y.mean() - 0.5) if len(y) else 0.0
    known = _telling_features(texts, y, words)
    x = np.zeros((len(y), len(known)), np.float32)
    for at, _, owner, feature, value in known_features(texts, known):
        x[at + owner, feature] = value
    terms = np.searchsorted(known, word_hashes([t for terms in GROUP_TERMS for t in terms]))
    x[np.arange(len(y)), np.random.default_rng(7).choice(terms, len(y))] = 1
    changes = []
    for terms in GROUP_TERMS:
        places = np.searchsorted(known, word_hashes(list(terms)))
        for i, place in enumerate(places):
            rows = np.count_nonzero(x[:, place])
            if rows:
                without, swapped = np.zeros(len(known)), np.zeros(len(known))
                without[place] = swapped[place] = rows ** 0.5
                swapped[places[(i + 1) % len(places)]] -= rows ** 0.5
                changes += [without, swapped]
    moved = np.array(changes, np.float32).reshape(-1, len(known))
    gram = (moved.T @ moved) * (fairness / len(y))
    chosen = np.flatnonzero(_solve(x, gram, y, sparsity, turns)[0])
    if not len(chosen):
        chosen = np.array([0])
    # The first fit picks the words that matter and shrinks their weights; the second one sets the weights.
    w, level = _solve(x[:, chosen], gram[np.ix_(chosen, chosen)], y, sparsity / 50, 4 * turns)
    return known[chosen], w.astype(float), level


def _solve(x: np.ndarray, gram: np.ndarray, y: np.ndarray, sparsity: float, turns: int) -> tuple[np.ndarray, float]:
    """Logistic regression with an absolute penalty and the quadratic one of ``gram``, by accelerated proximal steps."""
    v, curve = np.ones(x.shape[1], np.float32), 1.0
    for _ in range(20):  # the largest curvature bounds the step
        v = x.T @ (x @ v) / (4 * len(y)) + gram @ v
        curve = float(np.linalg.norm(v)) or 1.0
        v /= curve
    rate = 1 / (1.1 * curve + 0.25)
    w = ahead = np.zeros(x.shape[1], np.float32)
    level = level_ahead = float(np.log(y.mean() / (1 - y.mean())))
    t = 1.0
    for _ in range(turns):
        error = (1 / (1 + np.exp(-np.clip(x @ ahead + level_ahead, -30, 30))) - y).astype(np.float32)
        new = ahead - rate * (error @ x / len(y) + gram @ ahead)
        new = (np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)).astype(np.float32)
        new_level = level_ahead - rate * float(error.mean())
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, level_ahead = new + (last - 1) / t * (new - w), new_level + (last - 1) / t * (new_level - level)
        w, level = new, new_level
    return w, level


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic; null texts score as empty ones."""
    known, weights, level = model
    z = np.full(len(texts), level)
    for at, many, owner, feature, value in known_features(texts, known):
        z[at:at + many] += np.bincount(owner, weights[feature] * value, minlength=many)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def scorer(model: Model):
    """A column function from text to score; it reads whole texts."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score
