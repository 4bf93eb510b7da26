"""64-bit hashes of the words of many texts at once, straight from their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
PART = 1 << 20  # bytes hashed at once; a longer text is cut between words

#: Bytes that separate words: space and the ASCII controls from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate letter runs: everything in ASCII but letters.
NON_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_CODES = mix(np.arange(1, 257, dtype=U))
_LOWER_CODES = _CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_powers = {"up": np.ones(1, U), "down": np.ones(1, U)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, PART), BASE if kind == "up" else INVERSE, U)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def hash_words(data: np.ndarray, starts: np.ndarray, separators: np.ndarray, head: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, their first bytes, and the number of words in each text.

    ``starts`` holds each text's first byte in ``data`` and, last, the end.  ASCII capitals count as small letters.
    With ``head``, only so many first bytes of each word are hashed.
    """
    n = len(data)
    if not n:
        return np.empty(0, U), np.empty(0, np.int64), np.zeros(len(starts) - 1, np.int64)
    word = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[starts] = True
    first = word.copy()
    first[1:] &= ~word[:-1] | edge[1:n]
    last = word.copy()
    last[:-1] &= ~word[1:] | edge[1:n]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if head:
        end = np.minimum(end, begin + head)
    total = np.zeros(n + 1, U)
    np.cumsum(_LOWER_CODES[data] * _power("up", n), out=total[1:])
    hashes = mix((total[end] - total[begin]) * _power("down", n)[begin])
    return hashes, begin, np.diff(np.searchsorted(begin, starts))


def texts_in_parts(texts: pa.Array, separators: np.ndarray = SPACES, head: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, hashes, words of each text) over groups of texts of about ``PART`` bytes.

    Null texts have no words.  ``head`` is that of ``hash_words``.  A text of any length is hashed in parts, so memory grows only with its number of words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART, "right")) - 1)
        lo, hi = offsets[at], offsets[to]
        if hi - lo <= 2 * PART:
            hashes, _, counts = hash_words(data[lo:hi], offsets[at:to + 1] - lo, separators, head)
        else:  # one long text
            found = []
            while lo < hi:
                cut = min(lo + PART, hi)
                while cut < hi and not separators[data[cut]]:
                    cut += 1
                found.append(hash_words(data[lo:cut], np.array([0, cut - lo]), separators, head)[0])
                lo = cut
            hashes = np.concatenate(found)
            counts = np.array([len(hashes)])
        yield at, to - at, hashes, counts
        at = to


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and their number by text.

    A text with fewer words gives one shingle, its whole word sequence; a text without words gives none.
    """
    salt = mix(np.arange(1, size + 1, dtype=U))
    ends = np.cumsum(counts)
    starts = ends - counts
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(len(hashes), U)
    full = max(0, len(hashes) - size + 1)
    for i in range(size):
        out[:full] += hashes[i:i + full] * (salt[i] | U(1))
    for n in range(1, size):  # short texts: the words there are, and their number
        at = starts[counts == n]
        out[at] = sum((hashes[at + i] * (salt[i] | U(1)) for i in range(n)), np.full(len(at), salt[n - 1], U))
    here = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(here, starts[many > 0], 1)
    np.add.at(here, (starts + many)[many > 0], -1)
    return mix(out[np.cumsum(here[:-1]) > 0]), many
