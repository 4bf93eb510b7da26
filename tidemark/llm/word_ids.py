"""Token ids of whole texts by a public word-level BPE vocabulary, with a cache of words.

Splitting at ASCII white space first is safe for such a tokenizer: its own
split pattern never joins characters across white space, and canonical
composition does not either.  Each distinct word is then encoded once per
worker and looked up afterwards.
"""

from __future__ import annotations

import array
import functools
import json
from collections.abc import Callable

import numpy as np

WORD_END = b"\xff"  # a byte that no UTF-8 text holds
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'  # ASCII marks but the apostrophe, which can start a token with letters
CACHE_WORDS = 1_000_000  # about 200 MB a worker; the cache starts anew when it is full


class WordEncoder:
    """Turns texts into arrays of ids, equal to encoding the whole text at once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = _byte_pair_merger(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 65536 else np.uint32
        self.cache: dict[bytes, bytes] = {}
        self.type_code = np.dtype(self.dtype).char

    def _pack(self, ids: list[int]) -> bytes:
        return array.array(self.type_code, ids).tobytes()

    def _plain(self, word: str) -> bytes | None:
        """Ids of a word made only of letters that composition leaves alone; None for other words."""
        low = word.lower()
        if not low.isalpha() or max(low) >= "ɐ":
            return None
        return self._pack(self.merge(low.encode() + WORD_END))

    def _encode(self, word: str) -> bytes:
        found = self._plain(word)
        return self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids) if found is None else found

    def _look_up(self, raw: bytes) -> bytes:
        found = self.cache.get(raw)
        if found is None:
            word = raw.decode()
            stem = word.rstrip(MARKS)
            if stem != word and stem[-1:].isalpha() and "|>" not in word:  # a letter run ends there, so the marks stand alone
                cut = len(word) - len(stem)
                found = self._look_up(raw[:-cut]) + self._look_up(raw[-cut:])
            else:
                found = self._encode(word)
            self.cache[raw] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, packed as little-endian integers of ``dtype``."""
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        # Strings of special tokens are matched before the tokenizer lowers letters, so their case has to stay.
        words = (text if b"|>" in text else text.lower()).split()
        for word in set(words).difference(self.cache):
            self._look_up(word)
        return b"".join(map(self.cache.__getitem__, words))


def _byte_pair_merger(path: str) -> Callable[[bytes], list[int]]:
    """Merges one word's bytes, closed by ``WORD_END``, into ids.

    A vocabulary of this kind numbers its tokens in the order of their merges, so ids serve as
    merge ranks; this skips the tokenizer's own handling of each word, which takes most of its time.
    """
    import tiktoken
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    ranks = {}
    for token, rank in tokens.items():
        stem = token.removesuffix("</w>")
        if all(c in byte_of for c in stem) and not token.startswith("<|"):
            ranks[bytes(byte_of[c] for c in stem) + WORD_END * (stem != token)] = rank
    ranks[WORD_END] = max(ranks.values()) + 1  # never left alone: it merges with the last byte first
    return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary file."""
    return WordEncoder(path)
