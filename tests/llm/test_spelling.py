import random
from collections import Counter

from tidemark.llm import spelling


def edits(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters} - {word}


def expected(counts, letters):
    known, found = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}, {}
    for word, n in known.items():
        near = (edits(word, letters) - {word}) & set(known)
        best = min(near, key=lambda w: (-known[w], w), default=None)
        found[word] = (n, len(near), best if best and known[best] >= 5 * n else None)
    rows = set()
    for word, (n, near, form) in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        rows.add((word, n, near, form, found[form][0] if form else None, root))
    return rows


def test_groups_equal_a_search_of_all_edits(spark, monkeypatch):
    r = random.Random(4)
    counts = Counter()
    for _ in range(60):
        word, n = "".join(r.choice("abcdé") for _ in range(r.randint(5, 9))), 20_000
        for _ in range(12):  # variants of variants, ever rarer, with ties
            counts[word] += n
            n = max(3, n // r.choice([1, 3, 6]))
            at = r.randrange(len(word))
            word = word[:at] + r.choice(["", "x", "é", "ab"]) + word[at + r.randint(0, 1):]
    counts["a" * 3000] = counts["a" * 2999] = 9
    rows = [(w, part) for w, n in counts.items() for part in (n - 1, 1)] + [(None, 50)]
    words = spark.createDataFrame(rows, "word string, n bigint")
    want = expected(counts, "abcdéx")
    read = lambda: {tuple(x) for x in spelling.group_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert read() == want
    monkeypatch.setattr(spelling, "ROUND_BYTES", 128)  # filters that are broadcast in many rounds
    assert read() == want
