import random

from tidemark.llm.repeats import find_repeats


def all_runs(words):
    """Every run by its definition: one pass for each period."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            to = at
            while to + q < len(words) and words[to] == words[to + q]:
                to += 1
            start, end = at, to + q
            if end - start >= max(24, 3 * q) and not any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, q)):
                found.append((start, end - start, q))
            at = max(to, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(seed):
    r, words = random.Random(seed), []
    for _ in range(r.randint(1, 6)):
        period = [r.choice("ab" if r.random() < 0.4 else "abcdefghijklmnopqrstuvw") for _ in range(r.choice([1, 2, 7, 8, 9, 16, 17, 31, 33, 50]))]
        words += (period * 12)[:r.randint(1, 250)] + [f"w{r.randrange(900)}" for _ in range(r.randint(0, 20))]
    return words


def test_runs_equal_their_definition(spark):
    texts = [repetitive(seed) for seed in range(250)]
    rows = [(i, r"	 ".join(w), "x") for i, w in enumerate(texts)]
    got = {r.id: r for r in find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)).collect()}
    for i, words in enumerate(texts):
        runs = all_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_rows_stay_apart(spark):
    rows = [(None, "a " * 40), (None, "a " * 40), (1, None), (1, ""), (1, " \n"), (2, "b"), (3, "long " * 300_000), (4, "x" * 3_000_000)]
    got = find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.id or 0, r.n_words, [tuple(x) for x in r.runs], len(r.collapsed)) for r in got) == [
        (0, 40, [(0, 40, 1)], 1), (0, 40, [(0, 40, 1)], 1), (1, 0, [], 0), (1, 0, [], 0), (1, 0, [], 0), (2, 1, [], 1),
        (3, 300_000, [(0, 300_000, 1)], 4), (4, 1, [], 3_000_000)]
