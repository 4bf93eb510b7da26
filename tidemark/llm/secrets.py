"""Finds secrets: known forms by pattern, and other random-looking strings by a battery of tests.

A long run of letters and digits is a candidate.  Its encoding is inferred from its
characters.  Four tests ask whether it could be uniformly random in that
alphabet: chi-squared on eight equal parts of the alphabet, a runs test on its two halves, the
serial correlation of neighbours, and one that looks for words.  Strings that fail are identifiers or words.  How small a
p-value has to be is settled over the whole corpus by false-discovery control, apart for each range of
lengths, as long strings give themselves away more easily than short ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.llm.spans import labelled, locate
from tidemark.llm.storage import stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Alphabets in the order of their codes, the narrowest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "hex capitals": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64 for links": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
COMMON = "etaoinsrl"  # letters that make up most of the words of many languages
FALSE_REJECTIONS = 0.05


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _by_alphabet(found: Column, value: Callable[[str], Column]) -> Column:
    """``value`` of the narrowest alphabet that holds all characters of the string; null if none does."""
    out = F.lit(None)
    for letters in reversed(ALPHABETS.values()):
        inside = F.regexp_like(found, F.lit(f"^[{letters.replace('-', chr(92) + '-')}]+$"))
        out = F.when(inside, value(letters)).otherwise(out)
    return out


def _eighths(found: Column) -> Column:
    """The string with each character as the eighth (0 to 7) of the inferred alphabet it lies in; null if none fits."""
    codes = lambda letters: "".join(str(8 * i // len(letters)) for i in range(len(letters)))
    out = _by_alphabet(found, lambda letters: F.translate(found, letters, codes(letters)))
    return F.when(F.regexp_like(found, F.lit("[0-9]")) & F.regexp_like(found, F.lit("[A-Za-z]")), out)


def _kind_of(c: str) -> str:
    return "a" if c.islower() else "A" if c.isupper() else "0"


def wordiness(found: Column) -> Column:
    """How far the string leans towards words, as a standard normal value if it is random in its alphabet.

    Words hold more common letters, and change less often between capitals, small letters and other characters.
    """
    n = F.length(found).cast("double")
    common = n - F.length(F.translate(found, COMMON + COMMON.upper(), ""))
    every = "".join(dict.fromkeys("".join(ALPHABETS.values())))
    kinds = F.translate(found, every, "".join(map(_kind_of, every)))
    for kind in "aA0":
        kinds = F.regexp_replace(kinds, f"{kind}{{2,}}", kind)
    changes = F.length(kinds) - 1

    def leaning(letters: str) -> Column:
        p = sum(c.lower() in COMMON for c in letters) / len(letters)
        q = 1 - sum((sum(_kind_of(c) == kind for c in letters) / len(letters)) ** 2 for kind in "aA0")
        return ((common - n * p) / F.sqrt(n * (p * (1 - p))) + ((n - 1) * q - changes) / F.sqrt((n - 1) * (q * (1 - q)))) / 2 ** 0.5

    return _by_alphabet(found, leaning)


def randomness(eighths: Column, words: Column) -> Column:
    """The smallest p-value of the four tests, corrected for their number; ``words`` is the string's ``wordiness``."""
    n = F.length(eighths).cast("double")
    count = lambda c: (n - F.length(F.replace(eighths, F.lit(c), F.lit("")))).cast("double")
    chi = sum(((count(str(i)) - n / 8) * (count(str(i)) - n / 8) for i in range(8)), F.lit(0.0)) / (n / 8)
    uneven = upper_tail((F.cbrt(chi / 7) - (1 - 2 / 63)) / (2 / 63) ** 0.5)
    halves = F.translate(eighths, "01234567", "aaaabbbb")
    runs = F.length(F.regexp_replace(F.regexp_replace(halves, "a+", "a"), "b+", "b"))
    low = n - F.length(F.replace(halves, F.lit("a"), F.lit("")))
    mean = 2 * low * (n - low) / n + 1
    spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
    grouped = 2 * upper_tail(F.abs(runs - mean) / spread)
    value = F.transform(F.filter(F.split(eighths, ""), lambda c: c != ""), lambda c: c.cast("double") - 3.5)
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    pairs = F.zip_with(F.slice(value, F.lit(1), F.size(value) - 1), F.slice(value, F.lit(2), F.size(value) - 1), lambda a, b: a * b)
    follows = 2 * upper_tail(F.abs(total(pairs) / total(F.transform(value, lambda x: x * x))) * F.sqrt(n))
    return F.least(F.lit(1.0), 4 * F.least(uneven, grouped, follows, F.when(words > 0, upper_tail(words)).otherwise(1.0)))


def _thresholds(tested: DataFrame) -> dict[int, int]:
    """Per range of lengths, the first tenth of -log10(p) at which strings count as not random.

    The largest p-value is taken whose expected share of false rejections stays below ``FALSE_REJECTIONS``.
    Counts by tenth replace the ranking of all p-values, so a few hundred rows decide.
    """
    tenths = tested.groupBy("sizes", "tenth").agg(F.count("*").alias("n"))
    beyond = F.sum("n").over(Window.partitionBy("sizes").orderBy(F.desc("tenth")))
    all_ = F.sum("n").over(Window.partitionBy("sizes"))
    found = tenths.select("sizes", "tenth", (F.pow(F.lit(10.0), -F.col("tenth") / 10) * all_ <= FALSE_REJECTIONS * beyond).alias("holds"))
    return {r[0]: r[1] for r in found.filter("holds").groupBy("sizes").agg(F.min("tenth")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``findings``, an array of (rank, kind, start, end, score).

    Kinds: ``assign`` (a named secret and its value), ``access`` (cloud access keys), ``hex`` (32 or more
    hexadecimal digits) and ``random`` (other strings that pass the tests and overlap none of these).  Positions count code points
    from 0, end exclusive.  Null and empty texts have no findings; rows with equal
    ids stay apart; other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_t"))
    located = rows.select(id_col, locate(F.col("_t"), ASSIGN).alias("a"), locate(F.col("_t"), ACCESS).alias("k"),
                          locate(F.col("_t"), HEX).alias("h"), locate(F.col("_t"), CANDIDATE).alias("c"))
    value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2))
    base = F.concat(labelled(F.filter("a", lambda s: value(s) >= 8), 0, "assign"),
                    labelled(F.filter("k", lambda s: F.length(s["found"]) >= 16), 1, "access"), labelled(F.col("h"), 2, "hex"))
    free = F.filter("c", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    tested = F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _eighths(s["found"]).alias("eighths"), wordiness(s["found"]).alias("words")))
    scan = located.select(id_col, base.alias("base"), "c").select(id_col, "base", tested.alias("c"))
    p = F.transform(F.filter("c", lambda s: s["eighths"].isNotNull()), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), randomness(s["eighths"], s["words"]).alias("p")))
    tenth = lambda s: F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest(s["p"], F.lit(1e-30))))).cast("int")
    sizes = lambda s: F.floor(F.log2((s["end"] - s["start"]).cast("double"))).cast("int")
    scan = stored(scan.select(id_col, "base", p.alias("c")).select(id_col, "base", F.transform("c", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["p"].alias("p"), tenth(s).alias("tenth"), sizes(s).alias("sizes"))).alias("c")), "candidates")
    limits = _thresholds(scan.select(F.explode("c").alias("s")).select("s.sizes", "s.tenth"))
    random = lambda s: F.lit(True)
    if limits:
        table = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        random = lambda s: s["tenth"] < F.coalesce(F.try_element_at(table, s["sizes"]), F.lit(1000))
    return scan.select(id_col, F.concat("base", F.transform(F.filter("c", random), lambda s: F.struct(
        F.lit(3).alias("rank"), F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["p"].alias("score")))).alias("findings"))
