"""Finds personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import labelled, locate

# Possessive repeats and the look-behind match the same spans as plain patterns, but read long runs of letters or digits once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Matches only the first four characters, so that no number hides the next one; the group is all that may belong to it and one character more.
IBAN = r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+[A-Za-z0-9]?))[A-Z]{2}[0-9]{2}"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Characters of an account number by its country, spaces not counted.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}

#: Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "address|host|server|ip",
    "card": "card|visa|mastercard|amex|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "social": "ssn|social|security",
}
NEAR = 48  # characters before a span in which context words count
KEPT = 0.5  # score from which spans outside the four base kinds are reported


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def mod_97(found: Column) -> Column:
    """Remainder of an account number by 97 after its first four characters moved to the end; 1 for valid ones."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97).cast("int")

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step)


def account_numbers(text: Column, heads: Column) -> Column:
    """The spans of valid account numbers that begin at ``heads``, the matches of ``IBAN``.

    Capitalised words and numbers may follow an account number, so every end of a word is tried.  The
    country tells the length; for countries without a known one the longest valid number counts.
    """
    lengths = F.create_map(*(F.lit(x) for n, countries in IBAN_LENGTHS.items() for c in countries.split() for x in (c, n)))

    def longest(run: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(15), F.length(run)), lambda n: F.regexp_like(F.substr(run, n, F.lit(2)), F.lit("^[A-Z0-9](?![A-Za-z0-9])")))
        numbers = F.transform(ends, lambda n: F.left(run, n))
        size = lambda number: F.length(F.replace(number, F.lit(" "), F.lit("")))
        fits = lambda number: size(number) == F.coalesce(F.try_element_at(lengths, F.left(run, F.lit(2))), F.greatest(size(number), F.lit(15)))
        return F.try_element_at(F.filter(numbers, lambda number: fits(number) & (mod_97(number) == 1)), F.lit(-1))

    runs = F.regexp_extract_all(text, F.lit(IBAN), F.lit(1))
    spans = F.zip_with(heads, F.transform(runs, longest), lambda head, number: F.struct(
        head["start"].alias("start"), (head["start"] + F.length(number)).alias("end"), number.alias("found")))
    return F.when(F.size(heads) > 0, F.filter(spans, lambda s: s["found"].isNotNull())).otherwise(heads)


def _scored(text: Column, spans: Column, rank: int, kind: str, base: float) -> Column:
    before = lambda s: F.substring(text, F.greatest(s["start"] - NEAR, F.lit(0)).cast("int") + 1,
                                   F.least(s["start"], F.lit(NEAR)).cast("int"))
    raised = lambda s: F.when(F.regexp_like(before(s), F.lit(rf"(?i)\b(?:{CONTEXT[kind]})")), base + (1 - base) / 2).otherwise(F.lit(base))
    return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end"), raised(s).alias("score")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``findings``, an array of (rank, kind, start, end, score).

    E-mail and IP addresses, card numbers that pass Luhn's check and international phone numbers are
    always reported.  Account numbers have to pass the mod-97 check and be as long as their country's, and numbers shaped like
    social security numbers need a context word.  Positions count code points from 0, end exclusive.  Null and empty
    texts have no findings; rows with equal ids stay apart; other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_t"))
    parts = lambda s: F.split(s["found"], r"\.")
    small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    fits = {
        "email": (EMAIL, lambda s: F.lit(True), 0.9),
        "ip": (IP, lambda s: F.forall(parts(s), lambda p: small(p) & (F.substring(F.concat(F.lit("00"), p), -3, 3).cast("int") <= 255)), 0.7),
        "card": (CARD, lambda s: F.length(digits(s["found"])).between(16, 19) & F.call_function("luhn_check", digits(s["found"])), 0.8),
        "phone": (PHONE, lambda s: F.length(digits(s["found"])).between(8, 15), 0.6),
        "iban": (IBAN, lambda s: F.lit(True), 0.8),
        "social": (SOCIAL, lambda s: F.lit(True), 0.3),
    }
    located = rows.select(id_col, "_t", *(locate(F.col("_t"), pattern).alias(kind) for kind, (pattern, _, _) in fits.items()))
    located = located.withColumn("iban", account_numbers(F.col("_t"), F.col("iban")))
    found = [F.filter(_scored(F.col("_t"), F.filter(F.col(kind), good), rank, kind, score), lambda s: (s["rank"] < 4) | (s["score"] >= KEPT))
             for rank, (kind, (_, good, score)) in enumerate(fits.items())]
    return located.select(id_col, F.concat(*found).alias("findings"))
