"""Column expressions that turn values into text and tidy text values.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation and run where the data is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Java regular expressions see it, including no-break and
# other Unicode spaces that loaders leave in names.
WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def short_key(text: Column) -> Column:
    """Bytes that are equal exactly where texts are equal, and never more than 33.

    Texts of up to 32 bytes stand for themselves, longer ones for their SHA-256 behind a byte that begins no text.
    Groupings by this key need memory for the number of texts, not for their length.
    """
    plain = text.cast("binary")
    return F.when(F.octet_length(plain) <= 32, plain).otherwise(F.concat(F.lit(b"\xff"), F.unhex(F.sha2(plain, 256))))


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal with a fractional digit.

    Spark renders 1e7 as ``1.0E7``; this gives ``10000000.0``.  Values of
    magnitude 1e-3 up to 1e7 already print plainly; larger ones go through a
    decimal, whose text keeps the shortest digits; smaller ones are written out.
    """
    plain = c.cast("string")
    dec = c.try_cast("decimal(38,18)").cast("string")
    dec = F.regexp_replace(dec, r"(\.\d*?)0+$", "$1")
    dec = F.regexp_replace(dec, r"\.$", ".0")
    big = (F.abs(c) >= F.lit(1e7)) & (F.abs(c) < F.lit(1e20))
    # Below 0.001 the digits of "d.dddE-n" move behind n - 1 zeros.
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(plain, r"^-?([0-9.]+)E-", 1), r"\.0$", ""), r"\.", "")
    zeros = F.repeat(F.lit("0"), F.regexp_extract(plain, r"E-([0-9]+)$", 1).try_cast("int") - 1)
    small = F.concat(F.when(c < 0, F.lit("-0.")).otherwise(F.lit("0.")), zeros, digits)
    # From 1e20 on, the digits of "d.dddEn" are filled up with zeros.
    whole = F.regexp_replace(F.regexp_replace(F.regexp_extract(plain, r"^-?([0-9.]+)E", 1), r"\.0$", ""), r"\.", "")
    length = F.regexp_extract(plain, r"E([0-9]+)$", 1).try_cast("int") + 1
    huge = F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.rpad(whole, length, "0"), F.lit(".0"))
    return (F.when(c.isNull(), F.lit(None).cast("string")).when(big & dec.isNotNull(), dec).when(plain.rlike(r"E[0-9]"), huge)
            .when(plain.contains("E-"), small).otherwise(plain))


def utc_text(c: Column, time_zone: str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC, whatever the session zone."""
    shifted = F.to_utc_timestamp(c, time_zone) if time_zone.upper() not in ("UTC", "Z", "GMT", "ETC/UTC") else c
    base = F.date_format(shifted, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(c) % F.lit(1_000_000)
    frac = F.regexp_replace(F.format_string("%06d", micros), "0+$", "")
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), frac))


def value_text(c: Column, dtype: T.DataType, time_zone: str = "UTC") -> Column:
    """Any column's value as text, NULL kept as NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return utc_text(c, time_zone)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def missing(c: Column, dtype: T.DataType) -> Column:
    """True where a value counts as missing: NULL, or NaN in a floating column."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


# ---------------------------------------------------------------------------
# Cleaning expressions.  Each is idempotent: applying it twice equals once.
# ---------------------------------------------------------------------------

def clean_text(c: Column, case: str = "none", strip_pattern: str | None = None) -> Column:
    """Trim outer white space, collapse inner runs to one space, optionally fix case."""
    out = c
    if strip_pattern:
        out = F.regexp_replace(out, strip_pattern, "")
    out = F.regexp_replace(out, f"{WS}+", " ")
    out = F.regexp_replace(out, r"^ | $", "")
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    elif case == "title":
        out = F.initcap(out)
    return out


# An e-mail address: exactly one '@', something before it, and a domain that
# holds a dot with characters on both sides; no spaces anywhere.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def clean_email(c: Column) -> Column:
    """Trim and lower-case an e-mail; anything that is not an address becomes NULL."""
    e = F.lower(strip_ws(c))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def clean_phone(c: Column) -> Column:
    """Keep digits and a leading '+'; a leading '00' becomes '+'; no digits gives NULL."""
    t = F.regexp_replace(c, f"^{WS}+", "")
    plus = t.startswith("+")
    digits = F.regexp_replace(t, r"[^0-9]", "")
    intl = plus | digits.startswith("00")
    body = F.when(~plus & digits.startswith("00"), F.regexp_replace(digits, "^00", "")).otherwise(digits)
    out = F.when(intl, F.concat(F.lit("+"), body)).otherwise(body)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(F.length(body) == 0, F.lit(None).cast("string")).otherwise(out)


def clean_key(c: Column, width: int | None = None, pad: str = "0") -> Column:
    """Trim and upper-case an identifier; pad to ``width`` only when shorter."""
    k = F.upper(strip_ws(c))
    if width:
        k = F.when(F.length(k) < width, F.lpad(k, width, pad)).otherwise(k)
    return k


# Spellings read as booleans after trimming and ignoring case.
TRUE_TOKENS = ("y", "yes", "true", "t", "1")
FALSE_TOKENS = ("n", "no", "false", "f", "0")


def clean_boolean(c: Column, true_tokens=TRUE_TOKENS, false_tokens=FALSE_TOKENS) -> Column:
    t = F.lower(strip_ws(c.cast("string")))
    return (F.when(t.isin(*true_tokens), F.lit(True))
            .when(t.isin(*false_tokens), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def category_group(c: Column) -> Column:
    """The group of a category spelling: trimmed, upper-cased, inner spaces collapsed."""
    return F.upper(clean_text(c))
