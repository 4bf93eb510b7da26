"""Type names and value-castability tests for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import parse_date_strict
from tidemark.functions.text import strip_ws


def type_name(dtype: T.DataType) -> str:
    """Spark SQL's lower-case name of a type: string, bigint, int, double, ..."""
    return dtype.simpleString().lower()


_INT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"
_BOOL = ("true", "false")


def fits_type(c: Column, type_name_: str) -> Column:
    """True where the text value, surrounding white space ignored, reads as the type.

    int and bigint: an optionally signed run of digits inside the type's range;
    double: a decimal number with an optional exponent; date: yyyy-MM-dd naming
    a real day; timestamp: such a date, a space or 'T', then hh:mm:ss with an
    optional fraction; boolean: true or false in any case; string: anything.
    """
    v = strip_ws(c.cast("string"))
    t = type_name_.lower()
    if t in ("int", "integer"):
        return v.rlike(_INT) & v.try_cast("int").isNotNull()
    if t in ("bigint", "long"):
        return v.rlike(_INT) & v.try_cast("bigint").isNotNull()
    if t in ("smallint", "short"):
        return v.rlike(_INT) & v.try_cast("smallint").isNotNull()
    if t in ("double", "float"):
        return v.rlike(_DOUBLE)
    if t == "date":
        return parse_date_strict(v, "yyyy-MM-dd").isNotNull()
    if t == "timestamp":
        return v.rlike(_TIME) & parse_date_strict(F.substring(v, 1, 10), "yyyy-MM-dd").isNotNull()
    if t == "boolean":
        return F.lower(v).isin(*_BOOL)
    if t == "string":
        return F.lit(True)
    return F.lit(False)


def fits_any(c: Column, types) -> Column:
    tests = [fits_type(c, t) for t in types]
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out
