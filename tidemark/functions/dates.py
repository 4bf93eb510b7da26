"""Strict date parsing and calendar helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pickup-date spellings met in shipment loads, tried in this order.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy")

_FIELD = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "ss": r"\d{2}"}


def format_regex(fmt: str) -> str:
    """An anchored regex that a value must match whole to be read with ``fmt``.

    Fields have fixed widths (four-digit years, two-digit months and days) and
    every other character is a literal separator.
    """
    out, i = [], 0
    while i < len(fmt):
        for token, rx in _FIELD.items():
            if fmt.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


def parse_date_strict(c: Column, fmt: str) -> Column:
    """The date ``c`` names in format ``fmt``, or NULL; impossible dates give NULL."""
    return F.when(c.rlike(format_regex(fmt)), F.try_to_date(c, fmt))


def parse_date_any(c: Column, formats=DEFAULT_DATE_FORMATS, trim: bool = True) -> Column:
    """The date given by the first format that reads the whole value."""
    v = F.trim(c) if trim else c
    return F.coalesce(*[parse_date_strict(v, f) for f in formats]) if formats else F.lit(None).cast("date")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
