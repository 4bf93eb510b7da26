"""A bounded, repeatable sample of labelled texts for fitting a small model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``; it tells held-out rows from rows to learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, longest: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list[int]]:
    """At most ``rows`` texts of at most ``longest`` bytes, with their labels, in a fixed random order.

    Longer texts are left out of fitting as a whole; no text is shortened.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & usable).select(id_col, F.col(label).cast("int").alias("_y"))
              .orderBy(F.xxhash64(F.lit(7), id_col), id_col).limit(rows))
    found = (docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_t"))
             .filter(F.octet_length("_t") <= longest).join(F.broadcast(chosen), id_col).select(id_col, "_t", "_y").collect())
    found.sort(key=lambda r: str(r[0]))
    return [r[1] for r in found], [r[2] for r in found]
