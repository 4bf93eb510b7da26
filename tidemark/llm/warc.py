r"""Writes web pages to WARC archives and reads archives of any size back.

An archive is read in many tasks, each from where its part of the file happens to begin.  A record begins with
``WARC/1.`` at the start of a line, but so may a line inside a payload.  Every such place is therefore only a candidate;
its header says where the next record would begin.  Candidates that point at each other in turn are taken together as
chains, and pointers between chains are doubled until everything that can be reached from the start of a file is known.
What cannot be reached lies inside a payload and is put back into it.

All work is done by Spark's own functions, so archives may lie in any store that Spark reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import join_dealt, stored

GAP = "\r\n\r\n"  # ends headers and records
MARK = "\r\nWARC/1."  # no header line but a record's first can begin so


def _urn(id_: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(id_.cast("string")), F.lit("")), F.lit(">"))


def page_of(record_id: Column) -> Column:
    """The page's id as text, from the id of its record; null for a page without one."""
    return F.nullif(F.url_decode(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1)), F.lit(""))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_shared: int = 100, compression: str = "none", written_at: dt.datetime | None = None) -> None:
    """Writes a record for each page into new archives in ``folder``.

    Of pages with equal payloads of ``least_shared`` bytes or more, the one with the smallest id gets a ``response`` record with
    the payload; the others get ``revisit`` records that refer to it.  All others are responses.  Null payloads are empty, null
    ids sort last, and rows that share the smallest id are all responses.  ``compression`` may be ``gzip``; a compressed archive
    is read by one task.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    known = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    shared = (known.filter(F.col("size") >= least_shared).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "first", F.lit(True).alias("again")))
    rows = join_dealt(known, shared, ["digest"])
    again = F.coalesce(F.col("again"), F.lit(False)) & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(GAP))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    moment = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _urn(F.col("id")), F.lit(f"\r\nWARC-Date: {moment}\r\nWARC-Target-URI: "), uri,
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "), _urn(F.col("first")))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(again, 0).otherwise(F.col("size")), F.lit(GAP), http, F.when(again, "").otherwise(F.col("payload").cast("string")))
    rows.select(record.alias("value")).write.option("lineSep", GAP).option("compression", compression).text(folder)


def _header(text: Column) -> Column:
    return F.substring_index(text, GAP, 1)


def _field(header: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def _length(header: Column) -> Column:
    return _field(header, "Content-Length").try_cast("bigint")


def _place_candidates(pieces: DataFrame) -> DataFrame:
    """(file, block, row, at, next, whole): where each piece begins, and where the record after it would.

    Sizes are summed within blocks and over the blocks of a file, so that no task walks through a whole file.
    """
    header = _header(F.col("value"))
    sized = stored(pieces.select("file", "block", "row", F.octet_length("value").cast("bigint").alias("size"), F.octet_length(header).cast("bigint").alias("head"),
                                 _length(header).alias("length")), "candidates")
    before = lambda w: F.coalesce(F.sum("bytes").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sized = sized.withColumn("bytes", F.col("size") + len(MARK))
    blocks = sized.groupBy("file", "block").agg(F.sum("bytes").alias("bytes")).select("file", "block", before(Window.partitionBy("file").orderBy("block")).alias("ahead"))
    start = F.col("ahead") + F.col("inside")
    headed = F.col("size") >= F.col("head") + len(GAP)
    after = F.when(headed, start + F.col("head") + F.col("length") + 2 * len(GAP))
    return (sized.withColumn("inside", before(Window.partitionBy("file", "block").orderBy("row"))).join(blocks, ["file", "block"])
            .select("file", "block", "row", F.greatest(start - len(MARK) + 2, F.lit(0)).alias("at"), after.alias("next"),
                    (after <= start + F.col("size") + 2).alias("whole")))


def _reachable(candidates: DataFrame) -> DataFrame:
    """Adds ``chain`` to ``candidates`` and keeps those that the start of their file leads to."""
    order = Window.partitionBy("file", "block").orderBy("at")
    linked = stored(candidates.withColumns({"follows": F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False)),
                                            "leads": F.coalesce(F.lead("at").over(order) == F.col("next"), F.lit(False))}), "linked")
    jumps = linked.filter("NOT leads AND next IS NOT NULL").select("file", F.col("next").alias("at"), F.lit(True).alias("target")).distinct()
    begins = F.when(~F.col("follows") | F.col("target").isNotNull(), F.col("at"))
    chained = stored(linked.join(jumps, ["file", "at"], "left").withColumn("chain", F.last(begins, ignorenulls=True).over(order)), "chains")
    ends = chained.groupBy("file", "chain").agg(F.max_by("next", "at").alias("next"))
    hops = stored(ends.join(ends.select("file", F.col("chain").alias("next")), ["file", "next"]).filter("next > chain").select("file", "chain", "next"), "hops")
    reached = stored(ends.filter("chain = 0").select("file", "chain"), "reached")
    while True:
        onward = stored(reached.join(hops, ["file", "chain"]).select("file", F.col("next").alias("chain")), "onward")
        if onward.isEmpty():
            return chained.filter("next IS NOT NULL").join(reached, ["file", "chain"], "left_semi")
        reached = stored(reached.unionByName(onward).distinct(), "reached")
        hops = stored(hops.join(hops.select("file", F.col("chain").alias("next"), F.col("next").alias("further")), ["file", "next"]).select("file", "chain", F.col("further").alias("next")), "hops")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives at ``path``: file, type, record_id, refers_to, uri, digest, size, payload.

    ``digest`` is the declared one.  ``payload`` is binary, without HTTP headers; ``size`` is its length, for a revisit that of the
    payload it refers to, as declared, and its own payload is null.  Files without records give no rows.  A record that the end of a file cuts off
    keeps what there is.  If a header gives a wrong length, the records after it in its file cannot be reached.
    """
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    candidates = stored(_place_candidates(pieces), "placed")
    real = stored(_reachable(candidates).select("file", "at", "whole"), "records").hint("merge")
    # Nearly all pieces are whole records.  The others belong to the last record before them.
    marked = candidates.select("file", "block", "row", "at").join(real, ["file", "at"], "left")
    own = F.when(F.col("whole").isNotNull(), F.struct("at", "whole"))
    inside = F.last(own, ignorenulls=True).over(Window.partitionBy("file", "block").orderBy("at"))
    blocks = marked.groupBy("file", "block").agg(F.max(own).alias("last"))
    earlier = blocks.select("file", "block", F.last("last", ignorenulls=True).over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    owned = marked.withColumn("owner", inside).join(earlier, ["file", "block"]).withColumn("owner", F.coalesce("owner", "earlier"))
    odd = owned.filter("whole IS NULL OR NOT whole").select("row", "at", F.when(~F.col("owner.whole"), F.col("owner.at")).alias("record"), F.lit(True).alias("odd"))
    joined = join_dealt(pieces, odd, ["row"])
    parts = joined.filter("record IS NOT NULL").groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    mended = parts.select("path", F.array_join(F.transform("parts", lambda p: p["value"]), MARK).alias("value"))
    return _parse(joined.filter("odd IS NULL").select("path", "value").unionByName(mended))


def _parse(records: DataFrame) -> DataFrame:
    header = _header(F.col("value"))
    rest = lambda text, head: F.substring(text.cast("binary"), F.octet_length(head) + len(GAP) + 1, F.lit((1 << 31) - 1))
    block = F.substring(rest(F.col("value"), header), F.lit(1), _length(header).cast("int"))
    found = records.select(F.col("path").alias("file"), header.alias("header"), block.alias("block")).select(
        "file", _field(F.col("header"), "WARC-Type").alias("type"), _field(F.col("header"), "WARC-Record-ID").alias("record_id"),
        _field(F.col("header"), "WARC-Refers-To").alias("refers_to"), _field(F.col("header"), "WARC-Target-URI").alias("uri"),
        _field(F.col("header"), "WARC-Payload-Digest").alias("digest"), _field(F.col("header"), "Content-Type").startswith("application/http").alias("http"), "block")
    http = F.when(F.col("http"), _header(F.col("block").cast("string")))
    payload = F.when(F.col("type") != "revisit", F.when(F.col("http"), rest(F.col("block"), http)).otherwise(F.col("block")))
    return found.withColumn("payload", payload).select(
        "file", "type", "record_id", "refers_to", "uri", "digest",
        F.when(F.col("type") == "revisit", _length(http)).otherwise(F.octet_length("payload")).cast("bigint").alias("size"), "payload")
