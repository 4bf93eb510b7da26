"""Exact duplicates by naming blocks: equal texts get equal integers, different texts different ones.

Texts are cut into blocks of a fixed size.  All distinct blocks are sorted and
numbered; then neighbouring numbers are taken in pairs, and the distinct pairs are
sorted and numbered in turn, until each document is left with one number.  No
name rests on a hash alone: hashes only bring equal blocks together, and two blocks
with one hash are told apart by their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored, with_row_key

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """Distinct keys in sorted order with an integer name each."""
    return stored(distinct.orderBy(*keys).withColumn("name", F.monotonically_increasing_id()), "names")


def _block_names(blocks: DataFrame) -> DataFrame:
    """(key, block, name): ``block`` is null where a key stands for one content only, as nearly all do."""
    contents = stored(blocks.distinct().groupBy("key").agg(F.count("*").alias("contents")), "contents")
    shared = contents.filter("contents > 1").select("key")
    distinct = contents.filter("contents = 1").select("key", F.lit(None).cast("binary").alias("block"))
    if not shared.isEmpty():
        distinct = distinct.unionByName(blocks.join(shared, "key", "left_semi").select("key", "block").distinct())
    return _numbered(distinct, "key", "block")


def name_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192,
                   key_bits: int = 64) -> DataFrame:
    """(id, text_sha256, depth, name): two documents have equal depth and name exactly when their texts are equal.

    Ids have to be unique and not null.
    ``key_bits`` shortens the hash that brings blocks together; results do not depend on it.
    """
    text = normalised(F.col(text_col)).cast("binary")
    count = F.greatest(F.lit(1), F.ceil(F.length("_t") / block_bytes)).cast("int")
    cut = docs.select(F.col(id_col).alias("id"), text.alias("_t")).select(
        "id", "_t", F.transform(F.sequence(F.lit(0), count - 1),
                                lambda i: F.substring(F.col("_t"), i * block_bytes + 1, F.lit(block_bytes))).alias("_b"))
    key = lambda b: F.shiftrightunsigned(F.xxhash64(b), 64 - key_bits) if key_bits < 64 else F.xxhash64(b)
    light = stored(cut.select("id", F.sha2("_t", 256).alias("text_sha256"), F.transform("_b", key).alias("keys")), "block-keys")
    names = _block_names(cut.select(F.explode("_b").alias("block")).select(key(F.col("block")).alias("key"), "block"))
    row = light.select("id", F.posexplode("keys").alias("at", "key"))
    plain = names.filter("block IS NULL").select("key", "name")
    level = row.join(plain, "key").select("id", "at", "name")
    exact = names.filter("block IS NOT NULL")
    if not exact.isEmpty():
        content = cut.select("id", F.posexplode("_b").alias("at", "block")).withColumn("key", key(F.col("block")))
        level = level.unionByName(content.join(exact, ["key", "block"]).select("id", "at", "name"))
    sizes = light.select("id", F.size("keys").alias("left"))
    level = stored(level.join(sizes, "id"), "named-blocks")
    done, depth = [], 0
    while True:
        done.append(level.filter("left = 1").select("id", F.lit(depth).alias("depth"), "name"))
        rest = level.filter("left > 1")
        if rest.isEmpty():
            break
        pairs = stored(rest.groupBy("id", F.expr("at div 2").cast("int").alias("at"), F.expr("(left + 1) div 2").cast("int").alias("left"))
                       .agg(F.min(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
                            F.coalesce(F.min(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b")), "pairs")
        level = stored(pairs.join(_numbered(pairs.select("a", "b").distinct(), "a", "b"), ["a", "b"])
                       .select("id", "at", "name", "left"), "named-pairs")
        depth += 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return light.select("id", "text_sha256").join(found, "id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192,
                     key_bits: int = 64) -> DataFrame:
    """Per document: its id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    has become one space; a null text equals an empty one.  The document with the
    smallest id of a group stays.  Null ids come after all others, and of rows with one id and text one
    stays.  Extra columns are not read; an empty table gives no rows.
    """
    keyed = with_row_key(docs.select(id_col, text_col), id_col)
    return group_keyed(keyed, text_col, block_bytes, key_bits).select(
        F.col("row_key.id").alias(id_col), F.col("keep_key.id").alias("keep_id"), "group_size", "kept", "text_sha256")


def group_keyed(keyed: DataFrame, text_col: str = "text", block_bytes: int = 8192, key_bits: int = 64) -> DataFrame:
    """The same for rows with a stored ``row_key``: row_key, keep_key, group_size, kept, text_sha256."""
    named = stored(name_documents(keyed, "row_key", text_col, block_bytes, key_bits), "identities")
    groups = stored(named.groupBy("depth", "name").agg(F.min("id").alias("keep_key"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["depth", "name"]).select(
        F.col("id").alias("row_key"), "keep_key", "group_size", (F.col("id") == F.col("keep_key")).alias("kept"), "text_sha256")
