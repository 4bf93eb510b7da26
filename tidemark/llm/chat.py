r"""Formats conversations for training as a prefix tree, so that shared turns are emitted once.

Template of a turn: ``<turn ROLE>TEXT</turn>`` and a line feed.  In roles and texts a backslash goes before each
``\``, ``<`` and ``>``, so no text can imitate a mark, and taking the backslashes away gives the text back.

Conversations that begin with the same turns share those nodes of the tree.  The tree is cut into chains: a node
belongs to the chain of one of the conversations through it, the same one as long as the path goes on with it.  Chains
are laid out depth first in one stream of tokens, each in one piece.  So a token sees its own chain up to itself and,
for each chain that the path came from, one interval of the stream; its position id counts the tokens on the path from the
root.  The conversation that leads in a node is the one with the lowest hash, which keeps the number of chains on a path
near the logarithm of the number of conversations.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import join_dealt, stored

TURN = r"(?s)^<turn ((?:[^\\>]|\\.)*+)>(.*)</turn>\n$"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<>])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _tokenizer(path: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _name_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the turns of each conversation and names the node that each one ends at by a hash of all turns up to it."""
    conversation, key, depth = object(), b"", 0
    for batch in batches:
        depths, keys = [], []
        for at, role, text in zip(batch.column(0).to_pylist(), *(batch.column(i).to_pylist() for i in (1, 2))):
            if at != conversation:
                conversation, key, depth = at, b"", 0
            role = role.encode()
            key = hashlib.blake2b(key + len(role).to_bytes(8) + role + text.encode(), digest_size=16).digest()
            depth += 1
            depths.append(depth)
            keys.append(key)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(depths, pa.int64()), pa.array(keys, pa.binary())], names=["conv_id", "role", "text", "depth", "key"])


def _encoder(file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                opened, inner, closed = ([e.ids for e in tokenizer.encode_batch(part.column(i).to_pylist(), add_special_tokens=False)] for i in (3, 4, 5))
                own = [r == "assistant" for r in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([a + b + c for a, b, c in zip(opened, inner, closed)], pa.list_(pa.int32())),
                     pa.array([len(a) for a in opened], pa.int32()), pa.array([len(a) + len(b) * o for a, b, o in zip(opened, inner, own)], pa.int32())],
                    names=["chain", "depth", "role", "token_ids", "loss_from", "loss_to"])
    return encode


def format_conversations(turns: DataFrame, vocabulary: str | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and which nodes of other chains each conversation begins with.

    Nodes: chain and depth (which name the node), role, token_ids, start and end in the stream, position (of the first token), ancestors
    (intervals of the stream that the node's tokens also see), loss_from and loss_to (the tokens of an assistant's text; equal for other roles).
    Beginnings: chain (the conversation's own), owner (the other chain), first and last (depths there).  The field ``id`` of a
    chain is the id of its conversation.

    Turns are ordered by turn, role and text, null turns first; null roles and texts are empty; repeated rows are turns of their
    own.  Rows with a null conversation id form one conversation.  An empty table gives two empty ones.  A conversation of any length
    passes through one task turn by turn; it is never held whole.
    """
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), clean(role_col).alias("role"), clean(text_col).alias("text"))
    kind = turns.schema[conv_col].dataType.simpleString()
    steps = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
             .mapInArrow(_name_nodes, f"conv_id {kind}, role string, text string, depth bigint, key binary"))
    steps = stored(steps.withColumn("chain", F.struct(F.xxhash64("conv_id").alias("hash"), F.col("conv_id").alias("id"))).drop("conv_id"), "turns")

    met = steps.groupBy("key").agg(F.min("chain").alias("owner"), F.count("*").alias("n")).filter("n > 1").select("key", "owner")
    hops = stored(join_dealt(steps.select("chain", "depth", "key"), met, ["key"], "inner").filter("owner != chain")
                  .groupBy("chain", "owner").agg(F.min("depth").alias("first"), F.max("depth").alias("last")), "beginnings")
    above = stored(hops.groupBy("chain").agg(F.max("last").alias("above")), "above")
    own = steps.join(above, "chain", "left").filter(F.col("depth") > F.coalesce("above", F.lit(0)))
    marked = own.select("chain", "depth", "role", F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")), escape(F.col("text")), F.lit("</turn>\n"))
    shape = f"chain struct<hash:bigint,id:{kind}>, depth bigint, role string, token_ids array<int>, loss_from int, loss_to int"
    nodes = stored(marked.mapInArrow(_encoder(file), shape), "nodes")
    return nodes.join(_place(nodes.select("chain", "depth", F.size("token_ids").cast("bigint").alias("n")), hops), ["chain", "depth"]), hops


def _place(sizes: DataFrame, hops: DataFrame) -> DataFrame:
    """(chain, depth, start, end, position, ancestors) for nodes of ``n`` tokens."""
    before = lambda w, c: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = stored(sizes.withColumn("inside", before(Window.partitionBy("chain").orderBy("depth"), "n")), "inside")
    # A chain comes before those that branch off from it, and of these the ones from deeper nodes come first.
    path = hops.groupBy("chain").agg(F.array_sort(F.collect_list(F.struct("last", "owner"))).alias("from"))
    step = lambda owner, less: F.struct(owner.alias("owner"), less.cast("bigint").alias("less"))
    above = F.coalesce(F.transform("from", lambda h: step(h["owner"], -h["last"])), F.array())
    ordered = (inside.groupBy("chain").agg(F.sum("n").alias("n")).join(path, "chain", "left")
               .select("chain", "n", F.concat(above, F.array(step(F.col("chain"), F.lit(-(1 << 62))))).alias("path")))
    ranged = stored(ordered.repartitionByRange("path").withColumn("range", F.spark_partition_id()), "ranges")
    ranges = ranged.groupBy("range").agg(F.sum("n").alias("n")).select("range", before(Window.orderBy("range"), "n").alias("ahead"))
    starts = stored(ranged.withColumn("within", before(Window.partitionBy("range").orderBy("path"), "n")).join(ranges, "range")
                    .select("chain", (F.col("ahead") + F.col("within")).alias("begin")), "starts")
    branched = hops.select(F.col("owner").alias("chain"), F.col("last").alias("depth")).distinct()
    seen = branched.join(inside, ["chain", "depth"]).join(starts, "chain").select(
        F.col("chain").alias("owner"), F.col("depth").alias("last"), F.struct(F.col("begin").alias("start"), (F.col("begin") + F.col("inside") + F.col("n")).alias("end")).alias("interval"))
    lines = join_dealt(hops.select("chain", "owner", "last"), seen, ["owner", "last"], "inner").groupBy("chain").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("last", "interval"))), lambda h: h["interval"]).alias("line"),
        F.sum(F.col("interval.end") - F.col("interval.start")).alias("ahead"))
    placed = inside.join(starts.join(lines, "chain", "left"), "chain")
    start = F.col("begin") + F.col("inside")
    line = F.coalesce("line", F.array().cast("array<struct<start:bigint,end:bigint>>"))
    own = F.array(F.struct(F.col("begin").alias("start"), start.alias("end")))
    return placed.select("chain", "depth", start.alias("start"), (start + F.col("n")).alias("end"), (F.coalesce("ahead", F.lit(0)) + F.col("inside")).alias("position"),
                         F.when(F.col("inside") > 0, F.concat(line, own)).otherwise(line).alias("ancestors"))


def read_back(tree: DataFrame, beginnings: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(conv_id, depth, role, text, learned, formatted): every turn of every conversation, rebuilt from tokens alone.

    ``learned`` is the text under the loss mask, ``formatted`` the turn as it was emitted.
    """
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file)
        for batch in batches:
            ids, lo, hi = (batch.column(i).to_pylist() for i in (2, 3, 4))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string()),
                 pa.array(tokenizer.decode_batch([x[a:b] for x, a, b in zip(ids, lo, hi)], skip_special_tokens=False), pa.string())],
                names=["chain", "depth", "formatted", "learned"])

    kind = tree.schema["chain"].dataType.simpleString()
    text = tree.select("chain", "depth", "token_ids", "loss_from", "loss_to").mapInArrow(decode, f"chain {kind}, depth bigint, formatted string, learned string")
    text = stored(text.select("chain", "depth", unescape(F.regexp_extract("formatted", TURN, 1)).alias("role"), unescape(F.regexp_extract("formatted", TURN, 2)).alias("text"),
                              unescape(F.col("learned")).alias("learned"), "formatted"), "decoded")
    shared = beginnings.select("chain", "owner", F.explode(F.sequence("first", "last")).alias("depth"))
    read = join_dealt(shared, text.join(shared.select(F.col("owner").alias("chain"), "depth").distinct(), ["chain", "depth"], "left_semi")
                      .withColumnRenamed("chain", "owner"), ["owner", "depth"], "inner")
    return text.unionByName(read.drop("owner")).select(F.col("chain.id").alias("conv_id"), "depth", "role", "text", "learned", "formatted")
