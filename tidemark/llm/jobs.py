"""Jobs over the tables ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``pages`` of a folder.

Each takes a session and the folder, applies one operator to the whole table and reports what it did in
few columns: positions, sizes and digests instead of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (block_naming, chat, decontamination, minhash, packing, personal_data, quality, repeats, secrets, sharding, toxicity, warc)
from tidemark.llm.labelled_sample import remainder, sample_labelled
from tidemark.llm.spans import count_kind, joined
from tidemark.session import fresh_folder, read_table

SHARDS = 16
SAMPLE_ROWS, SAMPLE_LONGEST = 3000, 1 << 16  # labelled texts a classifier is fitted to, and the bytes of the longest one


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, sources mixed evenly."""
    return packing.pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shuffle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in 16 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", (F.length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, at 75 % of shared five-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of copies that differ in white space at most."""
    return block_naming.exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """The quality network, fitted to labelled documents that are not held out."""
    return quality.fit(*_as_bytes(sample_labelled(docs, labels, "quality", remainder("doc_id", 4) != 2, SAMPLE_ROWS, SAMPLE_LONGEST)))


def _as_bytes(sample: tuple[list[str], list[int]]) -> tuple[list[bytes], list[int]]:
    return [t.encode() for t in sample[0]], sample[1]


def _judged(docs: DataFrame, held_out: Column, score: Column, limit: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= limit).cast("int"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return _judged(docs, remainder("doc_id", 4) == 2, quality.scorer(model)("text"), 0.7)


def judge_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    sample = sample_labelled(docs, read_table(spark, data_dir, "labels"), "toxic", remainder("doc_id", 5) != 0, SAMPLE_ROWS, SAMPLE_LONGEST)
    return _judged(docs, remainder("doc_id", 5) == 0, toxicity.scorer(toxicity.fit(*sample))("text"), 0.5)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return _spans(found, ("assign", "access", "hex"), by_start=True)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return _spans(found, ("email", "ip", "card", "phone"), by_start=False)


def _spans(found: DataFrame, kinds: tuple[str, ...], by_start: bool) -> DataFrame:
    base = F.filter("findings", lambda s: s["rank"] < len(kinds))
    return found.select("doc_id", *(count_kind(F.col("findings"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(joined(base, by_start), 256).alias("base_sha256"), joined(F.col("findings"), by_start).alias("spans"))


def _digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of rows that come in order; no conversation is held whole."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now = None
    for batch in batches:
        done = []
        for id_, role, text, learned, formatted in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now[0] != id_:
                done += [now] if now else []
                now = [id_, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            now[3] += len(learned)
            now[4].update(learned.encode())
            now[5] += len(formatted)
        if done:
            yield _digests(done, names, batch.schema.field(0).type)
    if now:
        yield _digests([now], names, batch.schema.field(0).type)


def _digests(done: list[list], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*([i, n, a.hexdigest(), c, b.hexdigest(), f] for i, n, a, c, b, f in done)))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names=names)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations as a prefix tree, rebuilds them from its tokens and digests what came back."""
    back = chat.read_back(*chat.format_conversations(turns))
    kind = back.schema["conv_id"].dataType.simpleString()
    return (back.repartition("conv_id").sortWithinPartitions("conv_id", "depth").select("conv_id", "role", "text", "learned", "formatted")
            .mapInArrow(_digest_turns, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the edits between the two."""
    return decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def digest_repeats(docs: DataFrame) -> DataFrame:
    """Each document's periodic stretches, the most repetitive one, and a digest of the text without repeats."""
    found = repeats.find_repeats(docs)
    ratio = lambda r: r["length"] / r["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, r: F.when(ratio(r) > ratio(a), r).otherwise(a))  # runs come by start and period
    best = F.when(F.size("runs") > 0, best)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reports what the archives give back."""
    folder = fresh_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    found = warc.read_archives(spark, folder)
    page = lambda c: warc.page_of(F.col(c)).cast("bigint")
    return found.select(
        page("record_id").alias("page_id"), F.col("size").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.substring_index("digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
