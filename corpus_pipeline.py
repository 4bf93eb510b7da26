"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps, in the
columns of ``documents``; the last one returns pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import block_naming, decontamination, jobs, minhash, packing, quality
from tidemark.llm.storage import stored, with_row_key
from tidemark.session import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality network takes for good text."""
    model = jobs.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.scorer(model)("text") >= 0.7)


def _only(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows whose key is in ``kept``, which grows with the corpus and so is never broadcast."""
    return keyed.join(kept.select("row_key").hint("merge"), "row_key", "left_semi").drop("row_key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of equal texts."""
    keyed = with_row_key(docs, "doc_id")
    return _only(keyed, block_naming.group_keyed(keyed).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    keyed = with_row_key(docs, "doc_id")
    return _only(keyed, minhash.group_keyed(keyed).filter("kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    keyed = with_row_key(docs, "doc_id")
    leaks = decontamination.find_benchmark_passages(keyed, read_table(spark, sf_dir, "benchmark"), id_col="row_key")
    return keyed.join(stored(leaks, "leaks").select("row_key").distinct(), "row_key", "left_anti").drop("row_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens; ``ids`` holds the token ids of each piece."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", drop_poor_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
