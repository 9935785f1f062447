"""Preparation of a text corpus for training, as a chain of stages.

Each stage takes the session, the documents its predecessor kept and the folder
of the stored tables, and returns a DataFrame that is written as Parquet and
read again for the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import importance, jaccard_join, mixing, packing, secret_scan
from tarmac.llm.queries import END_ID, tokenizer_file
from tarmac.session import read_table, run_dir


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling towards labelled good text keeps."""
    return importance.selected(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    redacted = docs.withColumn("text", secret_scan.redacted(docs))
    return redacted.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources takes each."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of 4096 ids, numbered in training order.

    ``docs`` must come straight from files: Spark deals these out by size, so the
    order in which the rows were written is restored from the files' part numbers and row numbers.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("part")
    placed = docs.select("doc_id", "text", part, "_metadata.row_index")
    return packing.pack(placed.orderBy("part", "row_index"), tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
