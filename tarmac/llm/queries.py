"""The corpus operators applied to the stored tables with production settings.

Each function takes a session and the folder of the tables (``documents``,
``embeddings`` and ``labels``) and returns the operator's whole result.
Tokenizer files are taken from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    bit_sliced_search,
    embedding_dedup,
    importance,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    packing,
    passage_dedup,
    phrases,
    secret_scan,
    token_alignment,
    token_files,
)
from tarmac.llm.graph import stored
from tarmac.session import read_table, run_dir

END_ID = 2


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a three-phase curriculum takes of each document, in training order."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.training_positions(sized)
    taken = (F.size("positions") * F.col("size")).alias("taken")
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", taken, "source", "positions"
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as binary token files, and read back with a checksum of their ids."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and number of near-duplicates of every document."""
    return jaccard_join.link_counts(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by known shapes and by tests for randomness."""
    return secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across documents, and which copies to remove."""
    return passage_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log ratio of good to raw text for every document, and whether resampling keeps it."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    ratios = importance.fit(docs, labels)
    return importance.resample(stored(docs.select("doc_id", importance.log_ratio(docs, ratios).alias("log_ratio"))), labels)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return bit_sliced_search.highest_products(read_table(spark, tables_dir, "embeddings"), "coalesce(vec_id % 100 = 0, false)")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors at a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language_id.fit(docs.where(fold != 2))
    held_out = F.coalesce(fold == 2, F.lit(False)).alias("held_out")
    return language_id.identify(docs.select("doc_id", held_out, "text"), model)


def texts_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that at least ten of them share, as a checksum of what stays."""
    kept = line_dedup.deduplicated(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of two to four words in every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"]
    docs = read_table(spark, tables_dir, "documents")
    return token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).select(*columns)
