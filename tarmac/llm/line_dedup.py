"""Removal of lines that repeat across documents.

Lines are compared by hashes of their keys, the lines in lower case without white
space at the ends. Hashes are partitioned by range and sorted within a range by
document and line, so that the first occurrence of a key in each document is the
row that follows one of another document. A range boundary may fall between two
documents of one key: a line that a third of all documents share is spread over
many ranges, each of which counts its own part. The result is a bitmap of lines to
keep for each document; texts are read again only to apply it.

Everything is DataFrame work. Rows are moved per line, without their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.graph import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS = 64  # lines in each number of a bitmap

KEY = ("hash", "check")  # together 96 bits, so that no two keys of a corpus meet
DOC = ("doc_id", "text_hash")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(text: Column) -> Column:
    """An array with the hashes of every line's key, NULL for lines without one."""
    is_ascii = F.length(text) == F.octet_length(text)
    lower = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    keys = F.transform(_lines(lower), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(keys, lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias("hash"), F.crc32(k.cast("binary")).alias("check"))))


def keep_bitmaps(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``keep`` of every document that loses a line.

    A line goes when at least ``min_docs`` documents have its key. Bit i % 64 of
    number i // 64 in ``keep`` is 1 if line i stays; numbers after the last line
    that goes are left out. ``docs`` needs ``doc_id`` and ``text``; rows equal in
    both count as one document. Lines without a visible character always stay.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(line_hashes(F.col("text"))).alias("line", "key"))
    lines = stored(lines.select(*DOC, "line", "key.*"))
    ranged = lines.where("hash IS NOT NULL").repartitionByRange(*KEY, *DOC).sortWithinPartitions(*KEY, *DOC, "line")
    ranged = stored(ranged.withColumn("range", F.spark_partition_id()))

    in_order = Window.partitionBy("range", *KEY).orderBy(*DOC, "line")
    doc = F.struct(*DOC)
    first = F.coalesce(~F.lag(doc).over(in_order).eqNullSafe(doc), F.lit(True))
    parts = ranged.withColumn("first", first.cast("long")).groupBy("range", *KEY).agg(F.sum("first").alias("n_docs"))
    # A key has one row here for each range that it spans.
    common = parts.withColumn("n_docs", F.sum("n_docs").over(Window.partitionBy(*KEY))).where(F.col("n_docs") >= min_docs)
    gone = ranged.join(common.select("range", *KEY), ["range", *KEY], "left_semi").select(*DOC, "line", F.lit(True).alias("gone"))

    losers = gone.select(*DOC).distinct().withColumnsRenamed({"doc_id": "d", "text_hash": "t"})
    others = lines.join(losers, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), "left_semi")
    marked = others.select(*DOC, "line", F.lit(False).alias("gone")).unionByName(gone)
    bit = F.when(F.col("gone"), F.expr(f"shiftleft(1L, line % {BITS})")).otherwise(F.lit(0).cast("long"))
    numbers = marked.groupBy(*DOC, F.floor(F.col("line") / BITS).alias("at")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    bitmaps = numbers.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("keep"))
    last = F.array_max(F.transform("keep", lambda x, i: F.when(x["bits"] != -1, i + 1)))
    return bitmaps.withColumn("keep", F.slice(F.transform("keep", lambda x: x["bits"]), F.lit(1), last))


def dropped_lines(keep: Column) -> Column:
    """How many lines a bitmap drops; 0 for NULL."""
    return F.coalesce(F.aggregate(keep, F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(F.bitwise_not(bits))), F.lit(0).cast("long"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of a text that a bitmap keeps, all of them for NULL."""
    stays = lambda i: F.coalesce(F.getbit(F.get(keep, F.floor(i / BITS).cast("int")), i % BITS) == 1, F.lit(True))
    lines = F.filter(_lines(text), lambda line, i: stays(i))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(lines, "\n"))


def with_bitmaps(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``doc_id``, ``text`` and the bitmap ``keep`` of every row, NULL where all lines stay."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    bitmaps = keep_bitmaps(docs, min_docs).withColumnsRenamed({"doc_id": "d", "text_hash": "t"})
    found = rows.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), "left")
    return found.select("doc_id", "text", "keep")


def deduplicated(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """For every row its ``doc_id``, ``n_lines`` before, ``n_dropped`` and the ``text`` that stays.

    A NULL or empty text is one empty line. An empty table gives no rows; other
    columns of ``docs`` are ignored.
    """
    text, keep = F.col("text"), F.col("keep")
    n_lines = F.size(_lines(text)).cast("long").alias("n_lines")
    return with_bitmaps(docs, min_docs).select("doc_id", n_lines, dropped_lines(keep).alias("n_dropped"), kept_text(text, keep).alias("text"))
