"""Removal of passages that repeat across documents.

Passages are of two sorts. Paragraphs, the lines of a text, are compared whole:
those that agree on a MinHash band are candidates, and all candidates are verified
against each other by the exact Jaccard similarity of their word shingles. Runs of
a few words find copies inside longer paragraphs. A run starts at an anchor, the
word shingle with the smallest hash among neighbouring ones. Anchors depend on the
words alone, so a text copied into another document brings its runs along.

Of each group of equal or similar passages the first document keeps its copy. Runs
inside a removed paragraph do not count, so what they repeat is kept elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.graph import stored
from tarmac.llm.jaccard_join import link_counts
from tarmac.llm.minhash import SHINGLE, hash_parameters, shingles, word_hashes

PARAGRAPH = 20  # words of the shortest paragraph compared
RUN = 19  # words that two runs of 20 have in common if their similarity reaches 0.8
NEIGHBOURS = 20  # with RUN, places an anchor in every copied stretch of 38 words
BANDS, ROWS = 10, 3  # finds a pair of paragraphs at the threshold of 0.8 in 999 of 1000 cases
MIX = np.uint64(0xD6E8FEB86659FD93)


def _lines(text: Column) -> Column:
    return F.split(text, r"[\x0A-\x0D]+")


class _Batch:
    """Words, paragraphs and documents of a record batch with a column ``lines`` of word hashes."""

    def __init__(self, batch: pa.RecordBatch):
        lines = batch.column("lines")
        self.words = np.asarray(lines.values.values)
        self.hashed = shingles(self.words)
        edges, cuts = np.asarray(lines.values.offsets), np.asarray(lines.offsets)
        self.texts = edges[cuts].astype(np.int64)  # where each document begins, and the last one ends
        first, last = cuts[0], cuts[-1]
        start, end = edges[first:last].astype(np.int64), edges[first + 1 : last + 1].astype(np.int64)
        self.long = np.flatnonzero(end - start >= PARAGRAPH)
        self.start, self.end = start[self.long], end[self.long]
        self.doc = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[self.long]
        self.content = np.asarray(batch.column("contents").values)[first:last][self.long]


def _hashed(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long"), F.transform(_lines(F.col("text")), lambda x: word_hashes(x)).alias("lines"))
    return rows.withColumn("contents", F.transform("lines", lambda x: F.xxhash64(x)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``start``, ``end`` (in words) and ``content`` of every paragraph of 20 words or more."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = _Batch(batch)
            start, end = b.start - b.texts[b.doc], b.end - b.texts[b.doc]
            yield _rows(batch, b.doc, start, start, end, b.content)

    return _hashed(docs).mapInArrow(cut, "doc_id long, line long, start long, end long, content long")


def runs(docs: DataFrame) -> DataFrame:
    """The same columns for every anchored run; ``line`` is the start of the paragraph around it, -1 if there is none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = _Batch(batch)
            found, docs_at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for at, (first, last) in enumerate(zip(b.texts[:-1], b.texts[1:], strict=True)):
                if last - first < RUN:
                    continue
                own = b.hashed[first : last - SHINGLE + 1]
                near = np.lib.stride_tricks.sliding_window_view(own, min(NEIGHBOURS, len(own)))
                anchors = np.unique(near.argmin(axis=1) + np.arange(len(near)))
                found.append(first + anchors[anchors <= last - first - RUN])
                docs_at.append(np.full(len(found[-1]), at))
            at, doc = np.concatenate(found), np.concatenate(docs_at)
            content = np.zeros(len(at), np.uint64)
            for k in (*range(0, RUN - SHINGLE, SHINGLE), RUN - SHINGLE):
                content = (content ^ b.hashed[at + k]) * MIX
                content ^= content >> np.uint64(32)
            line = np.full(len(at), -1)
            if len(b.start):
                around = np.searchsorted(b.start, at, "right") - 1
                inside = (around >= 0) & (at + RUN <= b.end[around])
                line[inside] = (b.start[around] - b.texts[doc])[inside]
            start = at - b.texts[doc]
            yield _rows(batch, doc, line, start, start + RUN, content.view(np.int64))

    return _hashed(docs).mapInArrow(cut, "doc_id long, line long, start long, end long, content long")


def _rows(batch: pa.RecordBatch, doc: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns)], names=["doc_id", "line", "start", "end", "content"])


def similar_paragraphs(docs: DataFrame) -> DataFrame:
    """``content`` and ``group`` of all paragraphs that resemble one with other words."""
    parameters = list(zip(*hash_parameters(BANDS * ROWS), strict=True))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = _Batch(batch)
            content, at = np.unique(b.content, return_index=True)
            if not len(at):
                continue
            at.sort()
            content = b.content[at]
            low = np.append(b.hashed >> np.uint64(32), np.uint64(0)).astype(np.uint32)
            edges = np.stack([b.start[at], b.end[at] - SHINGLE + 1], axis=1).ravel()
            for k in range(BANDS):
                key = np.full(len(at), k + 1, np.uint64)
                for factor, offset in parameters[k * ROWS : (k + 1) * ROWS]:
                    key = (key ^ np.minimum.reduceat(low * factor + offset, edges)[::2]) * MIX
                    key ^= key >> np.uint64(32)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(content)], names=["band", "content"])

    bands = _hashed(docs).mapInArrow(sign, "band long, content long")
    candidates = stored(_differing(bands, "content", "band").select("content").distinct())
    texts = docs.select(F.explode(_lines(F.col("text"))).alias("text")).withColumn("content", F.xxhash64(word_hashes(F.col("text"))))
    texts = texts.join(candidates, "content", "left_semi").groupBy("content").agg(F.min("text").alias("text"))
    links = link_counts(stored(texts.select(F.col("content").alias("doc_id"), "text")))
    return links.where("n_links > 0").select(F.col("doc_id").alias("content"), F.col("class_id").alias("group"))


def _differing(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Rows whose key has several values in a column, with ``lowest``, the smallest of them; a join would make ``rows`` twice."""
    same = Window.partitionBy(key)
    ends = {"lowest": F.min(column).over(same), "highest": F.max(column).over(same)}
    return rows.withColumns(ends).where("lowest <> highest").drop("highest")


def _shared(found: DataFrame) -> DataFrame:
    """Passages whose content several documents have, with ``class_id``, the smallest id among them."""
    return _differing(found, "doc_id", "content").withColumnRenamed("lowest", "class_id")


def _joined(doc_id: int, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches of touching passages (start, end, class) of one class; what the document keeps is cut out of the others."""
    merged: dict[int, list[list[int]]] = {}
    for start, end, owner in found[np.lexsort((found[:, 0], found[:, 2]))].tolist():
        own = merged.setdefault(owner, [])
        if own and start <= own[-1][1]:
            own[-1][1] = max(own[-1][1], end)
        else:
            own.append([start, end])
    kept = merged.pop(doc_id, [])
    yield from ((a, b, doc_id) for a, b in kept)
    ends = [b for _, b in kept]
    for owner, stretches in merged.items():
        for start, end in stretches:
            for a, b in kept[np.searchsorted(ends, start, "right") :] if kept else []:
                if a >= end:
                    break
                if start < a:
                    yield start, a, owner
                start = b
            if start < end:
                yield start, end, owner


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of text that also stand in another document.

    Columns: ``doc_id``, ``start_word`` and ``end_word`` (exclusive), counting
    words between ASCII white space, ``class_id``, the smallest id of a document
    that has the passage, and ``removed``, false for that document. Neighbouring
    passages form one stretch if they have the same ``class_id``. No removed
    stretch overlaps one that its document keeps. Documents without such a
    stretch have no row. Rows with one id count as one document; NULL ids and
    NULL, empty or short texts have no passages.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    grouped = paragraphs(docs).join(similar_paragraphs(docs), "content", "left")
    whole = stored(_shared(grouped.withColumn("content", F.coalesce("group", "content")).drop("group")))
    inner = stored(_shared(runs(docs)).drop("class_id"))
    inner = inner.join(whole.where("class_id <> doc_id").select("doc_id", "line"), ["doc_id", "line"], "left_anti")
    columns = ["doc_id", F.struct("start", "end", "class_id").alias("passage")]
    found = whole.select(*columns).unionByName(_shared(inner).select(*columns)).groupBy("doc_id").agg(F.collect_list("passage").alias("passages"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = batch.column("passages")
            cuts = np.asarray(passages.offsets)
            flat = np.stack([np.asarray(passages.values.field(k)) for k in range(3)], axis=1)
            rows = [(d, *s) for d, a, b in zip(batch.column("doc_id").to_pylist(), cuts[:-1], cuts[1:], strict=True) for s in _joined(d, flat[a:b])]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start_word", "end_word", "class_id"])

    stretches = found.mapInArrow(join, "doc_id long, start_word long, end_word long, class_id long")
    return stretches.withColumn("removed", F.col("doc_id") != F.col("class_id"))
