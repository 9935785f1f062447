"""Near-duplicate join of texts on the Jaccard similarity of their word shingles.

Texts that are equal count as one class, compared once. Classes that agree on
all values of a MinHash band become candidates, and candidates are gathered into
clusters. Within a cluster every two classes are compared by their MinHash values, a few
at a time: after each step the posterior probability that their similarity
reaches the threshold follows from the matches so far, and pairs for which it
falls below a small tolerance are dropped. The rest are verified on the
shingles themselves. Large clusters are cut into blocks and compared block against
block by separate tasks. Tasks return the number of links of each class and
one link that connects it, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.graph import connected_components, local_roots, stored
from tarmac.llm.minhash import band_keys, hash_parameters, minhash, shingles, word_hashes

THRESHOLD = 0.8
HASHES, ROWS = 128, 4  # a pair at the threshold misses all 32 bands once in 2 * 10**7 times
STEP = 32
TOLERANCE = 1e-6
BLOCK_WORDS = 1_000_000
BLOCK_TEXTS = 2_000


def needed_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest matches among ``compared`` values that leave a pair in the running.

    With all similarities equally likely beforehand, the posterior after m
    matches is Beta(m + 1, compared - m + 1); its mass above the threshold is the
    chance of at most m successes in compared + 1 draws.
    """
    n, mass = compared + 1, 0.0
    for m in range(n):
        mass += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if mass >= tolerance:
            return m
    return compared


class _Texts:
    """Shingle sets of some texts with their MinHash values."""

    def __init__(self, words: list[np.ndarray]):
        parameters = hash_parameters(HASHES)
        self.sets = [np.unique(shingles(w)) for w in words]
        self.signatures = np.stack([minhash(s, parameters) for s in self.sets])


def similar_pairs(a: _Texts, b: _Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs that reach the threshold."""
    needed = {n: needed_matches(n) for n in range(STEP, HASHES + 1, STEP)}
    for first in range(0, len(a.sets), 128):
        rows = a.signatures[first : first + 128]
        matches = np.zeros((len(rows), len(b.sets)), np.int16)
        for k in range(STEP):
            matches += rows[:, k, None] == b.signatures[None, :, k]
        i, j = np.nonzero(matches >= needed[STEP])
        if a is b:
            i, j = i[i + first < j], j[i + first < j]
        count = matches[i, j]
        for k in range(STEP, HASHES, STEP):
            count = count + (rows[i, k : k + STEP] == b.signatures[j, k : k + STEP]).sum(1)
            left = count >= needed[k + STEP]
            i, j, count = i[left], j[left], count[left]
        for at in np.unique(i):
            own, others = a.sets[at + first], j[i == at]
            sizes = np.array([len(b.sets[x]) for x in others])
            together = np.concatenate([b.sets[x] for x in others])
            place = np.minimum(np.searchsorted(own, together), len(own) - 1)
            shared = np.add.reduceat((own[place] == together).astype(np.int64), np.cumsum(sizes) - sizes)
            linked = others[shared >= THRESHOLD * (len(own) + sizes - shared) - 1e-9]
            yield np.full(len(linked), at + first), linked


def _compare(table: pa.Table) -> pa.Table:
    """Links among the classes of each cluster in the table, or between its two blocks."""
    table = table.sort_by([("cluster", "ascending"), ("block", "ascending"), ("node", "ascending")])
    node, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
    words = table.column("words").combine_chunks()
    words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
    cuts, flat = np.asarray(words.offsets), np.asarray(words.values)
    group = np.stack([table.column(c).to_numpy() for c in ("cluster", "block")])
    starts = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(axis=0)]))
    ends = np.append(starts[1:], len(node))
    across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
    texts = lambda k: _Texts([flat[cuts[r] : cuts[r + 1]] for r in range(starts[k], ends[k])])
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if across and len(starts) == 2:
        work = [(texts(0), texts(1), starts[0], starts[1])]
    elif across:  # one of the blocks is empty
        work = []
    else:
        work = ((t, t, starts[k], starts[k]) for k in np.flatnonzero(ends - starts > 1) for t in [texts(k)])
    for a, b, at_a, at_b in work:
        for i, j in similar_pairs(a, b):
            left.append(i + at_a)
            right.append(j + at_b)
    i, j = np.concatenate(left), np.concatenate(right)
    links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "other": node[local_roots(len(node), i, j)[linked]]})


def text_classes(docs: DataFrame) -> DataFrame:
    """Classes of equal texts: ``text_key``, ``first_doc``, ``copies``, ``repeats``, ``n_words``, ``bands`` and ``node``.

    ``first_doc`` is the smallest document id, ``repeats`` how many rows have it.
    Texts without words are in no class.
    """
    parameters = hash_parameters(HASHES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            cuts, flat = np.asarray(words.offsets), np.asarray(words.values)
            keys = [band_keys(minhash(shingles(flat[a:b]), parameters), ROWS) for a, b in zip(cuts[:-1], cuts[1:])]
            flat_keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * (HASHES // ROWS), flat_keys)
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("doc_id"), pa.array(np.diff(cuts).astype(np.int64)), bands], names=["text_key", "doc_id", "n_words", "bands"])

    rows = keyed(docs).select("text_key", F.col("doc_id").cast("long"), word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    signed = rows.mapInArrow(sign, "text_key string, doc_id long, n_words long, bands array<long>")
    classes = signed.groupBy("text_key").agg(
        F.min("doc_id").alias("first_doc"),
        F.count("*").alias("copies"),
        F.first("n_words").alias("n_words"),
        F.first("bands").alias("bands"),
    )
    return stored(classes.withColumn("node", F.monotonically_increasing_id()))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key``, a 128-bit hash of the text."""
    return docs.withColumn("text_key", F.md5("text"))


def _clusters(classes: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of all classes that share a band with another one."""
    bands = classes.select("node", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    links = bands.join(lowest, "band").where("node <> low").select("node", "low")
    return connected_components(links).withColumnRenamed("component", "cluster")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts, one row for each distinct text.

    Columns: ``text_key`` (see :func:`keyed`), ``group_key`` and ``group_doc``,
    the text and document id that stand for the group, the smallest id first,
    and ``n_links``, the number of other documents within the threshold, equal
    texts included. Texts with fewer than five words are compared as a whole.
    NULL texts and texts without words are left out: they resemble nothing.
    Repeated rows count as copies, also if they share an id.
    """
    classes = text_classes(docs)
    clusters = stored(_clusters(classes))
    members = classes.join(clusters, "node").select("node", "cluster", "text_key", "first_doc", "copies", "n_words")
    sizes = members.groupBy("cluster").agg(F.sum("n_words").alias("words"), F.count("*").alias("texts"))
    blocks = F.ceil(F.greatest(F.col("words") / BLOCK_WORDS, F.col("texts") / BLOCK_TEXTS)).cast("int")
    sizes = stored(sizes.select("cluster", "words", blocks.alias("n_blocks")))
    # Small clusters share tasks of about a block's size.
    tasks = 1 + (sizes.where("n_blocks = 1").agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0] // BLOCK_WORDS)
    task = F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(-1 - F.col("cluster"))
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("n_blocks")).cast("int")
    placed = members.join(sizes, "cluster").select("node", "cluster", "text_key", "first_doc", "copies", "n_blocks", task.alias("task"), block.alias("block"))

    texts = keyed(docs).select("text_key", F.col("doc_id").alias("first_doc"), "text")
    same = (texts["text_key"] == placed["text_key"]) & texts["first_doc"].eqNullSafe(placed["first_doc"])
    found = texts.join(placed, same).drop("text_key", "first_doc").dropDuplicates(["node"])
    against = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    spread = (
        found.withColumn("words", word_hashes(F.col("text")))
        .drop("text")
        .withColumn("other", against)
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select("task", "i", "j", "cluster", "block", "node", "copies", "words")
    )
    compared = stored(spread.groupBy("task", "i", "j").applyInArrow(_compare, "node long, links long, other long"))
    groups = connected_components(compared.select("node", "other"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (
        classes.select("node", "text_key", "first_doc", "copies")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    grouped = stored(grouped.withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    first = F.min(F.struct(F.col("first_doc").isNull().alias("no"), "first_doc", "text_key")).alias("first")
    heads = grouped.where("component <> node OR links > 0").groupBy("component").agg(first)
    return grouped.join(heads, "component", "left").select(
        "text_key",
        F.coalesce("first.text_key", "text_key").alias("group_key"),
        F.when(F.col("first").isNull(), F.col("first_doc")).otherwise(F.col("first.first_doc")).alias("group_doc"),
        "n_links",
    )


def has_words(text: Column) -> Column:
    """Whether a text holds anything but ASCII white space; false for NULL."""
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def link_counts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest document id of the group of near-duplicates
    that the document belongs to, its own if it resembles no other. Documents
    without words have no links and stand alone.
    """
    rows = keyed(docs).select(F.col("doc_id").cast("long"), "text_key", has_words(F.col("text")).alias("worded"))
    groups = near_duplicates(docs).select("text_key", F.col("group_doc").alias("class_id"), "n_links")
    alone = rows.where("NOT worded").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return rows.where("worded").join(groups, "text_key").select("doc_id", "class_id", "n_links").unionByName(alone)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id.

    Rows without words all stay.
    """
    heads = near_duplicates(docs).where("text_key = group_key").select("text_key", "group_doc")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.md5("text").alias("text_key"), has_words(F.col("text")).alias("worded"))
    kept = rows.where("worded").join(heads, "text_key").where(F.col("row.doc_id").eqNullSafe(F.col("group_doc")))
    return kept.dropDuplicates(["text_key"]).select("row.*").unionByName(rows.where("NOT worded").select("row.*"))
