"""Quality selection by importance resampling.

Two generative models describe text: one of the target, fitted to documents
labelled as good, and one of all raw documents. Both draw a text's words by
their hashed character trigrams and by hashed word pairs. A document's log ratio
is how much likelier the target model makes it. Documents are then drawn without
replacement with chances that follow the ratio, by the Gumbel top-k rule: add
independent Gumbel noise to the log ratios and keep the k highest. ``k`` is the
number of documents whose ratio passes the value that best parts labelled good
and bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.graph import stored
from tarmac.llm.tokens import text_slices

BUCKETS = 1 << 14
#: Labelled documents used at most, half for the target model and half for the cut.
LABELLED = 20_000
#: Raw observations added to the target's for each bucket, on average.
LEAN = 4
#: A good document lost counts as so many bad ones kept.
GOOD_WEIGHT = 3
#: Scale of the noise against log ratios; below 1 the draw is more selective.
NOISE = 0.25


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts as indices into their distinct words, and what the models draw.

    Gives the index of each word, where each text's words end, the trigram
    buckets of all distinct words, the distinct word that each belongs to, and
    the bucket of each word with the one before it (-1 for a text's first).
    A pair's bucket comes from the difference of two word hashes, so that all
    words repeated on the spot share bucket 0.
    """
    pieces = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "").cast(pa.large_string())))
    coded = pieces.values.dictionary_encode()
    words = coded.dictionary.to_pylist()
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.asarray(pieces.offsets, np.int64)
    data = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").encode("utf-32-le", "surrogatepass"), np.uint32)
    word_of = np.cumsum(data == 2) - 1
    grams = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    grams = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(18)
    inside = (word_of[:-2] == word_of[2:]) & (data[2:] != 2)
    hashes = pd.util.hash_array(np.array(words, object)).astype(np.uint64) if words else np.zeros(0, np.uint64)
    pairs = np.full(len(code), -1, np.int64)
    difference = hashes[code[1:]] - hashes[code[:-1]]
    pairs[1:] = ((difference * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64)
    firsts = ends[:-1][np.diff(ends) > 0]
    pairs[firsts] = -1
    return code, ends, grams[inside].astype(np.int64), word_of[:-2][inside], pairs


def _totals(texts: pa.Array) -> np.ndarray:
    """How often the texts draw each trigram bucket, then each pair bucket."""
    code, _, grams, word, pairs = _features(texts)
    times = np.bincount(code, minlength=int(word[-1]) + 1 if len(word) else 0)
    return np.concatenate([np.bincount(grams, times[word], BUCKETS), np.bincount(pairs[pairs >= 0], minlength=BUCKETS)])


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> np.ndarray:
    """Log ratio of target to raw probability for each trigram bucket, then each pair bucket.

    Raw counts cover every document. The target counts come from documents
    with quality 1 in one half of at most ``labelled`` labelled ones, chosen by
    a hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
        for batch in batches:
            for rows in text_slices(batch, "text", 2_000_000):
                good = rows.column("good")
                both = [_totals(rows.column("text").filter(m)) for m in (good, pc.invert(good))]
                raw += both[0] + both[1]
                target += both[0]
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "raw": raw[seen], "target": target[seen]})

    sample = _sample(labels, labelled).where("quality = 1 AND for_model").select("doc_id", F.lit(True).alias("good"))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    counted = (
        marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
        .mapInArrow(count, "bucket long, raw double, target double")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()  # a row per bucket
    )
    raw, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    raw[counted["bucket"]], target[counted["bucket"]] = counted["raw"], counted["target"]
    ratio = []
    for half in (slice(0, BUCKETS), slice(BUCKETS, None)):
        r, t = raw[half], target[half]
        if not t.sum():
            return np.zeros(2 * BUCKETS)
        prior = (r + 1) / (r + 1).sum()  # the target model leans on the raw one where it has seen little
        ratio.append(np.log((t + LEAN * BUCKETS * prior) / (t.sum() + LEAN * BUCKETS) / prior))
    return np.concatenate(ratio)


def _sample(labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` labelled documents, the same ones in every run."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    one = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    half = (F.xxhash64(F.lit("half"), "doc_id") % 2 == 0).alias("for_model")
    return one.orderBy(F.xxhash64(F.lit("label"), "doc_id"), "doc_id").limit(size).select("doc_id", "quality", half)


def log_ratio(docs: DataFrame, ratios: np.ndarray) -> Column:
    """Mean log ratio of what ``text`` draws, times the square root of its number of words.

    Words depend on each other, so the plain sum would overstate the evidence of
    long texts. NULL for texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known, out = shared.value, []
        for rows in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 2_000_000):
            code, ends, grams, word, pairs = _features(rows.column("text"))
            n_words = int(code.max()) + 1 if len(code) else 0
            of_word = np.bincount(word, known[grams], n_words) / np.maximum(np.bincount(word, minlength=n_words), 1)
            each = of_word[code] + np.where(pairs >= 0, known[BUCKETS + pairs], 0)
            sums = np.diff(np.concatenate([[0.0], np.cumsum(each)])[ends])
            blank = pc.equal(pc.utf8_trim_whitespace(pc.fill_null(rows.column("text"), "")), "")
            out.append(pa.array(sums / np.sqrt(np.maximum(np.diff(ends), 1)), mask=blank.to_numpy(zero_copy_only=False)))
        return pa.chunked_array(out, pa.float64()).combine_chunks() if out else pa.array([], pa.float64())

    return score("text")


def gumbel(*key: str) -> Column:
    """Standard Gumbel noise that is the same in every run for the same values."""
    uniform = F.xxhash64(F.lit("gumbel"), *key) / F.lit(2.0**64) + F.lit(0.5)
    return -F.log(-F.log(F.greatest(F.least(uniform, F.lit(1 - 1e-15)), F.lit(1e-15))))


def resample(scored: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """``scored`` with ``kept``: whether the draw takes the document.

    ``scored`` has ``doc_id`` and ``log_ratio`` and should be stored, as it is
    read several times. Documents without words are never taken. Without labels
    of both kinds all others are.
    """
    return scored.withColumn("kept", draw(scored, labels, labelled))


def draw(scored: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Column:
    """The condition on ``doc_id`` and ``log_ratio`` by which :func:`resample` keeps rows."""
    has = scored.where("log_ratio IS NOT NULL")
    known = has.join(F.broadcast(_sample(labels, labelled).where("NOT for_model")), "doc_id").select("log_ratio", "quality").toPandas()
    known = known.sort_values("log_ratio")
    bad = (known["quality"].to_numpy() != 1).astype(np.int64)
    if bad.all() or not bad.any():
        return F.col("log_ratio").isNotNull()
    # Errors of each cut: good documents below it, weighed more heavily, and bad ones from there on.
    wrong = GOOD_WEIGHT * np.concatenate([[0], np.cumsum(1 - bad)]) + bad.sum() - np.concatenate([[0], np.cumsum(bad)])
    at = int(wrong.argmin())
    ratios = known["log_ratio"].to_numpy()
    cut = (ratios[max(at - 1, 0)] + ratios[min(at, len(ratios) - 1)]) / 2
    sizes = has.agg(F.count("*").alias("n"), F.count_if(F.col("log_ratio") >= cut).alias("k")).first()
    key = F.col("log_ratio") + NOISE * gumbel("doc_id")
    lowest = has.agg(F.percentile_approx(key, 1 - sizes["k"] / sizes["n"], 1_000_000)).first()[0]
    return F.coalesce(key >= lowest, F.lit(False))


def selected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the draw keeps, with all their columns."""
    ratio = log_ratio(docs, fit(docs, labels))
    kept = draw(stored(docs.select("doc_id", ratio.alias("log_ratio"))), labels)
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"), ratio.alias("log_ratio"))
    return rows.where(kept).select("row.*")

