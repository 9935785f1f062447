"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to two bytes deep holds how often
each byte followed each context. The code length of a text under a language is
the sum over its bytes of minus log2 of the byte's probability after the longest
context seen; a byte that never followed it costs an escape and is predicted
from the next shorter one. The statistics are frozen after training, so the
probabilities of all bytes after all contexts are computed once into a table,
and a text is scored by look-ups. The language that codes a text shortest is
taken as its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tokens import text_slices

#: Expected number of documents of each language that the statistics are fitted to.
DOCS_PER_LANGUAGE = 2000
#: Most frequent byte values told apart; all others count as one symbol, which bounds the table.
BYTE_VALUES = 127
UNKNOWN = "und"
GRAM = 3  # two bytes of context and the one that follows
START = b" " * (GRAM - 1)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in lower case, each after ``START``, and where each begins and ends."""
    coded = [t.lower().encode("utf-8", "replace") for t in texts]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    ends = np.cumsum(lengths + len(START))
    return np.frombuffer(START + START.join(coded), np.uint8), ends - lengths, ends


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the last axis: seen symbols by count, the others by an escape to ``shorter``."""
    seen = counts > 0
    kinds, total = seen.sum(-1, keepdims=True), counts.sum(-1, keepdims=True)
    unseen = np.where(seen, 0, shorter)
    escaped = unseen * (kinds / np.maximum(unseen.sum(-1, keepdims=True), 1e-12))
    return np.where(total > 0, np.where(seen, counts, escaped) / np.maximum(total + kinds, 1), shorter).astype(np.float32)


class LanguageModel:
    """Frozen context trees of all languages as one table of code lengths in bits."""

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray):
        """``count`` times the three bytes packed in ``gram`` were seen in the language of that index."""
        self.languages = languages
        frequent = np.argsort(-np.bincount(gram & 255, count, 256), kind="stable")[:BYTE_VALUES]
        self.symbol = np.zeros(256, np.int64)
        self.symbol[frequent] = np.arange(1, len(frequent) + 1)
        size = self.size = len(frequent) + 1
        deep = np.zeros((len(languages), size, size, size), np.float32)
        np.add.at(deep, (language, *(self.symbol[(gram >> s) & 255] for s in (16, 8, 0))), count)
        flat = _blend(deep.sum((1, 2)), np.full((1, size), 1 / size))
        middle = _blend(deep.sum(1), flat[:, None])
        self.bits = np.ascontiguousarray(-np.log2(_blend(deep, middle[:, None])).reshape(len(languages), size**3).T)

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text (row) takes under each language (column)."""
        data, starts, ends = _joined(texts)
        symbols = self.symbol[data]
        out = np.zeros((len(texts), len(self.languages)))
        place = (symbols[:-2] * self.size + symbols[1:-1]) * self.size + symbols[2:]
        for i, (a, b) in enumerate(zip(starts - 2, ends - 2, strict=True)):
            for c in range(a, b, 1 << 20):
                out[i] += self.bits[place[c : min(b, c + (1 << 20))]].sum(0, dtype=np.float64)
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its probability if all languages are equally likely beforehand."""
        lengths = self.code_lengths(texts)
        best = lengths.argmin(1)
        excess = np.minimum(lengths - lengths.min(1, keepdims=True), 1000)
        return [self.languages[i] for i in best], 1 / np.exp2(-excess).sum(1)


def fit(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model to whole ``text`` rows of known ``lang``.

    Every language gives about ``docs_per_language`` of its documents, chosen by
    a hash, or all if it has fewer.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = known.groupBy("lang").count()  # one row per language
    chance = (F.xxhash64(F.lit("fit"), "text") / F.lit(2.0**64) + 0.5) * F.col("count")
    sample = known.join(F.broadcast(sizes), "lang").where(chance < docs_per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in text_slices(batch, "text", 2_000_000):
                by_language: dict[str, list[str]] = {}
                for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist(), strict=True):
                    by_language.setdefault(lang, []).append(text)
                for lang, texts in by_language.items():
                    data = _joined(texts)[0].astype(np.int64)
                    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
                    totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=1 << 24).astype(np.int32)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "gram": seen.astype(np.int64), "n": counts[seen].astype(np.int64)})

    # The result is bounded by the languages and the byte triples that occur in text.
    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    index = counted["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)
    return LanguageModel(languages, index, counted["gram"].to_numpy(np.int64), counted["n"].to_numpy(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns of ``docs`` but the text, with ``lang_pred`` and ``score``, from whole texts.

    A NULL text or one without a letter, and any text if the model knows no
    language, gets ``und`` and score 0. Only ``text`` decides the result.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for rows in text_slices(batch, "text", 2_000_000):
                language, score = [UNKNOWN] * rows.num_rows, np.zeros(rows.num_rows)
                texts = rows.column("text").to_pylist()
                at = [i for i, t in enumerate(texts) if t is not None and known.languages]
                if at:
                    names, scores = known.predict([texts[i] for i in at])
                    for i, name in zip(at, names, strict=True):
                        language[i] = name
                    score[at] = scores
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(language), pa.array(score)], names=[*kept, "lang_pred", "score"])

    return docs.select(*kept, F.when(has_letter, F.col("text")).alias("text")).mapInArrow(run, schema)
