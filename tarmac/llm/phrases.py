"""Phrases of two to four words that stand together more often than their parts suggest.

Every word starts one window: itself and the next three words, padded where its
piece of text ends. Only these longest windows are counted. Since a shorter phrase
begins exactly the windows that hold it in front, ROLLUP over the four columns of a
window adds up the counts of all shorter phrases, of single words and of the whole
language at once.

A phrase is no commoner than any part of it. Words that occur too rarely are found
first, then pairs of the common words, then longer phrases of common pairs, and
windows are padded from the first rare phrase on, which changes no count that
matters. These rounds count 32-bit hashes in tables of fixed size and keep the common
ones in bitmaps of fixed size: where hashes meet or bitmaps fill up, more windows are
counted than needed, and results stay the same.

What tasks exchange is sorted and compressed first: hashes as the steps between them,
windows as text in which neighbours begin alike.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.graph import stored
from tarmac.llm.tokens import text_slices

LONGEST = 4
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"  # stands for a separator; no UTF-8 text holds this byte
_PLAIN = bytes.maketrans(SEPARATORS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", END * len(SEPARATORS) + b" abcdefghijklmnopqrstuvwxyz")
_CUT = re.compile(b"[" + SEPARATORS + b"]")
LONG_TEXT = 1_000_000
WORD_BITS, PAIR_BITS = 1 << 24, 1 << 26  # 2 and 8 MB, whatever the size of the corpus
BITMAP = 32_768  # bits in one of Spark's bitmaps
BATCH_WORDS = 2_000_000
BATCH_HASHES = 4_000_000
LOW = 22  # bits of a hash that tell places in a table apart; the other 10 number the tables
MOST = 1023  # counts of hashes stop here

Hashes = Iterator[tuple[np.ndarray, np.ndarray]]


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of bounded size, cut where no phrase can span."""
    start = 0
    while len(text) - start > LONG_TEXT and (cut := _CUT.search(text, start + LONG_TEXT)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def _tokens(text: bytes) -> list[bytes]:
    """Lower-case words, and ``END`` after each piece."""
    return (text.translate(_PLAIN) + END).replace(END, b" \xff ").split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").cast(pa.binary()).to_pylist(), strict=True):
                if text:
                    yield from ((lang, part) for part in _parts(text))


def _place(lang: str, word: bytes) -> int:
    return zlib.crc32(word, zlib.crc32(f"{lang} ".encode()))


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Hashes:
    """Words of each language with their counts, combined as far as memory allows."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def found() -> Hashes:
        for lang, words in counts.items():
            del words[END]
            yield np.array([_place(lang, w) for w in words], np.uint32), np.array(list(words.values()), np.int64)
        counts.clear()

    for lang, text in _texts(batches):
        counts[lang].update(_tokens(text))
        if sum(map(len, counts.values())) > 500_000:
            yield from found()
    yield from found()


def _packed(numbers: np.ndarray) -> list[bytes]:
    """32-bit numbers as four compressed strings of bytes, since high bytes vary less than low ones."""
    return [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def _unpacked(packed: list[bytes], size: int) -> np.ndarray:
    return np.stack([np.frombuffer(pa.decompress(part, size, "zstd"), np.uint8) for part in packed], axis=1).view("<u4").ravel()


def _tables(counted: np.ndarray) -> pa.RecordBatch:
    """Hashes with their counts in the low 16 bits, summed up and packed by the table that they belong to."""
    counted.sort()
    hashes = counted >> np.uint64(16)
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    n = np.minimum(np.add.reduceat(counted & np.uint64(0xFFFF), starts), MOST)
    hashes = hashes[starts]
    table, first = np.unique(hashes >> np.uint64(LOW), return_index=True)
    place = hashes & np.uint64((1 << LOW) - 1)
    steps = np.append(place[:1], place[1:] - place[:-1])
    steps[first] = place[first]
    packed = [_packed(part) for part in np.split(steps | n << np.uint64(LOW), first[1:])]
    sizes = np.diff(np.append(first, len(hashes)))
    return pa.RecordBatch.from_arrays([pa.array(table.astype(np.int32)), pa.array(sizes), pa.array(packed, pa.list_(pa.binary()))], names=["table", "size", "counts"])


def _bitmap(places: DataFrame, size: int) -> bytes:
    """A bitmap of ``size`` bits in which the numbers of the column ``place`` are set."""
    parts = places.groupBy((F.col("place") / BITMAP).cast("int").alias("part")).agg(F.bitmap_construct_agg(F.col("place") % BITMAP).alias("bits"))
    found = bytearray(size // 8)
    for part, bits in parts.collect():  # at most size / BITMAP rows
        found[part * BITMAP // 8 : (part + 1) * BITMAP // 8] = bits
    return bytes(found)


def common(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Hashes], least: int, size: int) -> bytes:
    """A bitmap of ``size`` bits with one for each hash that is counted ``least`` times; others may share it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for found, n in hashes(batches):
            waiting.append(found.astype(np.uint64) << np.uint64(16) | np.minimum(n, MOST).astype(np.uint64))
            size += len(found)
            if size > BATCH_HASHES:
                yield _tables(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield _tables(np.concatenate(waiting))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, current, enough = np.zeros(1 << LOW, np.uint16), None, min(least, MOST)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for table, entries, counts in zip(*(batch.column(c).to_pylist() for c in ("table", "size", "counts")), strict=True):
                if table != current:
                    sums[:], current = 0, table
                steps = _unpacked(counts, entries)
                at = np.cumsum(steps & np.uint32((1 << LOW) - 1), dtype=np.int64)
                before = sums[at]
                sums[at] = after = np.minimum(before + (steps >> np.uint32(LOW)), MOST)
                found.append(at[(before < enough) & (after >= enough)] + (table << LOW))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) % size)], names=["place"])

    # A given number of partitions, since small shuffles would otherwise be merged into one task.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tables = rows.mapInArrow(count, "table int, size long, counts array<binary>").repartition(partitions, "table").sortWithinPartitions("table")
    return _bitmap(tables.mapInArrow(add, "place long"), size)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint32(8 * len(bits))
    return bits[place >> np.uint32(3)] >> (place & np.uint32(7)).astype(np.uint8) & 1 == 1


class _Codes(dict):
    """Numbers of a language's words: 2 and up for common ones, 1 for others, 0 between pieces."""

    def __init__(self, lang: str, bits: bytes):
        super().__init__({END: 0})
        self.lang, self.bits, self.words = lang, bits, [None, None]

    def __missing__(self, word: bytes) -> int:
        place = _place(self.lang, word) % (8 * len(self.bits))
        code = 1
        if self.bits[place >> 3] >> (place & 7) & 1:
            code = len(self.words)
            self.words.append(word)
        self[word] = code
        return code


CODED = "lang string, words array<string>, hashes binary, size long, numbers array<binary>"


def number_words(docs: DataFrame, bits: bytes) -> DataFrame:
    """Many texts of one language in each row: the common words, a hash for each, and the texts as word numbers, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, list[np.ndarray]] = defaultdict(list)
        codes: dict[str, _Codes] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in numbers.items():
                words, joined = codes[lang].words, np.concatenate(found)
                hashes = b"".join(blake2b(f"{lang} ".encode() + (w or b""), digest_size=8).digest() for w in words)
                column = pa.ListArray.from_arrays([0, len(words)], pa.array(words, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), column, pa.array([hashes]), pa.array([len(joined)]), pa.array([_packed(joined)], pa.list_(pa.binary()))],
                    names=["lang", "words", "hashes", "size", "numbers"])
            numbers.clear()
            codes.clear()

        waiting = 0
        for lang, text in _texts(batches):
            own = codes.get(lang) or codes.setdefault(lang, _Codes(lang, bits))
            tokens = _tokens(text)
            numbers[lang].append(np.fromiter(map(own.__getitem__, tokens), np.int32, len(tokens)))
            waiting += len(tokens)
            if waiting > BATCH_WORDS:
                yield from rows()
                waiting = 0
        yield from rows()

    return docs.mapInArrow(run, CODED)


class _Phrases:
    """Hashes of the phrases that start at each word of one row of numbered texts."""

    def __init__(self, row: dict[str, pa.Scalar]):
        numbers = _unpacked(row["numbers"].as_py(), row["size"].as_py()).view(np.int32)
        self.numbers = np.append(numbers, np.zeros(LONGEST, np.int32))  # ends in padding
        self.own = np.frombuffer(row["hashes"].as_buffer(), np.uint64)
        self.words = self.own[self.numbers]
        self.mixed = {1: self.words}
        for k in range(2, LONGEST + 1):
            mixed = self.mixed[k - 1][:-1] * np.uint64(0x9E3779B97F4A7C15) ^ self.words[k - 1 :]
            self.mixed[k] = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)

    def hashes(self, k: int) -> np.ndarray:
        return (self.mixed[k] >> np.uint64(32)).astype(np.uint32)

    def known(self) -> np.ndarray:
        """Where two common words follow each other."""
        return (self.numbers[:-1] > 1) & (self.numbers[1:] > 1)

    def paired(self, pairs: np.ndarray) -> np.ndarray:
        """Where a common pair starts."""
        return self.known() & _has(pairs, self.hashes(2))


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Scalar], _Phrases]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield row, _Phrases(row)


def _once(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes, np.ones(len(hashes), np.uint16)


def common_pairs(coded: DataFrame, least: int) -> bytes:
    """A bitmap with a bit for every two neighbouring words that occur ``least`` times."""
    return common(coded, lambda batches: (_once(p.hashes(2)[p.known()]) for _, p in _phrases(batches)), least, PAIR_BITS)


def common_longer(coded: DataFrame, pairs: bytes, least: int) -> bytes:
    """A bitmap with a bit for every phrase of three or more words, all pairs common, that occurs ``least`` times."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Hashes:
        bits = np.frombuffer(pairs, np.uint8)
        for _, p in _phrases(batches):
            paired = on = p.paired(bits)
            for k in range(3, LONGEST + 1):
                on = on[:-1] & paired[k - 2 :]
                yield _once(p.hashes(k)[on])

    return common(coded, hashes, least, PAIR_BITS)


def _windows(p: _Phrases, pairs: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows over word numbers, 0 for padding, with their counts; those of rare words are padding alone."""
    size = len(p.numbers) - LONGEST
    columns, on = [p.numbers[:size].astype(np.int64)], p.paired(pairs)[:size]
    alone = np.bincount(columns[0][~on])
    alone[:1] = 0  # ends of pieces start no window
    single = np.flatnonzero(alone)
    at = np.flatnonzero(on)  # the others have two words at least
    columns = [columns[0][at], p.numbers[at + 1].astype(np.int64)]
    on = np.ones(len(at), bool)
    for k in range(3, LONGEST + 1):
        on &= (p.numbers[at + k - 1] > 1) & _has(longer, p.hashes(k)[at])
        columns.append(np.where(on, p.numbers[at + k - 1], 0))
    order = np.lexsort((columns[2] << 32 | columns[3], columns[0] << 32 | columns[1]))
    table = np.stack([c[order] for c in columns])
    new = np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0)) if len(order) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    lone = np.zeros((LONGEST, len(single)), np.int64)
    lone[0] = np.where(single > 1, single, 0)
    return np.append(table[:, starts], lone, axis=1), np.append(np.diff(np.append(starts, len(order))), alone[single])


def count_windows(coded: DataFrame, pairs: bytes, longer: bytes) -> DataFrame:
    """``lang``, ``words`` (joined by spaces, without padding) and ``n``: how often each longest window occurs, in part sums."""
    partitions = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, p in _phrases(batches):
            table, counts = _windows(p, np.frombuffer(pairs, np.uint8), np.frombuffer(longer, np.uint8))
            mixed = np.zeros(len(counts), np.uint64)
            for c in table:
                mixed = (mixed ^ p.own[c]) * np.uint64(0xD6E8FEB86659FD93)
                mixed ^= mixed >> np.uint64(32)
            part = (mixed % np.uint64(partitions)).astype(np.int32)
            order = np.argsort(part, kind="stable")  # windows stay sorted within a part
            part, first = np.unique(part[order], return_index=True)
            cuts = np.append(first, len(order))
            words = [row["words"].values.take(pa.array(c[order])) for c in table]
            words[0] = words[0].fill_null("")  # rows without any word would vanish
            joined = pc.binary_join_element_wise(*words, " ", null_handling="skip")
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), joined), "\n").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["lang"].as_py()] * len(part), pa.string()), pa.array(part), pa.array(list(map(len, texts)), pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary()), pa.array(np.diff(cuts)),
                 pa.array([_packed(c) for c in np.split(counts[order], first[1:])][: len(part)], pa.list_(pa.binary()))],
                names=["lang", "part", "chars", "windows", "size", "counts"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = pa.array([pa.decompress(row["windows"], row["chars"], "zstd", asbytes=True)], pa.string())
                lang = pa.array([row["lang"]] * row["size"], pa.string())
                counts = _unpacked(row["counts"], row["size"]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([lang, pc.split_pattern(text, "\n").values, pa.array(counts)], names=["lang", "words", "n"])

    packed = coded.mapInArrow(count, "lang string, part int, chars long, windows binary, size long, counts array<binary>")
    return packed.repartitionById(partitions, "part").mapInArrow(unpack, "lang string, words string, n long")


def phrase_counts(windows: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases with ``least`` occurrences (``lang``, ``words``, ``f``), and ``n``, all words of each ``lang``."""
    windows = windows.groupBy("lang", "words").agg(F.sum("n").alias("n"))  # far fewer rows for ROLLUP to repeat
    words = F.split(F.nullif("words", F.lit("")), " ")
    windows = windows.select("lang", *[F.get(words, F.lit(k)).alias(c) for k, c in enumerate(COLUMNS)], "n")
    sums = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("gid"))
    # The grouping number has a bit for every column that was summed over, the last column lowest.
    length = sum((F.col("gid") < 2**k).cast("int") for k in range(LONGEST))
    whole = F.coalesce(F.element_at(F.array(*COLUMNS), F.greatest(length, F.lit(1))).isNotNull() & (length > 0) & (F.col("f") >= least), F.lit(False))
    sums = sums.where("lang IS NOT NULL").withColumn("length", length).where(whole | (F.col("length") == 0))
    sums = stored(sums.select("lang", F.slice(F.array(*COLUMNS), F.lit(1), F.col("length")).alias("words"), "f"))
    totals = sums.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return sums.where(F.size("words") > 0), totals


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = 30, inside: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of every language by how firmly their two parts belong together.

    ``docs`` needs ``text`` and ``lang``; NULL languages count as ``und``, NULL
    texts as empty. Words are what stands between spaces and tabs, in lower case
    for A to Z; no phrase reaches over ``.,;:!?`` or a line break. A phrase of two
    to four words with at least ``least`` occurrences, ``a``, is cut into two
    parts with ``l`` and ``r`` occurrences; ``score`` is 2000000 * a / (l + r),
    rounded down, for the cut where it is lowest, the first one if several tie.
    Phrases inside a longer one that is at least ``inside`` percent as common are
    left out. ``n`` is the language's number of words. Ties in rank go to the
    commoner phrase, then to the first in byte order. A language without such
    phrases has no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    coded = stored(number_words(docs, common(docs, _word_hashes, least, WORD_BITS)))
    pairs = common_pairs(coded, least)
    counts, totals = phrase_counts(count_windows(coded, pairs, common_longer(coded, pairs, least)), least)
    known = counts.select("lang", _joined(F.col("words")).alias("part"), "f")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("f", "a")

    size = F.size("words")
    cut = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = cut.select("*", _joined(F.slice("words", F.lit(1), F.col("k"))).alias("left"), _joined(F.slice("words", F.col("k") + 1, size)).alias("right"))
    sides = sides.join(known.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    sides = sides.join(known.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr("(CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0))) DIV CAST(l + r AS DECIMAL(20,0))")
    scored = sides.groupBy("lang", _joined(F.col("words")).alias("phrase"), "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.array(*[F.struct(F.lit(start).alias("start"), F.lit(n).alias("n")) for n in range(2, LONGEST) for start in range(1, LONGEST - n + 2)])
    shorter = phrases.select("lang", "words", "a", F.explode(spans).alias("span")).where((F.col("span.n") < size) & (F.col("span.start") + F.col("span.n") <= size + 1))
    around = shorter.groupBy("lang", _joined(F.slice("words", F.col("span.start"), F.col("span.n"))).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = free.withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
