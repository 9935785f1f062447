"""Alignment of the tokens that two tokenizers make of the same texts.

Which bytes a token covers is a row of a sparse matrix of tokens by bytes. The
product of one tokenizer's matrix with the other's transposed links every two
tokens whose bytes overlap. Where tokens of both end at one byte, a group ends; the
same product of the two matrices of tokens by groups links all tokens that share a
group. Matrices are kept as compressed rows and multiplied row by row.

Both tokenizers start anew at spaces and line breaks, so the matrices of a text fall apart into
blocks, one for each word. Every distinct word is aligned once per worker, and every text
once in all: its linked pairs of ids are stored, and scored when all texts have been counted.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tokens import BYTE_CHARS, SPACE, Encoder, PieceMemory, piece_text, text_slices
from tarmac.session import run_dir

MARK = "▁"  # stands for a space in the second tokenizer's vocabulary
IDS = 1 << 24  # more than a vocabulary has; a pair of ids is one number
TABLE_PAIRS = 4_000_000  # pairs that a worker keeps in memory at once
SIZES = ("n_a", "n_b", "n_groups", "n_shared", "n_links")
SCORES = ("n_best", "count_sum")


class Rows(NamedTuple):
    """A sparse matrix of ones: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Rows:
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.append(0, np.cumsum(np.bincount(self.columns, minlength=width)))
        return Rows(starts, row[np.argsort(self.columns, kind="stable")])


def links(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all entries of the product of two matrices.

    Row i of the product unites the rows of ``right`` that row i of ``left`` names.
    """
    n = np.diff(right.starts)[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), n)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    entry = row << 32 | right.columns[np.repeat(right.starts[left.columns], n) + within]
    if (entry[1:] < entry[:-1]).any():
        entry.sort()
    entry = entry[np.append(True, entry[1:] != entry[:-1])[: len(entry)]]
    return entry >> 32, entry & 0xFFFFFFFF


class Alignment(NamedTuple):
    """Tokens of several words with their links; ``word`` arrays give where each word's rows start."""

    a: np.ndarray
    b: np.ndarray
    a_word: np.ndarray
    b_word: np.ndarray
    a_group: np.ndarray  # where each group's tokens start
    b_group: np.ndarray
    group_word: np.ndarray
    overlap: tuple[np.ndarray, np.ndarray]
    shared: tuple[np.ndarray, np.ndarray]
    same: np.ndarray  # whether both tokenizers' bytes are the word's


class Aligner:
    """Aligns words by a byte-level tokenizer file and a sentence-piece model."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor

        self.first = Encoder(first, known_chars=0, plain_names=True)
        self.second = SentencePieceProcessor(model_file=second)
        chars = {c: b for b, c in BYTE_CHARS.items()}
        vocabulary = self.first.tokenizer.get_vocab(with_added_tokens=False)
        self.a_bytes = {i: bytes(chars.get(ord(c), ord(c) & 0xFF) for c in token) for token, i in vocabulary.items()}
        piece = lambda i: bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace(MARK, " ").encode()
        self.b_bytes = [piece(i) for i in range(self.second.get_piece_size())]
        self.a_length = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_length[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_length = np.array([len(x) for x in self.b_bytes])
        self.space = self.second.piece_to_id(MARK)
        later = {c for i in range(len(self.b_bytes)) for c in self.second.id_to_piece(i)[1:]}
        self.glued = "".join(later.intersection(SPACE))  # such as a carriage return after a bracket

    def _second_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of words with the white space before them; the model puts a space of its own in front."""
        # A line break is a token of its own, so nothing joins what is put in front with it.
        ids = self.second.encode([w[1:] if w[0] == " " else "\n" + w for w in words], num_threads=1)
        return [[self.space] if w == " " else x if w[0] == " " else x[2:] for w, x in zip(words, ids, strict=True)]

    def align(self, keys: list[str]) -> Alignment:
        words = list(map(piece_text, keys))
        self.first.known.clear()
        self.first.learn(keys)
        a_ids = [np.frombuffer(self.first.known[k], self.first.dtype) for k in keys]
        b_ids = self._second_ids(words)
        a = np.concatenate([np.zeros(0, np.int64), *a_ids]).astype(np.int64)
        b = np.array([i for x in b_ids for i in x], np.int64)
        same = np.ones(len(keys), bool)
        texts = [w.encode() for w in words]
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != b"".join(texts):
            same = np.array([b"".join(self.b_bytes[i] for i in x) == t and MARK not in w for x, t, w in zip(b_ids, texts, words, strict=True)])
            if not same.all():  # such words get no tokens; the others are aligned without them
                good = self.align([k for k, ok in zip(keys, same, strict=True) if ok])
                at = np.append(0, np.cumsum(same))
                return good._replace(a_word=good.a_word[at], b_word=good.b_word[at], group_word=good.group_word[at], same=same)
        starts = lambda sizes: np.append(0, np.cumsum(sizes)).astype(np.int64)
        a_end, b_end = starts(self.a_length[a]), starts(self.b_length[b])
        size = int(a_end[-1])
        bytes_of = lambda ends: Rows(ends, np.arange(size))
        overlap = links(bytes_of(a_end), bytes_of(b_end).transposed(size))
        ends = np.intersect1d(a_end[1:], b_end[1:])
        a_in, b_in = np.searchsorted(ends, a_end[1:]), np.searchsorted(ends, b_end[1:])
        groups = lambda of: Rows(np.arange(len(of) + 1), of)
        shared = links(groups(a_in), groups(b_in).transposed(len(ends)))
        edge = np.arange(len(ends) + 1)
        word_end = starts([len(t) for t in texts])
        return Alignment(
            a, b, starts([len(x) for x in a_ids]), starts([len(x) for x in b_ids]), np.searchsorted(a_in, edge), np.searchsorted(b_in, edge),
            np.searchsorted(ends, word_end, "right"), overlap, shared, same,
        )


def group_texts(x: Alignment) -> list[bytes]:
    """The ids of every word's groups, as ``a1,a2|b1;a3|b2,b3``."""
    joined = lambda ids, starts, by: pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), ids), by)
    ids = lambda of, starts: joined(pa.array(of).cast(pa.string()), starts, ",")
    sides = pc.binary_join_element_wise(ids(x.a, x.a_group), ids(x.b, x.b_group), "|")
    return joined(sides, x.group_word, ";").cast(pa.binary()).to_pylist()


class WordAlignments(PieceMemory):
    """The linked pairs of ids of every word, the text of its groups, and ``SIZES`` followed by a mark for words read differently."""

    after_space = True

    def __init__(self, aligner: Aligner):
        super().__init__()
        self.aligner, self.glued = aligner, aligner.glued

    @staticmethod
    def combine(values) -> tuple[bytes, bytes, bytes]:
        pairs, groups, sizes = zip(*values, strict=True)
        return b"".join(pairs), b";".join(groups), b"".join(sizes)

    def learn(self, keys: list[str]) -> None:
        if not keys:
            return
        x = self.aligner.align(keys)
        row, column = x.overlap
        cuts = np.searchsorted(row, x.a_word)
        shared = np.diff(np.searchsorted(x.shared[0], x.a_word))
        numbers = np.stack([np.diff(x.a_word), np.diff(x.b_word), np.diff(x.group_word), shared, np.diff(cuts), ~x.same], axis=1)
        pairs, sizes = (x.a[row] * IDS + x.b[column]).tobytes(), numbers.astype(np.int64).tobytes()
        size, cuts = 8 * numbers.shape[1], (8 * cuts).tolist()
        own_pairs = (pairs[i:j] for i, j in zip(cuts, cuts[1:]))
        own_sizes = (sizes[i : i + size] for i in range(0, len(sizes), size))
        self.known.update(zip(keys, zip(own_pairs, group_texts(x), own_sizes, strict=True), strict=True))


class PairTable:
    """Corpus-wide counts of linked pairs, in sorted files that are read a part at a time."""

    def __init__(self, folder: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        paths = [f.path for f in self.files.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet")]
        self.parts = sorted((*self._range(p), p) for p in paths if pq.read_metadata(p, filesystem=self.files).num_rows)
        self.held: dict[str, tuple[np.ndarray, ...]] = {}

    def _range(self, path: str) -> tuple[int, int]:
        found = pq.read_metadata(path, filesystem=self.files)
        held = [found.row_group(i).column(0).statistics for i in range(found.num_row_groups)]
        return min((s.min for s in held), default=0), max((s.max for s in held), default=0)

    def _part(self, path: str) -> tuple[np.ndarray, ...]:
        if path not in self.held:
            table = pq.read_table(path, filesystem=self.files, columns=["pair", "n", "best"])
            if sum(len(x[0]) for x in self.held.values()) + len(table) > TABLE_PAIRS:
                self.held.clear()
            self.held[path] = tuple(table.column(c).to_numpy() for c in ("pair", "n", "best"))
        return self.held[path]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of every pair, and whether it is the highest of its first id."""
        wanted, back = np.unique(pairs, return_inverse=True)
        n, best = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        for low, high, path in self.parts:
            i, j = np.searchsorted(wanted, low), np.searchsorted(wanted, high, "right")
            if i < j:
                held, counts, highest = self._part(path)
                at = np.minimum(np.searchsorted(held, wanted[i:j]), len(held) - 1)
                hit = held[at] == wanted[i:j]
                n[i:j], best[i:j] = np.where(hit, counts[at], 0), hit & highest[at]
        return n[back], best[back]


@lru_cache(maxsize=1)  # a worker keeps its memory of words between tasks
def _word_memory(first: str, second: str) -> WordAlignments:
    return WordAlignments(Aligner(first, second))


@lru_cache(maxsize=1)
def _pair_table(folder: str) -> PairTable:
    return PairTable(folder)


def _pack(pairs: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct pairs, all second ids before all first ones, in 16 bits if they fit, and how often each occurs."""
    distinct, n = np.unique(pairs, return_counts=True)
    halves = np.stack([distinct % IDS, distinct // IDS]).astype("<u4")
    narrow = halves.astype("<u2") if halves.size and halves.max() < 1 << 16 else halves
    return narrow.tobytes(), n.astype("<u4").tobytes()


def _unpack(pairs: list[bytes], repeats: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of several texts one after another, how often each occurs, and where each text's pairs start."""
    found = [np.zeros(0, np.int64)]
    for data, n in zip(pairs, repeats, strict=True):
        second, first = np.frombuffer(data, "<u2" if len(data) == len(n) else "<u4").reshape(2, -1).astype(np.int64)
        found.append(first * IDS + second)
    starts = np.append(0, np.cumsum([len(x) for x in found[1:]])).astype(np.int64)
    return np.concatenate(found), np.frombuffer(b"".join(repeats), "<u4").astype(np.int64), starts


def align_texts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``doc_id``, ``SIZES`` and ``groups_sha256`` of every text, with its linked ``pairs`` of ids and their ``repeats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _word_memory(first, second)
        for batch in batches:
            for part in text_slices(batch, "text", 2_000_000):
                sizes, hashes = np.zeros((part.num_rows, len(SIZES)), np.int64), [""] * part.num_rows
                packed = [(b"", b"")] * part.num_rows
                for i, value in enumerate(memory.values([t or "" for t in part.column("text").to_pylist()])):
                    if value:
                        total = np.frombuffer(value[2], np.int64).reshape(-1, len(SIZES) + 1).sum(axis=0)
                        if not total[-1]:
                            sizes[i], hashes[i] = total[:-1], hashlib.sha256(value[1]).hexdigest()
                            packed[i] = _pack(np.frombuffer(value[0], np.int64))
                pairs, repeats = (pa.array(x, pa.binary()) for x in zip(*packed, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, sizes.T.copy()), pa.array(hashes, pa.string()), pairs, repeats],
                    names=["doc_id", *SIZES, "groups_sha256", "pairs", "repeats"],
                )

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in SIZES), "groups_sha256 string, pairs binary, repeats binary"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` (first id * 2**24 + second id), ``n``, the number of documents that hold it linked, and whether that is the ``best`` of its first id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "pairs", 16_000_000):
                found, *_ = _unpack(part.column("pairs").to_pylist(), part.column("repeats").to_pylist())
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(found, return_counts=True))], names=["pair", "n"])

    pairs = aligned.select("pairs", "repeats").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # A first id has no more rows here than the second vocabulary has ids.
    highest = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / IDS)))
    return pairs.withColumn("best", F.col("n") == highest)


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``first`` is a byte-level tokenizer file, which reads each text after a space,
    and ``second`` a sentence-piece model, which adds that space itself. Columns:
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups``,
    of pairs that share a group ``n_shared`` and of overlapping pairs ``n_links``;
    ``n_best``, the links that are the commonest of their first id in the corpus;
    ``count_sum``, the sum of all links' numbers of documents; and
    ``groups_sha256`` of the groups' ids. A text that is NULL or empty, or that
    the two read as different bytes, has no tokens: zeros and an empty text.
    Repeated rows count each.
    """
    spark = docs.sparkSession
    texts, folder = run_dir(spark, "aligned-texts"), run_dir(spark, "linked-pairs")
    align_texts(docs, first, second).write.parquet(texts)
    aligned = spark.read.parquet(texts)
    linked_pairs(aligned).repartitionByRange("pair").sortWithinPartitions("pair").write.parquet(folder)
    folder = folder if ":" in folder else f"file://{os.path.abspath(folder)}"
    kept = ["doc_id", *SIZES, "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _pair_table(folder)
        for batch in batches:
            for part in text_slices(batch, "pairs", 4_000_000):
                pairs, repeats, starts = _unpack(part.column("pairs").to_pylist(), part.column("repeats").to_pylist())
                n, best = table.look_up(pairs)
                scores = [np.diff(np.append(0, np.cumsum(x * repeats))[starts]) for x in (best, n)]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *map(pa.array, scores)], names=[*kept, *SCORES])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in SIZES), "groups_sha256 string", *(f"{c} long" for c in SCORES)])
    return aligned.mapInArrow(run, schema)
