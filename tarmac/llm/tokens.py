"""Token ids of whole texts, encoded once per distinct word.

Running a byte-pair tokenizer over running text spends most of its time on
words it has already seen. Such tokenizers never join a character with white
space that follows it, so texts are cut into pieces there, each a word with the
white space before it, and every distinct piece is encoded once per worker.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Byte-level vocabularies write each byte as a character: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_WORD_BYTES = "".join(chr(b if b in b" \n" else BYTE_CHARS.get(b, b)) for b in range(256))  # the same between words that stay apart
#: The tokenizers' white space; Python's own classes count four control characters more.
SPACE = " \t\n\x0b\x0c\r\x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_REGULAR = re.compile(f"[ \n]?[^{SPACE}](?:.*[^{SPACE}])?", re.DOTALL)
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # never part of a word of letters; an apostrophe can be
#: Sentences without spaces can be cut between a letter and a sign as well.
_SENTENCE = re.compile("(?<=[ぁ-ゖァ-ヺ一-龥가-힣])(?=[、。！，：；？])")
LONG_TEXT, LONG_PIECE = 1_000_000, 10_000
LAST_LETTER = "ԯ"  # letters up to here, Latin to Cyrillic, are letters for every version of Unicode in use


def _cut(text: str, glued: str = "") -> Iterator[str]:
    """Words with the white space before them; one that begins with a ``glued`` sign stays with the word before."""
    held = ""
    for match in _PIECE.finditer(text):
        piece = match.group()
        if held and piece[0] not in glued:
            yield held
            held = ""
        held += piece
    if held:
        yield held


def pieces(text: str, glued: str = "") -> Iterator[str]:
    """Cut a text into its pieces, each written as a key.

    A word after a single space is its own key; ``" word"`` is one that begins the
    text and ``"\\nword"`` one after a line break. All other white space stays in
    front of the word, after one more space.
    """
    for piece in _cut(text, glued):
        if len(piece) > LONG_PIECE and not glued:
            first, *more = _SENTENCE.split(piece)
            yield _key(first)
            yield from (" " + p for p in more)
        else:
            yield _key(piece)


def _key(piece: str) -> str:
    if _REGULAR.fullmatch(piece) and piece[0] in " \n":
        return piece[1:] if piece[0] == " " else piece
    return " " + piece


def piece_text(key: str) -> str:
    """The piece that a key stands for."""
    return key[1:] if key[0] == " " else key if key[0] == "\n" else " " + key


def _is_word(key: str) -> bool:
    """Whether a key consists of letters that stay letters in every normal form; the lower case of İ does not."""
    letters = key.isalpha() or key[:1] == " " and key[1:].isalpha()
    return letters and (key.isascii() or max(key) <= LAST_LETTER and "İ" not in key)


class PieceMemory:
    """Values of text pieces, made once per worker by :meth:`learn` and joined to whole texts.

    ``known_chars`` bounds the pieces kept: beyond it, those not seen since the
    last time are forgotten, which costs time but never changes a value. With
    ``after_space`` every text is read as if one space stood before it.
    """

    combine = staticmethod(b"".join)  # makes one value of several
    after_space = False
    glued = ""  # white space that a word may end in

    def __init__(self, known_chars: int = 3_000_000):
        self.known_chars, self.chars = known_chars, 0
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def learn(self, keys: list[str]) -> None:
        """Put the values of new keys into ``known``."""
        raise NotImplementedError

    def remember(self, keys: set[str]) -> None:
        """See that ``known`` has the values of all keys; it has None for keys that are no whole pieces."""
        new = keys.difference(self.known)
        if self.chars > self.known_chars:
            self.known, self.older, self.chars, new = {}, self.known, 0, keys
        self.chars += sum(map(len, new))
        old = {k: self.older[k] for k in new if k in self.older}
        self.known.update(old)
        self.learn_regular(list(new.difference(old)))

    def learn_regular(self, keys: list[str]) -> None:
        bare = map(str.strip, keys, repeat(SPACE))  # a key without white space at its ends needs no closer look
        whole = [k for k, b in zip(keys, bare, strict=True) if k and (b == k or k[0] == " " or _REGULAR.fullmatch(k))]
        if len(whole) < len(keys):
            self.known.update(dict.fromkeys(set(keys).difference(whole)))
        self.learn(whole)

    def _quick(self, text: str) -> list[str]:
        """The keys of a text if it has single spaces and line breaks only."""
        keys = text.replace("\n", " \n").split(" ")
        if not self.after_space:
            keys[0] = " " + keys[0] if keys[0] else ""
        return keys

    def joined(self, text: str, quick: list[str]):
        """The combined values of a text's pieces; ``quick`` are its keys if it has single spaces and line breaks only."""
        if len(text) > LONG_TEXT:
            return self.combine(list(self._long(text)))
        try:
            return self.combine(map(self.known.__getitem__, quick))
        except (TypeError, KeyError):  # other white space than single spaces and line breaks, or forgotten since
            keys = list(self._pieces(text))
            self.remember(set(keys))
            return self.combine(map(self.known.__getitem__, keys))

    def _pieces(self, text: str) -> Iterator[str]:
        return pieces(" " + text if self.after_space else text, self.glued)

    def _long(self, text: str):
        """Values of a very long text, some pieces at a time."""
        found = self._pieces(text)
        while keys := list(islice(found, 50_000)):
            self.remember(set(keys))
            yield self.combine(map(self.known.__getitem__, keys))

    def values(self, texts: list[str]) -> list:
        """The combined values of every text; an empty one has none."""
        quick = [self._quick(t) if 0 < len(t) <= LONG_TEXT else [] for t in texts]
        self.remember(set().union(*quick))
        return [self.joined(t, keys) if t else b"" for t, keys in zip(texts, quick, strict=True)]


class Encoder(PieceMemory):
    """Encodes texts to little-endian unsigned ids with a tokenizer file.

    The names of special tokens in a text give their ids, as the file says, or are
    ordinary text with ``plain_names``.
    """

    def __init__(self, path: str, known_chars: int = 3_000_000, plain_names: bool = False):
        super().__init__(known_chars)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if plain_names:
            self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # What a space before a word adds to it in the vocabulary; None if words of letters are cut up.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        probe, plain = split(" ab"), split("ab")
        whole = len(probe) == len(plain) == 1 and plain[0][0] == "ab" and probe[0][0].endswith("ab")
        self.space = probe[0][0][:-2] if whole and split("é")[0][0] == "Ã©" else None
        self.lines_join = self.space == "" and [w for w, _ in split("ab\ncd")] == ["ab", "cd"]  # a line break is like a space

    def _quick(self, text: str) -> list[str]:
        return super()._quick(text.replace("\n", " ") if self.lines_join else text)

    def learn(self, keys: list[str]) -> None:
        """Encode words of letters by the vocabulary's merges alone, with signs after them apart, and others in full."""
        if self.space is not None:
            bodies = map(str.rstrip, keys, repeat(SIGNS))
            words = [(k, b) for k, b in zip(keys, bodies, strict=True) if b.isalpha() and b.isascii() or _is_word(b)]
            self._learn_letters(list({b for _, b in words}.difference(self.known)))
            signed = [(k, b, " " + k[len(b) :]) for k, b in words if len(b) < len(k)]
            self._learn_whole(list({tail for _, _, tail in signed}.difference(self.known)))
            self.known.update([(k, self.known[b] + self.known[tail]) for k, b, tail in signed])
        self._learn_whole([k for k in keys if k not in self.known])

    def _learn_letters(self, keys: list[str]) -> None:
        merge, token_id = self.tokenizer.model.tokenize, attrgetter("id")
        for start in range(0, len(keys), 10_000):
            some = keys[start : start + 10_000]
            joined = "\n".join(some).replace(" ", "")
            if self.tokenizer.normalizer:
                joined = self.tokenizer.normalizer.normalize_str(joined)
            if not joined.isascii():
                joined = codecs.charmap_decode(joined.encode(), "strict", _WORD_BYTES)[0]
            forms = joined.split()
            if self.space:
                forms = [f if k[0] == " " else self.space + f for k, f in zip(some, forms, strict=True)]
            tokens = list(map(merge, forms))
            ids = np.fromiter(map(token_id, chain.from_iterable(tokens)), self.dtype)
            self._keep(some, ids, np.cumsum(list(map(len, tokens))))

    def _learn_whole(self, keys: list[str]) -> None:
        ids, ends = [], []
        for encoding in self.tokenizer.encode_batch_fast(list(map(piece_text, keys)), add_special_tokens=False):
            ids += encoding.ids
            ends.append(len(ids))
        self._keep(keys, np.array(ids, self.dtype), np.array(ends, np.int64))

    def _keep(self, keys: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, cuts = ids.tobytes(), [0, *(ends * self.dtype.itemsize).tolist()]
        self.known.update(zip(keys, map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, as bytes of ``dtype``."""
        return self.values(texts)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder of a tokenizer file; it keeps its word memory between tasks."""
    return Encoder(path)


def text_slices(batch: pa.RecordBatch, column: str, chars: int = 4_000_000):
    """Consecutive row slices of about ``chars`` characters in a text column, or bytes in a binary one, NULL counting as none."""
    length = pc.binary_length if pa.types.is_binary(batch.column(column).type) else pc.utf8_length
    sizes = np.cumsum(pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        limit = (sizes[start - 1] if start else 0) + chars
        end = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # workers live on between stages
        start = end
