"""Shingles of texts and their MinHash values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text in lower case, split at ASCII white space."""
    spaced = F.lower(text)
    for other in "\t\n\x0b\x0c\r":  # a single space is split at without a regular expression
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = words.view(np.uint64)
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        out = (out ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def hash_parameters(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` hash functions, the same in every process."""
    values = np.random.default_rng(20_240_501).integers(0, 1 << 32, (2, count), np.uint32)
    return values[0] | np.uint32(1), values[1]


def minhash(shingled: np.ndarray, parameters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Smallest value of every hash function over a set of shingles."""
    factor, offset = parameters
    low = (shingled >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factor), np.iinfo(np.uint32).max, np.uint32)
    for first in range(0, len(low), 8192):
        part = low[first : first + 8192]
        out = np.minimum(out, (part * factor[:, None] + offset[:, None]).min(axis=1))
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` MinHash values."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    key = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        key = (key ^ column) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)
