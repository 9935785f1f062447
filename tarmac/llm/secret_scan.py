"""Secrets in text: known shapes, and strings that look like random keys.

Three shapes are found by pattern: values assigned to names such as ``token``,
access key ids, and long hexadecimal strings. Any other long unbroken string is
a candidate. Its encoding is inferred from its characters, and a battery of
tests asks whether it could be uniformly random in it: chi-squared over the
alphabet, runs about the alphabet's middle, and serial correlation. Words fail
it or are too short for a verdict, so each candidate that passes also gets a
p-value against ordinary text: how unlikely text of its length class is to
switch so often between lower case, upper case, digits and signs. A
Benjamini-Hochberg cut in each length class, over all candidates of the corpus,
bounds the share of ordinary strings among those reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: An equals sign belongs to a string only as padding at its end; elsewhere it parts a name from a value.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:=+(?![A-Za-z0-9+/_=-]))?")
KINDS = ("assign", "access", "hex", "random")

#: Alphabets of the encodings that a candidate is held against, narrowest first.
ENCODINGS = tuple(
    {c: i for i, c in enumerate(a)}
    for a in (
        "0123456789abcdef",
        "0123456789ABCDEF",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "0123456789abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    )
)
RANDOM_ENOUGH = 1e-4  # a random string fails one of the three tests this rarely
FALSE_DISCOVERIES = 0.001
LONGEST = 255  # longer candidates count as this long, with as large a share of switches
_CLASS = str.maketrans({**dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), **dict.fromkeys("0123456789", "0"), **dict.fromkeys("+/_=-", "-")})

Span = tuple[str, int, int]


def looks_random(value: str) -> bool:
    """Whether the tests for uniformity, runs and serial correlation all pass."""
    value = value.rstrip("=")
    symbols = set(value)
    alphabet = next((a for a in ENCODINGS if symbols <= a.keys()), None)
    n = len(value)
    if alphabet is None or n < 16:
        return False
    size, at = len(alphabet), [alphabet[c] for c in value]
    free = size - 1
    chi = sum(k * k for k in Counter(at).values()) * size / n - n
    scores = [max(0.0, (chi - free) / math.sqrt(2 * free))]
    high = [x >= size / 2 for x in at]
    above = sum(high)
    expected = 2 * above * (n - above) / n
    if not 0 < above < n:
        return False
    spread = math.sqrt(max(expected * (expected - 1) / (n - 1), 1e-9))
    scores.append(abs(1 + sum(a != b for a, b in zip(high, high[1:])) - 1 - expected) / spread)
    mean = sum(at) / n
    variance = sum((x - mean) ** 2 for x in at)
    scores.append(abs(sum((a - mean) * (b - mean) for a, b in zip(at, at[1:]))) / variance * math.sqrt(n))
    return all(math.erfc(z / math.sqrt(2)) >= RANDOM_ENOUGH / 3 for z in scores)


def _switches(value: str) -> tuple[int, int]:
    """Neighbouring characters, and how many of them differ in kind, scaled to ``LONGEST`` at most."""
    kinds = value.translate(_CLASS)
    pairs = len(kinds) - 1
    switches = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return (pairs, switches) if pairs <= LONGEST else (LONGEST, switches * LONGEST // pairs)


def known_shapes(text: str) -> list[Span]:
    """Spans of the three known shapes, leftmost and without overlap within each."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    return found


def scan(text: str | None, accepted: frozenset[tuple[int, int]]) -> list[Span]:
    """All spans of a text by start, then kind; ``accepted`` comes from :func:`fit`."""
    if not text:
        return []
    found = known_shapes(text)
    for m in UNBROKEN.finditer(text):
        value = m[0]
        if len(value) >= 32:
            found += [("hex", m.start() + h.start(), m.start() + h.end()) for h in HEX.finditer(value)]
        if _switches(value) in accepted and looks_random(value):
            found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def fit(docs: DataFrame) -> frozenset[tuple[int, int]]:
    """Lengths and switch counts that the false-discovery cut accepts, from all whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for value in UNBROKEN.findall(text.as_py() or ""):
                    seen[*_switches(value), looks_random(value)] += 1
        rows = [(*k, n) for k, n in seen.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("pairs", "switches", "random", "n"), r)) for r in rows], pa.schema([("pairs", pa.int32()), ("switches", pa.int32()), ("random", pa.bool_()), ("n", pa.int64())]))

    # At most one row for each length up to LONGEST, number of switches and verdict.
    rows = docs.select("text").mapInArrow(count, "pairs int, switches int, random boolean, n long").groupBy("pairs", "switches", "random").agg(F.sum("n").alias("n")).collect()
    accepted = set()
    for size in {r.pairs.bit_length() for r in rows}:
        own = [r for r in rows if r.pairs.bit_length() == size]
        ordinary = [r for r in own if not r.random]
        rate = (1 + sum(r.switches * r.n for r in ordinary)) / (2 + sum(r.pairs * r.n for r in ordinary))
        ranked = sorted((_text_p(r.pairs, r.switches, rate) if r.random else 1.0, r.pairs, r.switches, r.n) for r in own)
        total, passed, cut = sum(r.n for r in own), 0, 0.0
        for p, _, _, n in ranked:
            passed += n
            if p * total <= FALSE_DISCOVERIES * passed:
                cut = p
        accepted |= {(pairs, switches) for p, pairs, switches, _ in ranked if p <= cut}
    return frozenset(accepted)


def _text_p(pairs: int, switches: int, rate: float) -> float:
    """Bound on the chance of so many switches where each pair of characters has one at ``rate``."""
    share = switches / pairs
    if share <= rate:
        return 1.0
    other = (1 - share) * math.log((1 - share) / (1 - rate)) if share < 1 else 0.0
    return math.exp(-pairs * (share * math.log(share / rate) + other))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts of the known shapes, and the spans.

    ``base_sha256`` is the hash of the known shapes' spans alone; ``spans`` lists
    all, as ``kind:start:end`` in code points joined by commas. NULL and empty
    texts have none. Repeated rows are scanned each for itself.
    """
    accepted = fit(docs)
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = scan(text.as_py(), accepted)
                base = [s for s in spans if s[0] != "random"]
                kinds = Counter(k for k, _, _ in base)
                rows.append((kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(docs: DataFrame, mark: str = "[secret]") -> Column:
    """``text`` of ``docs`` with every secret, or run of overlapping ones, replaced by ``mark``."""
    accepted = fit(docs)

    def one(text: str | None) -> str | None:
        out, at = [], 0
        for _, start, end in scan(text, accepted):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.arrow_udf("string")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py()) for t in texts], pa.string())

    return apply("text")
