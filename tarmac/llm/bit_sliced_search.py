"""Exact search for the highest inner products with a bit-sliced index.

Components are integers. A block of vectors is stored by bits: for every
component one bitmap per binary digit, with a bit for each vector. The inner
products of a query with a whole block are sums of these bitmaps, done with the
logic of a binary adder, and are themselves held as bitmaps, one per digit. The
highest ones are found from the most significant digit downward. The lowest
digits of the components are left out of the sums; all vectors that they could
lift into the result are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.embedding_dedup import matrix, usable
from tarmac.llm.graph import stored

SCALE = 1024
DIGITS = 7  # binary digits of each component that the index sums up
BLOCK = 65_536  # vectors in a block of the index
QUERIES = 2_048  # queries that a task puts to a block

LARGE = 2**16  # components from here on do not go into bitmaps

Bits = np.ndarray


def _scaled(x: float) -> int:
    """floor(1024 * x), also where that is no longer a double."""
    return math.floor(SCALE * x) if abs(x) < 2.0**900 else SCALE * int(x)


def _bounded(score: int) -> int:
    return max(-(2**63) + 1, min(2**63 - 1, score))


class BitSlicedBlock:
    """Bitmaps of the leading digits of all components of a block of integer vectors."""

    def __init__(self, values: np.ndarray):
        self.values, self.n = values, len(values)
        above = values - values.min()
        self.dropped = max(0, int(above.max()).bit_length() - DIGITS)
        above >>= self.dropped
        room = -self.n % 64
        bits = lambda on: np.packbits(np.pad(on, (0, room))).view(np.uint64)
        self.everyone = bits(np.ones(self.n, bool))
        self.slices = [[bits((column >> k) & 1 == 1) for k in range(DIGITS)] for column in above.T]
        self.inverse = [[~s for s in column] for column in self.slices]

    def _sums(self, query: np.ndarray) -> list[Bits]:
        """Digits, lowest first, of the sum of |q| times the component, or its complement where q < 0."""
        size = int(np.abs(query).sum() * (2**DIGITS - 1)).bit_length() + 1
        total = [np.zeros_like(self.everyone) for _ in range(size)]
        for q, plain, inverse in zip(query.tolist(), self.slices, self.inverse, strict=True):
            column, q = (plain, q) if q >= 0 else (inverse, -q)
            for shift in range(q.bit_length()):
                if q >> shift & 1:
                    carry = None
                    for k, x in enumerate(column, shift):
                        half = total[k] ^ x
                        carry, total[k] = (total[k] & x, half) if carry is None else (total[k] & x | half & carry, half ^ carry)
                    for k in range(shift + DIGITS, size):
                        carry, total[k] = total[k] & carry, total[k] ^ carry
        return total

    def _at_least(self, digits: list[Bits], value: int) -> Bits:
        above, equal = np.zeros_like(self.everyone), self.everyone
        for k in range(len(digits) - 1, -1, -1):
            if value >> k & 1:
                equal = equal & digits[k]
            else:
                above, equal = above | equal & digits[k], equal & ~digits[k]
        return above | equal

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of all vectors that may be among the ``k`` highest."""
        digits = self._sums(query)
        found, tied, lowest = np.zeros_like(self.everyone), self.everyone, 0
        for d in range(len(digits) - 1, -1, -1):
            more = found | tied & digits[d]
            if np.bitwise_count(more).sum() >= k:
                tied, lowest = tied & digits[d], lowest | 1 << d
            else:
                found, tied = more, tied & ~digits[d]
        spread = int(np.abs(query).sum()) * (2**self.dropped - 1)
        near = self._at_least(digits, max(0, lowest - (spread >> self.dropped) - 1))
        at = np.flatnonzero(np.unpackbits(near.view(np.uint8), count=self.n))
        return at, self.values[at] @ query


def highest_products(embeddings: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest integer inner products for every query row.

    Components count as floor(1024 * x). Queries are the rows of ``embeddings``
    for which the SQL condition ``is_query`` holds; each is held against every
    other row of its length, ties going to the smaller ``vec_id``. Vectors that
    are NULL, empty, or hold NULL or non-finite components take no part. A
    repeated row is a candidate of its own. Vectors with a component of 65,536 or
    more are scored one by one; a product beyond 64 bits counts as the nearest
    number that fits.
    """
    rows = embeddings.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding", F.expr(is_query).alias("asks"))
    rows = stored(rows.withColumn("node", F.monotonically_increasing_id()))
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    blocks, parts = max(1, -(-sizes["n"] // BLOCK)), max(1, -(-sizes["q"] // QUERIES))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, node = table.column("vec_id").to_numpy(), table.column("node").to_numpy()
        raw = matrix(table.column("embedding"))
        large = (np.abs(raw) >= LARGE).any(axis=1)
        values = np.floor(SCALE * np.where(large[:, None], 0, raw)).astype(np.int64)
        whole = {i: [_scaled(x) for x in raw[i].tolist()] for i in np.flatnonzero(large).tolist()}
        product = lambda q, i: _bounded(sum(a * b for a, b in zip(whole.get(q) or values[q].tolist(), whole.get(i) or values[i].tolist(), strict=True)))
        asks = table.column("query").to_numpy(zero_copy_only=False)
        out = [np.zeros((0, 3), np.int64)]
        index, apart = np.flatnonzero(~asks & ~large), np.flatnonzero(~asks & large)
        block = BitSlicedBlock(values[index]) if len(index) else None
        for q in np.flatnonzero(asks).tolist():
            own = apart
            at, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if large[q]:
                own = np.flatnonzero(~asks)
            elif block:
                at, scores = block.top(values[q], k + 1)
                at = index[at]
            at = np.append(at, own)
            scores = np.append(scores, np.array([product(q, i) for i in own.tolist()], np.int64))
            at, scores = at[node[at] != node[q]], scores[node[at] != node[q]]
            best = np.lexsort((ids[at], -scores))[:k]
            out.append(np.stack([np.full(len(best), q), at[best], scores[best]], axis=1))
        query, at, score = np.concatenate(out).T
        return pa.table({"query_node": node[query], "query_id": ids[query], "vec_id": ids[at], "score": score})

    columns = ["vec_id", "node", "embedding", F.size("embedding").alias("size")]
    block = lambda n: F.pmod(F.xxhash64("node"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select(*columns, F.lit(False).alias("query"), block(blocks).alias("block"), every(parts).alias("part"))
    queries = rows.where("asks").select(*columns, F.lit(True).alias("query"), every(blocks).alias("block"), block(parts).alias("part"))
    found = index.unionByName(queries).groupBy("size", "block", "part").applyInArrow(search, "query_node long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_node").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
