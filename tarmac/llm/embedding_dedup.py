"""Near-duplicate vectors by cosine similarity.

Vectors are dealt into tiles, and every pair of tiles is compared by one task
through a product of their 8-bit quantised vectors. The distance of each vector
from its quantised form is known exactly, which bounds how far a product can lie
below the true cosine. Only pairs that could reach the threshold within that
bound are computed again in full precision. A task returns the number of links
of each vector and one link that connects it, never the pairs. The work is
quadratic in the number of vectors; their number per tile bounds a task's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.graph import connected_components, local_roots, stored

THRESHOLD = 0.9
TILE = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors of a table column as rows of doubles."""
    vectors = column.combine_chunks()
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors whose product bounds the cosine of two vectors from above.

    Each unit vector u is stored as 8-bit steps of its own size, q, at the exact
    distance e. Then u.v <= q.r + e + f + e * f for another one with r and f, and
    the columns after the quantised ones add just these terms.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    steps = np.rint(unit / step).astype(np.int8)
    near = steps * step
    error = np.linalg.norm(unit - near, axis=1, keepdims=True)
    one = np.ones_like(error)
    return np.hstack([near, error, one, error]).astype(np.float32), np.hstack([near, one, error, error]).astype(np.float32)


def _compare(table: pa.Table) -> pa.Table:
    table = table.sort_by([("tile", "ascending"), ("node", "ascending")])
    node, tile = table.column("node").to_numpy(), table.column("tile").to_numpy()
    vectors = matrix(table.column("embedding"))
    same = table.column("i")[0].as_py() == table.column("j")[0].as_py()
    split = 0 if same else int(np.searchsorted(tile, table.column("j")[0].as_py()))
    rows, columns = quantised(vectors)
    rows = rows if same else rows[:split]
    columns = columns[split:]
    norms = np.linalg.norm(vectors, axis=1)
    slack = 1e-5  # of the 32-bit product itself
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(rows), 512):
        after = first if same else 0
        i, j = np.nonzero(rows[first : first + 512] @ columns[after:].T >= THRESHOLD - slack)
        i, j = i + first, j + after + split
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 17):
            a, b = i[k : k + (1 << 17)], j[k : k + (1 << 17)]
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= THRESHOLD
            left.append(a[linked])
            right.append(b[linked])
    i, j = np.concatenate(left), np.concatenate(right)
    links = np.bincount(i, minlength=len(node)) + np.bincount(j, minlength=len(node))
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "links": links[linked], "other": node[local_roots(len(node), i, j)[linked]]})


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of ``embedding`` link where their cosine is at least 0.9. The
    component's id is its smallest ``vec_id``, and that vector is kept. Vectors
    that are NULL, zero, or hold NULL or non-finite components link with
    nothing, nor do vectors of different lengths. Repeated rows are vectors of
    their own. Other columns are ignored.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + F.abs(x).cast("double"))
    good = usable(F.col("embedding")) & (length > 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(good, F.col("embedding")).alias("embedding"))
    rows = stored(rows.withColumn("node", F.monotonically_increasing_id()))
    vectors = rows.where("embedding IS NOT NULL")
    n_tiles = max(1, -(-vectors.count() // TILE))
    tile = F.pmod(F.xxhash64("node"), F.lit(n_tiles)).cast("int")
    spread = (
        vectors.select("node", "embedding", F.size("embedding").alias("size"), tile.alias("tile"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
        .select("node", "embedding", "size", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    )
    compared = stored(spread.groupBy("size", "i", "j").applyInArrow(_compare, "node long, links long, other long"))
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    found = rows.select("vec_id", "node").join(links, "node", "left").join(connected_components(compared.select("node", "other")), "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    lowest = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return found.join(lowest, "component").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
