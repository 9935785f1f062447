"""Connected components of large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there.

    Later steps then neither repeat the work nor depend on the executors that did
    it. With ``spark.cleaner.referenceTracking.cleanCheckpoints`` set, Spark
    removes the files when the result is no longer used.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions the smallest one it is linked to, given links that fit in memory."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any path.

    ``links`` has two columns of node numbers; only nodes with a link to another
    one are returned. Each round points every node and its neighbours at the
    smallest node among them, first for larger neighbours, then for smaller
    ones, which takes a number of rounds that grows with the logarithm of the
    size. Minima are combined before they are shuffled, and no group is gathered.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = stored(larger.distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
