"""Mixing of sources to target weights over a training run.

Every source has a weight for each phase of training. The mean of its phases is
the weight that its share of all words follows; the phases say when in training
those words come. A source's words are laid out on a line, document after
document in a fixed random order and once more for every repeat, up to its
target. The running sum of its phase weights turns a place on that line into a
training position from 0 to 1, and sorting by position gives the curriculum.

Everything is DataFrame work. Running sums over a large source are taken in two
steps, within hashed buckets of bounded size and over the buckets' sums, so no
task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Phase weights for sources in order of name, repeating: the means are 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
MAX_REPEATS = 3
BUCKET_DOCS = 20_000


def source_targets(sizes: DataFrame, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target of each source in words, and the running share of its phases.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources
    ordered by code point, NULL last, take the schedules in turn. Targets share
    the total size by mean weight; one that would pass ``max_repeats`` times
    its source's size stops there and the others share the excess. Since a
    source reaches its limit the earlier, the smaller its size for its weight,
    the first one in that order that stays below gives the rate for all the rest.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    phases = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    limit = F.col("source_size") * max_repeats
    earlier = F.coalesce(F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sizes.withColumn("phases", F.element_at(phases, turn + 1))
        .withColumn("weight", F.aggregate("phases", F.lit(0.0), lambda a, x: a + x) / F.size("phases"))
        .withColumn("limit", limit)
        .withColumn("need", F.col("source_size") / F.col("weight"))
        # Words per unit of weight, were all earlier sources at their limits and no later one.
        .withColumn("rate", (F.sum("source_size").over(everyone) - earlier) / F.sum("weight").over(rest))
        .withColumn("place", F.row_number().over(by_need))
        .withColumn("below", F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct("place", "rate")))
        .withColumn("rate", F.min("below").over(everyone)["rate"])
        .withColumn("target", F.least(F.col("rate") * F.col("weight"), F.col("limit")).cast("double"))
        .select("source", "source_size", "target", "phases")
    )


def training_position(share: Column, phases: Column) -> Column:
    """Time from 0 to 1 at which a source with these phase weights has given ``share`` of its words."""
    total = F.aggregate(phases, F.lit(0.0), lambda a, x: a + x)
    start = lambda i: F.aggregate(F.slice(phases, 1, i), F.lit(0.0), lambda a, x: a + x) / total
    spent = lambda w, i: F.least(F.lit(1.0), F.greatest(F.lit(0.0), (share - start(i)) / (w / total)))
    return F.aggregate(F.transform(phases, spent), F.lit(0.0), lambda a, x: a + x) / F.size(phases)


def training_positions(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """All columns of ``docs`` with the training positions at which the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``size``, its number of words;
    the columns added are ``source_size``, ``target`` and ``positions``, an
    array with an element for every repeat, empty for documents left out;
    columns of these names are replaced. A repeat is taken when its middle word
    lies below the source's target, so each source comes within half a document
    of it. Documents without words are never taken. NULL is a source like any
    other; repeated rows count each.
    """
    # Hashes lie evenly over the 64-bit range: equal slices of it hold about equally many documents of a source.
    n_buckets = max(1, -(-docs.count() // BUCKET_DOCS))
    order = F.xxhash64(F.lit("mix"), "doc_id", "size")
    bucket = F.floor((order / F.lit(2.0**64) + 0.5) * n_buckets)
    key = {"k": F.coalesce("source", F.lit("")), "no": F.col("source").isNull(), "b": bucket}
    others = [c for c in docs.columns if c not in ("source_size", "target", "positions")]
    placed = docs.select(F.struct(*others).alias("row"), "doc_id", "size", order.alias("mix_order"), *[c.alias(k) for k, c in key.items()])

    # One row for each source and bucket: running sums and targets need no more room than that.
    earlier = Window.partitionBy("k", "no").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*key).agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("k", "no").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes.select(F.when(~F.col("no"), F.col("k")).alias("source"), "source_size"))
    targets = targets.withColumns({"k": key["k"], "no": key["no"]}).drop("source")
    plan = buckets.withColumn("before_bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).join(targets, ["k", "no"])

    within = Window.partitionBy(*key).orderBy("mix_order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before_bucket") + F.col("before") - F.col("size") / 2
    places = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: middle + r * F.col("source_size"))
    taken = F.when(F.col("size") > 0, F.filter(places, lambda x: x < F.col("target"))).otherwise(F.array().cast("array<double>"))
    positions = F.transform(taken, lambda x: training_position(x / F.col("target"), F.col("phases")))
    return placed.withColumn("before", F.sum("size").over(within)).join(plan, list(key)).select("row.*", "source_size", "target", positions.alias("positions"))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def training_order(positioned: DataFrame) -> DataFrame:
    """One row for every time a document is taken, sorted by training position over all partitions."""
    return (
        positioned.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text`` and more) in training order, a row for each time taken."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    return training_order(training_positions(rows)).select("row.*")
