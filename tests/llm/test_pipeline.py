"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from tarmac.llm import packing


def test_stages_keep_columns_and_feed_each_other(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        rows.append(docs.count())
        assert (docs.columns == columns) == (number < len(corpus_pipeline.STAGES) - 1)
    quality, unique, secrets, _, pieces = rows[1:]
    assert 0.7 * rows[0] < quality < rows[0] and unique < quality and secrets == unique and pieces > 0


def test_stages_on_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_sequences_follow_the_order_of_several_files(spark, scratch):
    # Later files are larger, which Spark would read first.
    rows = spark.range(0, 6000, 1, 1).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 1 + id div 100), i -> hash(id, i))) AS text")
    rows.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/docs")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/docs"), "").select("doc_id", "sequence_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = {}
    for r in pieces:
        parts.setdefault(r.sequence_id // packing.SEQUENCES_PER_PARTITION, set()).add(r.doc_id)
    assert len(parts) > 1 and [d for k in sorted(parts) for d in sorted(parts[k])] == list(range(6000))
