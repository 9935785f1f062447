"""Line deduplication against a plain version on small and stored tables."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tarmac.llm import line_dedup, queries

LOWER = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)


def plain(rows, min_docs):
    """Kept text and number of dropped lines of every (doc_id, text), by counting documents in a dictionary."""
    owners = defaultdict(set)
    key = lambda line: line.strip(line_dedup.BLANKS).translate(LOWER)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            owners[key(line)].add(row)
    gone = {k for k, docs in owners.items() if k and len(docs) >= min_docs}
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [line for line in lines if key(line) not in gone]
        out[doc_id, len(lines), len(lines) - len(stay), "\n".join(stay)] += 1
    return out


@pytest.mark.parametrize("min_docs", [1, 3, 10])
def test_equals_a_plain_version(spark, min_docs):
    rng = random.Random(min_docs)
    pool = ["Footer", " footer\t", "FOOTER", "É", "é", "", "  ", "a b", "A  b", "\x1fa b", "x", *map(str, range(40))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(60)]
    rows += [(None, "footer\nx"), (None, "footer\nx"), (None, None), (None, None), (100, ""), (101, "\n\n"), (7, "other text\nfooter"), (5, rows[5][1])]
    rows += [(200, "\n".join([*map(str, range(1000)), "footer", "end"])), (201, "word " * 50_000), (202, "footer\n" * 300), (203, " " * 100_000 + "\nfooter")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, keep string, hash int").repartition(4)
    got = Counter(map(tuple, line_dedup.deduplicated(docs, min_docs).collect()))
    assert got == plain(rows, min_docs)


def test_empty_table(spark):
    assert line_dedup.deduplicated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    expected = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(rows, 10)}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.texts_without_common_lines(spark, sf001).collect()}
    assert got == expected and sum(d for _, d, _ in got.values()) > 0
