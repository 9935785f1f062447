"""Phrases against a plain version that counts every n-gram in a dictionary."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import phrases, queries


def plain(rows, least, inside, best):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        ranked = []
        for p, a in found.items():
            if not covered[p] or 100 * covered[p] < inside * a:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1):
            out.add((lang, i, p.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.mark.parametrize("least,best,bits", [(1, 10**6, 1 << 24), (3, 50, 1 << 24), (3, 10**6, 1 << 15)])
def test_equals_a_plain_version(spark, monkeypatch, least, best, bits):
    monkeypatch.setattr(phrases, "WORD_BITS", bits)
    monkeypatch.setattr(phrases, "PAIR_BITS", bits)
    rng = random.Random(least)
    pool = ["the", "The", "of", "é", "É", "new", "york", "city", "a.", "b,", "\x1f", "\n", "", "\t", "x!y", *map(str, range(30))]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(pool, k=rng.randint(0, 60)))) for _ in range(80)]
    rows += [("en", None), (None, None), ("xx", ""), ("en", "the the the the the the"), ("en", "new york city"), ("en", "new york city")]
    rows += [("long", "one two three " * 200_000), ("long", "one. " * 300_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(3)
    assert {tuple(r) for r in phrases.collocations(docs, least, 80, best).collect()} == plain(rows, least, 80, best)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_stored_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()]
    expected = plain(rows, 30, 80, 2000)
    assert expected and {tuple(r) for r in queries.frequent_phrases(spark, sf001).collect()} == expected


def test_counted_hashes_are_small():
    hashes = np.random.default_rng(1).integers(0, 1 << 32, 1_000_000).astype(np.uint64)
    packed = phrases._tables(hashes << np.uint64(16) | np.uint64(1))
    assert sum(len(part) for parts in packed.column("counts").to_pylist() for part in parts) < 2.2 * len(hashes)
