"""Token alignment against a plain version that compares every two tokens' bytes."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarmac.llm import queries, token_alignment
from tarmac.llm.tokens import BYTE_CHARS

CHARS = {chr(c): b for b, c in BYTE_CHARS.items()}


def plain(rows):
    first = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    docs, held = [], Counter()
    for _, text in rows:
        a = [(i, bytes(CHARS.get(c, ord(c) & 255) for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text) if text else []:
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            docs.append(None)
            continue
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, x in tokens:
                own.append((i, at, at + len(x)))
                at += len(x)
            spans.append(own)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        links, groups, start = [], [], 0
        for end in ends:  # no link reaches over the end of a group
            x, y = ([t for t in side if start <= t[1] < end] for side in spans)
            groups.append((x, y))
            links += [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]
            start = end
        held.update(set(links))
        docs.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    out = []
    for (doc_id, _), doc in zip(rows, docs, strict=True):
        if doc is None:
            out.append((doc_id, 0, 0, 0, 0, 0, 0, "", 0))
            continue
        n_a, n_b, groups, links = doc
        text = ";".join(",".join(str(t[0]) for t in x) + "|" + ",".join(str(t[0]) for t in y) for x, y in groups)
        best = sum(held[k] == highest[k[0]] for k in links)
        out.append((doc_id, n_a, n_b, len(groups), len(links), best, sum(held[k] for k in links), hashlib.sha256(text.encode()).hexdigest(), sum(len(x) * len(y) for x, y in groups)))
    return out


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"]


def aligned(docs):
    files = map(queries.tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_documents(docs, *files).select(*COLUMNS)


@pytest.mark.parametrize("table_pairs", [token_alignment.TABLE_PAIRS, 10])
def test_equals_a_plain_version(spark, monkeypatch, table_pairs):
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", table_pairs)
    rng = random.Random(4)
    common, rare = "etaoinsh    \n.,'-019\t\r\xa0éß", [chr(c) for c in range(1, 0x3100)]
    rows = [(i, "".join(rng.choice(common if rng.random() < 0.9 else rare) for _ in range(rng.randint(1, 80)))) for i in range(600)]
    rows += [(1000, None), (1001, ""), (None, "no id"), (1002, " "), (1003, "\n"), (1004, "a ▁ b"), (1005, "日本語 ok　x 🙂🙂"), (1006, "<|endoftext|> <s> </s><0x0A>")]
    rows += [(1007, "twice the same"), (1007, "twice the same"), (1008, "  two  spaces   "), (1009, "\n\nx\n\n"), (1010, " lead"), (1011, "x\x1fy \x1c z")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, pair long, n_a string").repartition(3)
    assert Counter(map(tuple, aligned(docs).collect())) == Counter(plain(rows))


def test_very_long_text_and_empty_table(spark):
    text = "internationalisation of tokenizers, " * 40_000
    docs = spark.createDataFrame([(1, text), (2, text[:360])], "doc_id long, text string")
    long, short = sorted(aligned(docs).collect())
    assert long.n_links > 3900 * short.n_links and long.n_groups > 3900 * short.n_groups
    assert aligned(docs.limit(0)).count() == 0


def test_every_text_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @udf("string")
    def text(i):
        read.add(1)
        return f"text of number {i}"

    docs = spark.range(50).select(col("id").alias("doc_id"), text("id").alias("text"))
    assert aligned(docs).count() == 50
    assert read.value == 50
