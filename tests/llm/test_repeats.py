import random

import pytest

from tarmac.llm import repeats
from tarmac.llm.repeats import cut_repeats


def brute_force(docs, length):
    """Cut what a smaller id holds, by comparing all passages."""
    first = {}
    texts = [(i, (text or "").encode()) for i, text in docs]
    for doc_id, data in texts:
        for at in range(len(data) - length + 1):
            passage = data[at:at + length]
            first[passage] = min(first.get(passage, doc_id), doc_id)
    rows = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first[data[at:at + length]] < doc_id:
                gone[at:at + length] = b"\1" * length
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        rows.append((doc_id, len(data), spans, bytes(b for b, cut in zip(data, gone, strict=True) if not cut)))
    return sorted(rows)


def made_up_docs():
    """Invented texts that share passages of all lengths, with copies, periodic and odd ones."""
    draw = random.Random(6)
    words = ["a", "the", "river", "é", "日本語", "stone ", "\n", "under", "0", "lantern"]
    shared = ["".join(draw.choices(words, k=k)) for k in (8, 12, 15, 30, 60, 200)]
    docs = [(i * 7, "".join(part for _ in range(draw.randrange(1, 6))
                            for part in (" ".join(draw.choices(words, k=20)), draw.choice(shared)))) for i in range(150)]
    return docs + [(5, "ab" * 90), (6, "ab" * 70 + "c"), (8, "ba" * 60), (9, None), (10, ""), (11, docs[3][1]), (2, docs[9][1]),
                   (13, docs[9][1]), (13, docs[9][1]), (12, "z" * 49), (15, "z" * 49), (16, "q" * 50), (17, "q" * 50)]


@pytest.mark.parametrize("part_bytes", [1 << 24, 3000])
def test_cut_texts_equal_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "BLOCK", 1000)
    docs = made_up_docs()
    found = cut_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in found) == brute_force(docs, 50)


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(odd_docs.selectExpr("cast(null AS long) AS doc_id", "text", "source", "size", "score"))
    found = cut_repeats(docs).collect()
    assert len(found) == 2 * odd_docs.count()
    assert all(r.n_spans == 0 and len(r.kept) == r.n_bytes for r in found)
    assert cut_repeats(no_docs).count() == 0
