import gzip
import hashlib
import random
import re

import numpy as np
import pytest

from tarmac.llm import repeats
from tarmac.llm.secrets import find_secrets
from tarmac.llm.sketches import compare_versions
from tarmac.llm.toxicity import drop_toxic, toxicity_scores
from tarmac.llm.warc import byte_ranges, format_record, parse_record, read_records, write_archives


def test_secrets_and_linked_parts(spark, odd_docs, no_docs):
    # Credentials made up for this test.
    text = "é token: abcdefghijkl user=bob pass=hunter22\n" + "x " * 300 + "user=eve 0123456789abcdef0"
    docs = spark.createDataFrame([(1, text), (2, "login=bob only"), (3, "secret: short, token=secret: abcdefghijklmn")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in find_secrets(docs).collect()}
    found = [(kind, text[int(a):int(b)]) for kind, a, b in (s.split(":") for s in rows[1].spans.split(","))]
    assert found == [("assign", "token: abcdefghijkl"), ("identifier", "user=bob"), ("key", "pass=hunter22"),
                     ("identifier", "user=eve"), ("hex", "0123456789abcdef0")]
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 0, 1)
    assert rows[2].spans == rows[3].spans == ""
    assert find_secrets(odd_docs).count() == odd_docs.count() and find_secrets(no_docs).count() == 0


def _linked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(kind, texts[r.doc_id][int(a):int(b)]) for kind, a, b in (s.split(":") for s in r.spans.split(",") if s)]
            for r in find_secrets(docs).orderBy("doc_id").collect()]


def test_short_secrets_count_beside_their_complement(spark):
    # Credentials made up for this test.
    access, secret = "AKIA" + "MADEUPFORTEST234", "aws_secret_access_key = " + "Made/Up+" * 5
    assert _linked(spark, ["username=admin password=hunter22", f"{access}\n{secret}", "password=hunter22", secret]) == [
        [("identifier", "username=admin"), ("key", "password=hunter22")], [("access", access), ("key", secret[4:])], [], []]


def test_long_values_do_not_use_up_the_distance(spark):
    # Credentials made up for this test.
    auth, user = "auth=" + "Zx" * 160, "user=bob"
    both = [("key", auth), ("identifier", user)]
    assert _linked(spark, [f"{auth} {user}", f"{user} {auth}", auth + " " * 200 + user, auth + " " * 201 + user]) == [
        both, both[::-1], both, []]


def test_base_secrets_equal_a_plain_search(spark):
    # Invented pieces that look like credentials, some of them too short to count.
    draw = random.Random(4)
    pieces = ["token=", "Secret: ", "api_key\"= '", "AKIA", "MADEUP4TEST12", "0123456789abcdef", "deadbeef", "é", " ", "\n",
              "user=bob", "pass=", "abcdefghijkl", "https://x.test/", "word", "=", "日本"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(400)] + [None, ""]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        found = [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 12]
        found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        base = [f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(found, key=lambda x: x[1].start())]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(base) and set(base) <= set(row.spans.split(","))


def test_a_long_list_of_checksums_is_scanned_in_one_go(spark):
    # Checksums and user names made up for this test; the time must not grow with the square of their number.
    text = "\n".join(f"{i:040x} user=u{i}" for i in range(60_000))
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_hex == 60_000 and row.spans.count(",") == 119_999


def passages(text):
    """The different passages of a text, cut in plain Python: sentences and lines, long ones in pieces."""
    found = set()
    for part in re.split(r"\n+|(?<=[.!?؟۔።։]) +|(?<=[。．！？｡।॥။།༎]) *", text):
        signs = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        hashes = (signs[2:] * np.uint32(0x9E3779B1) + signs[1:-1]) * np.uint32(0x85EBCA6B) + signs[:-2] * np.uint32(0xC2B2AE35)
        cuts = [at + 3 for at in np.flatnonzero((hashes >> np.uint32(8)) % np.uint32(40) == 0).tolist()]
        ends = [min(120, len(part)), *(at for at in cuts if 120 < at < len(part)), len(part)]
        for start, end in zip([0, *ends], ends):
            found.update(part[at:min(at + 240, end)] for at in range(start, end, 240))
    return found


def test_fingerprints_tell_the_common_passages(spark, odd_docs, no_docs):
    texts = [". ".join(f"s{i * k % 50} t" for i in range(40)) for k in range(1, 12)]
    rows = compare_versions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()

    def common(one, other):
        one, other = ({p for p in re.split(r"\n+|(?<=[.!?]) +", x) if p} for x in (one, other))
        return len(one & other) / len(one | other)

    for row in rows:
        text, after = texts[row.doc_id], texts[(row.doc_id + 1) % len(texts)]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert abs(row.near_edited - common(text, edited)) < 1e-9
        assert abs(row.near_next - common(text, after)) < 1e-9
    assert compare_versions(odd_docs).count() == odd_docs.count() and compare_versions(no_docs).count() == 0


def test_texts_without_sentence_ends_have_passages_too(spark):
    # Invented texts: words without full stops, Chinese characters with and without them.
    draw = random.Random(1)
    words = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(300)) for _ in range(2)]
    signs = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(2000)) for _ in range(2)]
    stops = ["。".join(text[i:i + 20] for i in range(0, 1000, 20)) for text in signs]
    rows = compare_versions(spark.createDataFrame(list(enumerate(words + signs + stops)), "doc_id long, text string")).collect()
    assert len(rows) == 6 and all(0.3 < r.near_edited < 0.75 and r.near_next < 0.1 for r in rows)
    assert 0 < len(set(passages(words[0])) - set(passages("new " + words[0]))) <= 2


def test_versions_equal_a_plain_comparison(spark, monkeypatch):
    # Several parts, ids far apart, and rows that repeat an id.
    monkeypatch.setattr(repeats, "PART_BYTES", 2000)
    draw = random.Random(2)
    docs = sorted((draw.randrange(10**12), ". ".join(f"é{draw.randrange(40)} s" for _ in range(draw.choice([0, 3, 30, 90]))))
                  for _ in range(120))
    found = sorted(compare_versions(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    for row, (doc_id, text), (_, after) in zip(found, docs, docs[1:] + docs[:1], strict=True):
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        one, changed, following = map(set, map(passages, (text, edited, after)))
        assert (row.doc_id, row.n_chars, row.edited_sha256) == (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(len(one & changed) / len(one | changed) if one | changed else 1)
        assert row.near_next == pytest.approx(len(one & following) / len(one | following) if one | following else 1)
    same = compare_versions(spark.createDataFrame([(1, "a. b"), (2, "a. b"), (3, "c")], "doc_id long, text string")).collect()
    assert len({r.fingerprint for r in same}) == 2


def test_fingerprints_are_spark_sql_only(spark):
    docs = spark.createDataFrame([(1, "a. b"), (2, "a. c")], "doc_id long, text string")
    plan = compare_versions(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan and "UDF" not in plan


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    # Invented words stand for abuse.
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "concat('plain words ', id % 7, if(id % 4 = 0, ' grumpf zonk', ' and more')) AS text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 AS int) AS toxic")
    rows = toxicity_scores(docs, labels).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in rows) and any(r.held_out for r in rows)
    assert drop_toxic(docs, labels).count() == 450
    assert drop_toxic(odd_docs, labels).columns == odd_docs.columns
    assert toxicity_scores(no_docs, labels).count() == 0


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 100
    pages = [(1, "u1", long), (2, "u2", long), (3, None, None), (4, "u4", "short"), (5, "u5", "short")]
    index, folder = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.page_id: r for r in read_records(index, folder).collect()}
    assert {i: r.payload for i, r in rows.items()} == {1: long, 2: None, 3: "", 4: "short", 5: "short"}
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 2: 1, 3: None, 4: None, 5: None}
    assert rows[2].payload_bytes == 203 and rows[2].payload_digest == rows[1].payload_digest
    assert [r.page_id for r in read_records(index.where("page_id = 4"), folder).collect()] == [4]


def test_neighbouring_records_share_a_read():
    rows = [{"archive": a, "offset": o, "length": 10} for a, o in (("a", 0), ("a", 10), ("a", 900_000), ("b", 0))]
    assert [len(group) for group in byte_ranges(rows)] == [2, 1, 1]
    page = {"page_id": 1, "url": "u", "html": "", "record_type": "response", "refers_to": None, "payload_bytes": 0,
            "payload_digest": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"}
    assert parse_record(gzip.decompress(gzip.compress(format_record(page))))["payload"] == ""
