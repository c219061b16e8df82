import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tarmac.llm.importance import ngram_crcs, resample

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_crcs_of_runs_equal_direct_ones():
    draw = random.Random(3)
    texts = ["", " ", "One", "Hello, World! it's é日本 x1", "".join(draw.choices("abZ09 é日-_", k=3000)), "x" * 70000 + " y z"]
    for text in texts:
        count, crcs = ngram_crcs(text, 3)
        words = words_of(text)
        assert count == len(words)
        assert crcs.tolist() == [crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3)
                                 for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, most_words, buckets, least_words, seed):
    def features(text):
        words = words_of(text)
        return [crc32(" ".join(words[i:i + n]).encode()) % buckets
                for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]

    bags = [features(text) for _, text in docs]
    corpus, wanted = Counter(x for bag in bags for x in bag), Counter(x for text in target for x in features(text))
    size, aim = corpus.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * aim))) for b in corpus}
    rows = []
    for (doc_id, text), bag in zip(docs, bags, strict=True):
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bag)
        rows.append([doc_id, len(bag), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [row for row, (_, text) in zip(rows, docs, strict=True) if len(words_of(text)) >= least_words]
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def test_draw_equals_brute_force(spark, odd_docs, no_docs):
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "日本", "x-y"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(30)))) for i in range(300)] + [(900, None), (901, "")]
    target = [" ".join(draw.choices(vocabulary[:9], k=50)), None]
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for settings in ((10, 1, 10_000, 20, 2024), (35, 2, 70_000, 5, 1)):
        found = resample(spark.createDataFrame(docs, "doc_id long, text string"), targets, *settings)
        assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, target, *settings)
    assert resample(odd_docs, targets).count() == odd_docs.count()
    assert resample(no_docs, targets).count() == 0 and resample(odd_docs, targets.limit(0)).count() == odd_docs.count()
