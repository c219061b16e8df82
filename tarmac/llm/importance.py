"""Choosing documents that resemble a target text collection.

Documents and targets are bags of word n-grams hashed into buckets. A bucket that is
more common among the targets than in the corpus adds to a document's weight, and
documents are drawn by weight plus Gumbel noise, which samples them without
replacement in proportion to their importance.

An n-gram's bucket comes from its CRC-32. Each text is scanned once, keeping the CRC of
every prefix that ends with a word. A CRC is linear over GF(2): shifting the CRC of what
stands before an n-gram past the n-gram's bytes and taking it from the CRC of the prefix
that ends with the n-gram cancels everything before. So n-grams of any length cost the same.
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored, whole_text

# Digits, letters in lower case and all that is not ASCII make up words; the rest separates them.
SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))
# What one more byte does to the state of a CRC.
BYTE_STEP = np.array([crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of CRCs, given by its values for each byte in each of four places."""
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def _shift_tables() -> list[np.ndarray]:
    """Maps that move a CRC past 1, 2, 4, 8 and so on bytes."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    maps = [BYTE_STEP[values & 255] ^ values >> 8]
    while len(maps) < 31:
        maps.append(_apply(maps[-1], maps[-1]))
    return maps


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved past as many bytes as ``lengths`` says."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        there = np.flatnonzero(lengths >> power & 1)
        crcs[there] = _apply(SHIFTS[power], crcs[there])
    return crcs


def ngram_crcs(text: str, most_words: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the CRC-32 of each run of up to ``most_words`` words."""
    words = text.encode().translate(SEPARATED).split()
    count = len(words)
    sizes = np.fromiter(map(len, words), np.int64, count)
    # Later words take their separator along, so the CRCs are those of the joined text.
    words[1:] = (b" " + word for word in words[1:])
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc), initial=0), np.uint32, count + 1)
    # What stands before a word: the prefix up to the last word and a space.
    state = ends[:-1] ^ np.uint32(0xFFFFFFFF)
    before = BYTE_STEP[(state ^ np.uint32(32)) & 255] ^ state >> 8 ^ np.uint32(0xFFFFFFFF)
    before[:1] = 0
    stops = np.cumsum(sizes + 1)
    runs = [ends[n:] ^ shifted(before[:count - n + 1], stops[n - 1:] - stops[:count - n + 1] + sizes[:count - n + 1])
            for n in range(1, min(most_words, count) + 1)]
    return count, np.concatenate(runs) if runs else np.empty(0, np.uint32)


def _features(most_words: int, buckets: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashed = [], []
            for text in batch.column("text"):
                count, crcs = ngram_crcs(text.as_py(), most_words)
                counts.append(count)
                hashed.append((crcs % np.uint32(buckets)).astype("<u4" if buckets > 1 << 16 else "<u2").tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                                   "buckets": pa.array(hashed, pa.binary())})

    return features


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fell into each bucket; each task sends at most one row per bucket."""
    width = "<u4" if buckets > 1 << 16 else "<u2"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), width), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    rows = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths of the log ratio of smoothed shares."""
    size, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(gains: np.ndarray):
    width = "<u4" if len(gains) > 1 << 16 else "<u2"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(row.as_py(), width) for row in batch.column("buckets")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
                "n_features": pa.array(map(len, rows), pa.int64()),
                "weight": pa.array([int(gains[row].sum()) for row in rows], pa.int64())})

    return weigh


def rank_highest(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` % of eligible rows with the highest ``score``.

    Rows are sorted across the cluster. A row's rank is its place in its task's range
    plus the rows of all ranges before, so nothing is gathered in one task.
    """
    order = [F.expr(eligible).desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranged = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")), "ranked")
    sizes = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.count_if(F.expr(eligible)).alias("eligible"))
    every = Window.partitionBy(F.lit(0))
    # One row per range of the sort.
    starts = sizes.select("range", (F.sum("rows").over(every.orderBy("range")) - F.col("rows")).alias("start"),
                          F.floor(F.sum("eligible").over(every) * percent / 100).alias("draws"))
    rank = F.col("start") + F.col("place") + 1
    return ranged.join(starts, "range").withColumn("rank", F.when(rank <= F.col("draws"), rank).cast("long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, most_words: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, by likeness to the ``text`` of ``target``.

    Returns ``doc_id, n_features, weight, score, rank``, a row for each row of ``docs``.
    ``rank`` is null for documents that are not drawn. Null texts count as empty and
    have no features. Equal scores are ranked by ``doc_id``, null last; rows that repeat
    an id draw the same noise. Without targets all documents weigh by rarity alone.
    """
    extract = _features(most_words, buckets)
    schema = "doc_id long, n_words long, buckets binary"
    features = stored(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(extract, schema),
                      "features")
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(extract, schema)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    weighed = features.mapInArrow(_weights(gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
    return rank_highest(scored, f"n_words >= {int(least_words)}", percent).select(
        "doc_id", "n_features", "weight", "score", "rank")
