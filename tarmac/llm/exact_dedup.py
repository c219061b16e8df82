"""Exact deduplication that shuffles only texts which may be repeated.

The first pass hashes every text into a blocked Bloom filter that keeps, beside
the slots seen, the slots seen more than once. The second pass tests each row
against the latter: a row with an untouched slot is surely unique and passes
straight through, and only the others are grouped by their SHA-256.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import free_name, stored, whole_text, with_group

BLOCK_BITS = 1 << 15
SLOTS_PER_TEXT = 16
# Upper bound of the broadcast filter: 16,384 blocks of 4 KiB are 64 MiB. A
# corpus of more than some 30 million texts fills its blocks more densely, so
# more unique rows take part in the grouping; the result stays the same.
MAX_BLOCKS = 1 << 14


def _slot_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, the slots that this task's texts touch once or more often."""
    hits = [np.empty(0, np.int64)]
    for batch in batches:
        block, first, second = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64)
                                for i in range(3))
        hits += [block * BLOCK_BITS + first, block * BLOCK_BITS + second]
    slots, counts = np.unique(np.concatenate(hits), return_counts=True)
    blocks, starts = np.unique(slots // BLOCK_BITS, return_index=True)
    inner = (slots % BLOCK_BITS).astype(np.uint16)
    ends = np.append(starts[1:], len(slots))
    for lo in range(0, len(blocks), 4096):
        part = list(zip(starts[lo:lo + 4096], ends[lo:lo + 4096], strict=True))
        yield pa.record_batch({
            "block": pa.array(blocks[lo:lo + 4096], pa.int64()),
            "seen": pa.array([inner[a:b].tobytes() for a, b in part], pa.binary()),
            "again": pa.array([inner[a:b][counts[a:b] > 1].tobytes() for a, b in part], pa.binary()),
        })


def _merge_block(parts: pa.Table) -> pa.Table:
    """The slots of one block that two or more texts touch, as 64-bit words."""
    tally = np.zeros(BLOCK_BITS, np.int64)
    for seen, again in zip(parts["seen"], parts["again"], strict=True):
        tally[np.frombuffer(seen.as_py(), np.uint16)] += 1
        tally[np.frombuffer(again.as_py(), np.uint16)] += 1
    words = np.packbits(tally > 1, bitorder="little").view(np.int64)
    return pa.table({"block": parts["block"][:1], "words": pa.array([words], pa.list_(pa.int64()))})


def _slots(text: Column, blocks: int) -> list[Column]:
    """The block of a text and its two slots there."""
    digest = F.xxhash64(text)
    return [F.pmod(digest, F.lit(blocks)).alias("block"),
            F.pmod(F.shiftright(digest, 14), F.lit(BLOCK_BITS)).alias("first"),
            F.pmod(F.shiftright(digest, 34), F.lit(BLOCK_BITS)).alias("second")]


def flag_possible_repeats(rows: DataFrame, text: Column, flag: str) -> DataFrame:
    """Add ``flag``: false only if no other row of ``rows`` has the same ``text``.

    About 2% of unique texts are flagged as well while the corpus fits the filter.
    """
    blocks = min(MAX_BLOCKS, max(1, -(-rows.count() * SLOTS_PER_TEXT // BLOCK_BITS)))
    parts = rows.select(_slots(text, blocks)).mapInArrow(
        _slot_parts, "block long, seen binary, again binary")
    merged = stored(parts.groupBy("block").applyInArrow(_merge_block, "block long, words array<long>"),
                    "repeat-filter")
    inner = free_name(rows, "slots")
    block, first, second = _slots(text, blocks)
    keyed = rows.withColumn(inner, F.struct(block, first, second))
    filters = F.broadcast(merged.select(F.struct("block", "words").alias(f"{inner}_filter")))

    def hit(slot: str) -> Column:
        word = F.get(F.col(f"{inner}_filter.words"), F.expr(f"cast(`{inner}`.{slot} div 64 as int)"))
        return F.getbit(word, (F.col(f"{inner}.{slot}") % 64).cast("int")) == 1

    return (keyed.join(filters, F.col(f"{inner}.block") == F.col(f"{inner}_filter.block"))
            .withColumn(flag, hit("first") & hit("second")).drop(inner, f"{inner}_filter"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which of the documents with the same text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when every character is; null counts as empty. Of equal texts the largest
    ``doc_id`` stays, null ids ranking last. Rows that repeat an id and its text
    share one decision. No documents give no rows. Other columns are ignored.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    flagged = stored(flag_possible_repeats(texts, F.col("text"), "repeated").select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), "repeated"), "text-digests")
    single = flagged.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    grouped = with_group(flagged.where("repeated").drop("repeated"), "text_sha256", F.max, "keep_id")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, all columns unchanged.

    The row with the largest ``doc_id`` stays; of rows that repeat both id and
    text, any one. Null texts count as empty.
    """
    flag, digest = free_name(docs, "repeated"), free_name(docs, "digest")
    flagged = flag_possible_repeats(docs, whole_text(), flag)
    possible = flagged.where(flag).drop(flag).withColumn(digest, F.sha2(whole_text(), 256))
    winners = possible.groupBy(digest).agg(F.max("doc_id").alias("keep_id")).select(
        F.struct(F.col(digest).alias("digest"), "keep_id").alias(f"{digest}_winner"))
    kept = possible.join(winners, F.col("doc_id").eqNullSafe(F.col(f"{digest}_winner.keep_id"))
                         & (F.col(digest) == F.col(f"{digest}_winner.digest")), "left_semi")
    return flagged.where(~F.col(flag)).drop(flag).unionByName(
        kept.dropDuplicates([digest]).drop(digest))
