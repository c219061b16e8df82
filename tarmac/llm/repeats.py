"""Cutting passages that an earlier document holds already, byte for byte.

A suffix array sorts all suffixes of the corpus, so that equal passages stand together.
Only the first 50 bytes matter here, and they are sorted by bucket-pointer refinement:
suffixes fall into buckets by their first 16 bytes, and a bucket that holds more than one
document is refined by the bucket identifiers of later offsets. The identifiers of a
suffix and of the one 16 bytes on give its bucket at depth 32, and these refined
identifiers, 18 bytes apart, its bucket at depth 50. Identifiers are 64-bit hashes of
what a bucket has in common, so every task derives the same ones without renumbering.

Documents are dealt to parts by ranges of ``doc_id``, and parts agree in two rounds:

1. Of the 35 suffixes that start inside a 50-byte passage with 16 bytes left, the one with the
   least identifier stands for it. Neighbouring passages mostly share it and form a run. A part
   sends each of these buckets once, with the identifier of the run around it. If all parts
   have the same run there, the first part keeps it and all others drop it.
2. Where runs differ, each part sends the buckets at depth 50, again each once.

As a part sends a bucket once, however often it occurs, no bucket outgrows the number of parts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import whole_text

SEED_BYTES = 16
# A task needs some 40 times as much memory as a part has text.
PART_BYTES = 8 << 20
BUCKET_BYTES = 24 << 20
# Parts are cut at ids from a sample, which the driver holds.
IDS_PER_PART, MOST_IDS = 10, 1 << 24
# Identifiers are computed for so many bytes at a time, which fit into a processor's cache.
BLOCK = 1 << 17
PLACE_BITS = np.uint64(7)
# Bits of a seed bucket and of a run that parts exchange. Seeds that fall together are told apart in round 2.
SEED_BITS, RUN_BITS = 48, 40
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _refined(near: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers from those of each suffix and of a later one."""
    mixed = near * LEFT + (later ^ later >> np.uint64(29)) * RIGHT
    return mixed ^ mixed >> np.uint64(32)


def seed_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket identifiers of all suffixes by their first 16 bytes."""
    ids, depth = (data.astype(np.uint64) + np.uint64(1)) * RIGHT, 1
    while depth < SEED_BYTES:
        ids, depth = _refined(ids[:-depth], ids[depth:]), depth * 2
    return ids


def deepened(seeds: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Bucket identifiers of the suffixes at ``at`` by their first ``depth`` bytes."""
    if depth == SEED_BYTES:
        return seeds[at]
    half = SEED_BYTES
    while half * 2 < depth:
        half *= 2
    return _refined(deepened(seeds, at, half), deepened(seeds, at + (depth - half), half))


class Runs(NamedTuple):
    """Runs of passages that the same seed bucket stands for."""

    start: np.ndarray  # of the first passage
    count: np.ndarray  # passages, each a byte later
    seed: np.ndarray
    whole: np.ndarray  # identifies all bytes of the run
    owner: np.ndarray  # the document's number


def passage_runs(data: np.ndarray, ends: np.ndarray, length: int) -> Runs:
    """The runs of all passages of ``length`` bytes that lie within one document."""
    span, found = length - SEED_BYTES + 1, []
    for block in range(0, len(data) - length + 1, BLOCK):
        seeds = seed_buckets(data[block:block + BLOCK + length - 1])
        least = seeds >> PLACE_BITS << PLACE_BITS | np.arange(len(seeds), dtype=np.uint64) & np.uint64(127)
        width = 1
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        low, high = np.searchsorted(ends, (block, block + len(least) - 1), "right")
        stops = np.minimum(ends[low:high + 1] - block, len(least))
        owner = np.repeat(np.arange(low, high + 1), np.diff(stops, prepend=0))
        inside = np.arange(block, block + len(least)) <= np.repeat(ends[low:high + 1] - length, np.diff(stops, prepend=0))
        new = np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])))
        start = np.flatnonzero(new & inside)
        count = np.add.reduceat(inside, np.flatnonzero(new), dtype=np.int64)
        count = count[count > 0]
        last = start + count - 1
        whole = _refined(deepened(seeds, start, length) + (count << 8).astype(np.uint64), deepened(seeds, last, length))
        # Least identifiers are small numbers; the product spreads them evenly again.
        seed = (least[start] >> PLACE_BITS) * LEFT >> np.uint64(64 - SEED_BITS)
        found.append(Runs(start + block, count, seed,
                          whole >> np.uint64(64 - RUN_BITS) | np.uint64(1), owner[start]))
    if not found:
        return Runs(*(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.int64)))
    return Runs(*map(np.concatenate, zip(*found, strict=True)))


def passage_buckets(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Bucket identifiers at full depth of the passages at ``at``, in ascending order."""
    found = [np.empty(0, np.uint64)]
    for block in range(0, len(data), BLOCK):
        low, high = np.searchsorted(at, (block, block + BLOCK))
        if low < high:
            found.append(deepened(seed_buckets(data[block:block + BLOCK + length]), at[low:high] - block, length))
    return np.concatenate(found)


def _first_owner(inverse: np.ndarray, owner: np.ndarray, groups: int) -> np.ndarray:
    first = np.full(groups, np.iinfo(np.int64).max)
    np.minimum.at(first, inverse, owner)
    return first


class Part:
    """The documents of one range of ids, in the order of ids."""

    def __init__(self, docs: pa.Table, length: int):
        docs = docs.sort_by("doc_id")
        self.docs, self.length = docs, length
        texts = docs["text"].cast(pa.large_binary()).combine_chunks()
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        content = texts.buffers()[2]
        self.data = (np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8))[offsets[0]:offsets[-1]]
        self.ends = offsets[1:] - offsets[0]
        self.runs = passage_runs(self.data, self.ends, length)
        # Rows that repeat an id are one document.
        ids = docs["doc_id"].to_numpy()
        self.owner = np.searchsorted(ids, ids)[self.runs.owner] if len(ids) else self.runs.owner
        self.seeds, self.inverse = np.unique(self.runs.seed, return_inverse=True)
        self.first = _first_owner(self.inverse, self.owner, len(self.seeds))
        self.wholes = np.zeros(len(self.seeds), np.uint64)
        self.wholes[self.inverse] = self.runs.whole
        differ, several = np.zeros((2, len(self.seeds)), bool)
        differ[self.inverse[self.runs.whole != self.wholes[self.inverse]]] = True
        several[self.inverse[self.owner != self.first[self.inverse]]] = True
        self.wholes[differ] = 0
        self.differ_inside = differ & several

    def settle(self, replies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which runs are copies, and the passages left open with their documents."""
        open_seeds = (replies == DIFFERENT) | (replies == ALONE) & self.differ_inside
        is_open = open_seeds[self.inverse]
        copies = ~is_open & ((replies == COPY)[self.inverse] | (self.owner > self.first[self.inverse]))
        start, count = self.runs.start[is_open], self.runs.count[is_open]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return copies, np.repeat(start, count) + within, np.repeat(self.owner[is_open], count)


# What other parts hold of a seed bucket: nothing that matters; the same run, earlier; different runs.
ALONE, COPY, DIFFERENT = 0, 1, 2
SENT = "bucket long, part long, round int, ids binary, wholes binary"
REPLY = "bucket long, part long, round int, replies binary"


def _planes(values: np.ndarray) -> bytes:
    """Sorted values byte plane by byte plane, highest first: the upper ones hardly change and compress well."""
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _send(part: int, turn: int, ids: np.ndarray, wholes: np.ndarray | None, shift: int) -> pa.Table:
    """A row per bucket range with the sorted ``ids`` that fall there."""
    places, starts = np.unique((ids >> np.uint64(shift)).astype(np.int64), return_index=True)
    cuts = list(zip(starts, np.append(starts, len(ids))[1:], strict=True))
    return pa.table({"bucket": pa.array(places, pa.int64()), "part": pa.array([part] * len(cuts), pa.int64()),
                     "round": pa.array([turn] * len(cuts), pa.int32()),
                     "ids": pa.array([_planes(ids[a:b]) for a, b in cuts], pa.binary()),
                     "wholes": pa.array([None if wholes is None else _planes(wholes[a:b]) for a, b in cuts], pa.binary())})


def _compare(sent: pa.Table) -> pa.Table:
    """Tell each part what earlier and other parts hold of its buckets."""
    sent = sent.sort_by("part")
    lists = [_values(ids.as_py()) for ids in sent["ids"]]
    ids = np.concatenate(lists)
    _, first, inverse, counts = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
    replies = np.full(len(ids), COPY, np.uint8)
    replies[first] = ALONE
    if sent["round"][0].as_py() == 1:
        wholes = np.concatenate([_values(whole.as_py()) for whole in sent["wholes"]])
        odd = np.zeros(len(first), bool)
        odd[inverse[(wholes != wholes[first][inverse]) | (wholes == 0)]] = True
        replies[(odd & (counts > 1))[inverse]] = DIFFERENT
    cuts = np.cumsum([0, *map(len, lists)])
    return pa.table({"bucket": sent["bucket"], "part": sent["part"], "round": sent["round"], "replies": pa.array(
        [replies[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _joined(replies: pa.Table, turn: int) -> np.ndarray:
    """All replies of a round in the order in which the part holds its buckets."""
    rows = replies.filter(pc.equal(replies["round"], turn)).sort_by("bucket")
    return np.frombuffer(b"".join(rows["replies"].to_pylist()), np.uint8)


def _kept(part: Part, copied: np.ndarray) -> pa.Table:
    """Each document without the bytes of the passages that start at ``copied``."""
    change = np.zeros(len(part.data) + part.length + 1, np.int32)
    np.add.at(change, copied, 1)
    np.add.at(change, copied + part.length, -1)
    gone = np.cumsum(change)[:len(part.data)] > 0
    texts, spans, start = [], [], 0
    for end in part.ends:
        cut = gone[start:end]
        texts.append(part.data[start:end][~cut].tobytes())
        spans.append(int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum()))
        start = end
    sizes = np.diff(part.ends, prepend=0)
    return pa.table({"doc_id": part.docs["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(texts, pa.binary())})


def _part_bounds(docs: DataFrame, parts: int, rows: int) -> np.ndarray:
    """Ids that cut the documents into about equal parts, from a few ids per part."""
    if parts < 2:
        return np.empty(0, np.int64)
    share = min(1.0, IDS_PER_PART * parts / rows, MOST_IDS / rows)
    ids = docs.select("doc_id").sample(share, seed=0).toArrow()["doc_id"].to_numpy()
    return np.unique(np.quantile(ids, np.arange(1, parts) / parts, method="nearest")) if len(ids) else ids


def _part_of(bounds: np.ndarray) -> str:
    """SQL for how many of the sorted ``bounds`` are at most ``doc_id``, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return "0L"
    sorted_ids = f"array({', '.join(f'{bound}L' for bound in bounds.tolist())})"
    return f"""bigint(aggregate(array({", ".join(map(str, steps))}), 0, (at, step) ->
        if(coalesce(get({sorted_ids}, at + step - 1) <= doc_id, false), at + step, at)))"""


def deal_by_id(docs: DataFrame) -> DataFrame:
    """``part, doc_id, text``: documents dealt to parts of about equal size by ranges of ``doc_id``, which isn't null."""
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    bounds = _part_bounds(docs, -(-size // PART_BYTES), rows)
    return docs.select(F.expr(_part_of(bounds)).alias("part"), "doc_id", "text")


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each text without the passages of ``length`` bytes or more that a document with a smaller id holds.

    Returns ``doc_id, n_bytes, n_spans, kept``, a row for each row of ``docs``: the UTF-8
    size of the whole text, how many stretches were cut out, and the bytes left. Passages are
    looked for in the texts as they come, not in what is left of them. Null texts count as
    empty. Rows that repeat an id are one document and don't cut each other; rows without an id
    are neither cut nor searched. Different passages are taken for equal with a chance of
    about the number of passages in the corpus over 2^64 each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bucket_bits = max(1, (size // BUCKET_BYTES).bit_length())
    # All three passes over the texts read the same shuffled files.
    dealt = deal_by_id(known).repartition("part")

    def first_round(key: tuple, docs: pa.Table) -> pa.Table:
        part = Part(docs, length)
        return _send(key[0].as_py(), 1, part.seeds, part.wholes, SEED_BITS - bucket_bits)

    def second_round(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        part = Part(docs, length)
        _, at, _ = part.settle(_joined(replies, 1))
        return _send(key[0].as_py(), 2, np.unique(passage_buckets(part.data, at, length)), None, 64 - bucket_bits)

    def cut(docs: pa.Table, replies: pa.Table) -> pa.Table:
        part = Part(docs, length)
        copies, at, owner = part.settle(_joined(replies, 1))
        ids, inverse = np.unique(passage_buckets(part.data, at, length), return_inverse=True)
        earlier = _joined(replies, 2) == COPY
        copied = at[earlier[inverse] | (owner > _first_owner(inverse, owner, len(ids))[inverse])] if len(at) else at
        count = part.runs.count[copies]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return _kept(part, np.concatenate((copied, np.repeat(part.runs.start[copies], count) + within)))

    by_part = dealt.groupBy("part")
    runs = by_part.applyInArrow(first_round, SENT).groupBy("bucket").applyInArrow(_compare, REPLY)
    passages = (by_part.cogroup(runs.groupBy("part")).applyInArrow(second_round, SENT)
                .groupBy("bucket").applyInArrow(_compare, REPLY))
    schema = "doc_id long, n_bytes long, n_spans long, kept binary"
    cleaned = by_part.cogroup(runs.unionByName(passages).groupBy("part")).applyInArrow(cut, schema)
    nameless = texts.where("doc_id IS NULL").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_spans"),
        F.col("text").cast("binary").alias("kept"))
    return cleaned.unionByName(nameless)
