"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles. Its signature has 40 MinHash values
of 16 bits in 8 chunks of 5. Two signatures that differ in up to 15 values agree
in all but one value of some chunk, by the pigeonhole principle. So each chunk is
indexed five times, with another value left out, and documents that share an
entry are compared by their full sets. Documents at the least similarity of 0.8
differ in 8 of 40 values on average and share an entry with a chance of 99.998%.

Most documents under one entry are not compared pair by pair. One of them, the
pivot, is compared with the others, and linked documents merge into components. So
copies of one text, however many, cost about one comparison each. An entry that
still holds several components is then compared in full between these, in blocks
of bounded size, so no link that could join two components is missed.

Pages filled from one template crowd an entry without being linked. Members of such
an entry meet under their rarest shingles instead. Sets of about n shingles that are
80% alike differ in n / 9 of them at most, so they share one of the n / 9 + 1 that come
first in any common order. Pages up to some 75% alike have only rarer ones there.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.tables import free_name, stored, whole_text, with_group

CHUNKS, CHUNK_VALUES = 8, 5
LEAST_PERCENT = 80
BLOCK_SHINGLES = 1 << 19
# Entries with more members are split by rare shingles, whose frequency is counted in so many buckets.
CROWD = 200
RARITY_BUCKETS = 1 << 18
# Least sizes of the classes by which sets are told to be of about the same size.
SIZE_CLASSES = np.unique(np.ceil(1.05 ** np.arange(600)).astype(np.int64))
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A to Z count as a to z
BYTE_VALUES[list(SPACES)] = 0
MULTIPLIERS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word, A to Z in lower case."""
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and data[end] not in SPACES:
            end += 1
        values = BYTE_VALUES[np.frombuffer(data, np.uint8, end - start, start)]
        inside = values != 0
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(starts):
            values = values[starts[0]:]
            starts -= starts[0]
            place = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
            powers = np.cumprod(np.full(place.max() + 1, BASE))
            found.append(_mixed(np.add.reduceat(values * powers[place], starts)))
        start = end
    return np.concatenate(found)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``words`` words; of all words, if there are fewer."""
    hashes = word_hashes(text.encode())
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        runs = runs * BASE + hashes[k:k + len(runs)]
    return np.unique(_mixed(runs))


def index_entries(shingles: np.ndarray) -> np.ndarray:
    """The entries of a set: each chunk of its signature with each value left out."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start:start + 4096, None] * MULTIPLIERS).min(axis=0), out=least)
    chunks = (_mixed(least) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_VALUES)
    left_out = np.arange(CHUNK_VALUES)
    entries = np.arange(CHUNKS * CHUNK_VALUES, dtype=np.uint64).reshape(CHUNKS, CHUNK_VALUES)
    for k in range(CHUNK_VALUES):
        entries = _mixed(entries * BASE + np.where(left_out == k, np.uint64(1 << 16), chunks[:, k:k + 1]))
    return entries.ravel().view(np.int64)


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, entries = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                entries.append(index_entries(shingles) if len(shingles) else None)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                                   "set_id": pa.array(names, pa.binary()),
                                   "entries": pa.array(entries, pa.list_(pa.int64()))})

    return sign


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column("text")]
            yield pa.record_batch({"node": batch.column("doc_id"), "shingles": pa.array(rows, pa.list_(pa.int64()))})

    return sets


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
            one, other = (x.values.to_numpy() for x in (one, other))
            common = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * common >= LEAST_PERCENT * (len(one) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(_similar, "a long, b long")


def _open_entries(members: DataFrame, met: Column | None = None) -> DataFrame:
    """Members of the entries that hold several components, with the entry's pivot and sizes.

    ``members`` has ``entry, node, size, component``. Of entries with the same
    members one is left. ``met`` is a condition that an entry's members must meet together.
    """
    # The same nodes come first under all their entries, so that few different pairs are compared.
    order = F.struct(F.xxhash64("node").alias("order"), "node", "size", "component")
    entries = (members.groupBy("entry")
               .agg(F.min(order).alias("pivot"), F.sum("size").alias("volume"),
                    F.min("component").alias("low"), F.max("component").alias("high"),
                    F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("nodes"),
                    (F.lit(True) if met is None else met).alias("met"))
               .where("low < high AND met"))
    different = entries.groupBy("members", "nodes", "pivot.node").agg(
        F.min(F.struct("entry", "pivot", "volume")).alias("kept")).select("kept.*", "members")
    return members.join(different, "entry")


def _rarity_bucket(shingles: np.ndarray) -> np.ndarray:
    return shingles & (RARITY_BUCKETS - 1)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of this task's sets fall into each bucket."""
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    for batch in batches:
        buckets = _rarity_bucket(batch.column("shingles").flatten().to_numpy())
        counts += np.bincount(buckets, minlength=RARITY_BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": pa.array(used), "times": pa.array(counts[used])})


def rare_entries(shingles: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that a set shares with every set that is similar enough; ``times`` tells how common its shingles are.

    For each class of sizes that a similar set may have, the least overlap is
    known. So many shingles fewer than the whole set, and one more, come first.
    With each entry comes a side: 1 if this set's class is the larger one, -1 if
    the smaller one, 0 if both are the same.
    """
    size = len(shingles)
    ordered = shingles[np.lexsort((shingles, times))].view(np.uint64)
    own, first, last = np.searchsorted(
        SIZE_CLASSES, [size, -(-size * LEAST_PERCENT // 100), size * 100 // LEAST_PERCENT], "right") - 1
    found, sides = [], []
    for other in range(first, last + 1):
        overlap = -(-LEAST_PERCENT * (size + int(SIZE_CLASSES[other])) // (100 + LEAST_PERCENT))
        classes = np.uint64(min(own, other) * len(SIZE_CLASSES) + max(own, other))
        found.append(_mixed(ordered[:max(0, size - overlap + 1)] * BASE + classes))
        sides.append(np.full(len(found[-1]), np.sign(own - other)))
    return np.concatenate(found).view(np.int64), np.concatenate(sides)


def _under_rare_shingles(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """``entry, side, node, size, component``: the nodes of ``crowded`` under entries for their rarest shingles."""
    nodes = stored(crowded.select("node", "size", "component").distinct().join(sets, "node"), "crowded-sets")
    counted = (nodes.select("shingles").mapInArrow(_bucket_counts, "bucket long, times long")
               .groupBy("bucket").agg(F.sum("times").alias("times")).toArrow())
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["times"].to_numpy()
    shared = crowded.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, held in enumerate(batch.column("shingles")):
                shingles = held.values.to_numpy()
                rare, sides = rare_entries(shingles, shared.value[_rarity_bucket(shingles)])
                yield pa.record_batch({"entry": pa.array(rare), "side": pa.array(sides, pa.int64())} | {
                    name: pa.array(np.full(len(rare), batch.column(name)[at].as_py()))
                    for name in ("node", "size", "component")})

    return nodes.mapInArrow(rarest, "entry long, side long, node long, size long, component long")


def _link_group(group: pa.Table) -> pa.Table:
    """Links between the components of a group (``a, b``: their names), by comparing full sets.

    Every pair of components has a side that isn't the largest one, so only
    the nodes outside that are compared with all others.
    """
    labels = group["component"].to_numpy().copy()
    shingles = group["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy()
    different, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    names, counts = np.unique(labels, return_counts=True)
    held = np.zeros(len(different), np.uint8)
    links = []
    for x in np.flatnonzero(labels != names[counts.argmax()]):
        own = codes[starts[x]:starts[x] + sizes[x]]
        held[own] = 1
        common = np.add.reduceat(held[codes], starts, dtype=np.int64)
        held[own] = 0
        similar = 100 * common >= LEAST_PERCENT * (sizes + sizes[x] - common)
        for y in np.flatnonzero(similar & (labels != labels[x])):
            if labels[y] != labels[x]:
                links.append((labels[x], labels[y]))
                labels[labels == labels[y]] = labels[x]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})


def _links_in_blocks(opened: DataFrame, sets: DataFrame) -> DataFrame:
    """All links between components that share an entry.

    An entry with long or many sets is dealt out in blocks of bounded volume,
    and every two blocks meet in a group of their own.
    """
    blocks = F.ceil(F.col("volume") / BLOCK_SHINGLES)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    partners = F.when(F.col("blocks") == 1, F.array(F.col("block"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block")))
    dealt = (opened.withColumn("blocks", blocks).withColumn("block", own)
             .withColumn("partner", F.explode(partners))
             .select("entry", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"),
                     "node", "size", "component"))
    return (dealt.join(sets, "node").groupBy("entry", "one", "two")
            .applyInArrow(_link_group, "a long, b long").distinct())


def link_similar(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` of all linked nodes, from ``entry, node, size``."""
    opened = stored(_open_entries(members.withColumn("component", F.col("node"))), "open-entries")
    compatible = 100 * F.least("size", "pivot.size") >= LEAST_PERCENT * F.greatest("size", "pivot.size")
    pairs = opened.where((F.col("node") != F.col("pivot.node")) & compatible).select(
        F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()
    links = stored(confirmed(pairs, sets), "similar-pairs")
    found = components(links)
    # The pivots' links are known now, so they needn't be compared again.
    left = (opened.where("node != pivot.node").select("entry", "node", "size").join(found, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    still_open = stored(_open_entries(left), "entries-with-components")
    crowded = F.col("members") > CROWD
    # Entries for two classes of sizes need members of both.
    split = _open_entries(_under_rare_shingles(still_open.where(crowded), sets),
                          met=F.min("side") + F.max("side") == 0).drop("side")
    # What is left to join are whole components, named by their least nodes.
    merged = components(_links_in_blocks(still_open.where(~crowded).unionByName(split), sets))
    every = found.unionByName(merged.select("node", F.col("node").alias("component"))).distinct()
    return (every.join(merged.select(F.col("node").alias("component"), F.col("component").alias("into")),
                       "component", "left")
            .select("node", F.coalesce("into", "component").alias("component")))


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by 80% or more.

    Returns ``doc_id, n_shingles, component_id, kept``, a row for each row of
    ``docs``. Two documents are linked if the shingles they share are at least
    80% of all that either has; ``component_id`` is the smallest id that can be
    reached over links, and its document is the one to keep. Documents without
    words are linked with nothing. Rows that repeat an id count as linked. Rows
    without an id are linked with nothing and have no component, but are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    signed = stored(texts.mapInArrow(_sign(words), "doc_id long, n_shingles long, set_id binary, entries array<long>"),
                    "signatures")
    linkable = F.col("set_id").isNotNull() & F.col("doc_id").isNotNull()
    # Equal sets are one node, named by the smallest id.
    grouped = stored(with_group(signed.where(linkable).drop("entries"), "set_id", F.min, "node"), "equal-sets")
    nodes = signed.where(linkable).join(grouped.where("doc_id = node").select("doc_id", "set_id"),
                                        ["doc_id", "set_id"], "left_semi")
    entries = nodes.select(F.explode("entries").alias("entry"), F.col("doc_id").alias("node"),
                           F.col("n_shingles").alias("size"))
    shared = entries.groupBy("entry").count().where("count > 1").select("entry")
    members = stored(entries.join(shared, "entry"), "entries")
    met = stored(members.select(F.col("node").alias("doc_id")).distinct(), "met-nodes")
    sets = stored(texts.join(met, "doc_id", "left_semi").mapInArrow(_sets(words), "node long, shingles array<long>"),
                  "shingle-sets")
    labels = link_similar(members, sets)
    rows = grouped.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    alone = signed.where(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; columns stay as they are."""
    dropped = stored(near_duplicates(docs, words).where(~F.col("kept")).select("doc_id"), "near-copies")
    flag = free_name(docs, "copy")
    return docs.join(dropped.select(F.col("doc_id").alias(flag)), F.col("doc_id") == F.col(flag), "left_anti")
