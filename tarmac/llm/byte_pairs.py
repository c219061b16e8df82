"""Byte-pair encoding that encodes shared stretches of text once.

Texts are cut where a rolling hash of the last 16 bytes has nine zero bits, so
equal stretches are cut alike in every document that holds them. Each task
keeps the tokens of the chunks it has met. A chunk's edges may cut a word, so
only its inside counts, from its first to its last anchor: a space between two
printable characters, where the split pattern always starts anew. What lies
between the anchors on both sides of a join is encoded again from the whole
text. The encodings on either side and the new one then agree with that of the
whole text, token by token.
"""

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import whole_text

# How byte-level vocabularies split text before they merge bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ANCHOR = re.compile(rb"(?<=[!-~]) (?=[!-~])")
LEAST_CHUNK, MOST_CHUNK = 256, 1 << 14
# Bytes of text whose tokens a task keeps; then it starts to collect afresh.
MEMO_BYTES = 32 << 20
BATCH_BYTES = 8 << 20


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins by which vocabulary files write bytes."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def load_encoding(path: str):
    """A byte-level vocabulary file (.json) as an encoding, once per Python worker."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    if any(" " in token for token in special):
        raise ValueError("special tokens with a space could be cut at an anchor")
    alphabet = byte_alphabet()
    ranks = {bytes(map(alphabet.__getitem__, token)): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def chunk_ends(data: bytes) -> list[int]:
    """Where a text is cut: after 256 to 16,384 bytes, by content, between characters."""
    if len(data) <= LEAST_CHUNK:
        return [len(data)]
    factor = 0x9E3779B1
    hashes = (np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)) * np.uint32(0x85EBCA6B)
    for step in (1, 2, 4, 8):
        power = np.uint32(pow(factor, step, 1 << 32))
        hashes[step:] = hashes[step:] + hashes[:-step] * power
    ends, last = [], 0
    for cut in [*np.flatnonzero(hashes >> np.uint32(23) == 0).tolist(), len(data)]:
        while cut - last > MOST_CHUNK:
            last = _character_start(data, last + MOST_CHUNK)
            ends.append(last)
        if cut - last >= LEAST_CHUNK and cut < len(data):
            last = _character_start(data, cut)
            ends.append(last)
    return ends if last == len(data) else [*ends, len(data)]


def _character_start(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


class ChunkEncoder:
    """Encodes texts, remembering the chunks they share."""

    def __init__(self, encoding):
        self.encoding = encoding
        self.memo: dict[bytes, tuple[int, int, bytes]] = {}
        self.held = 0

    def _tokens(self, data: bytes) -> bytes:
        return self.encoding.encode_to_numpy(data.decode(), allowed_special="all").astype("<u4").tobytes()

    def _inside(self, chunk: bytes) -> tuple[int, int, bytes]:
        """First and last anchor of a chunk, and the tokens between; -1 without an anchor."""
        known = self.memo.get(chunk)
        if known is None:
            first = ANCHOR.search(chunk)
            if first:
                start = last = first.start()
                at = chunk.rfind(b" ")
                while at > start and not ANCHOR.match(chunk, at):
                    at = chunk.rfind(b" ", 0, at)
                last = max(start, at)
                known = start, last, self._tokens(chunk[start:last])
            else:
                known = -1, -1, b""
            if self.held > MEMO_BYTES:
                self.memo.clear()
                self.held = 0
            self.memo[chunk] = known
            self.held += len(chunk)
        return known

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        data = text.encode()
        if len(data) <= LEAST_CHUNK:
            return self._tokens(data)
        parts, agreed, start = [], 0, 0
        for end in chunk_ends(data):
            first, last, tokens = self._inside(data[start:end])
            if first >= 0:
                parts += [self._tokens(data[agreed:start + first]), tokens]
                agreed = start + last
            start = end
        return b"".join([*parts, self._tokens(data[agreed:])])

    def decode(self, ids: bytes) -> str:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", errors="replace")


def _encode(path: str, decoded: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_encoding(path))
        for batch in batches:
            rows, size, start = [], 0, 0
            for row, text in enumerate(batch.column(batch.num_columns - 1), 1):
                rows.append(encoder.encode(text.as_py()))
                size += len(rows[-1])
                if size > BATCH_BYTES or row == batch.num_rows:
                    columns = [*batch.slice(start, len(rows)).columns[:-1], pa.array(rows, pa.binary())]
                    if decoded:
                        columns.append(pa.array(map(encoder.decode, rows), pa.string()))
                    yield pa.record_batch(columns, [*batch.schema.names[:-1], "token_ids", "decoded"][:len(columns)])
                    rows, size, start = [], 0, row

    return encode


def encode_documents(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """Token ids of each whole text, and on demand the text they decode to.

    Returns ``doc_id, token_ids`` and maybe ``decoded``, a row for each row of
    ``docs``. Ids are little-endian unsigned 32-bit integers in one binary
    value. Null texts count as empty and have no ids. ``vocabulary`` is a
    byte-level vocabulary file that every executor can read.
    """
    schema = "doc_id long, token_ids binary" + ", decoded string" * decoded
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        _encode(vocabulary, decoded), schema)
