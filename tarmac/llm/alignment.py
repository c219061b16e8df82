"""Aligning the tokens that two tokenizers cut the same texts into.

Each tokenizer gives a sparse matrix with a row per token and a column per byte, in
compressed rows. Multiplying one by the transpose of the other, row by row as Gustavson
does, links every token of the first to the tokens of the second that share a byte. With
columns for last bytes only, the product links tokens that end together; with columns for
the groups between common ends, it links all tokens of a group.
"""

import functools
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.byte_pairs import load_encoding
from tarmac.llm.tables import stored, whole_text
from tarmac.llm.token_counts import MARK, load_model, safe_pieces

# Texts are aligned together up to so many bytes.
BATCH_BYTES = 1 << 20
# Token pairs that are copied to every task at most, at some 40 bytes each.
BROADCAST_PAIRS = 3_000_000


class Rows(NamedTuple):
    """A sparse matrix of ones in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def incidence(first: np.ndarray, last: np.ndarray) -> Rows:
    """Rows whose columns run from ``first`` up to, not including, ``last``."""
    sizes = last - first
    starts = np.concatenate(([0], np.cumsum(sizes)))
    return Rows(starts, np.arange(starts[-1]) + np.repeat(first - starts[:-1], sizes))


def transposed(matrix: Rows, width: int) -> Rows:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    sizes = np.bincount(matrix.columns, minlength=width)
    return Rows(np.concatenate(([0], np.cumsum(sizes))), rows[np.argsort(matrix.columns, kind="stable")])


def multiplied(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of what isn't zero in the product: per row, the sum of the right rows it names."""
    sizes = np.diff(right.starts)[left.columns]
    before = np.cumsum(sizes) - sizes
    columns = right.columns[np.arange(sizes.sum()) + np.repeat(right.starts[left.columns] - before, sizes)]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    width = int(columns.max(initial=0)) + 1
    cells, values = np.unique(rows * width + columns, return_counts=True)
    return cells // width, cells % width, values


def token_links(a_ends: np.ndarray, b_ends: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of two cuts of the same bytes, and in how many columns they meet.

    ``kind`` is ``overlap`` (tokens share bytes), ``end`` (they end together) or
    ``group`` (they lie between the same common ends).
    """
    if kind == "overlap":
        a, b = (incidence(np.concatenate(([0], ends[:-1])), ends) for ends in (a_ends, b_ends))
        width = int(a_ends[-1]) if len(a_ends) else 0
    elif kind == "end":
        a, b = incidence(a_ends - 1, a_ends), incidence(b_ends - 1, b_ends)
        width = int(a_ends[-1]) if len(a_ends) else 0
    elif kind == "group":
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a, b = (incidence(group, group + 1) for group in (np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)))
        width = len(common)
    else:
        raise ValueError(f"no links of kind {kind}")
    return multiplied(a, transposed(b, width))


@functools.lru_cache(maxsize=2)
def _piece_bytes(path: str) -> list[bytes]:
    """The bytes that each piece of a model stands for."""
    model = load_model(path)
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(MARK, " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))]


def _written(tokens: int, last: str) -> list[str]:
    """Each id twice: as one of several tokens, and as the last one on its side of a group."""
    return list(chain.from_iterable((f"{i},", f"{i}{last}") for i in range(tokens)))


class Aligner:
    """Cuts texts by both vocabularies and links the tokens."""

    def __init__(self, a_path: str, b_path: str, kind: str):
        self.a, self.b, self.kind = load_encoding(a_path), load_model(b_path), kind
        self.b_bytes = _piece_bytes(b_path)
        self.a_sizes = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.names = _written(self.a.n_vocab, "|") + _written(len(self.b_bytes), ";")

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text behind a space by both; none if either doesn't give the text back."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not text:
            return none
        b = list(chain.from_iterable(self.b.encode(list(safe_pieces(text)), num_threads=1)))
        spaced = " " + text
        if b"".join(map(self.b_bytes.__getitem__, b)) != spaced.encode():
            return none
        a = self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64)
        return a, np.array(b, np.int64)

    def align(self, texts: list[str]) -> dict[str, list]:
        """Per text: tokens of both, groups and their text, and the linked pairs of ids with their numbers."""
        cut = [self.tokens(text) for text in texts]
        a, b = (np.concatenate(ids) for ids in zip(*cut, strict=True))
        # Texts stand behind each other on one line of bytes, so that one product links them all.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        rows, columns, _ = token_links(a_ends, b_ends, self.kind)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        order = np.argsort(np.concatenate((a_group * 2, b_group * 2 + 1)), kind="stable")
        parts = np.concatenate((a * 2 + (common[a_group] == a_ends),
                                b * 2 + (common[b_group] == b_ends) + 2 * self.a.n_vocab))[order]
        names = list(map(self.names.__getitem__, parts.tolist()))
        pairs = a[rows] << 32 | b[columns]
        result = {"n_a": [len(x) for x, _ in cut], "n_b": [len(y) for _, y in cut],
                  "n_groups": [], "groups": [], "pairs": [], "times": []}
        token = a_token = group = link = 0
        for n_a, n_b in zip(result["n_a"], result["n_b"], strict=True):
            result["groups"].append("".join(names[token:token + n_a + n_b])[:-1])
            token, a_token = token + n_a + n_b, a_token + n_a
            end = np.searchsorted(common, a_ends[a_token - 1], "right") if n_a else group
            last = np.searchsorted(rows, a_token)
            found, times = np.unique(pairs[link:last], return_counts=True)
            result["n_groups"].append(int(end - group))
            result["pairs"].append(found)
            result["times"].append(times)
            group, link = end, last
        return result


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def align_documents(docs: DataFrame, a_path: str, b_path: str, kind: str = "end") -> DataFrame:
    """Tokens of each whole text by a byte-level vocabulary (a) and a SentencePiece model (b), linked.

    Returns ``doc_id, n_a, n_b, n_groups, groups, pairs, times``, a row for each row of
    ``docs``. ``groups`` lists the ids between common ends, as in ``1,2|3;4|5``. ``pairs``
    holds each linked pair of ids once, as ``a * 2^32 + b``, and ``times`` how often. Null and
    empty texts, and those that a tokenizer changes, have no tokens. Both files must be
    readable on every executor.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path, kind)
        types = {"groups": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}
        for batch in batches:
            texts, size, start = [], 0, 0
            for row, text in enumerate(batch.column("text"), 1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= BATCH_BYTES or row == batch.num_rows:
                    columns = aligner.align(texts)
                    yield pa.record_batch({"doc_id": batch.column("doc_id").slice(start, len(texts))}
                                          | {k: pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()})
                    texts, size, start = [], 0, row

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: links of each pair of ids in all texts, and whether its b id has no more frequent pair."""
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = stored(linked.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count")), "pair-counts")
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))
    return counts.join(highest, b == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the whole corpus supports each text's links.

    ``aligned`` is a written table of what ``align_documents`` returns, with a unique ``row``.
    Returns ``row, n_links, n_best, count_sum``: the text's links, those whose pair is the most
    frequent one of its b id (ties included), and the corpus-wide counts summed over the links.
    Texts without links have no row.
    """
    counts = stored(pair_counts(aligned), "pair-support")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    return links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
