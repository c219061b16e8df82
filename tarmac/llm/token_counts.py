"""Counting the tokens of whole texts with a SentencePiece model."""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import whole_text

# Texts longer than a piece are cut where no token can cross, and pieces are
# encoded in batches of about so many characters, whatever the texts' lengths.
PIECE_CHARS = 1 << 14
BATCH_CHARS = 1 << 20
MARK = "\N{LOWER ONE EIGHTH BLOCK}"  # what the model writes for a space


@functools.lru_cache(maxsize=4)
def load_model(path: str):
    """The model, once per Python worker. No token may run on past a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(MARK in piece.lstrip(MARK) for piece in map(model.id_to_piece, range(model.vocab_size()))):
        raise ValueError(f"{path} has tokens that reach over a space, so texts can't be cut there")
    return model


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at single spaces between two other characters.

    The space itself is left out: the model puts one before each piece it
    encodes. A stretch without such a space stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and (text[cut - 1] in (" ", MARK) or text[cut + 1:cut + 2] in ("", " ", MARK)):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def _count(path: str):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            totals = [0] * batch.num_rows
            pieces, owners, chars = [], [], 0

            def encode():
                for owner, ids in zip(owners, model.encode(pieces, num_threads=1), strict=True):
                    totals[owner] += len(ids)
                pieces.clear()
                owners.clear()

            for row, text in enumerate(batch.column("text")):
                for piece in safe_pieces(text.as_py()):
                    pieces.append(piece)
                    owners.append(row)
                    chars += len(piece)
                    if chars >= BATCH_CHARS:
                        encode()
                        chars = 0
            encode()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(totals, pa.int64())})

    return counts


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of each whole text, without begin or end tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, a row for each row of
    ``docs``. Null and empty texts have no bytes and no tokens. ``model_path``
    must be readable on every executor.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"),
                        F.octet_length(whole_text()).cast("long").alias("n_bytes"))
    return (texts.mapInArrow(_count(model_path), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
