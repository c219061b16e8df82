import os
import random

import numpy as np

from tarmac.llm.byte_pairs import ChunkEncoder, encode_documents, load_encoding
from tarmac.llm.token_counts import count_tokens, safe_pieces

PARTS = ["a", "b", " ", "  ", "\n", "'", "'ll", "é", "日", "<|endoftext|>", "<|endof", "text|>", "1", "▁", "\t", "the"]


def random_texts():
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.choice([5, 80, 2000]))) for _ in range(150)]


def test_chunked_encoding_equals_whole_encoding(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    whole, chunked = Tokenizer.from_file(path), ChunkEncoder(load_encoding(path))
    for text in random_texts():
        ids = chunked.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert chunked.decode(ids) == text


def test_documents_round_trip(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    decoded = sorted((r.doc_id, r.decoded) for r in encode_documents(odd_docs, path, decoded=True).collect())
    assert decoded == sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert encode_documents(no_docs, path).count() == 0


def test_counts_equal_the_library(odd_docs, no_docs, tokenizer_dir):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in random_texts():
        assert sum(map(len, model.encode(list(safe_pieces(text, 20))))) == len(model.encode(text))
    counted = sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd_docs, path).collect())
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    assert counted == sorted((i, len(t.encode()), n := len(model.encode(t)), n > 4096) for i, t in texts)
    assert count_tokens(no_docs, path).count() == 0
