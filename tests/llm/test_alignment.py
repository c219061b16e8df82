import os
from collections import Counter

import numpy as np
import pytest

from tarmac.llm.alignment import align_documents, link_support, token_links
from tarmac.llm.tables import stored

TEXTS = ["It's a naïve café, isn't it?", "the the the", " two  spaces ", "日本語 text ▁ mark", "<|endoftext|> </s> <s>", "", None,
         "tab\tand\nline", "12345 67", "​ odd", "long " * 900, "x" * 3000, "the café"]


def brute_force(a_ends, b_ends, kind):
    spans = [[(s, e) for s, e in zip([0, *ends], ends)] for ends in (a_ends, b_ends)]
    common = sorted(set(a_ends) & set(b_ends))

    def shared(a, b):
        if kind == "overlap":
            return max(0, min(a[1], b[1]) - max(a[0], b[0]))
        if kind == "end":
            return int(a[1] == b[1])
        return int(np.searchsorted(common, a[1]) == np.searchsorted(common, b[1]))
    return [(i, j, n) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if (n := shared(a, b))]


@pytest.mark.parametrize("kind", ["overlap", "end", "group"])
def test_products_equal_pairwise_links(kind):
    draw = np.random.default_rng(1)
    for _ in range(20):
        ends = [np.append(np.flatnonzero(draw.random(60) < 0.4) + 1, 61) for _ in range(2)]
        found = list(zip(*(x.tolist() for x in token_links(*ends, kind)), strict=True))
        assert found == brute_force(*(e.tolist() for e in ends), kind)


def test_alignment_equals_the_libraries(spark, tokenizer_dir, odd_docs, no_docs):
    import sentencepiece
    from tokenizers import Tokenizer

    a_path, b_path = (os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}

    def b_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    expected, every = [], Counter()
    for text in TEXTS:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        cuts = [[bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids], [b_bytes(i) for i in b_ids]]
        if not text or {b"".join(cut) for cut in cuts} != {f" {text}".encode()}:
            expected.append((0, 0, 0, "", Counter()))
            continue
        ends = [np.cumsum(list(map(len, cut))).tolist() for cut in cuts]
        groups, last = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            now = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a_ids, b_ids), last, now)))
            last = now
        pairs = Counter((a_ids[ends[0].index(e)], b_ids[ends[1].index(e)]) for e in set(ends[0]) & set(ends[1]))
        every += pairs
        expected.append((len(a_ids), len(b_ids), len(groups), ";".join(groups), pairs))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned = stored(align_documents(docs, a_path, b_path).withColumnRenamed("doc_id", "row"), "aligned")
    found = {r.row: r for r in aligned.collect()}
    support = {r.row: tuple(r)[1:] for r in link_support(aligned).collect()}
    highest = {}
    for (_, y), n in every.items():
        highest[y] = max(n, highest.get(y, 0))
    for i, (n_a, n_b, n_groups, groups, pairs) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (n_a, n_b, n_groups, groups)
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(r.pairs, r.times, strict=True)} == pairs
        assert support.get(i, (0, 0, 0)) == (pairs.total(), sum(n for p, n in pairs.items() if every[p] == highest[p[1]]),
                                             sum(n * every[p] for p, n in pairs.items()))
    assert align_documents(odd_docs, a_path, b_path).count() == odd_docs.count()
    assert align_documents(no_docs, a_path, b_path).count() == 0
