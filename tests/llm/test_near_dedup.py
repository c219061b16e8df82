import random

import numpy as np
import pytest

from tarmac.llm import near_dedup
from tarmac.llm.near_dedup import drop_near_duplicates, near_duplicates, rare_entries


def shingles(text, words=2):
    found = (text or "").lower().split()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def least_reachable(docs):
    """Components by comparing every two sets."""
    names = {i: i for i, _ in docs}
    sets = {i: shingles(text) for i, text in docs}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if names[b] < names[a] and sets[a] and (
                        100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])):
                    names[a], changed = names[b], True
    return names


@pytest.mark.parametrize("crowd", [near_dedup.CROWD, 2])
def test_components_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    draw = random.Random(3)
    docs = []
    for base in range(6):
        words = [f"w{draw.randrange(900)}" for _ in range(60)]
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(60)] = f"x{draw.randrange(9999)}"
            docs.append((len(docs), " ".join(copy)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(frame, words=2).collect()} == least_reachable(docs)


def test_similar_sets_share_a_rare_entry():
    draw = np.random.default_rng(1)
    times, similar = draw.integers(0, 5, 10_000), 0
    for _ in range(4000):
        one = draw.choice(10_000, draw.integers(1, 60), replace=False)
        spare = len(one) // 5 + 1
        other = np.union1d(one[draw.integers(0, spare):], draw.choice(10_000, draw.integers(0, spare + 1)))
        common = len(np.intersect1d(one, other))
        if 100 * common >= 80 * (len(one) + len(other) - common):
            similar += 1
            assert len(np.intersect1d(rare_entries(one, times[one])[0], rare_entries(other, times[other])[0]))
    assert similar > 1000


def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    # Made-up pages, about 70% alike; two of them have a near copy.
    template = [f"t{i}" for i in range(200)]
    pages = [" ".join(template[:80] + [f"u{page}x{i}" for i in range(35)] + template[115:]) for page in range(1000)]
    pages += [pages[5] + " more", pages[7].replace("t3 ", "z ")]
    compared = []
    blocks = near_dedup._links_in_blocks
    monkeypatch.setattr(near_dedup, "_links_in_blocks",
                        lambda opened, sets: compared.append(opened.count()) or blocks(opened, sets))
    rows = near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string"), words=2)
    assert {r.doc_id: r.component_id for r in rows.where("NOT kept").collect()} == {1000: 5, 1001: 7}
    assert sum(compared) < 2000


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r.component_id for r in near_duplicates(odd_docs, words=2).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 1, 7: 7, 9: 9}
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_duplicates(no_docs).count() == 0
