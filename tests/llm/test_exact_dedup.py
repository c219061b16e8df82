import hashlib

from tarmac.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def test_groups_match_brute_force(spark, odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    expected = sorted(
        (i, max(j for j, t in rows if t == text), sum(t == text for _, t in rows),
         i == max(j for j, t in rows if t == text), hashlib.sha256(text.encode()).hexdigest())
        for i, text in rows)
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect())) == expected


def test_one_row_stays_of_each_text(odd_docs, no_docs):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7, 9]
    assert drop_exact_duplicates(no_docs).count() == exact_duplicates(no_docs).count() == 0
