import pytest

from tarmac.llm.mixing import mix_documents, mix_sizes


def test_sources_reach_their_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('w ', cast(1 + id % 9 AS int)) AS text",
        "CASE WHEN id < 2000 THEN 'a' WHEN id < 2100 THEN 'b' WHEN id < 2900 THEN 'c' END AS source")
    rows = docs.select("doc_id", "source").join(mix_sizes(docs), "doc_id").collect()
    total, weights = sum(r.size for r in rows), {"a": 1, "b": 2, "c": 3, None: 1}
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in weights}
    # The shares above three times a source's size go to the others by weight.
    capped = set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        weight = sum(w for s, w in weights.items() if s not in capped)
        more = {s for s in weights if s not in capped and left * weights[s] / weight > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    for source, size in sizes.items():
        target = 3 * size if source in capped else left * weights[source] / weight
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == size
        assert abs(sum(r.taken for r in own) - target) <= 9
        assert all(r.taken <= 3 * r.size and r.taken % r.size == 0 for r in own)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken // r.size for r in rows)


def test_small_sources_come_near_their_targets_and_reruns_agree(spark):
    # One document holds most of a small source, which used to overshoot or miss the target by its length.
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "repeat('w ', cast(CASE WHEN id = 7 THEN 900 ELSE 1 + id * id % 60 END AS int)) AS text",
        "CASE WHEN id < 40 THEN 'a' WHEN id < 300 THEN 'b' ELSE 'c' END AS source")
    rows = docs.select("doc_id", "source").join(mix_sizes(docs), "doc_id").collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.05 * own[0].target
    assert sorted(mix_sizes(docs.repartition(7)).collect()) == sorted(mix_sizes(docs).collect())


def test_longer_documents_are_likelier(spark):
    docs = spark.range(20000).selectExpr(
        "id AS doc_id", "repeat('w ', if(id % 2 = 0, 4, 64)) AS text", "if(id < 14000, 'a', 'b') AS source")
    taken = {(r.source, r.size): r.times for r in docs.select("doc_id", "source").join(mix_sizes(docs), "doc_id")
             .groupBy("source", "size").agg({"taken": "avg"}).selectExpr("source", "size", "`avg(taken)` / size AS times").collect()}
    # 16 times the words make a document twice as likely, unless it is certain.
    assert taken["a", 64] / taken["a", 4] == pytest.approx(2, rel=0.1)
    assert taken["b", 64] / taken["b", 4] == pytest.approx(2, rel=0.1)


def test_odd_rows(odd_docs, no_docs):
    assert mix_sizes(odd_docs).count() == odd_docs.count()
    assert mix_documents(odd_docs).columns == odd_docs.columns
    assert mix_sizes(no_docs).count() == mix_documents(no_docs).count() == 0
