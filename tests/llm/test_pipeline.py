import random

import corpus_pipeline


def test_whole_pipeline_keeps_one_clean_document_of_each_group(spark, tmp_path):
    # Invented words stand for abuse. Texts 0 to 299 differ; then come exact copies and near copies of clean ones.
    draw = random.Random(5)
    texts = [" ".join([f"word{draw.randrange(500)}" for _ in range(30)] + ["grumpf zonk"] * (5 * (i % 4 == 0)))
             for i in range(300)]
    copied = [i for i in range(40) if i % 4][:10]
    texts += [texts[i] for i in copied] + [f"{texts[i]} more" for i in copied]
    spark.createDataFrame([(i, text, "web") for i, text in enumerate(texts)], "doc_id long, text string, source string"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int("grumpf" in text)) for i, text in enumerate(texts)], "doc_id long, toxic int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The last exact copy stays, then the first near copy. A single source is taken whole, once.
    clean = {i for i in range(300) if i % 4} - set(copied) | set(range(300, 310))
    assert sorted(row.doc_id for row in tokens) == sorted(clean)
    assert all(row.token_ids for row in tokens)
