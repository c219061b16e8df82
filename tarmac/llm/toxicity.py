"""A linear toxicity classifier over character n-grams.

A text's features are the character 3-, 4- and 5-grams that occur in it. Each
counts by its naive Bayes log-count ratio: how much more common it is among
toxic than among clean texts. Logistic regression then weighs these scaled
features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import free_name, stored, whole_text

GRAMS = (3, 4, 5)
HASH_BITS = 20
BLOCK_CHARS = 1 << 18
# The model is fitted on about so many labelled texts at most, drawn by a hash
# of their ids, and keeps so many n-grams.
SAMPLE_ROWS = 20_000
MODEL_GRAMS = 1 << 14
REGULARIZATION = 1e-3
FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """``ratios``: log-count ratio per n-gram hash, 0 if unused; ``weights``: what one occurrence adds."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_hashes(text: str, wanted: np.ndarray | None = None) -> np.ndarray:
    """The different n-gram hashes of a whole text; only those non-zero in ``wanted``, if given."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found = [np.empty(0, np.int64)]
    for start in range(0, max(len(codes), 1), BLOCK_CHARS):
        block = codes[start:start + BLOCK_CHARS + max(GRAMS) - 1].astype(np.uint64) + np.uint64(1)
        mixed = np.zeros(len(block), np.uint64)
        for k in range(max(GRAMS)):
            if len(block) <= k:
                break
            mixed = mixed[:len(block) - k] * np.uint64(0x100000001B3) + block[k:]
            if k + 1 in GRAMS:
                grams = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
                         >> np.uint64(64 - HASH_BITS)).astype(np.int64)
                found.append(np.unique(grams if wanted is None else grams[wanted[grams] != 0]))
    return np.unique(np.concatenate(found))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of this task each n-gram occurs."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
            counts[toxic.as_py(), gram_hashes(text.as_py())] += 1
    present = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(present, 1 + len(present) // 50_000):
        yield pa.record_batch({"gram": pa.array(part), "clean": pa.array(counts[0, part]),
                               "toxic": pa.array(counts[1, part])})


def log_count_ratios(sample: DataFrame, clean: int, toxic: int) -> np.ndarray:
    """The ratio of each n-gram that tells the classes apart best; 0 for all others."""
    counts = (sample.mapInArrow(_gram_counts, "gram long, clean long, toxic long")
              .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("clean") + 1) / F.lit(clean + 2))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    chosen = (counts.select("gram", ratio.alias("ratio"), F.abs(ratio / spread).alias("strength"))
              .orderBy(F.desc("strength"), "gram").limit(MODEL_GRAMS).select("gram", "ratio").toArrow())
    ratios = np.zeros(1 << HASH_BITS, np.float32)
    ratios[chosen["gram"].to_numpy()] = chosen["ratio"].to_numpy()
    return ratios


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the classifier on labelled documents outside the held-out fold.

    ``labels`` has ``doc_id, toxic``; rows without a label are left out, and of
    contradicting labels toxic wins. About ``sample_rows`` documents are used
    at most. With labels of one class or none, every text gets the same score.
    """
    spark = docs.sparkSession
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out_fold("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = stored(known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000),
                   "labelled-sample")
    sample = stored(docs.select("doc_id", whole_text().alias("text")).join(drawn, "doc_id").select("text", "toxic"),
                    "labelled-texts")
    sizes = dict(sample.groupBy("toxic").count().collect())
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        none = np.zeros(1 << HASH_BITS, np.float32)
        return ToxicityModel(none, none, math.log((toxic + 1) / (clean + 1)))
    ratios = log_count_ratios(sample, clean, toxic)
    used = np.flatnonzero(ratios)
    shared = spark.sparkContext.broadcast(ratios)

    def vector(text):
        grams = gram_hashes(text, shared.value)
        return Vectors.sparse(len(used), np.searchsorted(used, grams), shared.value[grams].astype(float))

    # Both classes weigh the same, however rare toxic texts are.
    weight = F.when(F.col("toxic") == 1, (clean + toxic) / (2 * toxic)).otherwise((clean + toxic) / (2 * clean))
    rows = sample.select(F.udf(vector, VectorUDT())("text").alias("features"), F.col("toxic").cast("double"),
                         weight.alias("weight"))
    fitted = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=REGULARIZATION, maxIter=60,
                                standardization=False).fit(rows)
    weights = np.zeros_like(ratios)
    weights[used] = fitted.coefficients.toArray() * ratios[used]
    return ToxicityModel(ratios, weights, float(fitted.intercept))


def held_out_fold(doc_id: str):
    """True for the fifth of all ids that the model never learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == 0


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        weights, intercept = shared.value
        sums = np.array([intercept + weights[gram_hashes(text, weights)].sum() for text in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -500, 500))))

    return docs.withColumn(score, chance(whole_text()))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model fitted on the labelled ones.

    Returns ``doc_id, held_out, score, predicted``, a row for each row of ``docs``.
    """
    texts = docs.select("doc_id", "text")
    return score_toxicity(texts, fit_toxicity(texts, labels)).select(
        "doc_id", held_out_fold("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the model takes for toxic; columns stay as they are."""
    score = free_name(docs, "score")
    return score_toxicity(docs, fit_toxicity(docs, labels), score).where(F.col(score) < 0.5).drop(score)
