"""Repeatable row assignment to train/test splits and cross-validation folds.

Assignment hashes the seed together with every column of the row, so it
depends only on the row's values: re-running on other partitioning or row
order, or recomputing a lost partition, gives the same answer, and identical
rows always land together. ``DataFrame.randomSplit`` offers neither.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def row_fraction(columns, seed: int, salt: str = "split") -> Column:
    """A value in [0, 1) spread uniformly by hashing ``seed``, ``salt`` and the row's columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / float(_BUCKETS)


def assign_split(df: DataFrame, weights=(0.8, 0.2), names=("train", "test"), seed: int = 42,
                 columns=None, split_col: str = "split") -> DataFrame:
    """Add ``split_col`` naming each row's split, drawn with the given relative weights."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = row_fraction(columns or df.columns, seed)
    bound = 0.0
    label = None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        label = (F.when(u < bound, F.lit(name)) if label is None
                 else label.when(u < bound, F.lit(name)))
    label = F.lit(names[-1]) if label is None else label.otherwise(F.lit(names[-1]))
    return df.withColumn(split_col, label)


def assign_fold(df: DataFrame, folds: int = 3, seed: int = 42, columns=None,
                fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in ``0..folds-1``, independent of the train/test assignment."""
    u = row_fraction(columns or df.columns, seed, salt="fold")
    return df.withColumn(fold_col, F.floor(u * folds).cast("int"))
