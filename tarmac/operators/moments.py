"""Means and covariances of the delay model's encoded rows.

Principal components and least squares depend on the rows only through these, so
the rows are read once per fit, whatever the optimizer does, and no feature vector
is ever stored. Flights with the same categories are added up first; products of
two categories are then counts of few different combinations.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Number of rows, and means and covariances of all inputs and, in the last place, the label.

    ``covariance`` is None if there are too many inputs for a dense matrix; ``times``
    multiplies by it in either case.
    """

    rows: int
    means: np.ndarray
    variances: np.ndarray
    covariance: np.ndarray | None
    times: Callable[[np.ndarray], np.ndarray]
    release: Callable[[], object] = lambda: None


def _sums_by_category(rows: DataFrame, block_widths: list[int], numbers: list[str]) -> DataFrame:
    """``i, j, value``: sums over the rows in category position ``i`` of every other category and number, and their count."""
    offsets = np.cumsum([0, *block_widths]).tolist()
    positions = [F.when(F.col(c) < size, F.col(c) + offset).cast("int").alias(f"p{at}")
                 for at, (c, size, offset) in enumerate(zip(rows.columns, block_widths, offsets))]
    values = [F.col(c).cast("double").alias(f"v{at}") for at, c in enumerate(numbers)]
    combined = rows.select(*positions, *values).groupBy(*(f"p{at}" for at in range(len(positions)))).agg(
        F.count(F.lit(1)).cast("double").alias("count"), *(F.sum(f"v{at}").alias(f"v{at}") for at in range(len(values))))
    held = F.array_compact(F.array(*(f"p{at}" for at in range(len(positions)))))
    others = F.concat(F.expr("transform(held, j -> named_struct('j', j, 'value', count))"), F.array(*(
        F.struct(F.lit(offsets[-1] + at).alias("j"), F.col(name).alias("value"))
        for at, name in enumerate([*(f"v{at}" for at in range(len(values))), "count"]))))
    return (combined.withColumn("held", held).select(F.explode("held").alias("i"), others.alias("others"))
            .select("i", F.inline("others")).groupBy("i", "j").agg(F.sum("value").alias("value")))


def _multiplier(entries: DataFrame, width: int):
    """A function that multiplies the square matrix of ``entries`` (``i, j, value``) by some vectors.

    All entries of one ``i`` must be in one partition. Each task then finishes its own
    rows of the product, so the results of all tasks together are as large as the product.
    """
    context = entries.sparkSession.sparkContext

    def multiply(vectors: np.ndarray) -> np.ndarray:
        shared = context.broadcast(vectors)

        def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, held = np.zeros_like(shared.value), np.zeros(len(shared.value), bool)
            for batch in batches:
                i, j, value = (column.to_numpy() for column in batch.columns)
                order = np.argsort(i, kind="stable")
                found, starts = np.unique(i[order], return_index=True)
                if len(found):
                    total[found] += np.add.reduceat(value[order, None] * shared.value[j[order]], starts)
                    held[found] = True
            rows = np.flatnonzero(held)
            yield pa.record_batch({"i": pa.array(rows), "products": pa.array([total[i].tobytes() for i in rows], pa.binary())})

        parts = entries.mapInArrow(finished, "i long, products binary").toArrow()
        result = np.zeros((width, vectors.shape[1]))
        if parts.num_rows:
            result[parts["i"].to_numpy()] = np.frombuffer(b"".join(parts["products"].to_pylist())).reshape(parts.num_rows, -1)
        shared.destroy()
        return result

    return multiply


def encoded_moments(rows: DataFrame, block_widths: list[int], numbers: list[str], dense_width: int) -> Moments:
    """Moments of ``rows``: a value index per category block, then ``numbers``, of which the last is the label.

    A block of width w is the one-hot form of w + 1 values. Beyond ``dense_width``
    inputs the counts of category pairs stay on the executors.
    """
    coded, size = sum(block_widths), len(numbers) + 1
    columns = [*(F.col(c).cast("double") for c in numbers), F.lit(1.0)]
    pairs = list(combinations_with_replacement(range(size), 2))
    border = np.zeros((size, coded + size))
    for (a, b), value in zip(pairs, rows.agg(*(F.sum(columns[a] * columns[b]).alias(f"s{a}_{b}") for a, b in pairs)).first()):
        border[a, coded + b] = border[b, coded + a] = value or 0
    n = int(border[-1, -1])
    if not n:
        raise ValueError("a fit needs rows")

    dense, release, entries = coded + len(numbers) - 1 <= dense_width, lambda: None, None
    among = np.zeros((coded, coded)) if dense else None
    if coded:
        entries = _sums_by_category(rows, block_widths, numbers)
        if not dense:
            # Few, compared with the rows; one ``i`` has at most as many as there are inputs.
            entries = entries.repartition(rows.sparkSession.sparkContext.defaultParallelism, "i").persist(
                StorageLevel.MEMORY_AND_DISK)
            release = entries.unpersist
        found = (entries if dense else entries.where(F.col("j") >= coded)).toArrow()
        i, j, value = (found[name].to_numpy() for name in ("i", "j", "value"))
        outside = j >= coded
        border[j[outside] - coded, i[outside]] = value[outside]
        if dense:
            among[i[~outside], j[~outside]] = value[~outside]
    # The column of ones has served for counting; what is left are inputs and label.
    means, border = border[-1, :-1] / n, border[:-1, :-1]
    multiply = among.__matmul__ if dense else _multiplier(entries.where(F.col("j") < coded), coded)

    def times(vectors: np.ndarray) -> np.ndarray:
        upper = multiply(vectors[:coded]) + border[:, :coded].T @ vectors[coded:]
        return (np.vstack([upper, border @ vectors]) - n * np.outer(means, means @ vectors)) / max(n - 1, 1)

    squares = np.concatenate([means[:coded] * n, np.diag(border[:, coded:])])
    return Moments(n, means, np.maximum(squares - n * means ** 2, 0) / max(n - 1, 1),
                   times(np.eye(len(means))) if dense else None, times, release)


def equivalent_rows(moments: Moments, inputs: np.ndarray | None) -> tuple[np.ndarray, float]:
    """A few points with the moments of all rows, and the weight of each; the label comes last.

    ``inputs`` has a column for each linear combination of the encoded inputs that the
    points shall hold; None keeps the inputs. Least squares over the points equals
    least squares over the rows.
    """
    width = len(moments.means) - 1
    inputs = np.eye(width) if inputs is None else inputs
    chosen = np.zeros((width + 1, inputs.shape[1] + 1))
    chosen[:-1, :-1], chosen[-1, -1] = inputs, 1
    covariance = chosen.T @ moments.times(chosen) * (moments.rows - 1) / moments.rows
    variances = np.diag(covariance)
    # What rounding leaves of a combination that never varies is no variance.
    varies = variances > np.finfo(float).eps * width * variances[:-1].max(initial=0)
    varies[-1] = variances[-1] > 0
    spread = np.sqrt(np.where(varies, variances, 0))
    scale = np.where(varies, spread, np.inf)
    values, directions = np.linalg.eigh(covariance / scale / scale[:, None])
    steps = (directions * np.sqrt(np.maximum(values, 0) * len(values))).T * spread
    middle = moments.means @ chosen
    return np.vstack([middle + steps, middle - steps]), moments.rows / (2 * len(values))
