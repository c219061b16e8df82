"""Least squares from sums that add up, so a fit can grow without rereading rows.

The weights depend on the rows only through their number and the sums of all inputs, the
label and their products. Sums of integers are exact, so it doesn't matter in which order
or in how many portions rows arrive.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_sums(rows: DataFrame, inputs, label: str) -> DataFrame:
    """One row with everything a fit of integer ``inputs`` needs to know of ``rows``."""
    columns = [F.lit(1), *(F.col(c).cast("long") for c in (*inputs, label))]
    return rows.agg(*(F.coalesce(F.sum(columns[i] * columns[j]), F.lit(0)).cast("decimal(38,0)").alias(f"s{i}_{j}")
                      for i, j in combinations_with_replacement(range(len(columns)), 2)))


def solve(sums: DataFrame, inputs) -> tuple[list[float] | None, int]:
    """Intercept and weights from added-up ``fit_sums`` rows, and the number of rows; no weights without rows.

    If the inputs don't determine the weights, the smallest ones are returned.
    """
    total = sums.agg(*(F.sum(c).alias(c) for c in sums.columns)).first()
    size = len(inputs) + 2
    moment = {(i, j): int(total[f"s{i}_{j}"] or 0) for i, j in combinations_with_replacement(range(size), 2)}
    n = moment[0, 0]
    if not n:
        return None, 0
    # Exact covariances times n squared; scaled to one, they are solved without loss.
    cov = np.array([[float(n * moment[min(i, j), max(i, j)] - moment[0, i] * moment[0, j]) / n / n
                     for j in range(1, size)] for i in range(1, size)])
    scale = np.sqrt(np.diag(cov)[:-1])
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(cov[:-1, :-1] / np.outer(scale, scale), cov[:-1, -1] / scale, rcond=1e-13)[0] / scale
    means = np.array([moment[0, i] / n for i in range(1, size)])
    return [float(means[-1] - weights @ means[:-1]), *map(float, weights)], n
