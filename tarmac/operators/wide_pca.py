"""Principal components from the covariances of encoded rows.

Inputs too wide for a dense covariance matrix get a block Krylov method: the
covariances multiply a block of vectors again and again, and the components are
read off the space that the results span. Each multiplication is one distributed
pass over the counts of category pairs. The driver holds a few hundred vectors,
so its memory grows with the width and not with its square.
"""

import numpy as np
from pyspark.ml.common import _py2java
from pyspark.ml.feature import PCAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import SparkSession

from tarmac.operators.moments import Moments

EXTRA_VECTORS = 10
BLOCKS = 8


def _krylov(moments: Moments, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the inputs' covariances, and their vectors; ascending."""
    width, size = len(moments.means) - 1, k + EXTRA_VECTORS
    if size * BLOCKS > width:
        raise ValueError(f"{k} components of {width} inputs need the dense method")
    basis, images = np.empty((width, 0)), np.empty((width, 0))
    block = np.random.default_rng(7).standard_normal((width, size))
    for _ in range(BLOCKS):
        for _ in range(2):  # once more against rounding
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        image = moments.times(np.vstack([block, np.zeros((1, size))]))[:-1]
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        block = image
    inner = basis.T @ images
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    return values, basis @ vectors


def fit_pca(spark: SparkSession, moments: Moments, k: int) -> PCAModel:
    """The first ``k`` principal components of the inputs as a stock PCA model."""
    if moments.covariance is None:
        values, vectors = _krylov(moments, k)
    else:
        values, vectors = np.linalg.eigh(moments.covariance[:-1, :-1])
    components = vectors[:, ::-1][:, :k]
    explained = np.maximum(values[::-1][:k], 0) / (moments.variances[:-1].sum() or 1)
    context = spark.sparkContext
    model = PCAModel._create_from_java_class(
        "org.apache.spark.ml.feature.PCAModel", f"pca_{len(components)}x{k}",
        _py2java(context, DenseMatrix(len(components), k, components.ravel(order="F"))),
        _py2java(context, DenseVector(explained)))
    return model._set(k=k)
