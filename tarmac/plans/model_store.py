"""The saved delay model of a table, shared by queries and applications.

``train_delay_model`` fits and saves the model of a table; every other query
that needs it (scoring, residuals, coefficients, history, streaming) loads
that model instead of training again, in the same application or a later
one. Models live below the shared work folder, in a folder named by the table,
the model settings and the split seed. A new model is written beside the
earlier ones and then entered in the folder's list of fits, so readers see
either the old or the new one, and a stop in between leaves the old one in use.
A table is trained for only when no model of its present files is listed.
"""

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import model as mdl
from tarmac.operators import training as trn
from tarmac.session import work_root
from tarmac.sources.tables import FLIGHTS, read_flights, table_path

FIT = ("saved_at double, files long, state long, folder string, iterations int, history array<double>, "
       "kept array<string>")
# Fits that this application made or loaded, by the folder of their model.
_LOADED: dict[str, trn.TrainResult] = {}


def _folder(spark: SparkSession, data_dir: str, spec: mdl.DelayModelSpec, seed: int) -> str:
    table = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    name = hashlib.sha256(repr((table, spec, seed)).encode()).hexdigest()[:32]
    return os.path.join(work_root(spark), "delay-models", name)


def _files_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever a file of the flights is added, removed or rewritten; reads no contents."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, FLIGHTS))
    return tuple(files.agg(F.count(F.lit(1)), F.coalesce(
        F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.lit(0))).first())


def train_and_register(spark: SparkSession, data_dir: str, spec: mdl.DelayModelSpec = mdl.DelayModelSpec(),
                       seed: int = 42, flights: DataFrame | None = None) -> trn.TrainResult:
    """Fit and save the delay model of ``data_dir``'s flights; from now on it is the table's model.

    ``flights`` may be the prepared table made from them.
    """
    state, folder = _files_state(spark, data_dir), _folder(spark, data_dir, spec, seed)
    fitted = trn.train(read_flights(spark, data_dir) if flights is None else flights,
                       os.path.join(folder, f"fit-{uuid.uuid4().hex}"), spec, seed)
    row = (time.time(), *state, os.path.dirname(fitted.model_dir), fitted.iterations, fitted.history, fitted.kept)
    spark.createDataFrame([row], FIT).coalesce(1).write.mode("append").parquet(os.path.join(folder, "fits"))
    _LOADED[fitted.model_dir] = fitted
    return fitted


def delay_model(spark: SparkSession, data_dir: str, spec: mdl.DelayModelSpec = mdl.DelayModelSpec(),
                seed: int = 42) -> trn.TrainResult:
    """The saved delay model of ``data_dir``'s flights, trained first if there is none of their present files."""
    files, state = _files_state(spark, data_dir)
    try:
        fits = spark.read.schema(FIT).parquet(os.path.join(_folder(spark, data_dir, spec, seed), "fits"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return train_and_register(spark, data_dir, spec, seed)
    fit = fits.orderBy(F.desc("saved_at")).first()
    if fit is None or (fit.files, fit.state) != (files, state):
        return train_and_register(spark, data_dir, spec, seed)
    model_dir = os.path.join(fit.folder, "model")
    if model_dir not in _LOADED:
        _LOADED[model_dir] = trn.TrainResult(
            model=mdl.load_model(model_dir), model_dir=model_dir, iterations=fit.iterations, history=list(fit.history),
            kept=list(fit.kept), report=spark.read.parquet(os.path.join(fit.folder, "report")))
    return _LOADED[model_dir]
