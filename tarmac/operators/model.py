"""The arrival-delay model: one-hot categories, numeric inputs, PCA, linear regression.

Everything is a stock ``pyspark.ml`` stage, so a saved model loads in any
Spark installation and scoring is a narrow, row-by-row projection. Only
model-sized state (vocabularies, components, weights, loss history) ever
reaches the driver.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from math import sqrt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCAModel, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.moments import Moments, encoded_moments, equivalent_rows
from tarmac.operators.wide_pca import fit_pca
from tarmac.schema import CATEGORICAL_COLUMNS, LABEL, NUMERIC_FEATURES

PREDICTION = "prediction"
WEIGHT = "weight"


@dataclass(frozen=True)
class DelayModelSpec:
    """Column roles and hyperparameters; defaults follow the original delay model.

    ``reg_param`` 0 makes the fit plain least squares, so ``elastic_net``
    only matters once regularization is switched on.
    """

    categoricals: tuple = CATEGORICAL_COLUMNS
    numerics: tuple = NUMERIC_FEATURES
    label: str = LABEL
    components: int = 75
    use_pca: bool = True
    reg_param: float = 0.0
    elastic_net: float = 0.8
    max_iter: int = 5
    solver: str = "l-bfgs"
    # Up to this width the components come from a dense covariance matrix on the
    # driver; wider inputs get the same ones from repeated passes over category pairs.
    dense_width: int = 1024

    def with_params(self, **kw) -> "DelayModelSpec":
        return replace(self, **kw)


@dataclass
class FeatureFit:
    """Encoders fitted on training rows, and the feature width they produce."""

    kept: list
    labels: list
    width: int
    stages: list = field(default_factory=list)


def model_columns(spec: DelayModelSpec) -> list:
    """Columns a fit or a score reads: categoricals, numerics and the label."""
    return list(dict.fromkeys([*spec.categoricals, *spec.numerics, spec.label]))


def fit_encoders(train: DataFrame, spec: DelayModelSpec) -> FeatureFit:
    """Fit the category vocabularies (one pass), prune constant columns, size the vector.

    A column with fewer than two values in the training rows carries no
    information and would break the encoder, so it is left out.
    """
    labels_all, counted = [], None
    if spec.categoricals:
        counted = StringIndexer(inputCols=list(spec.categoricals),
                                outputCols=[f"{c}_indexed" for c in spec.categoricals],
                                handleInvalid="skip", stringOrderType="frequencyDesc").fit(train)
        labels_all = counted.labelsArray
    kept = [c for c, labels in zip(spec.categoricals, labels_all) if len(labels) > 1]
    labels = [labels for labels in labels_all if len(labels) > 1]
    width = sum(len(x) - 1 for x in labels) + len(spec.numerics)
    stages = []
    if kept and len(kept) == len(spec.categoricals):
        stages.append(counted)
    elif kept:
        # Pruned columns must not take part in skipping unseen values, so the
        # kept columns get indexers of their own with the vocabularies just counted.
        stages += [StringIndexerModel.from_labels(values, inputCol=c, outputCol=f"{c}_indexed",
                                                  handleInvalid="skip")
                   for c, values in zip(kept, labels)]
    if kept:
        stages.append(OneHotEncoder(inputCols=[f"{c}_indexed" for c in kept],
                                    outputCols=[f"{c}_onehot" for c in kept], dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"{c}_onehot" for c in kept] + list(spec.numerics),
                                  outputCol="features"))
    return FeatureFit(kept=kept, labels=labels, width=width, stages=stages)


def components(spec: DelayModelSpec, width: int) -> int:
    return min(spec.components, width)


def fit_moments(spec: DelayModelSpec, fit: FeatureFit, train: DataFrame) -> Moments:
    """What components and regression need to know of ``train``; the caller releases it."""
    indexers = [stage for stage in fit.stages if isinstance(stage, StringIndexerModel)]
    numbers = [*spec.numerics, spec.label]
    rows = PipelineModel(indexers).transform(train).select(*[f"{c}_indexed" for c in fit.kept], *numbers)
    return encoded_moments(rows, [len(x) - 1 for x in fit.labels], numbers, spec.dense_width)


def feature_stages(spec: DelayModelSpec, fit: FeatureFit, train: DataFrame, moments: Moments | None = None) -> list:
    """Encoders, assembler and (optionally) PCA, ready for ``Pipeline.fit`` on ``train``.

    ``moments`` are those of ``train``, if they are known already.
    """
    stages = list(fit.stages)
    if spec.use_pca:
        known = moments or fit_moments(spec, fit, train)
        pca = fit_pca(train.sparkSession, known, components(spec, fit.width))
        if moments is None:
            known.release()
        stages.append(pca.setInputCol("features").setOutputCol("pcaFeatures"))
    return stages


def regression(spec: DelayModelSpec) -> LinearRegression:
    return LinearRegression(
        featuresCol="pcaFeatures" if spec.use_pca else "features", labelCol=spec.label,
        predictionCol=PREDICTION, solver=spec.solver, elasticNetParam=spec.elastic_net,
        regParam=spec.reg_param, maxIter=spec.max_iter)


def _deviation_ratio(points: int, rows: float) -> float:
    """How much larger MLlib takes a standard deviation to be over ``points`` equal weights instead of ``rows`` single rows."""
    return sqrt(points / (points - 1) * (rows - 1) / rows) if rows > 1 else 1.0


def fit_regressions(specs: list[DelayModelSpec], stages: list, moments: Moments, spark: SparkSession,
                    parallelism: int = 1) -> list[LinearRegressionModel]:
    """The regression of each of ``specs`` on the features that ``stages`` make, fitted to the rows of ``moments``."""
    pca = [stage.pc.toArray() for stage in stages if isinstance(stage, PCAModel)]
    points, weight = equivalent_rows(moments, pca[0] if pca else None)
    ratio = _deviation_ratio(len(points), moments.rows)
    features = regression(specs[0]).getFeaturesCol()
    rows = spark.createDataFrame([(Vectors.dense(point[:-1]), float(point[-1]), weight) for point in points],
                                 [features, specs[0].label, WEIGHT]).coalesce(1).persist()

    def fit(spec: DelayModelSpec) -> LinearRegressionModel:
        # The penalty is weighed against a loss in standard deviations.
        penalty = spec.reg_param if spec.solver == "normal" else spec.reg_param / ratio
        fitted = regression(spec.with_params(reg_param=penalty)).setWeightCol(WEIGHT).fit(rows)
        return fitted._set(regParam=spec.reg_param)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(fit, specs))
    finally:
        rows.unpersist()


def fit_delay_model(train: DataFrame, spec: DelayModelSpec = DelayModelSpec()) -> PipelineModel:
    """Fit encoders, PCA and the regression on training rows.

    The caller should persist ``train``: the vocabulary pass and the passes for
    sums read it. The optimizer works on a few points with the same moments.
    """
    fit = fit_encoders(train, spec)
    moments = fit_moments(spec, fit, train)
    try:
        stages = feature_stages(spec, fit, train, moments)
        fitted = fit_regressions([spec], stages, moments, train.sparkSession)
    finally:
        moments.release()
    return PipelineModel(Pipeline(stages=stages).fit(train).stages + fitted)


def regression_stage(model: PipelineModel) -> LinearRegressionModel:
    return model.stages[-1]


def kept_categoricals(model: PipelineModel) -> list:
    """The categorical columns the fitted model encodes, in block order."""
    kept = []
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            kept += (list(stage.getInputCols()) if stage.isSet(stage.inputCols)
                     else [stage.getInputCol()])
    return kept


def save_model(model: PipelineModel, path: str, replace: bool = False) -> str:
    """Write all fitted stages to ``path``.

    With ``replace`` a model already at ``path`` is replaced; otherwise an
    existing folder makes the save fail, so nothing is removed by accident.
    """
    writer = model.write()
    if replace:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, keep=None) -> DataFrame:
    """Predict with ``model``; rows holding a category unseen in training are dropped.

    ``keep`` lists the input columns to return next to ``prediction``
    (default: all input columns).
    """
    keep = list(df.columns) if keep is None else list(keep)
    return model.transform(df).select(*keep, PREDICTION)


def total_iterations(model: PipelineModel) -> int:
    return int(regression_stage(model).summary.totalIterations)


def loss_history(model: PipelineModel) -> list[float]:
    """Loss over the training rows before the first and after each optimizer iteration of a model fitted just now."""
    summary = regression_stage(model).summary
    points, rows = summary.predictions.agg(F.count(F.lit(1)), F.sum(WEIGHT)).first()
    return [float(loss) * _deviation_ratio(points, rows) ** 2 for loss in summary.objectiveHistory]


def model_coefficients(model: PipelineModel, spark) -> DataFrame:
    """``(term, weight)``: the intercept, then one weight per regression input.

    With PCA the inputs are principal components ``pc1``..``pcK``; without it
    they are the assembled feature positions.
    """
    lr = regression_stage(model)
    weights = lr.coefficients.toArray().tolist()
    prefix = "pc" if lr.getFeaturesCol() == "pcaFeatures" else "x"
    rows = [("intercept", float(lr.intercept))]
    rows += [(f"{prefix}{i + 1}", float(w)) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "term string, weight double")


def persist(df: DataFrame) -> DataFrame:
    """Keep an input read by many passes in memory, spilling to disk.

    Lost blocks recompute from lineage. An input with fewer partitions than
    the cluster has cores (a small file) is spread first so that every
    optimizer pass runs in parallel; larger inputs keep their partitioning
    and pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def residuals(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """Label, prediction and residual = label − prediction for each scored row."""
    return predictions.select(
        F.col(label), F.col(PREDICTION),
        (F.col(label) - F.col(PREDICTION)).cast("double").alias("residual"))


def unseen_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``unseen``: the columns whose value the model's training rows didn't hold, in the model's order.

    The model skips rows that have any. The fitted vocabularies themselves tell, so nothing is joined.
    """
    indexers = [stage.copy().setHandleInvalid("keep") for stage in model.stages if isinstance(stage, StringIndexerModel)]
    found = []
    for stage in indexers:
        outputs = stage.getOutputCols() if stage.isSet(stage.inputCols) else [stage.getOutputCol()]
        # A value that isn't in the vocabulary gets the number behind its last one.
        found += [(output, len(labels)) for output, labels in zip(outputs, stage.labelsArray, strict=True)]
    unseen = [F.when(F.col(output) == size, F.lit(column))
              for column, (output, size) in zip(kept_categoricals(model), found, strict=True)]
    flagged = PipelineModel(indexers).transform(rows)
    return flagged.select(*rows.columns, F.array_compact(F.array(*unseen).cast("array<string>")).alias("unseen"))


def column_roles(model: PipelineModel) -> list[tuple[str, int, str]]:
    """``(role, position, column)`` for the label, inputs, feature vector and prediction of a fitted or loaded model."""
    regression = regression_stage(model)
    encoded = {f"{c}_onehot" for c in kept_categoricals(model)}
    (assembler,) = (stage for stage in model.stages if isinstance(stage, VectorAssembler))
    roles = {"label": [regression.getLabelCol()], "categorical": kept_categoricals(model),
             "numeric": [c for c in assembler.getInputCols() if c not in encoded],
             "features": [regression.getFeaturesCol()], "prediction": [regression.getPredictionCol()]}
    return [(role, place, c) for role, columns in roles.items() for place, c in enumerate(columns, 1)]


def input_weights(model: PipelineModel) -> list[tuple[str, str | None, float]]:
    """``(column, value, weight)``: what the intercept, each category and each unit of a number add to a prediction.

    The weights of the components, multiplied by the components, are those of the assembled
    inputs. The last category of a column is encoded as all zeros and adds nothing.
    """
    regression = regression_stage(model)
    weights = regression.coefficients.toArray()
    for stage in model.stages:
        if isinstance(stage, PCAModel):
            weights = stage.pc.toArray() @ weights
    labels = [values for stage in model.stages if isinstance(stage, StringIndexerModel) for values in stage.labelsArray]
    terms = [("intercept", None, float(regression.intercept))]
    at = 0
    for column, values in zip(kept_categoricals(model), labels, strict=True):
        terms += [(column, value, float(weight)) for value, weight in
                  zip(values, [*weights[at:at + len(values) - 1], 0.0], strict=True)]
        at += len(values) - 1
    numerics = [column for role, _, column in column_roles(model) if role == "numeric"]
    return terms + [(column, None, float(weight)) for column, weight in zip(numerics, weights[at:], strict=True)]
