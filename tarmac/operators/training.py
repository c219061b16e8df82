"""Training, scoring and tuning jobs of the delay model.

A job persists the narrow rows it reads repeatedly, fits, writes its small
reports as tables below a work folder, and releases what it persisted.
Per-row outputs stay lazy projections of the fitted model over the source.
"""

import os
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.operators.cleaning import (
    all_not_null, evaluate_once, is_prepared, model_ready, prepare_flights)
from tarmac.operators.metrics import evaluation_report
from tarmac.operators.model import (
    PREDICTION, DelayModelSpec, feature_stages, fit_delay_model, fit_encoders, fit_moments, fit_regressions,
    kept_categoricals, loss_history, model_columns, persist, save_model, score, total_iterations)
from tarmac.operators.split import assign_fold, assign_split
from tarmac.schema import FEED_TIMESTAMP, LABEL, PREPARED_COLUMNS

SPLIT = "split"
FOLD = "fold"

# Regularization candidates of the tuning grid: (elastic-net mixing, regularization).
GRID = tuple((en, reg) for en in (0.4, 0.6, 0.8) for reg in (0.1, 0.01))


def split_flights(flights: DataFrame, seed: int = 42, weights=(0.8, 0.2)) -> DataFrame:
    """Model-ready prepared flights (no NULL in the 19 columns) with their ``split``.

    ``flights`` are raw records or the prepared table made from them.
    """
    ready = model_ready(flights if is_prepared(flights) else prepare_flights(flights).prepared)
    return assign_split(ready, weights=weights, seed=seed, columns=list(PREPARED_COLUMNS))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the written table.

    Reading back cuts the lineage: later use does not recompute the job. An
    existing folder is never replaced; the write fails instead.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def coverage_report(inputs: DataFrame, predictions: DataFrame, keys=(), label: str = LABEL,
                    count_name: str = "rows") -> DataFrame:
    """Per group of ``keys``: input rows, ``scored`` rows, and RMSE and R² over the scored ones.

    Inputs and predictions are stacked and aggregated once, so the two
    counts need no join.
    """
    keys = list(keys)
    y = F.col(label).cast("double")
    stacked = inputs.select(*keys, F.lit(1).alias("_input"), F.lit(None).cast("double").alias("_y"),
                            F.lit(None).cast("double").alias("_p")).unionByName(
        predictions.filter(F.col(label).isNotNull() & F.col(PREDICTION).isNotNull()).select(
            *keys, F.lit(0).alias("_input"), y.alias("_y"),
            F.col(PREDICTION).cast("double").alias("_p")))
    mse = F.avg((F.col("_p") - F.col("_y")) ** 2)
    return stacked.groupBy(*keys).agg(
        F.sum("_input").cast("bigint").alias(count_name),
        F.count("_p").alias("scored"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop("_y"))).alias("r2"))


def split_report(model: PipelineModel, data: DataFrame, label: str = LABEL) -> DataFrame:
    """Per split: model-ready ``rows``, ``scored`` rows (unseen categories drop out), RMSE, R²."""
    return coverage_report(data, model.transform(data), [SPLIT], label)


@dataclass
class TrainResult:
    """A fitted delay model and what its job reported."""

    model: PipelineModel
    model_dir: str
    report: DataFrame
    iterations: int
    history: list = field(default_factory=list)
    kept: list = field(default_factory=list)


def _fit_and_report(data: DataFrame, work_dir: str, spec: DelayModelSpec) -> TrainResult:
    """Fit on the ``train`` rows of persisted ``data``, save, and report both splits."""
    model = fit_delay_model(data.filter(F.col(SPLIT) == "train"), spec)
    model_dir = save_model(model, os.path.join(work_dir, "model"))
    report = write_table(split_report(model, data, spec.label), os.path.join(work_dir, "report"))
    return TrainResult(model=model, model_dir=model_dir, report=report,
                       iterations=total_iterations(model),
                       history=loss_history(model),
                       kept=kept_categoricals(model))


def train(flights: DataFrame, work_dir: str, spec: DelayModelSpec = DelayModelSpec(),
          seed: int = 42) -> TrainResult:
    """Split, fit on the training rows, save the model and report accuracy per split.

    ``flights`` are raw records or a prepared table. Writes ``<work_dir>/model``
    and ``<work_dir>/report`` (new folders). Only the columns the model reads are persisted.
    """
    data = persist(split_flights(flights, seed).select(*model_columns(spec), SPLIT))
    try:
        return _fit_and_report(data, work_dir, spec)
    finally:
        data.unpersist()


def prepare_feed(raw_feed: DataFrame, with_label: bool = True) -> DataFrame:
    """Feed records prepared like historical ones; ``received_at`` passes through if present.

    With ``with_label`` the label must be present, as for evaluation; without
    it, only rows still lacking a label are kept, for predicting flights
    that are in the air.
    """
    received = [FEED_TIMESTAMP] if FEED_TIMESTAMP in raw_feed.columns else []
    if with_label:
        prepared = prepare_flights(raw_feed, passthrough=received).prepared
        return evaluate_once(prepared).filter(all_not_null([*PREPARED_COLUMNS, *received]))
    prepared = evaluate_once(prepare_flights(raw_feed, passthrough=received,
                                             null_check_exclude=(LABEL,)).prepared)
    others = [c for c in PREPARED_COLUMNS if c != LABEL] + received
    return prepared.filter(F.col(LABEL).isNull() & all_not_null(others))


@dataclass
class ScoreResult:
    predictions: DataFrame
    report: DataFrame


def score_feed(raw_feed: DataFrame, model: PipelineModel, work_dir: str,
               label: str = LABEL) -> ScoreResult:
    """Score feed records; rows with unseen categories are dropped and counted.

    Writes ``<work_dir>/predictions`` and ``<work_dir>/report`` (new folders).
    The report has one row: input ``rows``, ``scored`` rows, ``dropped``, RMSE
    and R² over the scored rows. The input is counted while it is scored, and
    the errors come from the written predictions, so the feed is read once.
    """
    counted = Observation()
    rows = prepare_feed(raw_feed).observe(counted, F.count(F.lit(1)).alias("rows"))
    predictions = write_table(score(model, rows), os.path.join(work_dir, "predictions"))
    report = evaluation_report(predictions, label, PREDICTION).withColumn(
        "rows", F.lit(counted.get["rows"]).cast("bigint")).select(
        "rows", F.col("pairs").alias("scored"), (F.col("rows") - F.col("pairs")).alias("dropped"),
        "rmse", "r2")
    return ScoreResult(predictions, write_table(report, os.path.join(work_dir, "report")))


@dataclass
class TuneResult:
    grid: DataFrame
    winner: tuple
    train: TrainResult
    report: DataFrame


def _fold_rmse(train_rows: DataFrame, spec: DelayModelSpec, grid, fold: int,
               parallelism: int) -> list:
    """Validation RMSE of every candidate on one fold.

    Encoders, PCA and the rows' moments do not depend on the regularization, so
    they are found once per fold and shared by all candidates; the result equals
    refitting the whole pipeline per candidate.
    """
    fit_rows = train_rows.filter(F.col(FOLD) != fold)
    encoders = fit_encoders(fit_rows, spec)
    moments = fit_moments(spec, encoders, fit_rows)
    try:
        stages = feature_stages(spec, encoders, fit_rows, moments)
        models = fit_regressions([spec.with_params(elastic_net=en, reg_param=reg) for en, reg in grid],
                                 stages, moments, train_rows.sparkSession, parallelism)
    finally:
        moments.release()
    scored = Pipeline(stages=stages).fit(fit_rows).transform(train_rows.filter(F.col(FOLD) == fold))
    for i, m in enumerate(models):
        scored = m.setPredictionCol(f"p{i}").transform(scored)
    y = F.col(spec.label).cast("double")
    errors = scored.agg(*[F.sqrt(F.avg((F.col(f"p{i}") - y) ** 2)).alias(f"e{i}")
                          for i in range(len(models))]).first()
    return [errors[f"e{i}"] for i in range(len(models))]


def tune(raw: DataFrame, work_dir: str, spec: DelayModelSpec = DelayModelSpec(), grid=GRID,
         folds: int = 3, seed: int = 42, parallelism: int = 3, refit: bool = True) -> TuneResult:
    """Cross-validate ``grid`` on the training rows, refit the winner, report both splits.

    Folds hash each row's values, so they are disjoint, cover the training
    rows and ignore partitioning. The winner has the lowest mean RMSE, ties
    to the smaller elastic-net mixing, then the smaller regularization.
    ``parallelism`` candidates of a fold are fitted concurrently. ``raw`` may also be a prepared table. Without ``refit`` only the grid is scored.
    """
    data = persist(assign_fold(split_flights(raw, seed), folds, seed,
                               columns=list(PREPARED_COLUMNS))
                   .select(*model_columns(spec), SPLIT, FOLD))
    try:
        train_rows = data.filter(F.col(SPLIT) == "train")
        per_fold = [_fold_rmse(train_rows, spec, grid, fold, parallelism) for fold in range(folds)]
        means = [sum(fold[i] for fold in per_fold) / folds for i in range(len(grid))]
        spark = raw.sparkSession
        grid_df = write_table(spark.createDataFrame(
            [(float(en), float(reg), float(m)) for (en, reg), m in zip(grid, means)],
            "elastic_net double, reg_param double, mean_rmse double"),
            os.path.join(work_dir, "grid"))
        best = min(range(len(grid)), key=lambda i: (means[i], grid[i][0], grid[i][1]))
        en, reg = grid[best]
        fitted = report = None
        if refit:
            fitted = _fit_and_report(data, os.path.join(work_dir, "winner"),
                                     spec.with_params(elastic_net=en, reg_param=reg))
            report = fitted.report.select("*", F.lit(float(en)).alias("elastic_net"),
                                          F.lit(float(reg)).alias("reg_param"))
    finally:
        data.unpersist()
    return TuneResult(grid=grid_df, winner=(en, reg, means[best]), train=fitted, report=report)
