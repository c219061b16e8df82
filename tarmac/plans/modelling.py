"""Modelling queries: splits, vocabularies, features, the delay model and its tuning.

Queries that train write the model and their reports below a fresh folder
of the session's shared work root (``spark.checkpoint.dir``).
"""

import os

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import features as feat
from tarmac.operators import model as mdl
from tarmac.operators import training as trn
from tarmac.operators.cleaning import model_ready, prepare_flights
from tarmac.operators.correlation import label_correlation as correlate, strongest
from tarmac.operators.metrics import error_by, evaluation_report as evaluate
from tarmac.plans.sql_text import MODEL_READY, int_text, with_prepared
from tarmac.schema import (
    CALENDAR_CANDIDATES, CATEGORICAL_COLUMNS, LABEL, NUMERIC_CANDIDATES, NUMERIC_FEATURES,
    PREPARED_COLUMNS)
from tarmac.plans.model_store import delay_model, train_and_register
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_flights, read_recent_flights


def _ready(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ready(prepare_flights(read_flights(spark, data_dir)).prepared)


def train_test_split(spark, data_dir):
    """Model-ready flights with ``split`` = train or test (80/20, seed 42, by row hash)."""
    return trn.split_flights(read_flights(spark, data_dir), seed=42)


def _vocab_sql() -> str:
    pairs = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM ready"
        for c in CATEGORICAL_COLUMNS)
    return (f"WITH ready AS ({MODEL_READY}), counts AS (SELECT column_name, value, count(*) AS count "
            f"FROM ({pairs}) AS p GROUP BY column_name, value) "
            "SELECT column_name, value, count, CAST(row_number() OVER (PARTITION BY column_name "
            "ORDER BY count DESC, value ASC) - 1 AS INTEGER) AS index FROM counts")


STRING_INDEX_SQL = _vocab_sql()


def string_index(spark, data_dir):
    """Vocabulary of each categorical model column, numbered by falling frequency."""
    return feat.string_index(_ready(spark, data_dir))


ONE_HOT_ENCODE_SQL = (
    f"WITH v AS ({STRING_INDEX_SQL}), w AS (SELECT *, CAST(count(*) OVER (PARTITION BY column_name) "
    "- 1 AS INTEGER) AS block_width FROM v) SELECT column_name, value, "
    "CASE WHEN index < block_width THEN index END AS slot, block_width FROM w")


def one_hot_encode(spark, data_dir):
    """One-hot slot of each category; the least frequent value of a column has none."""
    return feat.one_hot_slots(string_index(spark, data_dir))


PRUNE_CONSTANT_CATEGORICALS_SQL = (
    f"WITH ready AS ({MODEL_READY}), k AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS ord, "
                         f"count(DISTINCT {c}) >= 2 AS kept FROM ready"
                         for i, c in enumerate(CATEGORICAL_COLUMNS))
    + ") SELECT column_name, kept, CASE WHEN kept THEN CAST(sum(CASE WHEN kept THEN 1 ELSE 0 END) "
    "OVER (ORDER BY ord) AS INTEGER) END AS position FROM k")


def prune_constant_categoricals(spark, data_dir):
    """Which categorical columns hold at least two values, and their feature order."""
    return feat.prune_constant_categoricals(_ready(spark, data_dir))


def _layout_sql() -> str:
    order = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL_COLUMNS))
    numerics = ", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC_FEATURES))
    return (
        f"WITH v AS ({STRING_INDEX_SQL}), w AS (SELECT column_name, count(*) - 1 AS width, "
        f"CASE column_name {order} END AS ord FROM v GROUP BY column_name HAVING count(*) >= 2), "
        "o AS (SELECT column_name, width, coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN "
        "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM w), "
        "total AS (SELECT coalesce(sum(width), 0) AS t FROM w) "
        "SELECT CAST(o.off + v.index AS INTEGER) AS position, v.column_name AS source_column, "
        "v.value FROM v JOIN o USING (column_name) WHERE v.index < o.width UNION ALL "
        "SELECT CAST(total.t + n.i AS INTEGER), n.name, CAST(NULL AS VARCHAR) FROM total, "
        f"(VALUES {numerics}) AS n(i, name)")


ASSEMBLE_FEATURES_SQL = _layout_sql()


def assemble_features(spark, data_dir):
    """Source column and category of every feature-vector position."""
    return feat.feature_layout(string_index(spark, data_dir), CATEGORICAL_COLUMNS, NUMERIC_FEATURES)


def pca_project(spark, data_dir, spec: mdl.DelayModelSpec = mdl.DelayModelSpec()):
    """Share of variance kept by each principal component of the assembled vectors."""
    ready = mdl.persist(_ready(spark, data_dir).select(*mdl.model_columns(spec)))
    try:
        fit = mdl.fit_encoders(ready, spec)
        pca = Pipeline(stages=mdl.feature_stages(spec, fit, ready)).fit(ready).stages[-1]
        shares = [float(v) for v in pca.explainedVariance.toArray()]
    finally:
        ready.unpersist()
    return spark.createDataFrame(list(enumerate(shares, start=1)),
                                 "component int, explained_variance double")


_CORR_COLUMNS = NUMERIC_CANDIDATES + CALENDAR_CANDIDATES


def _correlation_sql(columns) -> str:
    parts = []
    for c in columns:
        x = f"CAST({int_text(c)} AS DOUBLE)" if c in CALENDAR_CANDIDATES else f"CAST({c} AS DOUBLE)"
        y = "CAST(ArrDelay AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * "
            f"regr_syy({y}, {x})), 0) AS r, CAST(regr_count({y}, {x}) AS BIGINT) AS pairs FROM ready")
    return f"WITH ready AS ({MODEL_READY}) " + " UNION ALL ".join(parts)


LABEL_CORRELATION_SQL = _correlation_sql(_CORR_COLUMNS)

SELECT_NUMERIC_FEATURES_SQL = (
    f"SELECT CAST(rank AS INTEGER) AS rank, column_name, r FROM (SELECT column_name, r, "
    f"row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name) AS rank FROM "
    f"({_correlation_sql(NUMERIC_CANDIDATES)}) AS c) AS t WHERE rank <= 3")


def label_correlation(spark, data_dir):
    """Pearson correlation of arrival delay with each candidate column."""
    return correlate(_ready(spark, data_dir), _CORR_COLUMNS, LABEL,
                     integer_text_columns=CALENDAR_CANDIDATES)


def select_numeric_features(spark, data_dir, k: int = 3):
    """The three candidates most correlated with arrival delay."""
    return strongest(correlate(_ready(spark, data_dir), NUMERIC_CANDIDATES, LABEL), k)


RMSE_SQL = with_prepared(
    "SELECT sqrt(avg((DepDelay - ArrDelay) * (DepDelay - ArrDelay))) AS rmse FROM prepared "
    "WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL")

EVALUATION_REPORT_SQL = with_prepared(
    "SELECT count(*) AS pairs, sqrt(avg((DepDelay - ArrDelay) * (DepDelay - ArrDelay))) AS rmse, "
    "1 - avg((DepDelay - ArrDelay) * (DepDelay - ArrDelay)) / NULLIF(var_pop(ArrDelay), 0) AS r2 "
    "FROM prepared WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL")


def rmse(spark, data_dir):
    """RMSE of departure delay taken as a prediction of arrival delay."""
    return evaluate(prepare_flights(read_flights(spark, data_dir)).prepared,
                    LABEL, "DepDelay").select("rmse")


def evaluation_report(spark, data_dir):
    """Pairs, RMSE and R² of departure delay taken as a prediction of arrival delay."""
    return evaluate(prepare_flights(read_flights(spark, data_dir)).prepared, LABEL, "DepDelay")


def _least_squares_sql() -> str:
    """Weights by Cramer's rule on the 3x3 covariance system; intercept through the means."""
    x = ["DepTime", "DepDelay", "TaxiOut"]
    cov = {(i, j): f"covar_pop({x[i]}, {x[j]})" for i in range(3) for j in range(3)}
    rhs = [f"covar_pop({c}, ArrDelay)" for c in x]

    def det(m):
        return (f"(({m[0][0]}) * (({m[1][1]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][1]})) - "
                f"({m[0][1]}) * (({m[1][0]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][0]})) + "
                f"({m[0][2]}) * (({m[1][0]}) * ({m[2][1]}) - ({m[1][1]}) * ({m[2][0]})))")
    a = [[cov[(i, j)] for j in range(3)] for i in range(3)]
    weights = []
    for k in range(3):
        m = [[rhs[i] if j == k else a[i][j] for j in range(3)] for i in range(3)]
        weights.append(f"{det(m)} / {det(a)}")
    sel = ", ".join(f"{w} AS w{k}" for k, w in enumerate(weights))
    means = ", ".join(f"avg({c}) AS m{k}" for k, c in enumerate(x))
    return (f"WITH ready AS ({MODEL_READY}), s AS (SELECT {sel}, {means}, avg(ArrDelay) AS my "
            "FROM ready) SELECT 'intercept' AS term, my - w0 * m0 - w1 * m1 - w2 * m2 AS weight "
            "FROM s UNION ALL SELECT 'DepTime', w0 FROM s UNION ALL SELECT 'DepDelay', w1 FROM s "
            "UNION ALL SELECT 'TaxiOut', w2 FROM s")


LINEAR_REGRESSION_SQL = _least_squares_sql()


def linear_regression(spark, data_dir):
    """Least-squares weights of arrival delay on the three numeric inputs, no PCA."""
    spec = mdl.DelayModelSpec(categoricals=(), use_pca=False, solver="normal")
    ready = mdl.persist(_ready(spark, data_dir).select(*mdl.model_columns(spec)))
    try:
        model = mdl.fit_delay_model(ready, spec)
    finally:
        ready.unpersist()
    lr = mdl.regression_stage(model)
    rows = [("intercept", float(lr.intercept))]
    rows += [(c, float(w)) for c, w in zip(spec.numerics, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def _train(spark, data_dir) -> trn.TrainResult:
    return delay_model(spark, data_dir)


def train_delay_model(spark, data_dir):
    """Train, save and evaluate the delay model; one row per split.

    Later queries and applications load this model for the same table.
    """
    return train_and_register(spark, data_dir).report


def _training_rows(spark, data_dir):
    data = trn.split_flights(read_flights(spark, data_dir))
    return data.filter(F.col(trn.SPLIT) == "train")


def training_history(spark, data_dir):
    """Loss after each optimizer iteration of the delay model, kept from its fit."""
    history = _train(spark, data_dir).history
    return spark.createDataFrame(list(enumerate(history)), "iteration int, objective double")


def model_coefficients(spark, data_dir):
    """Intercept and per-component weights of the delay model."""
    return mdl.model_coefficients(_train(spark, data_dir).model, spark)


def training_residuals(spark, data_dir):
    """Label, prediction and residual of the delay model on each training row."""
    fitted = _train(spark, data_dir)
    return mdl.residuals(fitted.model.transform(_training_rows(spark, data_dir)))


def residual_range(spark, data_dir):
    """Smallest and largest training residual."""
    return training_residuals(spark, data_dir).agg(
        F.min("residual").alias("min_residual"), F.max("residual").alias("max_residual"))


def training_metrics(spark, data_dir):
    """In-sample rows, RMSE, R² and optimizer iterations of the delay model, measured at its fit."""
    fitted = _train(spark, data_dir)
    return fitted.report.filter(F.col(trn.SPLIT) == "train").select(
        F.col("scored").alias("rows"), "rmse", "r2",
        F.lit(fitted.iterations).cast("int").alias("iterations"))


def save_and_reload_model(spark, data_dir):
    """Predictions on test rows from the fitted model and from its saved copy, side by side.

    The fitted model is written to a new folder and read back by a separate
    loader.
    """
    fitted = _train(spark, data_dir)
    folder = os.path.join(new_work_dir(spark, "saved-delay-model"), "model")
    mdl.save_model(fitted.model, folder)
    reloaded = mdl.load_model(folder)
    test = trn.split_flights(read_flights(spark, data_dir)).filter(F.col(trn.SPLIT) == "test")
    first = fitted.model.transform(test).select(
        *PREPARED_COLUMNS, F.col(mdl.PREDICTION).alias("prediction_fitted"))
    return reloaded.transform(first).select(LABEL, mdl.PREDICTION, "prediction_fitted")


def score_recent_flights(spark, data_dir):
    """Train on history, reload the saved model and score the feed's labelled records.

    The predictions are written with a report of rows, dropped rows, RMSE and R² beside them.
    """
    fitted = _train(spark, data_dir)
    model = mdl.load_model(fitted.model_dir)
    return trn.score_feed(read_recent_flights(spark, data_dir), model,
                          new_work_dir(spark, "scored-flights")).predictions


def score_error_by_carrier(spark, data_dir):
    """Scored feed rows, RMSE and mean signed error per carrier."""
    return error_by(score_recent_flights(spark, data_dir), ["UniqueCarrier"], LABEL,
                    mdl.PREDICTION)


def predict_departed_flights(spark, data_dir):
    """Predict arrival delay of feed records still in the air (label missing)."""
    fitted = _train(spark, data_dir)
    model = mdl.load_model(fitted.model_dir)
    rows = trn.prepare_feed(read_recent_flights(spark, data_dir), with_label=False)
    return mdl.score(model, rows)


def skip_unseen_categories(spark, data_dir):
    """Feed records that the saved delay model cannot score, with the columns whose value it never saw."""
    model = mdl.load_model(_train(spark, data_dir).model_dir)
    rows = trn.prepare_feed(read_recent_flights(spark, data_dir))
    return mdl.unseen_categories(model, rows).filter(F.size("unseen") > 0)


def _tune(spark, data_dir, refit: bool = True) -> trn.TuneResult:
    return trn.tune(read_flights(spark, data_dir), new_work_dir(spark, "delay-model-tuning"),
                    refit=refit)


def grid_search(spark, data_dir):
    """Mean 3-fold cross-validated RMSE of every regularization candidate."""
    return _tune(spark, data_dir, refit=False).grid


def cross_validate(spark, data_dir):
    """The candidate with the lowest mean RMSE (ties: smaller mixing, then regularization)."""
    grid = grid_search(spark, data_dir)
    best = grid.orderBy(F.col("mean_rmse").asc(), F.col("elastic_net").asc(),
                        F.col("reg_param").asc()).limit(1)
    return best


def tune_delay_model(spark, data_dir):
    """Cross-validate the regularization grid, refit the winner, report train and test."""
    return _tune(spark, data_dir).report
