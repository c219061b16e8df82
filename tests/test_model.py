"""The delay model: splits, vocabularies, metrics, fitting, saving and scoring."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tarmac.operators import features as feat
from tarmac.operators import model as mdl
from tarmac.operators import training as trn
from tarmac.operators.cleaning import model_ready, prepare_flights
from tarmac.operators.metrics import evaluation_report
from tarmac.operators.split import assign_split
from tarmac.schema import LEAKAGE_COLUMNS, PREPARED_COLUMNS
from tarmac.sources.tables import read_flights, read_recent_flights


@pytest.fixture(scope="module")
def ready(spark, sf001):
    return model_ready(prepare_flights(read_flights(spark, sf001)).prepared)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return trn.train(read_flights(spark, sf001), tempfile.mkdtemp(prefix="model-"))


def test_split_is_repeatable_and_partition_free(spark, sf001, ready):
    a = trn.split_flights(read_flights(spark, sf001))
    one = {tuple(r) for r in a.collect()}
    shuffled = assign_split(ready.repartition(7).orderBy(F.rand(3)), seed=42,
                            columns=list(PREPARED_COLUMNS))
    assert one == {tuple(r) for r in shuffled.collect()}
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(counts.values()) == ready.count()
    assert abs(counts["train"] / sum(counts.values()) - 0.8) < 0.03


def test_identical_rows_share_a_split(spark, ready):
    row = ready.limit(1)
    twice = assign_split(row.unionAll(row), seed=42, columns=list(PREPARED_COLUMNS))
    assert twice.select("split").distinct().count() == 1


def test_string_index_matches_mllib(ready):
    from pyspark.ml.feature import StringIndexer
    cols = ["Year", "Dest", "Origin", "RushHour", "TypeDAY"]
    labels = StringIndexer(inputCols=cols, outputCols=[c + "_i" for c in cols],
                           stringOrderType="frequencyDesc").fit(ready).labelsArray
    vocab = feat.string_index(ready, cols)
    for c, values in zip(cols, labels):
        got = [r.value for r in vocab.filter(F.col("column_name") == c).orderBy("index").collect()]
        assert got == list(values)


def test_one_hot_small_case(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "x string")
    slots = {r.value: (r.slot, r.block_width) for r in
             feat.one_hot_slots(feat.string_index(df, ["x"])).collect()}
    assert slots == {"b": (0, 2), "a": (1, 2), "c": (None, 2)}
    spec = mdl.DelayModelSpec(categoricals=("x",), numerics=(), use_pca=False)
    fit = mdl.fit_encoders(df, spec)
    model = Pipeline(stages=fit.stages).fit(df)
    probe = spark.createDataFrame([("a",), ("z",), (None,), ("c",)], "x string")
    got = {r.x: r.features.toArray().tolist() for r in model.transform(probe).collect()}
    assert got == {"a": [0.0, 1.0], "c": [0.0, 0.0]}


def test_constant_column_is_pruned(spark, ready):
    one_year = ready.filter(F.col("Year") == 2007)
    kept = {r.column_name: r.kept for r in feat.prune_constant_categoricals(one_year).collect()}
    assert kept["Year"] is False and kept["Dest"] is True
    fit = mdl.fit_encoders(one_year, mdl.DelayModelSpec())
    assert "Year" not in fit.kept
    model = mdl.fit_delay_model(one_year, mdl.DelayModelSpec())
    assert mdl.kept_categoricals(model) == ["Dest", "Origin", "RushHour", "TypeDAY"]
    other_year = ready.filter(F.col("Year") != 2007)
    scored = model.transform(other_year).count()
    assert 0 < scored <= other_year.count()


def test_metrics_example_and_evaluator(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, p double")
    row = evaluation_report(df, "y", "p").first()
    assert row.pairs == 3 and row.rmse == pytest.approx(0.577350, abs=1e-6)
    assert row.r2 == pytest.approx(0.5)
    for metric in ("rmse", "r2"):
        ev = RegressionEvaluator(labelCol="y", predictionCol="p", metricName=metric)
        assert getattr(row, metric) == pytest.approx(ev.evaluate(df))
    empty = evaluation_report(df.filter("y > 10"), "y", "p").first()
    assert empty.pairs == 0 and empty.rmse is None and empty.r2 is None
    flat = evaluation_report(spark.createDataFrame([(1.0, 2.0)] * 3, "y double, p double"), "y", "p")
    assert flat.first().r2 is None


def test_least_squares_matches_numpy(ready):
    spec = mdl.DelayModelSpec(categoricals=(), use_pca=False, solver="normal")
    model = mdl.fit_delay_model(ready, spec)
    lr = mdl.regression_stage(model)
    pdf = ready.select("DepTime", "DepDelay", "TaxiOut", "ArrDelay").toPandas().astype(float)
    x = np.column_stack([np.ones(len(pdf)), pdf[["DepTime", "DepDelay", "TaxiOut"]].values])
    want, *_ = np.linalg.lstsq(x, pdf["ArrDelay"].values, rcond=None)
    assert lr.intercept == pytest.approx(want[0], rel=1e-6, abs=1e-6)
    assert lr.coefficients.toArray() == pytest.approx(want[1:], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("penalty", [{}, {"reg_param": 0.1, "elastic_net": 0.4}])
def test_fit_equals_the_one_on_all_feature_vectors(ready, monkeypatch, penalty):
    spec = mdl.DelayModelSpec(components=20).with_params(**penalty)
    fitted_rows, fit = [], LinearRegression.fit
    monkeypatch.setattr(LinearRegression, "fit", lambda self, rows: fitted_rows.append(rows.count()) or fit(self, rows))
    model = mdl.fit_delay_model(ready, spec)
    # The optimizer reads a few points, however many flights there are.
    assert fitted_rows == [2 * (20 + 1)]
    monkeypatch.undo()
    stages = mdl.fit_encoders(ready, spec).stages
    pca = PCA(k=20, inputCol="features", outputCol="pcaFeatures")
    plain = Pipeline(stages=[*stages, pca, mdl.regression(spec)]).fit(ready)
    assert mdl.loss_history(model) == pytest.approx(list(plain.stages[-1].summary.objectiveHistory), rel=1e-6)
    both = plain.transform(model.transform(ready).withColumnRenamed("prediction", "p").select(*ready.columns, "p"))
    assert both.agg(F.max(F.abs(F.col("p") - F.col("prediction")))).first()[0] < 1e-4


def test_pca_explained_variance_matches_numpy(spark, ready):
    spec = mdl.DelayModelSpec()
    fit = mdl.fit_encoders(ready, spec)
    model = Pipeline(stages=mdl.feature_stages(spec, fit, ready)).fit(ready)
    shares = model.stages[-1].explainedVariance.toArray()
    vectors = np.array([r.features.toArray() for r in model.transform(ready).select(
        "features").collect()])
    eig = np.sort(np.linalg.eigvalsh(np.cov(vectors, rowvar=False)))[::-1]
    assert len(shares) == min(75, fit.width)
    assert shares == pytest.approx(eig[:len(shares)] / eig.sum(), abs=1e-9)
    assert all(a >= b - 1e-15 for a, b in zip(shares, shares[1:]))


def test_training_laws(spark, fitted):
    report = {r.split: r for r in fitted.report.collect()}
    assert report["train"].rows == report["train"].scored
    assert report["test"].scored <= report["test"].rows
    history = fitted.history
    assert 1 <= len(history) <= 6 and fitted.iterations <= 5
    assert all(b <= a + 1e-12 for a, b in zip(history, history[1:]))
    assert not set(LEAKAGE_COLUMNS) & set(mdl.model_columns(mdl.DelayModelSpec()))
    assembler = [s for s in fitted.model.stages if s.__class__.__name__ == "VectorAssembler"][0]
    assert assembler.getInputCols()[-3:] == ["DepTime", "DepDelay", "TaxiOut"]


def test_reloaded_model_predicts_the_same(spark, sf001, fitted):
    reloaded = mdl.load_model(fitted.model_dir)
    test = trn.split_flights(read_flights(spark, sf001)).filter("split = 'test'")
    a = fitted.model.transform(test).select(*PREPARED_COLUMNS, F.col("prediction").alias("p0"))
    both = reloaded.transform(a).select("p0", "prediction").collect()
    assert both and all(r.p0 == r.prediction for r in both)


def test_scoring_drops_unseen_and_has_no_shuffle(spark, sf001, fitted):
    feed = read_recent_flights(spark, sf001)
    result = trn.score_feed(feed, fitted.model, tempfile.mkdtemp(prefix="scores-"))
    report = result.report.first()
    assert report.rows == report.scored + report.dropped == trn.prepare_feed(feed).count()
    assert report.scored == result.predictions.count()
    assert result.predictions.filter("Year = 2009").count() == 0
    plan = mdl.score(fitted.model, trn.prepare_feed(feed))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_save_replaces_earlier_model(spark, fitted):
    folder = os.path.join(tempfile.mkdtemp(prefix="save-"), "m")
    mdl.save_model(fitted.model, folder)
    with pytest.raises(Exception):
        mdl.save_model(fitted.model, folder)
    mdl.save_model(fitted.model, folder, replace=True)
    assert mdl.load_model(folder).stages[-1].coefficients == fitted.model.stages[-1].coefficients


def test_held_out_accuracy(fitted):
    report = {r.split: r for r in fitted.report.collect()}
    train, test = report["train"], report["test"]
    assert test.scored > 0 and test.r2 > 0.8
    assert abs(test.rmse - train.rmse) < 0.25 * train.rmse


def test_residuals_agree_with_metrics(spark, sf001, fitted):
    train = trn.split_flights(read_flights(spark, sf001)).filter("split = 'train'")
    res = mdl.residuals(fitted.model.transform(train)).toPandas()
    report = {r.split: r for r in fitted.report.collect()}["train"]
    assert abs(res["residual"].mean()) < 1e-6 * max(1.0, res["ArrDelay"].abs().mean()) + 0.05
    assert np.sqrt((res["residual"] ** 2).mean()) == pytest.approx(report.rmse, rel=1e-9)
    assert res["residual"].min() <= 0 <= res["residual"].max()
