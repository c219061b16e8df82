"""Tuning, models shared between queries, and training from the prepared table."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import model as mdl
from tarmac.operators import training as trn
from tarmac.operators.cleaning import prepare_flights
from tarmac.operators.split import assign_fold
from tarmac.plans import extracts, model_store, modelling
from tarmac.schema import PREPARED_COLUMNS, RAW_COLUMNS
from tarmac.sources.tables import read_flights

SMALL = mdl.DelayModelSpec(categoricals=("RushHour", "TypeDAY"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_tuning_picks_the_lowest_mean_error(spark, sf001):
    result = trn.tune(read_flights(spark, sf001), tempfile.mkdtemp(prefix="tuning-"), SMALL)
    grid = result.grid.collect()
    assert len(grid) == 6 and {(r.elastic_net, r.reg_param) for r in grid} == set(trn.GRID)
    best = min(grid, key=lambda r: (r.mean_rmse, r.elastic_net, r.reg_param))
    assert result.winner == (best.elastic_net, best.reg_param, best.mean_rmse)
    report = result.report.collect()
    assert sorted(r.split for r in report) == ["test", "train"]
    assert all((r.elastic_net, r.reg_param) == result.winner[:2] for r in report)


def test_folds_cover_every_row_once(spark, sf001):
    ready = trn.split_flights(read_flights(spark, sf001))
    folds = assign_fold(ready, 3, 42, columns=list(PREPARED_COLUMNS))
    counts = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2} and sum(counts.values()) == ready.count()


def test_prepared_table_trains_like_raw_records(spark, sf001):
    raw = read_flights(spark, sf001)
    prepared = prepare_flights(raw).prepared
    assert rows(trn.split_flights(prepared)) == rows(trn.split_flights(raw))
    with pytest.raises(ValueError):
        prepare_flights(prepared)


def test_changed_table_gets_a_new_model_beside_the_old(spark, sf001, tmp_path):
    table = str(tmp_path / "flights.parquet")
    read_flights(spark, sf001).write.parquet(table)
    first = model_store.delay_model(spark, str(tmp_path), SMALL)
    assert model_store.delay_model(spark, str(tmp_path), SMALL) is first
    read_flights(spark, sf001).filter("Month = '1'").write.mode("append").parquet(table)
    second = model_store.delay_model(spark, str(tmp_path), SMALL)
    assert second is not first and second.model_dir != first.model_dir
    for fitted in (first, second):
        saved = mdl.regression_stage(mdl.load_model(fitted.model_dir))
        assert saved.coefficients == mdl.regression_stage(fitted.model).coefficients
    assert model_store.delay_model(spark, str(tmp_path), SMALL) is second


def test_another_application_loads_the_saved_model(spark, sf001, monkeypatch):
    first = model_store.delay_model(spark, sf001, SMALL)
    # A new driver process starts without the fits of earlier ones, and needn't train.
    monkeypatch.setattr(model_store, "_LOADED", {})
    monkeypatch.setattr(trn, "fit_delay_model", None)
    again = model_store.delay_model(spark, sf001, SMALL)
    assert again is not first and again.model_dir == first.model_dir
    assert (again.history, again.iterations, again.kept) == (first.history, first.iterations, first.kept)
    assert rows(again.report) == rows(first.report)


def test_queries_of_the_shared_model_agree(spark, sf001):
    scored = modelling.score_recent_flights(spark, sf001).toPandas()
    squares = (scored.prediction - scored.ArrDelay) ** 2
    by_carrier = {r.UniqueCarrier: r.rmse for r in modelling.score_error_by_carrier(spark, sf001).collect()}
    assert by_carrier == pytest.approx(np.sqrt(squares.groupby(scored.UniqueCarrier).mean()).to_dict())
    flying = modelling.predict_departed_flights(spark, sf001)
    assert flying.filter(F.col("ArrDelay").isNotNull() | F.col("prediction").isNull()).count() == 0
    metrics = modelling.training_metrics(spark, sf001).first()
    residuals = modelling.training_residuals(spark, sf001).toPandas().residual
    assert metrics.rows == len(residuals) and metrics.rmse == pytest.approx(np.sqrt((residuals ** 2).mean()))
    weights = {r.term: r.weight for r in modelling.model_coefficients(spark, sf001).collect()}
    assert "intercept" in weights and len(weights) == 76


def test_prepared_extracts_are_the_prepared_records(spark, sf001):
    loaded = extracts.load_flights_csv(spark, sf001).select(*RAW_COLUMNS)
    assert rows(extracts.prepare_flights_from_csv(spark, sf001)) == rows(prepare_flights(loaded).prepared)
