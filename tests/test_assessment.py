"""Explaining, comparing and updating the delay model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import raw_frame, record
from tarmac.operators import history as hist
from tarmac.operators import least_squares as ls
from tarmac.operators import model as mdl
from tarmac.operators import training as trn
from tarmac.plans import assessment, modelling
from tarmac.schema import LABEL, NUMERIC_FEATURES
from tarmac.sources.tables import read_flights, read_recent_flights


def test_input_weights_add_up_to_the_prediction(spark, sf001):
    model = mdl.load_model(assessment.delay_model(spark, sf001).model_dir)
    weights = {(r.column_name, r.value): r.weight for r in assessment.explain_delay_model(spark, sf001).collect()}
    columns = {r.column_name: r.role for r in assessment.model_columns(spark, sf001).collect()}
    scored = mdl.score(model, trn.split_flights(read_flights(spark, sf001))).collect()
    assert len(scored) > 100 and columns["ArrDelay"] == "label" and columns["pcaFeatures"] == "features"
    for row in scored:
        total = weights["intercept", None] + sum(
            weights[c, str(row[c])] if role == "categorical" else weights[c, None] * row[c]
            for c, role in columns.items() if role in ("categorical", "numeric"))
        assert total == pytest.approx(row.prediction, abs=1e-6)


def test_scored_and_unseen_rows_make_up_the_feed(spark, sf001):
    every = trn.prepare_feed(read_recent_flights(spark, sf001)).count()
    unseen = modelling.skip_unseen_categories(spark, sf001)
    assert every == unseen.count() + modelling.score_recent_flights(spark, sf001).count()
    assert unseen.where("Year = 2009 AND NOT array_contains(unseen, 'Year')").count() == 0


def test_values_of_test_rows_only_are_unseen(spark, sf001):
    data = trn.split_flights(read_flights(spark, sf001))
    spec = mdl.DelayModelSpec(categoricals=("Dest", "TypeDAY"))
    train = data.where("split = 'train'")
    model = mdl.fit_delay_model(train, spec)
    odd = data.limit(3).withColumn("Dest", F.lit("only-in-test"))
    assert [r.unseen for r in mdl.unseen_categories(model, odd).collect()] == [["Dest"]] * 3
    assert mdl.unseen_categories(model, train).where("size(unseen) > 0").count() == 0


def test_baselines_and_model_share_their_rows(spark, sf001):
    found = {r.predictor: r for r in assessment.compare_with_baselines(spark, sf001).collect()}
    report = {r.split: r for r in modelling.train_delay_model(spark, sf001).collect()}
    assert {r.scored for r in found.values()} == {report["test"].scored} and len(found) == 4
    assert (found["model"].rmse, found["model"].r2) == pytest.approx((report["test"].rmse, report["test"].r2))
    assert found["mean_delay"].r2 <= 0 < found["three_inputs"].r2


def test_retrained_model_is_compared_on_common_rows(spark, sf001):
    rows = {r.model: r for r in assessment.retrain_with_recent_flights(spark, sf001).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert current.rows == retrained.rows > 0 and current.common == retrained.common
    assert all(r.common <= r.scored <= r.rows for r in rows.values())


def test_running_fit_equals_a_fit_over_all_rows(spark, sf001):
    both = trn.prepare_feed(read_flights(spark, sf001)).unionByName(
        trn.prepare_feed(read_recent_flights(spark, sf001)).drop("received_at")).select(*NUMERIC_FEATURES, LABEL).toPandas()
    x = np.column_stack([np.ones(len(both)), both[list(NUMERIC_FEATURES)]])
    want = np.linalg.lstsq(x, both[LABEL], rcond=None)[0]
    found = assessment.update_fit_with_feed(spark, sf001).collect()
    assert [r.weight for r in found] == pytest.approx(want, rel=1e-7) and {r.rows for r in found} == {len(both)}
    assert ls.solve(ls.fit_sums(read_flights(spark, sf001).limit(0), NUMERIC_FEATURES, LABEL), NUMERIC_FEATURES) == (None, 0)


def test_merging_a_feed_again_changes_nothing(spark):
    old = raw_frame(spark, [record(), record(), record(FlightNum="7", CRSDepTime="0930"), record(FlightNum="8")])
    feed = raw_frame(spark, [record(FlightNum="07", CRSDepTime="930", ArrDelay="NA"),
                             record(FlightNum="7", CRSDepTime="930", ArrDelay="30"), record(FlightNum="9")])
    feed = feed.withColumn("received_at", F.when(F.col("ArrDelay") == "30", F.timestamp_seconds(F.lit(20)))
                           .otherwise(F.timestamp_seconds(F.lit(10))))
    once = hist.merge_feed(old, feed)
    assert sorted((r.FlightNum, r.ArrDelay) for r in once.collect()) == [
        ("5837", "6"), ("5837", "6"), ("7", "30"), ("8", "6"), ("9", "6")]
    assert sorted(map(str, hist.merge_feed(once, feed).collect())) == sorted(map(str, once.collect()))
    late = feed.where("ArrDelay = 'NA'")
    assert sorted(map(str, hist.merge_feed(once, late).collect())) == sorted(map(str, once.collect()))


def test_history_stays_in_place_when_the_feed_adds_flights(spark):
    old = raw_frame(spark, [record(FlightNum=str(i)) for i in range(50)])
    feed = raw_frame(spark, [record(FlightNum=str(i)) for i in range(49, 60)]).withColumn(
        "received_at", F.timestamp_seconds(F.lit(10)))
    merged = hist.merge_feed(old, feed)
    assert merged.count() == 60 and merged.where("received_at IS NULL").count() == 49
    assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()


def test_backtest_counts_add_up(spark, sf001):
    rows = sorted(assessment.backtest_delay_model(spark, sf001).collect())
    assert [r.test_year for r in rows] == [2006, 2007, 2008]
    for before, after in zip(rows, rows[1:]):
        assert after.train_rows == before.train_rows + before.test_rows
    assert all(0 < r.scored <= r.test_rows for r in rows)


def test_departed_flights_are_verified(spark, sf001):
    feed = read_recent_flights(spark, sf001)
    # Made up: every flight in the air is reported twice more, landed 25 and 40 minutes late.
    air = feed.where("ArrDelay = 'NA' AND Cancelled = '0' AND Diverted = '0'")
    landed = [air.withColumn("ArrDelay", F.lit(str(delay))).withColumn("received_at", F.expr(f"received_at + INTERVAL {delay} HOURS"))
              for delay in (25, 40)]
    model = assessment.delay_model(spark, sf001).model
    rows = assessment.landed_predictions(feed.unionByName(landed[1]).unionByName(landed[0]), model).collect()
    predicted = modelling.predict_departed_flights(spark, sf001).count()
    assert len([r for r in rows if r.prediction is not None]) == predicted <= len(rows)
    known = [r for r in rows if r.error is not None]
    assert known and {r.actual_delay for r in known} == {40}
    assert all(r.error == pytest.approx(r.prediction - 40) for r in known)


def test_model_from_the_prepared_table_is_the_same(spark, sf001):
    first = sorted(tuple(r) for r in modelling.train_delay_model(spark, sf001).collect())
    second = sorted(tuple(r) for r in assessment.train_from_prepared_table(spark, sf001).collect())
    for a, b in zip(first, second, strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])
    assert assessment.score_flights_from_csv(spark, sf001).where("prediction IS NULL").count() == 0
