"""Queries that retrain, explain and judge the delay model."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import integer_text
from tarmac.operators import history as hist
from tarmac.operators import least_squares as ls
from tarmac.operators import model as mdl
from tarmac.operators import training as trn
from tarmac.operators.cleaning import all_not_null, evaluate_once, model_ready, prepare_flights
from tarmac.operators.metrics import evaluation_by, evaluation_report
from tarmac.plans.cleaning import prepare_flights as stored_prepared_flights
from tarmac.plans.history import merge_feed_into_history
from tarmac.plans.model_store import delay_model, train_and_register
from tarmac.schema import FEED_TIMESTAMP, LABEL, NUMERIC_FEATURES, PREPARED_COLUMNS
from tarmac.session import new_work_dir
from tarmac.sources.extracts import parse_extract_lines, write_extract_records
from tarmac.sources.tables import FLIGHTS_RECENT, read_csv_lines, read_flights, read_recent_flights, table_path
from tarmac.streaming import feed as fd


def model_columns(spark, data_dir):
    """Columns of the saved delay model by role: label, inputs, feature vector and prediction."""
    model = mdl.load_model(delay_model(spark, data_dir).model_dir)
    return spark.createDataFrame(mdl.column_roles(model), "role string, position int, column_name string")


def explain_delay_model(spark, data_dir):
    """Minutes that each category, and each unit of a number, adds to the saved model's predictions."""
    model = mdl.load_model(delay_model(spark, data_dir).model_dir)
    return spark.createDataFrame(mdl.input_weights(model), "column_name string, value string, weight double")


def train_from_prepared_table(spark, data_dir):
    """Write the prepared table, train the delay model from it alone, and report both splits."""
    prepared = stored_prepared_flights(spark, data_dir)
    return train_and_register(spark, data_dir, flights=prepared).report


def score_flights_from_csv(spark, data_dir):
    """Predictions for the records of extract files, written with a report of rows, dropped rows and errors."""
    model = mdl.load_model(delay_model(spark, data_dir).model_dir)
    work = new_work_dir(spark, "scored-extracts")
    records = write_extract_records(parse_extract_lines(read_csv_lines(spark, data_dir)), work).records
    return trn.score_feed(records.drop("file_name", "line_no"), model, os.path.join(work, "scores")).predictions


def retrain_with_recent_flights(spark, data_dir):
    """Train on the history merged with the feed, and compare with the current model on held-out feed flights."""
    current = delay_model(spark, data_dir).model
    work = new_work_dir(spark, "retrained-delay-model")
    merged = merge_feed_into_history(spark, data_dir)
    flagged = merged.withColumn("recent", F.col(FEED_TIMESTAMP).isNotNull()).drop(FEED_TIMESTAMP)
    prepared = trn.write_table(prepare_flights(flagged, passthrough=("recent",)).prepared, os.path.join(work, "prepared"))
    retrained = trn.train(prepared, work).model
    held_out = trn.write_table(trn.split_flights(prepared).where("recent AND split = 'test'").drop(trn.SPLIT),
                               os.path.join(work, "held-out"))
    report = compare_models({"current": current, "retrained": retrained}, held_out)
    return trn.write_table(report, os.path.join(work, "comparison"))


def compare_models(models: dict, rows: DataFrame) -> DataFrame:
    """Per model: ``rows``, those it scores with RMSE and R², and its error on the rows that all models score.

    ``rows`` should be a written table, as every model reads it.
    """
    total, scored_by_all = rows.count(), rows
    for name, model in models.items():
        scored_by_all = mdl.score(model, scored_by_all).withColumnRenamed(mdl.PREDICTION, name)
    errors = scored_by_all.agg(F.count("*").alias("common"), *(
        F.sqrt(F.avg((F.col(name) - F.col(LABEL)) ** 2)).alias(name) for name in models)).first()
    result = []
    for name, model in models.items():
        own = evaluation_report(mdl.score(model, rows), LABEL, mdl.PREDICTION).first()
        result.append((name, total, own.pairs, own.rmse, own.r2, errors.common, errors[name]))
    return rows.sparkSession.createDataFrame(
        result, "model string, rows long, scored long, rmse double, r2 double, common long, common_rmse double")


def compare_with_baselines(spark, data_dir):
    """Errors of the delay model and of simple guesses over the test rows that the model scores."""
    model = delay_model(spark, data_dir).model
    rows = mdl.persist(trn.split_flights(read_flights(spark, data_dir)).select(
        *mdl.model_columns(mdl.DelayModelSpec()), trn.SPLIT))
    try:
        train = rows.where("split = 'train'")
        mean = train.agg(F.avg(LABEL)).first()[0]
        weights, _ = ls.solve(ls.fit_sums(train, NUMERIC_FEATURES, LABEL), NUMERIC_FEATURES)
        intercept, *slopes = weights or [None] * (len(NUMERIC_FEATURES) + 1)
        fitted = sum((F.lit(w) * F.col(c) for w, c in zip(slopes, NUMERIC_FEATURES, strict=True)), F.lit(intercept))
        guesses = {"mean_delay": F.lit(mean), "departure_delay": F.col("DepDelay"), "three_inputs": fitted,
                   "model": F.col(mdl.PREDICTION)}
        each = F.inline(F.array(*(F.struct(F.lit(name).alias("predictor"), guess.cast("double").alias("guess"))
                                  for name, guess in guesses.items())))
        scored = mdl.score(model, rows.where("split = 'test'")).select(LABEL, each)
        report = trn.write_table(evaluation_by(scored, ["predictor"], LABEL, "guess", "scored"),
                                 os.path.join(new_work_dir(spark, "baselines"), "report"))
    finally:
        rows.unpersist()
    names = spark.createDataFrame([(name,) for name in guesses], "predictor string")
    return names.join(report, "predictor", "left").fillna(0, ["scored"])


def backtest_delay_model(spark, data_dir):
    """Accuracy on each year of a model that was fitted on all years before, with no year among its inputs."""
    spec = mdl.DelayModelSpec().with_params(categoricals=("Dest", "Origin", "RushHour", "TypeDAY"))
    rows = mdl.persist(model_ready(prepare_flights(read_flights(spark, data_dir)).prepared).select(
        *mdl.model_columns(spec), "Year"))
    try:
        sizes = sorted(tuple(r) for r in rows.groupBy("Year").count().collect())
        result, before = [], 0
        for year, size in sizes:
            if before:
                model = mdl.fit_delay_model(rows.where(F.col("Year") < year), spec)
                found = evaluation_report(mdl.score(model, rows.where(F.col("Year") == year)), LABEL, mdl.PREDICTION).first()
                result.append((year, before, size, *found))
            before += size
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        result, "test_year int, train_rows long, test_rows long, scored long, rmse double, r2 double")


def landed_predictions(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Predicted delay of every feed record still in the air, and the delay that any record of its flight reports.

    Of several reported delays the one received last counts, the largest on ties. Records with a
    category that the model never saw have no prediction.
    """
    raw = feed.withColumn("flight", hist.flight_identity())
    prepared = evaluate_once(prepare_flights(raw, passthrough=(FEED_TIMESTAMP, "flight"), null_check_exclude=(LABEL,)).prepared)
    flying = mdl.unseen_categories(model, prepared.where(
        F.col(LABEL).isNull() & all_not_null([c for c in PREPARED_COLUMNS if c != LABEL])))
    predicted = mdl.score(model, flying.where(F.size("unseen") == 0)).unionByName(
        flying.where(F.size("unseen") > 0).withColumn(mdl.PREDICTION, F.lit(None).cast("double")))
    landed = (raw.select("flight", FEED_TIMESTAMP, integer_text(LABEL).alias("delay")).where("delay IS NOT NULL")
              .groupBy("flight").agg(F.max(F.struct(FEED_TIMESTAMP, "delay"))["delay"].alias("actual_delay")))
    keys = ("Year", "Month", "DayofMonth", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest", FEED_TIMESTAMP)
    return predicted.join(landed, "flight", "left").select(
        *keys, mdl.PREDICTION, "actual_delay", (F.col(mdl.PREDICTION) - F.col("actual_delay")).alias("error"))


def verify_departed_predictions(spark, data_dir):
    """Predicted delays of flights in the air beside the real ones that other records bring.

    Rows, RMSE and R² over the rows with an error are written beside the result.
    """
    model = mdl.load_model(delay_model(spark, data_dir).model_dir)
    work = new_work_dir(spark, "verified-predictions")
    rows = trn.write_table(landed_predictions(read_recent_flights(spark, data_dir), model), os.path.join(work, "rows"))
    trn.write_table(evaluation_report(rows, "actual_delay", mdl.PREDICTION), os.path.join(work, "report"))
    return rows


def update_fit_with_feed(spark, data_dir):
    """Least-squares weights of three inputs over the history and all feed records read so far.

    The history's sums are stored once; each portion of the feed adds its own, so neither is read again.
    """
    work = new_work_dir(spark, "running-fit")
    ready = model_ready(prepare_flights(read_flights(spark, data_dir)).prepared)
    known = trn.write_table(ls.fit_sums(ready, NUMERIC_FEATURES, LABEL), os.path.join(work, "history"))
    feed = fd.read_feed(spark, table_path(data_dir, FLIGHTS_RECENT)[:-1] + "[t]")
    table = os.path.join(work, "feed")
    fd.drain(fd.store_fit_sums(feed, NUMERIC_FEATURES, table, os.path.join(work, "checkpoint")))
    weights, rows = ls.solve(fd.read_fit_sums(spark, table, known), NUMERIC_FEATURES)
    terms = ("intercept", *NUMERIC_FEATURES)
    return spark.createDataFrame([(t, w, rows) for t, w in zip(terms, weights or [None] * len(terms), strict=True)],
                                 "term string, weight double, rows long")
