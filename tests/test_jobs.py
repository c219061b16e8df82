"""Batch jobs with paths, as the command line runs them."""

import os
import tempfile

from pyspark.sql import functions as F

from tarmac.plans import jobs
from tarmac.sources.tables import table_path


def test_prepare_train_score_jobs(spark, sf001):
    out = tempfile.mkdtemp(prefix="jobs-")
    prepared = jobs.prepare_job(spark, table_path(sf001, "flights"), os.path.join(out, "clean"))
    assert prepared.prepared.count() > 0 and len(prepared.prepared.columns) == 19
    (run,) = os.listdir(os.path.join(out, "clean"))
    trained = jobs.train_job(spark, os.path.join(out, "clean", run, "prepared"), os.path.join(out, "train"))
    assert os.path.isdir(trained.model_dir)
    scored = jobs.score_job(spark, table_path(sf001, "flights_recent"), trained.model_dir,
                            os.path.join(out, "score"))
    report = scored.report.first()
    assert report.rows == report.scored + report.dropped
    assert scored.predictions.count() == report.scored
    assert scored.predictions.filter(F.col("prediction").isNull()).count() == 0
    plain = jobs.score_job(spark, table_path(sf001, "flights"), trained.model_dir, os.path.join(out, "plain"))
    assert "received_at" not in plain.predictions.columns and plain.report.first().scored > 0


def test_extract_job_from_lines_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="extract-job-")
    result = jobs.prepare_extracts_job(spark, table_path(sf001, "csv_lines"), out)
    assert result.prepared.count() > 0
    (run,) = os.listdir(out)
    assert os.path.isdir(os.path.join(out, run, "bad_lines"))


def test_command_line_prepare(spark, sf001):
    from tarmac.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-")
    main(["prepare", table_path(sf001, "flights"), out])
    main(["prepare", table_path(sf001, "flights"), out])
    runs = [os.path.join(out, d) for d in os.listdir(out)]
    assert len(runs) == 2
    for run in runs:
        prepared = spark.read.parquet(os.path.join(run, "prepared"))
        assert prepared.count() > 0 and "RushHour" in prepared.columns
        assert os.path.isdir(os.path.join(run, "audit"))


def test_profile_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="profile-job-")
    tables = jobs.profile_job(spark, table_path(sf001, "flights"), out)
    stages = {r.stage: r.rows for r in tables["cleaning_report"].collect()}
    per_dimension = {}
    for r in tables["profile"].collect():
        per_dimension[r.dimension] = per_dimension.get(r.dimension, 0) + r.flights
    assert set(per_dimension.values()) == {stages["complete"]}
    assert tables["delay_by_carrier_and_month"].agg({"flights": "sum"}).first()[0] == \
        stages["complete"]
