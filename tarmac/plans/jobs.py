"""Batch jobs with input paths, as a scheduler or ``python -m tarmac`` runs them.

Every job reads its input, writes its tables into a new run folder below
``out_dir`` (``out_dir/run-<id>``, so an earlier run's output is never
touched) and returns the written tables, so a later step reads results
instead of recomputing them.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import model as mdl
from tarmac.operators import training as trn
from tarmac.operators.cleaning import PreparedFlights, cleaning_report, prepare_flights
from tarmac.operators.profiling import mean_delay_by, profile_flights
from tarmac.sources.extracts import parse_extract_lines, read_flights_csv, write_extract_records


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def run_folder(out_dir: str) -> str:
    """A new folder for one run of a job below ``out_dir``."""
    return os.path.join(out_dir, f"run-{uuid.uuid4().hex}")


def write_prepared(prepared: PreparedFlights, out_dir: str) -> PreparedFlights:
    """Write the prepared table and its audit side table; return the written tables."""
    spark = prepared.prepared.sparkSession
    p, a = os.path.join(out_dir, "prepared"), os.path.join(out_dir, "audit")
    prepared.prepared.write.mode("errorifexists").parquet(p)
    prepared.audit.write.mode("errorifexists").parquet(a)
    return PreparedFlights(spark.read.parquet(p), spark.read.parquet(a))


def prepare_job(spark: SparkSession, flights_path: str, out_dir: str) -> PreparedFlights:
    """Raw records (Parquet) → ``prepared`` and ``audit`` tables."""
    return write_prepared(prepare_flights(_read_input(spark, flights_path)), run_folder(out_dir))


def prepare_extracts_job(spark: SparkSession, lines_path: str, out_dir: str,
                         from_files: bool = False) -> PreparedFlights:
    """Extract lines (a Parquet lines table, or CSV files with ``from_files``) → prepared flights.

    Writes ``records`` and ``bad_lines`` first, then ``prepared`` and
    ``audit`` from the written records.
    """
    parsed = (read_flights_csv(spark, lines_path) if from_files
              else parse_extract_lines(_read_input(spark, lines_path)))
    run = run_folder(out_dir)
    written = write_extract_records(parsed, run)
    records = written.records.drop("file_name", "line_no")
    return write_prepared(prepare_flights(records), run)


def train_job(spark: SparkSession, flights_path: str, out_dir: str,
              spec: mdl.DelayModelSpec = mdl.DelayModelSpec(), seed: int = 42) -> trn.TrainResult:
    """Fit, save (``<run>/model``) and evaluate (``<run>/report``) the delay model.

    ``flights_path`` holds raw records or the ``prepared`` table of ``prepare_job``.
    """
    return trn.train(_read_input(spark, flights_path), run_folder(out_dir), spec, seed)


def score_job(spark: SparkSession, feed_path: str, model_dir: str, out_dir: str) -> trn.ScoreResult:
    """Load a saved model, score feed records, write ``predictions`` and ``report``."""
    model = mdl.load_model(model_dir)
    return trn.score_feed(_read_input(spark, feed_path), model, run_folder(out_dir))


def tune_job(spark: SparkSession, flights_path: str, out_dir: str,
             spec: mdl.DelayModelSpec = mdl.DelayModelSpec(), seed: int = 42) -> trn.TuneResult:
    """Cross-validate the regularization grid, refit and save the winner, report both splits."""
    run = run_folder(out_dir)
    result = trn.tune(_read_input(spark, flights_path), run, spec, seed=seed)
    trn.write_table(result.report, os.path.join(run, "report"))
    return result


def profile_job(spark: SparkSession, flights_path: str, out_dir: str) -> dict:
    """Raw records → ``cleaning_report``, ``profile`` and ``delay_by_carrier_and_month`` tables.

    The records are cleaned and written once; the three profiles then read
    the written prepared table.
    """
    run = run_folder(out_dir)
    raw = _read_input(spark, flights_path)
    prepared = write_prepared(prepare_flights(raw), run).prepared
    return {
        "cleaning_report": trn.write_table(cleaning_report(raw),
                                           os.path.join(run, "cleaning_report")),
        "profile": trn.write_table(profile_flights(prepared), os.path.join(run, "profile")),
        "delay_by_carrier_and_month": trn.write_table(
            mean_delay_by(prepared, ["UniqueCarrier", "Month"]),
            os.path.join(run, "delay_by_carrier_and_month")),
    }
