"""Streaming queries: run each feed job over everything that has arrived, then read its table.

The feed is the ``flights_recent`` table of ``data_dir``, read as a stream.
Tables and checkpoints live below a fresh folder of the shared work root.
"""

import os

from tarmac.operators import model as mdl
from tarmac.plans.model_store import delay_model
from tarmac.plans.sql_text import NOT_CANCELLED, STRAY_CODE, flight_date, prepared_sql
from tarmac.session import new_work_dir
from tarmac.sources.tables import FLIGHTS_RECENT
from tarmac.streaming import feed as fd

# As a pattern, the path may name one file or a folder of files alike.
_FEED_TABLE = f"{FLIGHTS_RECENT}.parque[t]"


def _feed(spark, data_dir):
    return fd.read_feed(spark, os.path.join(data_dir, _FEED_TABLE))


def stream_prepare_flights(spark, data_dir):
    """Clean the feed continuously into a table (and audit rows into another)."""
    work = new_work_dir(spark, "stream-prepare")
    tables = fd.run_prepare(_feed(spark, data_dir), os.path.join(work, "prepared"),
                            os.path.join(work, "audit"), os.path.join(work, "checkpoints"))
    for q in tables:
        fd.drain(q)
    return spark.read.parquet(os.path.join(work, "prepared"))


def stream_audit_cancellation_codes(spark, data_dir):
    """Divert feed records with stray cancellation codes into a quarantine table."""
    work = new_work_dir(spark, "stream-audit")
    table = os.path.join(work, "audit")
    fd.drain(fd.append_to_table(fd.audited_feed(_feed(spark, data_dir)), table,
                              os.path.join(work, "checkpoint")))
    return spark.read.parquet(table)


def stream_score_flights(spark, data_dir):
    """Load the delay model of the history once and score the feed continuously.

    The model is the one ``train_delay_model`` saved for these tables, trained
    first if there is none yet.
    """
    model = mdl.load_model(delay_model(spark, data_dir).model_dir)
    work = new_work_dir(spark, "stream-score")
    table = os.path.join(work, "scored")
    fd.drain(fd.append_to_table(fd.scored_feed(_feed(spark, data_dir), model), table,
                              os.path.join(work, "checkpoint")))
    return spark.read.parquet(table)


def stream_delay_by_carrier(spark, data_dir):
    """Running flights and mean arrival delay per carrier over the feed."""
    work = new_work_dir(spark, "stream-carrier")
    table = os.path.join(work, "by_carrier")
    fd.drain(fd.publish_snapshot(fd.delay_by_carrier(_feed(spark, data_dir)), table,
                               os.path.join(work, "checkpoint")))
    return fd.read_snapshot(spark, table)


def stream_flight_counts_by_date(spark, data_dir):
    """Running flights and mean arrival delay per flight date over the feed."""
    work = new_work_dir(spark, "stream-dates")
    table = os.path.join(work, "by_date")
    fd.drain(fd.publish_snapshot(fd.flight_counts_by_date(_feed(spark, data_dir)), table,
                               os.path.join(work, "checkpoint")))
    return fd.read_snapshot(spark, table)



_PREPARED_RECENT = prepared_sql("flights_recent", passthrough=("received_at",))

STREAM_PREPARE_FLIGHTS_SQL = _PREPARED_RECENT

STREAM_AUDIT_CANCELLATION_CODES_SQL = (
    f"SELECT * FROM flights_recent WHERE {NOT_CANCELLED} AND {STRAY_CODE}")

STREAM_DELAY_BY_CARRIER_SQL = (
    f"SELECT UniqueCarrier, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay "
    f"FROM ({_PREPARED_RECENT}) AS p GROUP BY UniqueCarrier")

STREAM_FLIGHT_COUNTS_BY_DATE_SQL = (
    f"SELECT flight_date, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay FROM ("
    f"SELECT {flight_date('Year', 'Month', 'DayofMonth')} AS flight_date, ArrDelay "
    f"FROM ({_PREPARED_RECENT}) AS p) AS d WHERE flight_date IS NOT NULL GROUP BY flight_date")
