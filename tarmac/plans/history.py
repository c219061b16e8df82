"""Queries that keep the history current and watch the data: merging, inbound delays, drift, gaps and disruptions."""

import os

from tarmac.operators import distributions as dist
from tarmac.operators import history as hist
from tarmac.operators.cleaning import model_ready, prepare_flights
from tarmac.operators.training import write_table
from tarmac.plans.sql_text import MODEL_READY, NOT_CANCELLED, PREPARED, int_text, prepared_sql
from tarmac.schema import (
    CANCELLATION_COLUMNS, CATEGORICAL_COLUMNS, FEED_TIMESTAMP, LABEL, LEAKAGE_COLUMNS, NUMERIC_CANDIDATES, NUMERIC_FEATURES,
    PREPARED_COLUMNS, RAW_COLUMNS)
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_flights, read_recent_flights


def _merge_sql() -> str:
    key = ", ".join([f"coalesce(CAST({int_text(c)} AS VARCHAR), '=' || {c})" for c in hist.NUMBER_KEYS] + list(hist.CODE_KEYS))
    order = ", ".join(f"{c} DESC NULLS LAST" for c in (FEED_TIMESTAMP, *RAW_COLUMNS))
    columns = ", ".join(RAW_COLUMNS)
    return (f"WITH recent AS (SELECT *, ({key}) AS flight FROM flights_recent), latest AS (SELECT * FROM recent "
            f"QUALIFY row_number() OVER (PARTITION BY flight ORDER BY {order}) = 1) "
            f"SELECT {columns}, {FEED_TIMESTAMP} FROM latest UNION ALL SELECT {columns}, NULL FROM flights "
            f"WHERE ({key}) NOT IN (SELECT flight FROM latest)")


MERGE_FEED_INTO_HISTORY_SQL = _merge_sql()


def merge_feed_into_history(spark, data_dir):
    """The history with each flight's latest feed record in place of earlier ones, written as a new table."""
    merged = hist.merge_feed(read_flights(spark, data_dir), read_recent_flights(spark, data_dir))
    return write_table(merged, os.path.join(new_work_dir(spark, "merged-history"), "flights"))


INBOUND_DELAY_SQL = (
    "WITH p AS (SELECT *, CASE WHEN trim(TailNum) NOT IN ('', '0') THEN upper(trim(TailNum)) END AS aircraft, "
    f"CRSDepTime + DepDelay AS departure FROM ({PREPARED}) AS t), "
    "d AS (SELECT aircraft, Year, Month, DayofMonth, departure, max(ArrDelay) AS delay FROM p "
    "WHERE aircraft IS NOT NULL AND departure IS NOT NULL GROUP BY ALL), "
    "n AS (SELECT * EXCLUDE (delay), lag(delay) OVER (PARTITION BY aircraft, Year, Month, DayofMonth ORDER BY departure) "
    "AS inbound_delay FROM d) "
    f"SELECT {', '.join(f'p.{c}' for c in PREPARED_COLUMNS)}, n.inbound_delay FROM p LEFT JOIN n USING "
    "(aircraft, Year, Month, DayofMonth, departure)")


def inbound_delay(spark, data_dir):
    """Prepared flights with the arrival delay of their aircraft's previous flight that day."""
    return hist.with_inbound_delay(prepare_flights(read_flights(spark, data_dir)).prepared)


def _drift_sql() -> str:
    ready_recent = (f"SELECT * FROM ({prepared_sql('flights_recent')}) AS r WHERE "
                    + " AND ".join(f"{c} IS NOT NULL" for c in PREPARED_COLUMNS))
    parts = []
    for c in (*CATEGORICAL_COLUMNS, *NUMERIC_FEATURES):
        counts = (f"(SELECT v, a / sum(a) OVER () AS a, b / sum(b) OVER () AS b, a = 0 AS new FROM (SELECT v, "
                  f"CAST(count(*) FILTER (side = 0) AS DOUBLE) AS a, CAST(count(*) FILTER (side = 1) AS DOUBLE) AS b FROM "
                  f"(SELECT {c} AS v, 0 AS side FROM old UNION ALL SELECT {c}, 1 FROM recent) AS u GROUP BY v) AS s)")
        if c in NUMERIC_FEATURES:
            counts = f"(SELECT *, abs(sum(a) OVER (ORDER BY v) - sum(b) OVER (ORDER BY v)) AS gap FROM {counts} AS x)"
        distance = "max(gap)" if c in NUMERIC_FEATURES else "sum(abs(a - b)) / 2"
        parts.append(f"SELECT '{c}' AS column_name, coalesce(sum(b) FILTER (new), 0) AS unseen_share, {distance} AS distance "
                     f"FROM {counts} AS y")
    return f"WITH old AS ({MODEL_READY}), recent AS ({ready_recent}) " + " UNION ALL ".join(parts)


FEED_DRIFT_SQL = _drift_sql()


def feed_drift(spark, data_dir):
    """How far the feed's flights differ from the history in each model input."""
    old, recent = (model_ready(prepare_flights(raw.select(*RAW_COLUMNS)).prepared)
                   for raw in (read_flights(spark, data_dir), read_recent_flights(spark, data_dir)))
    return dist.drift(old, recent)


PROFILE_NUMERIC_INPUTS_SQL = f"WITH prepared AS ({PREPARED}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS known, count(*) - count({c}) AS missing, min({c}) AS min_value, "
    f"max({c}) AS max_value, avg({c}) AS mean, stddev_samp({c}) AS stddev, quantile_disc({c}, 0.25) AS lower_quartile, "
    f"quantile_disc({c}, 0.5) AS median, quantile_disc({c}, 0.75) AS upper_quartile FROM prepared"
    for c in (*NUMERIC_CANDIDATES, LABEL))


def profile_numeric_inputs(spark, data_dir):
    """Range, mean, spread and quartiles of each numeric column of the prepared flights."""
    return dist.numeric_profile(prepare_flights(read_flights(spark, data_dir)).prepared)


def _rows_lost_sql() -> str:
    checked = [c for c in RAW_COLUMNS if c not in LEAKAGE_COLUMNS + CANCELLATION_COLUMNS]
    bad = {c: f"({int_text(c)} IS NULL)" if c in dist.READ_AS_NUMBERS else f"({c} IS NULL)" for c in checked}
    faults = " + ".join(f"CAST({b} AS INTEGER)" for b in bad.values())
    return f"WITH kept AS (SELECT *, {faults} AS faults FROM flights WHERE {NOT_CANCELLED}) " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS missing, count(*) FILTER ({c} IS NOT NULL AND {b}) "
        f"AS unreadable, count(*) FILTER ({b} AND faults = 1) AS lost_alone FROM kept" for c, b in bad.items())


ROWS_LOST_BY_COLUMN_SQL = _rows_lost_sql()


def rows_lost_by_column(spark, data_dir):
    """Which columns' missing or unreadable values cost model-ready rows."""
    return dist.rows_lost_by_column(read_flights(spark, data_dir))


DISRUPTIONS_BY_CARRIER_AND_MONTH_SQL = (
    "SELECT UniqueCarrier, Year, Month, count(*) AS flights, count(*) FILTER (c) AS cancelled, "
    + ", ".join(f"count(*) FILTER (c AND CancellationCode = '{x}')" for x in "ABCD")
    + f", count(*) FILTER ({int_text('Diverted')} = 1), " + ", ".join(
        f"CAST(coalesce(sum({int_text(c)}), 0) AS BIGINT)"
        for c in ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"))
    + f" FROM (SELECT *, {int_text('Cancelled')} = 1 AS c FROM flights) AS f GROUP BY UniqueCarrier, Year, Month")


def disruptions_by_carrier_and_month(spark, data_dir):
    """Cancellations by reason, diversions and delay minutes by cause, per carrier and month."""
    return dist.disruptions(read_flights(spark, data_dir))
