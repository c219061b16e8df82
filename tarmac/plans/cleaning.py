"""Cleaning queries: each step of turning raw records into prepared flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import (
    clock_to_minutes as clock_expr, day_type as day_type_expr, month_name as month_name_expr,
    rush_hour_band_of_clock, weekday_name as weekday_name_expr)
from tarmac.functions.constants import MONTH_NAMES, WEEKDAY_NAMES
from tarmac.operators import cleaning as cl
from tarmac.plans.jobs import write_prepared
from tarmac.plans.sql_text import (
    NOT_CANCELLED, PREPARED, STRAY_CODE, clock_minutes, day_type as day_type_sql, int_text,
    prepared_sql, rush_hour)
from tarmac.schema import (
    CANCELLATION_COLUMNS, CLOCK_COLUMNS, INTEGER_COLUMNS, LEAKAGE_COLUMNS, PREPARED_COLUMNS,
    RAW_COLUMNS)
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_flights

_KEPT = [c for c in RAW_COLUMNS if c not in LEAKAGE_COLUMNS]
_CHECKED = [c for c in _KEPT if c not in CANCELLATION_COLUMNS]

DROP_LEAKAGE_COLUMNS_SQL = f"SELECT {', '.join(_KEPT)} FROM flights"


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without the ten columns only known after take-off."""
    return cl.drop_leakage_columns(read_flights(spark, data_dir))


FILTER_NOT_CANCELLED_SQL = f"SELECT * FROM flights WHERE {NOT_CANCELLED}"


def filter_not_cancelled(spark, data_dir):
    """Raw records whose cancellation flag reads as the integer 0."""
    return cl.filter_not_cancelled(read_flights(spark, data_dir))


AUDIT_CANCELLATION_CODE_SQL = f"SELECT * FROM flights WHERE {NOT_CANCELLED} AND {STRAY_CODE}"


def audit_cancellation_code(spark, data_dir):
    """Flights not cancelled that still carry a cancellation code (reported, not removed)."""
    return cl.audit_cancellation_code(cl.filter_not_cancelled(read_flights(spark, data_dir)))


DROP_NULL_ROWS_SQL = (f"SELECT {', '.join(_CHECKED)} FROM flights WHERE {NOT_CANCELLED} AND "
                      + " AND ".join(f"{c} IS NOT NULL" for c in _CHECKED))


def drop_null_rows(spark, data_dir):
    """Not-cancelled records without leakage or cancellation columns, and without NULLs."""
    raw = read_flights(spark, data_dir)
    kept = cl.drop_cancellation_columns(cl.filter_not_cancelled(cl.drop_leakage_columns(raw)))
    return cl.drop_null_rows(kept)


CAST_NUMERIC_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{int_text(c)} AS {c}" if c in INTEGER_COLUMNS else c for c in RAW_COLUMNS) + " FROM flights"


def cast_numeric_columns(spark, data_dir):
    """Raw records with the six numeric text columns converted to integers."""
    return cl.cast_numeric_columns(read_flights(spark, data_dir))


CLOCK_TO_MINUTES_SQL = (
    "SELECT clock, " + clock_minutes("clock") + " AS minutes FROM (SELECT DISTINCT clock FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS clock FROM flights" for c in CLOCK_COLUMNS)
    + ") AS u WHERE clock IS NOT NULL) AS d")


def clock_to_minutes(spark, data_dir):
    """Minutes after midnight for every distinct clock text of the three clock columns."""
    raw = read_flights(spark, data_dir)
    clocks = (raw.select(F.explode(F.array(*CLOCK_COLUMNS)).alias("clock"))
              .filter(F.col("clock").isNotNull()).distinct())
    return clocks.select("clock", clock_expr("clock").alias("minutes"))


RUSH_HOUR_BAND_SQL = (
    f"SELECT CRSDepTime, {clock_minutes('CRSDepTime')} AS crs_dep_minutes, "
    f"{rush_hour(clock_minutes('CRSDepTime'))} AS RushHour "
    f"FROM (SELECT DISTINCT CRSDepTime FROM flights) AS d")


def rush_hour_band(spark, data_dir):
    """Rush-hour band of every distinct scheduled departure clock text."""
    return (read_flights(spark, data_dir).select("CRSDepTime").distinct()
            .select("CRSDepTime", clock_expr("CRSDepTime").alias("crs_dep_minutes"),
                    rush_hour_band_of_clock("CRSDepTime").alias("RushHour")))


DAY_TYPE_SQL = (f"SELECT Month, DayofMonth, {day_type_sql('Month', 'DayofMonth')} AS TypeDAY "
                f"FROM (SELECT DISTINCT Month, DayofMonth FROM flights) AS d")


def day_type(spark, data_dir):
    """Day type of every distinct month and day-of-month text pair."""
    return (read_flights(spark, data_dir).select("Month", "DayofMonth").distinct()
            .select("Month", "DayofMonth", day_type_expr("Month", "DayofMonth").alias("TypeDAY")))


def _name_sql(column, names, alias):
    cases = " ".join(f"WHEN '{i}' THEN '{n}'" for i, n in enumerate(names, start=1))
    return (f"SELECT {column}, CASE {column} {cases} END AS {alias} "
            f"FROM (SELECT DISTINCT {column} FROM flights) AS d")


MONTH_NAME_SQL = _name_sql("Month", MONTH_NAMES, "month_name")
WEEKDAY_NAME_SQL = _name_sql("DayOfWeek", WEEKDAY_NAMES, "weekday_name")


def month_name(spark, data_dir):
    """English name of every distinct month text."""
    return (read_flights(spark, data_dir).select("Month").distinct()
            .select("Month", month_name_expr("Month").alias("month_name")))


def weekday_name(spark, data_dir):
    """English name of every distinct weekday text (1 is Monday)."""
    return (read_flights(spark, data_dir).select("DayOfWeek").distinct()
            .select("DayOfWeek", weekday_name_expr("DayOfWeek").alias("weekday_name")))


PREPARE_FLIGHTS_SQL = PREPARED


def prepare_flights(spark, data_dir):
    """The prepared table, written with its audit side table below the work folder.

    Training and profiling jobs then read the written table instead of
    cleaning the raw records again.
    """
    out_dir = new_work_dir(spark, "prepared-flights")
    return write_prepared(cl.prepare_flights(read_flights(spark, data_dir)), out_dir).prepared


def preview_rows(spark, data_dir, n: int = 20):
    """A handful of prepared rows for eyeballing; which rows is not defined."""
    return cl.prepare_flights(read_flights(spark, data_dir)).prepared.limit(n)


def _cleaning_report_sql():
    complete = f"{NOT_CANCELLED} AND " + " AND ".join(f"{c} IS NOT NULL" for c in _CHECKED)
    ready = " AND ".join(f"{c} IS NOT NULL" for c in PREPARED_COLUMNS)
    return (
        "WITH prepared AS (" + prepared_sql() + "), counts AS (SELECT "
        "(SELECT count(*) FROM flights) AS raw, "
        f"(SELECT count(*) FROM flights WHERE {NOT_CANCELLED}) AS not_cancelled, "
        f"(SELECT count(*) FROM flights WHERE {NOT_CANCELLED} AND {STRAY_CODE}) AS stray_code, "
        f"(SELECT count(*) FROM flights WHERE {complete}) AS complete, "
        "(SELECT count(*) FROM prepared WHERE ArrDelay IS NULL) AS label_null, "
        f"(SELECT count(*) FROM prepared WHERE {ready}) AS model_ready) "
        "SELECT stage, rows FROM counts UNPIVOT (rows FOR stage IN "
        "(raw, not_cancelled, stray_code, complete, label_null, model_ready))")


CLEANING_REPORT_SQL = _cleaning_report_sql()


def cleaning_report(spark, data_dir):
    """Rows left after each cleaning stage, from one pass over the raw records."""
    return cl.cleaning_report(read_flights(spark, data_dir))
