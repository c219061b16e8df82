"""Profiling queries over prepared flights."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import profiling as prof
from tarmac.operators.cleaning import prepare_flights
from tarmac.plans.sql_text import int_text, mean_delay_sql, with_prepared
from tarmac.schema import CALENDAR_RANGES, CATEGORICAL_COLUMNS, PROFILE_DIMENSIONS
from tarmac.sources.tables import read_flights


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared flights of ``data_dir`` (lazy; cleaned on every use)."""
    return prepare_flights(read_flights(spark, data_dir)).prepared


# Mean arrival delay per single grouping column.
MEAN_DELAY_BY_WEEKDAY_SQL = mean_delay_sql(["DayOfWeek"])
MEAN_DELAY_BY_MONTH_SQL = mean_delay_sql(["Month"])
MEAN_DELAY_BY_DAY_OF_MONTH_SQL = mean_delay_sql(["DayofMonth"])
MEAN_DELAY_BY_ORIGIN_SQL = mean_delay_sql(["Origin"])
MEAN_DELAY_BY_DEST_SQL = mean_delay_sql(["Dest"])
MEAN_DELAY_BY_AIRCRAFT_SQL = mean_delay_sql(["TailNum"])
MEAN_DELAY_BY_FLIGHT_NUMBER_SQL = mean_delay_sql(["FlightNum"])
MEAN_DELAY_BY_CARRIER_SQL = mean_delay_sql(["UniqueCarrier"])
MEAN_DELAY_BY_ROUTE_SQL = mean_delay_sql(["Origin", "Dest"])
MEAN_DELAY_BY_RUSH_HOUR_AND_DAY_TYPE_SQL = mean_delay_sql(["RushHour", "TypeDAY"])
MEAN_DELAY_BY_CARRIER_AND_MONTH_SQL = mean_delay_sql(["UniqueCarrier", "Month"])


def mean_delay_by_weekday(spark, data_dir):
    """Flights and mean arrival delay per weekday text."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["DayOfWeek"])


def mean_delay_by_month(spark, data_dir):
    """Flights and mean arrival delay per month text."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["Month"])


def mean_delay_by_day_of_month(spark, data_dir):
    """Flights and mean arrival delay per day-of-month text."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["DayofMonth"])


def mean_delay_by_origin(spark, data_dir):
    """Flights and mean arrival delay per departure airport."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["Origin"])


def mean_delay_by_dest(spark, data_dir):
    """Flights and mean arrival delay per arrival airport."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["Dest"])


def mean_delay_by_aircraft(spark, data_dir):
    """Flights and mean arrival delay per tail number."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["TailNum"])


def mean_delay_by_flight_number(spark, data_dir):
    """Flights and mean arrival delay per flight number, pooled across carriers."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["FlightNum"])


def mean_delay_by_carrier(spark, data_dir):
    """Flights and mean arrival delay per carrier."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["UniqueCarrier"])


def mean_delay_by_route(spark, data_dir):
    """Flights and mean arrival delay per origin and destination pair."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["Origin", "Dest"])


def mean_delay_by_rush_hour_and_day_type(spark, data_dir):
    """Flights and mean arrival delay per rush-hour band and day type."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["RushHour", "TypeDAY"])


def mean_delay_by_carrier_and_month(spark, data_dir):
    """Flights and mean arrival delay per carrier and month."""
    return prof.mean_delay_by(prepared(spark, data_dir), ["UniqueCarrier", "Month"])


ROW_COUNT_SQL = with_prepared("SELECT count(*) AS prepared_rows FROM prepared")


def row_count(spark, data_dir):
    """Number of prepared flights."""
    return prof.row_count(prepared(spark, data_dir))


def _count_by_sql(column: str, first: int, last: int) -> str:
    return with_prepared(
        f"SELECT CAST(r.n AS INTEGER) AS {column}, count(p.v) AS flights "
        f"FROM range({first}, {last + 1}) AS r(n) LEFT JOIN "
        f"(SELECT {int_text(column)} AS v FROM prepared) AS p ON p.v = r.n GROUP BY r.n")


COUNT_BY_WEEKDAY_SQL = _count_by_sql("DayOfWeek", 1, 7)
COUNT_BY_MONTH_SQL = _count_by_sql("Month", 1, 12)
COUNT_BY_DAY_OF_MONTH_SQL = _count_by_sql("DayofMonth", 1, 31)


def count_by_weekday(spark, data_dir):
    """Prepared flights per weekday number 1 to 7, zero where absent."""
    return prof.count_by_number(prepared(spark, data_dir), "DayOfWeek", 1, 7)


def count_by_month(spark, data_dir):
    """Prepared flights per month number 1 to 12, zero where absent."""
    return prof.count_by_number(prepared(spark, data_dir), "Month", 1, 12)


def count_by_day_of_month(spark, data_dir):
    """Prepared flights per day-of-month number 1 to 31, zero where absent."""
    return prof.count_by_number(prepared(spark, data_dir), "DayofMonth", 1, 31)


def _profile_sql() -> str:
    pairs = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, 1 AS one, ArrDelay AS y FROM prepared"
        for d in PROFILE_DIMENSIONS)
    spine = " UNION ALL ".join(
        f"SELECT '{d}', CAST(n AS VARCHAR), 0, NULL FROM range({a}, {b + 1}) AS r(n)"
        for d, a, b in CALENDAR_RANGES)
    return with_prepared(
        f"SELECT dimension, value, CAST(sum(one) AS BIGINT) AS flights, count(y) AS labelled, "
        f"avg(y) AS mean_arr_delay FROM ({pairs} UNION ALL {spine}) AS t "
        f"GROUP BY dimension, value")


PROFILE_FLIGHTS_SQL = _profile_sql()


def profile_flights(spark, data_dir):
    """Counts and mean arrival delay for every value of eight dimensions, in one table."""
    return prof.profile_flights(prepared(spark, data_dir))


GROUP_CARDINALITY_SQL = with_prepared(
    "SELECT count(DISTINCT TailNum) AS aircraft, count(DISTINCT FlightNum) AS flight_numbers, "
    "count(DISTINCT UniqueCarrier) AS carriers FROM prepared")


def group_cardinality(spark, data_dir):
    """Exact numbers of aircraft, flight numbers and carriers."""
    return prof.group_cardinality(prepared(spark, data_dir))


def approx_group_cardinality(spark, data_dir):
    """Estimated numbers of aircraft, flight numbers and carriers."""
    return prof.approx_group_cardinality(prepared(spark, data_dir))


DISTINCT_COUNT_SQL = with_prepared(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL "
    f"THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM prepared"
    for c in CATEGORICAL_COLUMNS))


def distinct_count(spark, data_dir):
    """Exact number of values of each categorical model column, NULL counting once."""
    return prof.distinct_count(prepared(spark, data_dir))


# Columns whose distinct values are estimated.
APPROX_COLUMNS = ("Year", "Dest", "Origin", "RushHour", "TypeDAY", "TailNum", "FlightNum",
                  "UniqueCarrier")


def approx_distinct_count(spark, data_dir):
    """Estimated number of distinct values of eight categorical columns."""
    return prof.approx_distinct_count(prepared(spark, data_dir), APPROX_COLUMNS)


ON_TIME_RATE_BY_CARRIER_SQL = with_prepared(
    "SELECT UniqueCarrier, count(*) AS flights, count(ArrDelay) AS labelled, "
    "count(*) FILTER (WHERE ArrDelay < 15) AS on_time, "
    "CAST(count(*) FILTER (WHERE ArrDelay < 15) AS DOUBLE) / NULLIF(count(ArrDelay), 0) "
    "AS on_time_rate, avg(ArrDelay) AS mean_arr_delay FROM prepared GROUP BY UniqueCarrier")


def on_time_rate_by_carrier(spark, data_dir):
    """Share of each carrier's labelled flights arriving less than 15 minutes late."""
    return prof.on_time_rate_by(prepared(spark, data_dir), ["UniqueCarrier"])


DELAY_BY_DEPARTURE_HOUR_SQL = with_prepared(
    "SELECT CAST(floor(CRSDepTime / 60) AS INTEGER) AS dep_hour, count(*) AS flights, "
    "avg(ArrDelay) AS mean_arr_delay, avg(DepDelay) AS mean_dep_delay FROM prepared "
    "WHERE CRSDepTime IS NOT NULL GROUP BY 1")


def delay_by_departure_hour(spark, data_dir):
    """How delays build up over the day: flights and mean delays per scheduled hour."""
    return prof.delay_by_departure_hour(prepared(spark, data_dir))


def delay_quantiles_by_carrier(spark, data_dir):
    """Median and 90th percentile of arrival delay per carrier, beyond what the mean shows."""
    return prof.delay_quantiles_by(prepared(spark, data_dir), ["UniqueCarrier"])
