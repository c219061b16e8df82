"""Boundary cases of the scalar expressions."""

import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.functions import (
    clock_to_minutes, day_type, flight_date, integer_text, month_name, rush_hour_band,
    rush_hour_band_of_clock, weekday_name)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_integer_text(spark):
    values = ["-7", " 12", "12 ", "12.00", "NA", "", None, "+5", "\t12", "1 2", "99999999999",
              "0930", "-", "+", "1-2"]
    want = [-7, 12, 12, None, None, None, None, 5, None, None, None, 930, None, None, None]
    assert _one_column(spark, values, integer_text("v")) == want


def test_clock_to_minutes(spark):
    values = ["0", "5", "100", "0930", "1275", "2359", "2400", "-130", "NA", None]
    want = [0, 5, 60, 570, 795, 1439, 1440, -90, None, None]
    assert _one_column(spark, values, clock_to_minutes("v")) == want


def test_rush_hour_band(spark):
    values = [0, 659, 660, 960, 1019, 1020, 1260, 1261, 1440, None]
    want = ["Low", "Low", "Medium", "Medium", "Medium", "High", "High", "Medium", "Medium", None]
    assert _one_column(spark, values, rush_hour_band("v"), "int") == want


def test_rush_hour_band_of_clock(spark):
    assert _one_column(spark, ["1700", "2101", "1059", "NA"], rush_hour_band_of_clock("v")) == [
        "High", "Medium", "Low", None]


@pytest.mark.parametrize("month, day, want", [
    ("12", "22", "Normal"), ("12", "23", "Christmas"), ("1", "6", "Christmas"),
    ("1", "7", "Normal"), ("3", "23", "Normal"), ("6", "30", "Normal"), ("7", "1", "Vacation"),
    ("8", "31", "Vacation"), ("9", "1", "Normal"), ("7", None, None), (None, "3", None),
    (" 12", "25 ", "Christmas"), ("NA", "1", None)])
def test_day_type(spark, month, day, want):
    df = spark.createDataFrame([(month, day)], "m string, d string")
    assert df.select(day_type("m", "d")).first()[0] == want


def test_day_type_easter_option(spark):
    df = spark.createDataFrame([("3", "23"), ("3", "22")], "m string, d string")
    got = [r[0] for r in df.select(day_type("m", "d", easter=True)).collect()]
    assert got == ["Easter", "Normal"]


def test_month_and_weekday_names(spark):
    assert _one_column(spark, ["1", "11", "12", "01", "13", " 1", "", None], month_name("v")) == [
        "January", "November", "December", None, None, None, None, None]
    assert _one_column(spark, ["1", "7", "0", "07", "8"], weekday_name("v")) == [
        "Monday", "Sunday", None, None, None]


def test_flight_date(spark):
    df = spark.createDataFrame(
        [(2008, "2", "29"), (2009, "2", "29"), (2008, "13", "1"), (2008, "12", "31"),
         (2008, "NA", "1"), (2008, "1", "0")], "y int, m string, d string")
    got = [r[0] for r in df.select(flight_date("y", "m", "d")).collect()]
    assert got == [datetime.date(2008, 2, 29), None, None, datetime.date(2008, 12, 31), None, None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("0930", "12", "25")], "c string, m string, d string")
    plan = df.select(clock_to_minutes("c"), day_type("m", "d"), F.lit(1))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
