"""Cleaning rules on one valid record and single-field changes of it."""

import pytest
from pyspark.sql import functions as F

from rows import raw_frame, record
from tarmac.operators import cleaning as cl
from tarmac.operators import profiling as prof
from tarmac.schema import LEAKAGE_COLUMNS, PREPARED_COLUMNS

# (change, listed by the audit, kept by prepare_flights, model-ready)
CASES = [
    ({}, False, True, True),
    ({"Cancelled": "1"}, False, False, False),
    ({"Cancelled": ""}, False, False, False),
    ({"Cancelled": "NA"}, False, False, False),
    ({"Cancelled": None}, False, False, False),
    ({"Cancelled": " 0"}, False, True, True),
    ({"CancellationCode": "B"}, True, True, True),
    ({"CancellationCode": "null"}, False, True, True),
    ({"CancellationCode": " null"}, True, True, True),
    ({"CancellationCode": ""}, True, True, True),
    ({"AirTime": None}, False, True, True),
    ({"TailNum": None}, False, False, False),
    ({"ArrDelay": None}, False, False, False),
    ({"ArrDelay": "NA"}, False, True, False),
    ({"Distance": "NA"}, False, True, False),
    ({"DepTime": "NA"}, False, True, False),
    ({"DepDelay": "12.00"}, False, True, False),
    ({"TaxiOut": "23 "}, False, True, True),
]


@pytest.mark.parametrize("change, audited, kept, ready", CASES)
def test_single_field_changes(spark, change, audited, kept, ready):
    raw = raw_frame(spark, [record(**change)])
    prepared = cl.prepare_flights(raw)
    assert prepared.audit.count() == int(audited)
    assert prepared.prepared.count() == int(kept)
    assert cl.model_ready(prepared.prepared).count() == int(ready)


def test_prepared_values_and_schema(spark):
    row = cl.prepare_flights(raw_frame(spark, [record()])).prepared.first()
    assert tuple(row.asDict()) == PREPARED_COLUMNS
    assert row.DepTime == 18 * 60 + 45 and row.CRSDepTime == 18 * 60 + 35
    assert row.CRSArrTime == 23 * 60 + 10
    assert row.RushHour == "High" and row.TypeDAY == "Vacation" and row.Year == 2007
    assert row.Month == "7" and row.TaxiOut == 23


def test_no_leakage_column_survives(spark):
    prepared = cl.prepare_flights(raw_frame(spark, [record()])).prepared
    assert not set(LEAKAGE_COLUMNS) & set(prepared.columns)
    assert not set(LEAKAGE_COLUMNS) & set(cl.drop_leakage_columns(
        raw_frame(spark, [record()])).columns)


def test_repeated_rows_are_kept(spark):
    raw = raw_frame(spark, [record(), record(), record(CancellationCode="B")] * 2)
    assert cl.prepare_flights(raw).prepared.count() == 6
    assert cl.prepare_flights(raw).audit.count() == 2


def test_cleaning_report_laws(spark):
    raw = raw_frame(spark, [record(**c) for c, *_ in CASES])
    report = {r.stage: r.rows for r in cl.cleaning_report(raw).collect()}
    prepared = cl.prepare_flights(raw).prepared
    assert report["raw"] == len(CASES)
    assert report["complete"] == prepared.count()
    assert report["model_ready"] == cl.model_ready(prepared).count()
    assert report["stray_code"] == cl.prepare_flights(raw).audit.count()
    assert report["label_null"] == prepared.filter(F.col("ArrDelay").isNull()).count()
    assert report["raw"] >= report["not_cancelled"] >= report["complete"] >= report["model_ready"]
    assert report["complete"] - report["label_null"] >= report["model_ready"]


def test_absent_month_and_unlabelled_group(spark):
    raw = raw_frame(spark, [record(Month="3", Dest="ZZZ", ArrDelay="NA"), record(Month="3")])
    prepared = cl.prepare_flights(raw).prepared
    months = {r.Month: r.flights for r in prof.count_by_number(prepared, "Month", 1, 12).collect()}
    assert months[2] == 0 and months[3] == 2 and sum(months.values()) == 2
    by_dest = {r.Dest: r for r in prof.mean_delay_by(prepared, ["Dest"]).collect()}
    assert by_dest["ZZZ"].flights == 1 and by_dest["ZZZ"].mean_arr_delay is None
    profile = prof.profile_flights(prepared)
    dims = {r.dimension: 0 for r in profile.collect()}
    for r in profile.collect():
        dims[r.dimension] += r.flights
    assert set(dims.values()) == {2}
    assert profile.filter("dimension = 'Month' AND value = '2'").first().flights == 0


def test_distinct_count_counts_null_once(spark):
    raw = raw_frame(spark, [record(Year="2007"), record(Year="NA"), record(Year="2008"),
                            record(Year="x")])
    prepared = cl.prepare_flights(raw).prepared
    counts = {r.column_name: r.distinct_values for r in prof.distinct_count(prepared).collect()}
    assert counts["Year"] == 3
