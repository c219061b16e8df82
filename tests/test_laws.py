"""Laws that hold between queries on the given tables."""

from collections import Counter

from tarmac.operators.cleaning import prepare_flights
from tarmac.plans import cleaning, modelling, profiling
from tarmac.sources.tables import read_flights


def test_preview_rows_are_prepared_rows(spark, sf01):
    preview = [tuple(r) for r in cleaning.preview_rows(spark, sf01, n=20).collect()]
    prepared = Counter(tuple(r) for r in prepare_flights(read_flights(spark, sf01)).prepared.collect())
    assert len(preview) == 20
    for row, times in Counter(preview).items():
        assert prepared[row] >= times


def test_calendar_counts_sum_to_row_count(spark, sf01):
    rows = profiling.row_count(spark, sf01).first().prepared_rows
    for query in (profiling.count_by_weekday, profiling.count_by_month,
                  profiling.count_by_day_of_month):
        assert sum(r.flights for r in query(spark, sf01).collect()) == rows


def test_profile_dimensions_sum_to_row_count(spark, sf01):
    rows = profiling.row_count(spark, sf01).first().prepared_rows
    totals = Counter()
    for r in profiling.profile_flights(spark, sf01).collect():
        totals[r.dimension] += r.flights
    assert set(totals.values()) == {rows} and len(totals) == 8


def test_cleaning_report_matches_other_queries(spark, sf01):
    report = {r.stage: r.rows for r in cleaning.cleaning_report(spark, sf01).collect()}
    assert report["complete"] == profiling.row_count(spark, sf01).first().prepared_rows
    assert report["stray_code"] == cleaning.audit_cancellation_code(spark, sf01).count()
    assert report["model_ready"] == modelling.train_test_split(spark, sf01).count()


def test_split_share_near_weights(spark, sf01):
    split = modelling.train_test_split(spark, sf01)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total >= 10000 and abs(counts["train"] / total - 0.8) <= 0.01
