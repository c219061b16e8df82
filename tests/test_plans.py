"""Physical plan checks: pushdown, pruning, shuffle counts, no Python evaluation."""

import pytest

from tarmac.operators.cleaning import prepare_flights
from tarmac.plans import cleaning, extracts, modelling, profiling
from tarmac.schema import LEAKAGE_COLUMNS
from tarmac.sources.tables import read_flights


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    df.write.format("noop").mode("overwrite").save()
    final = _plan(df)
    return final.count("Exchange hashpartitioning") + final.count("Exchange SinglePartition") + \
        final.count("Exchange RoundRobinPartitioning")


@pytest.mark.parametrize("query", [
    cleaning.prepare_flights, cleaning.cleaning_report, profiling.profile_flights,
    profiling.mean_delay_by_route, modelling.label_correlation, modelling.string_index,
    modelling.skip_unseen_categories, extracts.load_flights_csv])
def test_no_python_in_plans(spark, sf001, query):
    text = _plan(query(spark, sf001))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_cleaning_reads_no_leakage_column_and_pushes_filters(spark, sf001):
    df = prepare_flights(read_flights(spark, sf001)).prepared
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Year)" in text
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert not any(f"{c}:" in read for c in LEAKAGE_COLUMNS)
    assert _exchanges(df) == 0


@pytest.mark.parametrize("query, shuffles", [
    (profiling.mean_delay_by_carrier, 1), (profiling.profile_flights, 1),
    (cleaning.cleaning_report, 1), (modelling.label_correlation, 1)])
def test_one_shuffle_per_profile(spark, sf001, query, shuffles):
    assert _exchanges(query(spark, sf001)) == shuffles


def test_profile_scans_only_needed_columns(spark, sf001):
    text = _plan(profiling.mean_delay_by_carrier(spark, sf001))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "ArrTime:" not in read and "WeatherDelay:" not in read


def test_unseen_check_joins_nothing(spark, sf001):
    df = modelling.skip_unseen_categories(spark, sf001)
    assert _exchanges(df) == 0 and "Join" not in _plan(df)


def test_distinct_count_of_no_rows_is_zero(spark):
    from tarmac.operators.profiling import distinct_count

    empty = spark.createDataFrame([], "Dest string, Origin string")
    assert {row.distinct_values for row in distinct_count(empty, ("Dest", "Origin")).collect()} == {0}
