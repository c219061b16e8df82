"""Integer-text and clock parsing against a plain-Python statement of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.functions import clock_to_minutes, integer_text

_INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_integer(text):
    if text is None:
        return None
    core = text.strip(" ")
    if not _INTEGER.fullmatch(core):
        return None
    value = int(core)
    return value if -2 ** 31 <= value < 2 ** 31 else None


def expected_minutes(text):
    n = expected_integer(text)
    if n is None:
        return None
    hours = (abs(n) // 100) * (1 if n >= 0 else -1)
    return hours * 60 + (n - hours * 100)


# Dirty field text of the kind extracts carry, made up for the test.
texts = st.one_of(st.none(), st.text(alphabet=" \t+-0123456789.NA", max_size=12),
                  st.integers(-3 * 10 ** 9, 3 * 10 ** 9).map(str))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_parsing_matches_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.orderBy("i").select(integer_text("v").alias("n"), clock_to_minutes("v").alias("m"))
    for value, row in zip(values, got.collect()):
        assert row.n == expected_integer(value), value
        assert row.m == expected_minutes(value), value
