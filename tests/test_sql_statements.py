"""Each exact query against its plain SQL statement, run by DuckDB over the same tables."""

import os

import pytest

from compare import assert_same_rows
from tarmac.plans import cleaning, history, modelling, profiling, streams

PAIRS = []
for module in (cleaning, history, profiling, modelling, streams):
    for attr in dir(module):
        if attr.endswith("_SQL") and attr not in ("PREPARED_SQL",):
            name = attr[:-4].lower()
            if callable(getattr(module, name, None)):
                PAIRS.append((module, name))


def _dirs(root):
    found = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("module, name", PAIRS, ids=[n for _, n in PAIRS])
def test_query_matches_sql_statement(spark, data_root, duck_tables, module, name):
    for data_dir in _dirs(data_root):
        con = duck_tables(data_dir)
        want = con.execute(getattr(module, name.upper() + "_SQL")).fetchall()
        assert_same_rows(getattr(module, name)(spark, data_dir), want)


def test_every_exact_query_has_sql():
    names = {n for _, n in PAIRS}
    assert {"mean_delay_by_carrier", "profile_flights", "prepare_flights", "cleaning_report",
            "string_index", "linear_regression", "stream_prepare_flights"} <= names
