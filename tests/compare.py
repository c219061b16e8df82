"""Order-free comparison of a Spark result with rows from DuckDB."""

import datetime
import math


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, digits=6):
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(duck_rows, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=2 * 10 ** -digits), (g, w)
            else:
                assert a == b, (g, w)
