"""Delay quantiles per carrier against exact order statistics."""

import math

from tarmac.plans import profiling


def test_quantiles_within_rank_error(spark, sf01):
    got = {r.UniqueCarrier: r for r in profiling.delay_quantiles_by_carrier(spark, sf01).collect()}
    rows = profiling.prepared(spark, sf01).select("UniqueCarrier", "ArrDelay").collect()
    by_carrier = {}
    for carrier, delay in rows:
        if delay is not None:
            by_carrier.setdefault(carrier, []).append(delay)
    assert set(got) == {r[0] for r in rows}
    for carrier, delays in by_carrier.items():
        delays.sort()
        n = len(delays)
        assert got[carrier].labelled == n
        for q, value in ((0.5, got[carrier].p50_arr_delay), (0.9, got[carrier].p90_arr_delay)):
            slack = max(1, math.ceil(n / 10000))
            rank = math.ceil(q * n) - 1
            lo, hi = delays[max(0, rank - slack)], delays[min(n - 1, rank + slack)]
            assert lo <= value <= hi, (carrier, q, value, lo, hi)
