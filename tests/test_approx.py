"""Estimated distinct counts stay within 5% of the exact counts."""

from pyspark.sql import functions as F

from tarmac.plans import profiling


def test_approx_distinct_within_five_percent(spark, sf01):
    approx = {r.column_name: r.approx_distinct
              for r in profiling.approx_distinct_count(spark, sf01).collect()}
    exact = profiling.prepared(spark, sf01).agg(*[
        F.count_distinct(F.col(c).cast("string")).alias(c) for c in approx]).first()
    for c, estimate in approx.items():
        assert abs(estimate - exact[c]) <= 0.05 * exact[c], c


def test_approx_group_cardinality_within_five_percent(spark, sf01):
    approx = profiling.approx_group_cardinality(spark, sf01).first()
    exact = profiling.group_cardinality(spark, sf01).first()
    for field in ("aircraft", "flight_numbers", "carriers"):
        assert abs(approx[field] - exact[field]) <= 0.05 * exact[field], field
