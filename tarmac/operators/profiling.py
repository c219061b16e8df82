"""Profiles of prepared flights: counts, mean delays and cardinalities.

Each profile is one scan and one aggregation. Spark aggregates partially on
the map side before the shuffle, so a hub airport or a dominant carrier
costs one hash-map entry per task rather than a hot reducer.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import integer_text
from tarmac.schema import CALENDAR_RANGES, CATEGORICAL_COLUMNS, LABEL, PROFILE_DIMENSIONS


def _unpivot_struct(df: DataFrame, rows) -> DataFrame:
    """Turn one wide row into several narrow ones; ``rows`` is a list of struct columns."""
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def row_count(prepared: DataFrame) -> DataFrame:
    return prepared.agg(F.count(F.lit(1)).alias("prepared_rows"))


def mean_delay_by(prepared: DataFrame, keys, label: str = LABEL) -> DataFrame:
    """Flights and mean non-NULL label per distinct key; all-NULL groups get a NULL mean."""
    return prepared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(label).cast("double").alias("mean_arr_delay"),
    )


def count_by_number(prepared: DataFrame, column: str, first: int, last: int) -> DataFrame:
    """Flights per integer ``first..last`` of a text column, listing absent numbers as 0.

    The full range comes from ``spark.range`` rows of weight 0 added to the
    aggregation input, so no join is needed.
    """
    number = integer_text(column)
    counted = (prepared.select(number.alias(column), F.lit(1).alias("one"))
               .filter(F.col(column).between(first, last)))
    spine = prepared.sparkSession.range(first, last + 1).select(
        F.col("id").cast("int").alias(column), F.lit(0).alias("one"))
    return (counted.unionByName(spine).groupBy(column)
            .agg(F.sum("one").cast("bigint").alias("flights")))


def profile_flights(prepared: DataFrame, dimensions=PROFILE_DIMENSIONS,
                    ranges=CALENDAR_RANGES, label: str = LABEL) -> DataFrame:
    """Counts and mean label for every value of several dimensions, from one scan.

    Each row becomes one ``(dimension, value)`` pair per dimension and a
    single aggregation groups them all. Calendar dimensions always list
    their full number range, with 0 flights where absent.
    """
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"),
                      F.lit(1).alias("one"), F.col(label).alias("y")) for d in dimensions]
    long = _unpivot_struct(prepared, pairs)
    spark = prepared.sparkSession
    spines = [
        spark.range(first, last + 1).select(
            F.lit(d).alias("dimension"), F.col("id").cast("string").alias("value"),
            F.lit(0).alias("one"), F.lit(None).cast(long.schema["y"].dataType).alias("y"))
        for d, first, last in ranges if d in dimensions
    ]
    rows = reduce(DataFrame.unionByName, spines, long)
    return rows.groupBy("dimension", "value").agg(
        F.sum("one").cast("bigint").alias("flights"),
        F.count("y").alias("labelled"),
        F.avg("y").cast("double").alias("mean_arr_delay"),
    )


def group_cardinality(prepared: DataFrame) -> DataFrame:
    """Exact numbers of aircraft, flight numbers and carriers (texts compared exactly)."""
    return prepared.agg(
        F.count_distinct("TailNum").alias("aircraft"),
        F.count_distinct("FlightNum").alias("flight_numbers"),
        F.count_distinct("UniqueCarrier").alias("carriers"),
    )


# Relative standard deviation of the HyperLogLog++ estimates: precision 12
# (4096 registers, 1.6% standard error), so a 5% error is three standard
# errors away. Spark keeps one aggregation-buffer field per sketch word, so
# each precision step up doubles the cost per row.
APPROX_RSD = 0.0175


def approx_group_cardinality(prepared: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimates of :func:`group_cardinality`; one pass, no exact dedup shuffle."""
    return prepared.agg(
        F.approx_count_distinct("TailNum", rsd).alias("aircraft"),
        F.approx_count_distinct("FlightNum", rsd).alias("flight_numbers"),
        F.approx_count_distinct("UniqueCarrier", rsd).alias("carriers"),
    )


def _with_null_value(col: str) -> Column:
    return F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))


def distinct_count(prepared: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Exact number of values per column, NULL counting as one value of its own."""
    wide = prepared.agg(*[_with_null_value(c).cast("bigint").alias(c) for c in columns])
    return _unpivot_struct(wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("distinct_values"))
        for c in columns])


def approx_distinct_count(prepared: DataFrame, columns, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL values per column (HyperLogLog++)."""
    wide = prepared.agg(*[
        F.approx_count_distinct(F.col(c).cast("string"), rsd).alias(c) for c in columns])
    return _unpivot_struct(wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct"))
        for c in columns])


# A flight is on time when it arrives less than this many minutes late.
ON_TIME_LIMIT = 15


def on_time_rate_by(prepared: DataFrame, keys, label: str = LABEL,
                    limit: int = ON_TIME_LIMIT) -> DataFrame:
    """Per group: flights, labelled flights, those on time (< ``limit`` minutes late),
    their share among labelled flights (NULL when none) and the mean label."""
    on_time = F.col(label) < limit
    return prepared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(label).alias("labelled"),
        F.count_if(on_time).alias("on_time"),
        F.try_divide(F.count_if(on_time), F.count(label)).cast("double").alias("on_time_rate"),
        F.avg(label).cast("double").alias("mean_arr_delay"),
    )


def delay_by_departure_hour(prepared: DataFrame, label: str = LABEL) -> DataFrame:
    """Flights, mean arrival and mean departure delay per scheduled departure hour.

    The hour is the scheduled departure in minutes divided by 60 (``2400``
    is hour 24); rows without a readable departure clock are left out.
    """
    hour = F.floor(F.col("CRSDepTime") / 60).cast("int").alias("dep_hour")
    return (prepared.select(hour, label, "DepDelay").filter(F.col("dep_hour").isNotNull())
            .groupBy("dep_hour").agg(
                F.count(F.lit(1)).alias("flights"),
                F.avg(label).cast("double").alias("mean_arr_delay"),
                F.avg("DepDelay").cast("double").alias("mean_dep_delay")))


def delay_quantiles_by(prepared: DataFrame, keys, quantiles=(0.5, 0.9), accuracy: int = 10000,
                       label: str = LABEL) -> DataFrame:
    """Approximate quantiles of the label per group, from mergeable sketches.

    Each task summarises its rows per group and the summaries merge after
    the shuffle, so a group holding a large share of all rows is never
    gathered in one place. The rank error is at most ``1 / accuracy`` of the
    group's labelled rows.
    """
    q = F.percentile_approx(label, list(quantiles), accuracy)
    names = [f"p{round(x * 100)}_arr_delay" for x in quantiles]
    return prepared.groupBy(*keys).agg(F.count(label).alias("labelled"), q.alias("_q")).select(
        *keys, "labelled", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
