"""Distributions of single columns: their drift between two tables, ranges and quartiles, and what gaps cost.

All measures come from counts per value, which merge from task to task; windows then run
over the different values of a column and not over its rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import integer_text
from tarmac.operators.cleaning import evaluate_once, filter_not_cancelled
from tarmac.schema import (
    CANCELLATION_COLUMNS, CATEGORICAL_COLUMNS, CLOCK_COLUMNS, INTEGER_COLUMNS, LABEL, LEAKAGE_COLUMNS, NUMERIC_CANDIDATES,
    NUMERIC_FEATURES, RAW_COLUMNS)


def value_counts(df: DataFrame, columns, measures: dict) -> DataFrame:
    """``column_name, value`` and the sums of ``measures`` for every value of each column, null included."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(cells.alias("cell"), *(m.alias(name) for name, m in measures.items()))
            .groupBy("cell.column_name", "cell.value").agg(*(F.sum(name).alias(name) for name in measures)))


def drift(earlier: DataFrame, recent: DataFrame, categoricals=CATEGORICAL_COLUMNS, numerics=NUMERIC_FEATURES) -> DataFrame:
    """How far each column of ``recent`` is distributed unlike that of ``earlier``, without nulls in either.

    Returns ``column_name, unseen_share, distance``. The distance of a categorical column is half the
    sum of the differences between the shares of its values (total variation); that of a
    numeric column is the largest difference between the shares at or below a value
    (Kolmogorov-Smirnov). Both results are null if a table has no rows.
    """
    columns = [*categoricals, *numerics]
    both = earlier.select(*columns, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        recent.select(*columns, F.lit(0).alias("a"), F.lit(1).alias("b")))
    column = Window.partitionBy("column_name")
    up_to = column.orderBy(F.col("value").try_cast("double")).rangeBetween(Window.unboundedPreceding, 0)
    shares = value_counts(both, columns, {"a": F.col("a"), "b": F.col("b")}).select(
        "column_name", "a", *(F.try_divide(n, F.sum(n).over(column)).alias(f"{n}_share") for n in "ab"),
        *(F.try_divide(F.sum(n).over(up_to), F.sum(n).over(column)).alias(f"{n}_below") for n in "ab"))
    known = F.count("a_share") * F.count("b_share") > 0
    numeric = F.col("column_name").isin(list(numerics))
    measured = shares.groupBy("column_name").agg(
        F.when(known, F.sum(F.when(F.col("a") == 0, F.col("b_share")).otherwise(0.0))).alias("unseen_share"),
        F.when(known, F.when(numeric, F.max(F.abs(F.col("a_below") - F.col("b_below"))))
               .otherwise(F.sum(F.abs(F.col("a_share") - F.col("b_share"))) / 2)).alias("distance"))
    names = earlier.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(measured, "column_name", "left")


def numeric_profile(prepared: DataFrame, columns=(*NUMERIC_CANDIDATES, LABEL)) -> DataFrame:
    """Known and missing values of integer columns with their range, mean, sample deviation and quartiles.

    A quartile is the smallest value with at least that share of all values at or below it.
    """
    column = Window.partitionBy("column_name")
    known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).over(column)
    below = F.sum("n").over(column.orderBy(F.col("number").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    counted = (value_counts(evaluate_once(prepared.select(*columns)), columns, {"n": F.lit(1)}).withColumn("number", F.col("value").cast("int"))
               .withColumns({"known": known, "below": below}))
    # Integer sums are exact, so the deviation doesn't depend on the order of rows.
    number, n = F.col("number").cast("decimal(20,0)"), F.col("n")
    total, squares = F.sum(number * n), F.sum(number * number * n)
    size = F.max("known")
    variance = F.try_divide(squares * size - total * total, (size * (size - 1)).cast("decimal(38,0)")).cast("double")

    def quartile(quarter: int):
        return F.min(F.when(F.col("below") * 4 >= F.col("known") * quarter, F.col("number")))

    measured = counted.groupBy("column_name").agg(
        size.alias("known"), F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("missing"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value"),
        F.try_divide(total.cast("double"), size.cast("double")).alias("mean"), F.sqrt(variance).alias("stddev"),
        quartile(1).alias("lower_quartile"), quartile(2).alias("median"), quartile(3).alias("upper_quartile"))
    names = prepared.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(measured, "column_name", "left").fillna(0, ["known", "missing"])


# Columns whose text must be a number for a flight to be used by a model.
READ_AS_NUMBERS = (*INTEGER_COLUMNS, *CLOCK_COLUMNS, "Month", "DayofMonth")


def rows_lost_by_column(raw: DataFrame) -> DataFrame:
    """Per column that the NULL checks cover: rows where it is missing or unreadable, and those lost by it alone."""
    checked = [c for c in RAW_COLUMNS if c not in LEAKAGE_COLUMNS + CANCELLATION_COLUMNS]
    state = {f"s{i}": F.when(F.col(c).isNull(), 1).when(integer_text(c).isNull() if c in READ_AS_NUMBERS else F.lit(False), 2)
             .otherwise(0) for i, c in enumerate(checked)}
    faults = reduce(lambda a, b: a + b, [(F.col(s) > 0).cast("int") for s in state])
    rows = filter_not_cancelled(raw).select(*(e.alias(s) for s, e in state.items())).withColumn("faults", faults)
    counts = rows.agg(*(F.struct(F.count_if(F.col(s) == 1).alias("missing"), F.count_if(F.col(s) == 2).alias("unreadable"),
                                 F.count_if((F.col(s) > 0) & (F.col("faults") == 1)).alias("lost_alone")).alias(s)
                        for s in state))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), *(F.col(f"s{i}.{n}").alias(n) for n in ("missing", "unreadable", "lost_alone")))
        for i, c in enumerate(checked)))))


def disruptions(raw: DataFrame, keys=("UniqueCarrier", "Year", "Month")) -> DataFrame:
    """Per group: flights, cancellations by reason, diversions, and delay minutes by cause."""
    cancelled = F.coalesce(integer_text("Cancelled") == 1, F.lit(False))
    minutes = {"carrier": "CarrierDelay", "weather": "WeatherDelay", "nas": "NASDelay", "security": "SecurityDelay",
               "late_aircraft": "LateAircraftDelay"}
    return raw.groupBy(*keys).agg(
        F.count("*").alias("flights"), F.count_if(cancelled).alias("cancelled"),
        *(F.count_if(cancelled & (F.col("CancellationCode") == code)).alias(f"cancelled_{code.lower()}") for code in "ABCD"),
        F.count_if(integer_text("Diverted") == 1).alias("diverted"),
        *(F.coalesce(F.sum(integer_text(c).cast("long")), F.lit(0)).alias(f"{name}_minutes") for name, c in minutes.items()))
