"""Correlation of the label with candidate inputs, all columns in one pass."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import integer_text
from tarmac.schema import LABEL


def label_correlation(df: DataFrame, columns, label: str = LABEL, integer_text_columns=()) -> DataFrame:
    """Pearson r of ``label`` with each column over rows where both are present.

    One aggregation computes every column's co-moments. ``r`` is NULL when
    fewer than two pairs exist or either side has zero variance.
    ``integer_text_columns`` are text columns read as integers first.
    """
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(columns):
        x = (integer_text(c) if c in integer_text_columns else F.col(c)).cast("double")
        denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
        aggs += [F.try_divide(F.regr_sxy(y, x), denom).alias(f"r{i}"),
                 F.regr_count(y, x).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("r"),
                     F.col(f"n{i}").cast("bigint").alias("pairs")) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("t")).select("t.*")


def strongest(correlations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` columns with the largest |r| (NULL last, ties by name), ranked from 1."""
    order = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("column_name").asc())
    ranked = correlations.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "column_name", "r")
