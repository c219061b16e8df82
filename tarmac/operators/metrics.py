"""Accuracy of predictions: RMSE and R² as aggregations.

Both metrics come from one pass; only rows where label and prediction are
both present count, and an undefined metric is NULL instead of an error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _complete(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def _squared_error():
    e = F.col("_prediction") - F.col("_label")
    return F.avg(e * e)


def evaluation_by(df: DataFrame, keys, label: str, prediction: str,
                  count_name: str = "pairs") -> DataFrame:
    """Per group of ``keys``: row count, RMSE and R² = 1 − MSE / population variance of the label."""
    rows = _complete(df, label, prediction).select(
        *keys, F.col(label).cast("double").alias("_label"),
        F.col(prediction).cast("double").alias("_prediction"))
    mse = _squared_error()
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop("_label"))).alias("r2"),
    )


def evaluation_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``pairs``, ``rmse`` and ``r2`` over complete label/prediction pairs."""
    return evaluation_by(df, [], label, prediction)


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: root mean squared error, NULL when there is no complete pair."""
    return evaluation_report(df, label, prediction).select("rmse")


def r2(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: coefficient of determination about the mean of the evaluated labels."""
    return evaluation_report(df, label, prediction).select("r2")


def error_by(df: DataFrame, keys, label: str, prediction: str) -> DataFrame:
    """Per group: scored rows, RMSE and mean signed error (prediction − label)."""
    rows = _complete(df, label, prediction).select(
        *keys, (F.col(prediction) - F.col(label)).cast("double").alias("e"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg("e").alias("mean_error"),
    )
