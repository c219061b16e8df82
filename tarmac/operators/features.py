"""Category vocabularies and the layout of the model's feature vector.

These tables state, as data, what the MLlib encoding stages do: values are
numbered by falling frequency (ties by ascending text), one-hot blocks drop
their last value, constant columns are pruned, and the blocks are followed
by the numeric inputs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES


def category_counts(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """``(column_name, value, count)`` for every non-NULL value of each column, one shuffle."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(pairs.alias("p")).select("p.*")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def string_index(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Vocabulary of each column: ``index`` by falling count, ties by ascending text.

    The ranking window holds one column's distinct values, which is the
    vocabulary the model stores anyway.
    """
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return category_counts(df, columns).withColumn(
        "index", (F.row_number().over(order) - 1).cast("int"))


def one_hot_slots(vocabulary: DataFrame) -> DataFrame:
    """Slot of each value in its column's one-hot block; the last index has none (all zeros)."""
    width = (F.count(F.lit(1)).over(Window.partitionBy("column_name")) - 1).cast("int")
    return vocabulary.withColumn("block_width", width).select(
        "column_name", "value",
        F.when(F.col("index") < F.col("block_width"), F.col("index")).cast("int").alias("slot"),
        "block_width")


def prune_constant_categoricals(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Whether each candidate column holds at least two values, and the kept columns' order.

    One aggregation of ``min != max`` per column; no distinct values are shuffled.
    """
    wide = df.agg(*[(F.min(c) != F.max(c)).alias(f"k{i}") for i, c in enumerate(columns)])
    kept = [F.coalesce(F.col(f"k{i}"), F.lit(False)) for i in range(len(columns))]
    rows = []
    for i, c in enumerate(columns):
        before = sum((kept[j].cast("int") for j in range(i + 1)), F.lit(0))
        rows.append(F.struct(F.lit(c).alias("column_name"), kept[i].alias("kept"),
                             F.when(kept[i], before).cast("int").alias("position")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def feature_layout(vocabulary: DataFrame, columns=CATEGORICAL_COLUMNS,
                   numerics=NUMERIC_FEATURES) -> DataFrame:
    """One row per feature-vector position: its source column and category.

    Columns with fewer than two values have no slot; the other one-hot blocks
    follow ``columns`` order and the numeric inputs come last. The numbering
    window holds the vocabulary, which the model stores anyway.
    """
    block = F.array_position(F.array(*map(F.lit, columns)), F.col("column_name"))
    slots = one_hot_slots(vocabulary).filter(F.col("slot").isNotNull() & (block > 0)).select(
        block.alias("block"), "slot", F.col("column_name").alias("source_column"), "value")
    tail = vocabulary.sparkSession.createDataFrame(
        [(len(columns) + 1, i, name, None) for i, name in enumerate(numerics)],
        "block long, slot int, source_column string, value string")
    order = Window.partitionBy(F.lit(0)).orderBy("block", "slot")
    return slots.unionByName(tail).select(
        (F.row_number().over(order) - 1).cast("int").alias("position"), "source_column", "value")
