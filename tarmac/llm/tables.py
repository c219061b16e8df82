"""Reading corpus tables and keeping intermediate results in the shared work folder."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_work_dir
from tarmac.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def whole_text(name: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new table in the shared work folder and read it back.

    This cuts the lineage: later steps read files that every executor reaches,
    so a lost executor costs a reread and not the work behind the table. The
    reread table also has a known size, by which the planner can choose joins.
    """
    spark = df.sparkSession
    path = os.path.join(new_work_dir(spark, "llm"), purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


SALTS = 256


def with_group(rows: DataFrame, key: str, pick: Callable[[str], Column], name: str) -> DataFrame:
    """Add what ``pick`` chooses of each group's ``doc_id`` as ``name``, and ``group_size``.

    ``pick`` is ``F.min`` or ``F.max``. Rows of one ``key`` are dealt out over up
    to 256 salts, so that a group which makes up much of the table is spread
    over as many tasks. Rows without a key are left out.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    groups = (salted.groupBy(key, "salt").agg(pick("doc_id").alias(name), F.count("*").alias("group_size"))
              .groupBy(key).agg(pick(name).alias(name), F.sum("group_size").alias("group_size"),
                                F.collect_list("salt").alias("salts"))
              .select(key, name, "group_size", F.explode("salts").alias("salt")))
    return salted.join(groups, [key, "salt"]).drop("salt")
