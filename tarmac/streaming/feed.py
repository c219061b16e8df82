"""Continuous jobs over a feed of flight records, with Structured Streaming.

The feed is a folder where record files arrive (Parquet, the 29 raw
columns plus ``received_at``); files are taken in arrival order. Every
job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off. Row outputs use the file sink, whose commit log makes
each micro-batch appear exactly once; running aggregates keep their state
in the state store and publish the complete, small result table after
each micro-batch.
"""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tarmac.functions.calendar import flight_date
from tarmac.operators.cleaning import (
    audit_cancellation_code, filter_not_cancelled, prepare_flights)
from tarmac.operators.least_squares import fit_sums
from tarmac.operators.model import PREDICTION
from tarmac.operators.training import prepare_feed
from tarmac.schema import FEED_TIMESTAMP, LABEL, PREPARED_COLUMNS, RAW_COLUMNS


def feed_schema() -> StructType:
    """The feed's columns: the 29 raw text columns and ``received_at``."""
    return StructType([StructField(c, StringType()) for c in RAW_COLUMNS]
                      + [StructField(FEED_TIMESTAMP, TimestampType())])


# Partition column of published aggregate snapshots: the micro-batch id.
SNAPSHOT = "batch"


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None,
              schema: StructType | None = None) -> DataFrame:
    """Stream of raw feed records from the files arriving in ``folder``.

    A stream source needs a fixed schema: ``schema`` if given (use
    :func:`feed_schema` for a folder that is still empty), otherwise the
    schema of the files present at start.
    """
    if schema is None:
        reader = spark.read
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(folder)


def prepared_feed(feed: DataFrame) -> DataFrame:
    """Feed records cleaned by the batch rules; ``received_at`` passes through.

    As in the batch table, a label that is unreadable after conversion
    stays as NULL; nothing is dropped for lateness and nothing is merged.
    """
    return prepare_flights(feed, passthrough=(FEED_TIMESTAMP,)).prepared


def audited_feed(feed: DataFrame) -> DataFrame:
    """Feed records not cancelled yet carrying a cancellation code (all columns kept)."""
    return audit_cancellation_code(filter_not_cancelled(feed))


def scored_feed(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Predictions for labelled feed records; each row's prediction depends on that row only."""
    return model.transform(prepare_feed(feed, with_label=True)).select(
        *PREPARED_COLUMNS, FEED_TIMESTAMP, PREDICTION)


def delay_by_carrier(feed: DataFrame) -> DataFrame:
    """Running flights and mean arrival delay per carrier."""
    return prepared_feed(feed).groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(LABEL).cast("double").alias("mean_arr_delay"))


def flight_counts_by_date(feed: DataFrame) -> DataFrame:
    """Running flights and mean arrival delay per flight date.

    Records are grouped by the date they flew, however late they arrive, so
    no watermark drops them; the state holds one entry per flight date.
    """
    dated = prepared_feed(feed).withColumn(
        "flight_date", flight_date("Year", "Month", "DayofMonth"))
    return dated.filter(F.col("flight_date").isNotNull()).groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(LABEL).cast("double").alias("mean_arr_delay"))


def append_to_table(rows: DataFrame, table_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, exactly once per micro-batch."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_snapshot(aggregate: DataFrame, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Publish the complete result of a running aggregate after every micro-batch.

    Each micro-batch writes the whole (small) result as its own partition
    ``batch=<id>`` of ``table_dir``; earlier snapshots stay untouched, so a
    reader never sees a table being replaced. A batch replayed after a
    failure rewrites only its own partition with the same rows, so nothing
    is counted twice. :func:`read_snapshot` returns the latest result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(SNAPSHOT, F.lit(batch_id).cast("bigint")).write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy(SNAPSHOT).parquet(table_dir))

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete result written by :func:`publish_snapshot`."""
    snapshots = spark.read.parquet(table_dir)
    latest = snapshots.agg(F.max(SNAPSHOT)).first()[0]
    return snapshots.filter(F.col(SNAPSHOT) == F.lit(latest)).drop(SNAPSHOT)


class FeedTables(NamedTuple):
    prepared: StreamingQuery
    audit: StreamingQuery


def run_prepare(feed: DataFrame, table_dir: str, audit_dir: str, checkpoint_root: str,
                available_now: bool = True) -> FeedTables:
    """Clean the feed into ``table_dir`` and divert stray cancellation codes to ``audit_dir``."""
    return FeedTables(
        append_to_table(prepared_feed(feed), table_dir, f"{checkpoint_root}/prepared", available_now),
        append_to_table(audited_feed(feed), audit_dir, f"{checkpoint_root}/audit", available_now))


def drain(query: StreamingQuery) -> None:
    """Wait until a stream has caught up; raise what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_fit_sums(feed: DataFrame, inputs, table_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Store the least-squares sums of every micro-batch's model-ready records as a partition of its own.

    A batch that is replayed after a failure rewrites its own partition only, so no record
    is lost or counted twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (fit_sums(prepare_feed(batch), inputs, LABEL).withColumn(SNAPSHOT, F.lit(batch_id).cast("bigint")).write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(SNAPSHOT).parquet(table_dir))

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_fit_sums(spark: SparkSession, table_dir: str, known: DataFrame) -> DataFrame:
    """``known`` sums, such as the history's, with those stored for the feed; a feed without records adds none."""
    stored = spark.read.schema(known.schema).option("pathGlobFilter", "*.parquet").parquet(table_dir)
    return known.unionByName(stored.select(known.columns))
