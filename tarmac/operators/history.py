"""Keeping the flight history up to date, and following aircraft from flight to flight."""

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import integer_text
from tarmac.operators.cleaning import evaluate_once
from tarmac.operators.training import write_table
from tarmac.schema import FEED_TIMESTAMP, LABEL, RAW_COLUMNS
from tarmac.session import new_work_dir

# What identifies a flight: numbers are compared by value, codes as they are written.
NUMBER_KEYS = ("Year", "Month", "DayofMonth", "FlightNum", "CRSDepTime")
CODE_KEYS = ("UniqueCarrier", "Origin", "Dest")


def flight_identity() -> Column:
    """One value per flight over raw records: 0930 equals 930, and text that is no number equals itself only."""
    numbers = [F.coalesce(integer_text(c).cast("string"), F.concat(F.lit("="), F.col(c)), F.lit("")).alias(c)
               for c in NUMBER_KEYS]
    return F.struct(*numbers, *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in CODE_KEYS))


def latest_records(records: DataFrame) -> DataFrame:
    """Of each flight, the record received last, taken whole; ties go to the greatest texts, column by column.

    ``records`` has the raw columns and ``received_at``. The result also has ``flight``.
    """
    # Structs compare field by field, with null below every value.
    record = F.struct(FEED_TIMESTAMP, *RAW_COLUMNS)
    return records.groupBy(flight_identity().alias("flight")).agg(F.max(record).alias("record")).select(
        "flight", *(F.col(f"record.{c}").alias(c) for c in (*RAW_COLUMNS, FEED_TIMESTAMP)))


def shared_flights(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The flights of ``feed`` that ``history`` may hold too, stored as ``flight``; all that it holds are among them.

    Only hashes of the history's flights are exchanged.
    """
    known = history.select(F.xxhash64(flight_identity()).alias("known")).distinct()
    flights = feed.select(flight_identity().alias("flight")).distinct()
    found = flights.join(known, F.xxhash64("flight") == F.col("known"), "left_semi")
    return write_table(found, os.path.join(new_work_dir(history.sparkSession, "shared-flights"), "flights"))


def merge_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """``history`` with the latest record of every flight in ``feed`` in place of its earlier ones.

    Returns the raw columns and ``received_at``, null for rows that no feed has touched. Such
    rows stay as they are, repeated ones included. ``history`` may be an earlier result: its
    records from feeds compete by ``received_at`` too, so merging a feed again, or an older one
    later, changes nothing. A feed that mostly adds flights leaves the history where it is: the
    few flights that both hold are found first, and sent to all tasks.
    """
    columns = [*RAW_COLUMNS, FEED_TIMESTAMP]
    if FEED_TIMESTAMP in history.columns:
        feed = feed.select(columns).unionByName(history.where(F.col(FEED_TIMESTAMP).isNotNull()).select(columns))
        history = history.where(F.col(FEED_TIMESTAMP).isNull())
    untouched = history.select(*RAW_COLUMNS, F.lit(None).cast("timestamp").alias(FEED_TIMESTAMP),
                               flight_identity().alias("flight")).join(shared_flights(history, feed), "flight", "left_anti")
    return untouched.select(columns).unionByName(latest_records(feed).select(columns))


def with_inbound_delay(prepared: DataFrame) -> DataFrame:
    """Add ``inbound_delay``: how late the aircraft's previous flight of the day arrived.

    The previous flight is the latest to depart strictly earlier (scheduled departure plus
    departure delay); of several at that minute the largest known delay counts. Rows without
    an aircraft or a departure have none and are dealt over all tasks.
    """
    columns = prepared.columns
    aircraft = F.upper(F.trim("TailNum"))
    known = evaluate_once(prepared).withColumns({
        "_aircraft": F.when(~aircraft.isin("", "0"), aircraft), "_departure": F.col("CRSDepTime") + F.col("DepDelay")})
    follows = F.col("_aircraft").isNotNull() & F.col("_departure").isNotNull()
    apart = F.when(~follows, F.xxhash64(*columns))
    earlier = (Window.partitionBy("_aircraft", "Year", "Month", "DayofMonth", "_apart").orderBy("_departure")
               .rangeBetween(Window.unboundedPreceding, -1))
    previous = F.max(F.when(follows, F.struct("_departure", LABEL))).over(earlier)
    return known.withColumn("_apart", apart).select(
        *columns, F.when(follows, previous[LABEL]).alias("inbound_delay"))
