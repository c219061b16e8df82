"""Loading comma-separated on-time extract files by their own headers.

Input is one row per text line (``line_id, file_name, line_no, line``),
either the lines table or the lines of files read from storage. Line 1 of a
file is its header; a later line is a record whose fields go to columns by
the header's names, so files with their own column order load correctly.
Lines that cannot be records are set aside with the reason visible.

Parsing is all JVM expressions: a field separator is a comma followed by an
even number of double quotes up to the end of the line, which is exactly a
comma outside quotes. The only shuffle joins each line to its file's header;
adaptive execution broadcasts the headers when they are few and splits a
file that holds a large share of all lines.
"""

import os
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.schema import RAW_COLUMNS

# Comma followed by an even number of quotes to the end of the line: outside quotes.
_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def split_fields(line) -> Column:
    """Raw fields of a line, split at commas outside double quotes, quotes kept.

    Most lines hold no quote at all and split on a plain comma; only the
    others pay for the quote-aware pattern.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.split(line, _SEPARATOR, -1))


def quotes_closed(line) -> Column:
    """True when every double quote of the line is closed (an even count)."""
    return ((F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2) == 0


def field_value(field) -> Column:
    """Value of a raw field: an unquoted empty field is NULL; a quoted one loses its
    enclosing quotes and has doubled quotes made single; nothing is trimmed."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (F.when(field == "", F.lit(None).cast("string"))
            .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(field))


class ExtractRecords(NamedTuple):
    """Loaded records and quarantined lines of a set of extract files.

    ``classified`` is the common input of both: every candidate line, either
    as the values of its record or, if it doesn't load, as text.
    """

    records: DataFrame
    bad_lines: DataFrame
    classified: DataFrame | None = None


def _expected_header(columns) -> Column:
    return F.array(*[F.lit(c) for c in sorted(columns)])


def parse_extract_lines(lines: DataFrame, columns=RAW_COLUMNS) -> ExtractRecords:
    """Split extract lines into records (``file_name, line_no`` + ``columns``) and bad lines.

    Skipped silently: header lines, empty lines and repeats of the file's
    header. A later line is bad when its quotes do not close, its field
    count differs from the header's, or its file's header is not exactly
    ``columns`` in some order. Bad lines keep ``line_id, file_name, line_no,
    line`` and ``field_count`` (NULL when a quote does not close).
    """
    fits = (F.size("_names") == len(columns)) & (F.array_sort("_names") == _expected_header(columns))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("_header_line"),
        F.transform(split_fields(F.col("line")), field_value).alias("_names")).select(
        "file_name", "_header_line",
        F.when(fits, F.array(*[F.array_position("_names", F.lit(c)).cast("int") for c in columns]))
        .alias("_positions"))
    body = lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    joined = (body.join(headers, "file_name", "left")
              .filter(F.col("_header_line").isNull() | (F.col("line") != F.col("_header_line"))))
    closed = quotes_closed(F.col("line"))
    fields = split_fields(F.col("line"))
    parsed = joined.select(
        "line_id", "file_name", F.col("line_no").cast("int"), "line", "_positions",
        F.when(closed, fields).alias("_fields"),
        F.when(closed, F.size(fields)).cast("int").alias("field_count"))
    loads = F.coalesce(F.col("_positions").isNotNull() & (F.col("field_count") == len(columns)), F.lit(False))
    classified = parsed.withColumn("_loads", loads).select(
        "line_id", "file_name", "line_no", "field_count", "_loads",
        F.when(~F.col("_loads"), F.col("line")).alias("line"),
        *[F.when(F.col("_loads"), field_value(F.get("_fields", F.get("_positions", F.lit(i)) - 1))).alias(c)
          for i, c in enumerate(columns)])
    return _outputs(classified, columns)


def _outputs(classified: DataFrame, columns=RAW_COLUMNS) -> ExtractRecords:
    records = classified.filter(F.col("_loads")).select("file_name", "line_no", *columns)
    bad = classified.filter(~F.col("_loads")).select("line_id", "file_name", "line_no", "line", "field_count")
    return ExtractRecords(records, bad, classified)


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the comma-separated files under ``path``, one row per line, numbered per file.

    Files are read as text and split across tasks like any large input, so
    no file has to fit in one task. A line's number is the count of lines in
    the earlier splits of its file plus its position within its own split;
    the per-split counts are a small table (one row per split). ``line_id``
    is unique across all files.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_replace("value", "\r$", "").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "_block")
              .agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    return lines.join(splits, ["file_name", "_block"]).select(
        "line_id", "file_name",
        (F.col("_before") + F.col("line_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line")


def read_flights_csv(spark: SparkSession, path: str, columns=RAW_COLUMNS) -> ExtractRecords:
    """Raw flight records of the comma-separated files under ``path``.

    Each file's own header decides which field goes to which column, so
    files written with different column orders load together; lines that
    cannot be records come back as ``bad_lines``.
    """
    return parse_extract_lines(read_extract_files(spark, path), columns)


def write_extract_records(parsed: ExtractRecords, out_dir: str,
                          columns=RAW_COLUMNS) -> ExtractRecords:
    """Write records and bad lines as Parquet tables below ``out_dir``; return the written tables.

    The classified lines are persisted while both tables are written, so
    the lines are read, joined to their headers and split only once.
    """
    spark = parsed.records.sparkSession
    rec_path, bad_path = os.path.join(out_dir, "records"), os.path.join(out_dir, "bad_lines")
    shared = parsed
    if parsed.classified is not None:
        shared = _outputs(parsed.classified.persist(StorageLevel.MEMORY_AND_DISK), columns)
    try:
        shared.records.write.mode("errorifexists").parquet(rec_path)
        shared.bad_lines.write.mode("errorifexists").parquet(bad_path)
    finally:
        if shared.classified is not None:
            shared.classified.unpersist()
    return ExtractRecords(spark.read.parquet(rec_path), spark.read.parquet(bad_path))
