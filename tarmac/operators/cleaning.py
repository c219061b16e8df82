"""Cleaning raw on-time records into the prepared flight table.

Every step is a narrow DataFrame transformation, so a whole cleaning run is
one scan with filters and projections and no shuffle. Filters on the raw
text run before any conversion: a token such as ``NA`` survives the NULL
checks and only becomes NULL when converted.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    clock_to_minutes, day_type, integer_text, rush_hour_band, rush_hour_band_of_clock, sql)
from tarmac.schema import (
    CANCELLATION_COLUMNS, CLOCK_COLUMNS, INTEGER_COLUMNS, LABEL, LEAKAGE_COLUMNS,
    PREPARED_COLUMNS,
)


def all_not_null(columns) -> Column:
    """True when none of ``columns`` is NULL; pushes ``IsNotNull`` to the scan."""
    return F.expr(sql.all_not_null(columns))


def drop_leakage_columns(df: DataFrame, columns=LEAKAGE_COLUMNS) -> DataFrame:
    """Remove the columns that are unknown when a flight takes off."""
    return df.drop(*columns)


def not_cancelled(col="Cancelled") -> Column:
    """The cancellation flag read as integer text equals 0; NULL or ``NA`` is false."""
    return F.expr(f"coalesce({sql.integer_text(sql.quote(col))} = 0, false)")


def filter_not_cancelled(df: DataFrame) -> DataFrame:
    """Keep flights whose ``Cancelled`` flag is numerically 0."""
    return df.filter(not_cancelled())


def stray_cancellation_code(col="CancellationCode") -> Column:
    """A cancellation code is present: not NULL and not the literal text ``null``."""
    return F.expr(f"coalesce({sql.quote(col)} <> 'null', false)")


def audit_cancellation_code(not_cancelled_rows: DataFrame) -> DataFrame:
    """Rows that were not cancelled yet carry a cancellation code. Nothing is removed."""
    # A filter drops NULL like false; without the wrapper it reaches the scan.
    return not_cancelled_rows.filter(F.col("CancellationCode") != "null")


def drop_cancellation_columns(df: DataFrame) -> DataFrame:
    return df.drop(*CANCELLATION_COLUMNS)


def drop_null_rows(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (default: every column).

    Text such as ``NA``, empty strings and spaces are values, not NULLs.
    """
    return df.filter(all_not_null(subset if subset is not None else df.columns))


def cast_numeric_columns(df: DataFrame, columns=INTEGER_COLUMNS) -> DataFrame:
    """Convert integer text columns in place; unreadable text becomes NULL."""
    return df.withColumns({c: integer_text(c) for c in columns})


def convert_clock_columns(df: DataFrame, columns=CLOCK_COLUMNS) -> DataFrame:
    """Convert ``hhmm`` clock text columns in place to minutes after midnight."""
    return df.withColumns({c: clock_to_minutes(c) for c in columns})


def add_bands(df: DataFrame, easter: bool = False) -> DataFrame:
    """Append ``RushHour`` (from converted ``CRSDepTime``) and ``TypeDAY``."""
    return df.withColumns({
        "RushHour": rush_hour_band("CRSDepTime"),
        "TypeDAY": day_type("Month", "DayofMonth", easter=easter),
    })


class PreparedFlights(NamedTuple):
    """The prepared table and the audit rows reported beside it."""

    prepared: DataFrame
    audit: DataFrame


def typed_columns(easter: bool = False) -> dict:
    """Expression of each prepared column over the raw text columns."""
    exprs = {c: F.col(c) for c in PREPARED_COLUMNS if c not in ("RushHour", "TypeDAY")}
    exprs.update({c: integer_text(c) for c in INTEGER_COLUMNS})
    exprs.update({c: clock_to_minutes(c) for c in CLOCK_COLUMNS})
    exprs["RushHour"] = rush_hour_band_of_clock("CRSDepTime")
    exprs["TypeDAY"] = day_type("Month", "DayofMonth", easter=easter)
    return exprs


def is_prepared(flights: DataFrame) -> bool:
    """True for the prepared table, false for raw records: only the former has the bands."""
    return {"RushHour", "TypeDAY"} <= set(flights.columns)


def prepare_flights(raw: DataFrame, passthrough=(), null_check_exclude=(),
                    easter: bool = False) -> PreparedFlights:
    """Typed 19-column table of flights known at take-off.

    Steps, in order: drop the leakage columns; keep flights not cancelled
    (their stray cancellation codes go to the audit table); drop the
    cancellation columns; drop rows with a NULL in any remaining column
    except ``null_check_exclude``; convert integers and clocks; add the
    rush-hour and day-type bands. ``passthrough`` columns (such as a feed's
    ``received_at``) follow the 19 prepared columns and take part in the
    NULL check.

    The steps run as one filter on the raw text and one projection, which
    is what the step-by-step operators above compile to, at a fraction of
    the planning cost. A table that is already prepared is refused, as its
    clocks would be converted twice.
    """
    if is_prepared(raw):
        raise ValueError("these flights are prepared already")
    audit = audit_cancellation_code(filter_not_cancelled(raw))
    remaining = [c for c in raw.columns if c not in LEAKAGE_COLUMNS + CANCELLATION_COLUMNS]
    checked = [c for c in remaining if c not in null_check_exclude]
    complete = raw.filter(not_cancelled() & all_not_null(checked))
    exprs = typed_columns(easter)
    prepared = complete.select(*[exprs[c].alias(c) for c in PREPARED_COLUMNS], *passthrough)
    return PreparedFlights(prepared, audit)


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every computed column evaluated exactly once per row.

    The optimizer pushes a filter below the projection that computes the
    columns it tests, substituting their expressions; a NULL check on typed
    columns would then parse every text field a second time inside the
    filter. Passing the row through a one-row generator keeps such filters
    above the conversion (five times faster on the model-ready filter).
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def model_ready(prepared: DataFrame, columns=PREPARED_COLUMNS) -> DataFrame:
    """Prepared rows with no NULL in any of the 19 columns: what a model can use."""
    return evaluate_once(prepared).filter(all_not_null(columns))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning stage, from one scan and one tiny aggregate.

    Stages: ``raw``, ``not_cancelled``, ``stray_code`` (reported, not
    removed), ``complete`` (the prepared rows), ``label_null`` (prepared rows
    whose label is unreadable) and ``model_ready``.
    """
    checked = [c for c in raw.columns if c not in LEAKAGE_COLUMNS + CANCELLATION_COLUMNS]
    keep = not_cancelled()
    complete = keep & all_not_null(checked)
    typed = typed_columns()
    prepared_not_null = reduce(lambda a, b: a & b, [typed[c].isNotNull() for c in PREPARED_COLUMNS])

    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(keep).alias("not_cancelled"),
        F.count_if(keep & stray_cancellation_code()).alias("stray_code"),
        F.count_if(complete).alias("complete"),
        F.count_if(complete & typed[LABEL].isNull()).alias("label_null"),
        F.count_if(complete & prepared_not_null).alias("model_ready"),
    )
    stages = ["raw", "not_cancelled", "stray_code", "complete", "label_null", "model_ready"]
    return counts.unpivot([], stages, "stage", "rows")
