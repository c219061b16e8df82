"""Time-of-day expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions import sql
from tarmac.functions.constants import HIGH_FROM, HIGH_UNTIL, LOW_BEFORE

__all__ = ["HIGH_FROM", "HIGH_UNTIL", "LOW_BEFORE", "clock_to_minutes", "rush_hour_band",
           "rush_hour_band_of_clock"]


def clock_to_minutes(name: str) -> Column:
    """Minutes after midnight of ``hhmm`` clock text.

    For integer text n the result is ``trunc(n / 100) * 60 + n % 100`` with the
    remainder taking n's sign. There is no range check or day rollover:
    ``2400`` gives 1440 and ``1275`` gives 795. Unreadable text gives NULL.
    """
    return F.expr(sql.clock_to_minutes(sql.quote(name)))


def rush_hour_band(minutes_name: str) -> Column:
    """``Low``, ``Medium`` or ``High`` traffic for a departure in minutes; NULL stays NULL.

    Before 11:00 is Low, 17:00 to 21:00 inclusive High, everything else
    (including after 21:00 and 1440) Medium.
    """
    return F.expr(sql.rush_hour_band(sql.quote(minutes_name)))


def rush_hour_band_of_clock(clock_name: str) -> Column:
    """The rush-hour band of ``hhmm`` clock text, converted to minutes first."""
    return F.expr(sql.rush_hour_band(sql.clock_to_minutes(sql.quote(clock_name))))
