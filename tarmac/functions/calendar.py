"""Calendar expressions over the text date parts of a flight record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions import sql
from tarmac.functions.constants import MONTH_NAMES, WEEKDAY_NAMES

__all__ = ["MONTH_NAMES", "WEEKDAY_NAMES", "day_type", "flight_date", "month_name",
           "weekday_name"]


def month_name(name: str) -> Column:
    """Month name of the exact text ``1``..``12``; any other text gives NULL."""
    return F.expr(sql.month_name(sql.quote(name)))


def weekday_name(name: str) -> Column:
    """Weekday name of the exact text ``1`` (Monday) .. ``7``; any other text gives NULL."""
    return F.expr(sql.weekday_name(sql.quote(name)))


def day_type(month: str, day_of_month: str, easter: bool = False) -> Column:
    """``Christmas``, ``Vacation`` or ``Normal`` for a flight date.

    Month and day are read as integer text. December after the 22nd and
    January before the 7th are ``Christmas``; July and August ``Vacation``.
    With ``easter`` set, March after the 22nd is ``Easter``. NULL when either
    part is unreadable.
    """
    return F.expr(sql.day_type(sql.quote(month), sql.quote(day_of_month), easter))


def flight_date(year: str, month: str, day_of_month: str) -> Column:
    """Calendar date of a flight from integer year and integer-text month and day.

    NULL when the parts do not form a valid date (month 13, 30 February,
    an unreadable part); never raises.
    """
    return F.expr(sql.flight_date(sql.quote(year), sql.quote(month), sql.quote(day_of_month)))
