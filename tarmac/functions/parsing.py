"""Strict reading of integer text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions import sql


def integer_text(name: str) -> Column:
    """Integer value of a text column, or NULL.

    Leading and trailing spaces are ignored; what remains must be an optional
    sign and decimal digits within the 32-bit range. Anything else (``NA``,
    ``12.00``, tabs, the empty string, NULL) gives NULL, so dirty input never
    raises under ANSI mode.
    """
    return F.expr(sql.integer_text(sql.quote(name)))
