"""Spark SQL text of the flight-record expressions.

Each builder takes SQL expression text and returns SQL expression text, so
expressions compose as text and reach the JVM as one parsed expression
instead of hundreds of single calls.
"""

from tarmac.functions.constants import (
    HIGH_FROM, HIGH_UNTIL, LOW_BEFORE, MONTH_NAMES, WEEKDAY_NAMES)


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def integer_text(e: str) -> str:
    """Integer value of text after trimming spaces: optional sign and digits, else NULL.

    ``try_cast`` alone also forgives tabs and other control characters at
    the ends; removing the digits must leave nothing but an optional sign.
    Both checks together equal the pattern ``[+-]?[0-9]+`` after trimming
    spaces, and cost less per row than a regular expression.
    """
    t = f"trim({e})"
    return (f"(CASE WHEN translate({t}, '0123456789', '') IN ('', '+', '-') "
            f"THEN try_cast({t} AS INT) END)")


def clock_to_minutes(e: str) -> str:
    """Minutes after midnight of ``hhmm`` text: ``trunc(n / 100) * 60 + n % 100``."""
    n = integer_text(e)
    return f"CAST((({n}) DIV 100) * 60 + ({n}) % 100 AS INT)"


def rush_hour_band(minutes: str) -> str:
    return (f"(CASE WHEN {minutes} < {LOW_BEFORE} THEN 'Low' "
            f"WHEN {minutes} BETWEEN {HIGH_FROM} AND {HIGH_UNTIL} THEN 'High' "
            f"WHEN {minutes} IS NOT NULL THEN 'Medium' END)")


def day_type(month: str, day: str, easter: bool = False) -> str:
    m, d = integer_text(month), integer_text(day)
    easter_band = f"WHEN {m} = 3 AND {d} > 22 THEN 'Easter' " if easter else ""
    return (f"(CASE WHEN {m} IS NULL OR {d} IS NULL THEN NULL "
            f"WHEN ({m} = 12 AND {d} > 22) OR ({m} = 1 AND {d} < 7) THEN 'Christmas' "
            f"{easter_band}WHEN {m} IN (7, 8) THEN 'Vacation' ELSE 'Normal' END)")


def _exact_text_lookup(e: str, names) -> str:
    cases = " ".join(f"WHEN '{i}' THEN '{n}'" for i, n in enumerate(names, start=1))
    return f"(CASE {e} {cases} END)"


def month_name(e: str) -> str:
    return _exact_text_lookup(e, MONTH_NAMES)


def weekday_name(e: str) -> str:
    return _exact_text_lookup(e, WEEKDAY_NAMES)


def flight_date(year: str, month: str, day: str) -> str:
    """Date from integer year and integer-text month and day; NULL when not a valid date."""
    y, m, d = f"CAST({year} AS INT)", integer_text(month), integer_text(day)
    return (f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 THEN "
            f"(CASE WHEN {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) "
            f"THEN make_date({y}, {m}, {d}) END) END)")


def all_not_null(names) -> str:
    return " AND ".join(f"{quote(c)} IS NOT NULL" for c in names) or "TRUE"
