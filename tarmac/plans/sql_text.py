"""Building blocks of the plain SQL that states what each query returns.

The SQL runs on DuckDB over the same tables registered as views under their
table names (``flights``, ``flights_recent``, ``csv_lines``). Tests compare
each query with its SQL; the library itself never executes it.
"""

from tarmac.schema import CANCELLATION_COLUMNS, LEAKAGE_COLUMNS, PREPARED_COLUMNS, RAW_COLUMNS


def int_text(expr: str) -> str:
    """Integer text: trimmed spaces, optional sign and digits in 32-bit range, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS INTEGER) END)")


def clock_minutes(expr: str) -> str:
    n = int_text(expr)
    return f"CAST(({n} // 100) * 60 + {n} % 100 AS INTEGER)"


def rush_hour(minutes: str) -> str:
    return (f"(CASE WHEN {minutes} IS NULL THEN NULL WHEN {minutes} < 660 THEN 'Low' "
            f"WHEN {minutes} BETWEEN 1020 AND 1260 THEN 'High' ELSE 'Medium' END)")


def day_type(month: str, day: str) -> str:
    m, d = int_text(month), int_text(day)
    return (f"(CASE WHEN {m} IS NULL OR {d} IS NULL THEN NULL "
            f"WHEN ({m} = 12 AND {d} > 22) OR ({m} = 1 AND {d} < 7) THEN 'Christmas' "
            f"WHEN {m} IN (7, 8) THEN 'Vacation' ELSE 'Normal' END)")


NOT_CANCELLED = f"{int_text('Cancelled')} = 0"
STRAY_CODE = "CancellationCode IS NOT NULL AND CancellationCode <> 'null'"

_CHECKED = [c for c in RAW_COLUMNS if c not in LEAKAGE_COLUMNS + CANCELLATION_COLUMNS]


def prepared_sql(source: str = "flights", passthrough=(), exclude=()) -> str:
    """SELECT producing the prepared 19 columns (plus ``passthrough``) from raw records."""
    checked = [c for c in _CHECKED + list(passthrough) if c not in exclude]
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in checked)
    exprs = {c: c for c in PREPARED_COLUMNS}
    for c in ("Year", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut"):
        exprs[c] = int_text(c)
    for c in ("DepTime", "CRSDepTime", "CRSArrTime"):
        exprs[c] = clock_minutes(c)
    exprs["RushHour"] = rush_hour(clock_minutes("CRSDepTime"))
    exprs["TypeDAY"] = day_type("Month", "DayofMonth")
    cols = ", ".join([f"{exprs[c]} AS {c}" for c in PREPARED_COLUMNS] + list(passthrough))
    return f"SELECT {cols} FROM {source} WHERE {NOT_CANCELLED} AND {not_null}"


PREPARED = prepared_sql()

MODEL_READY = (f"SELECT * FROM ({PREPARED}) AS p WHERE "
               + " AND ".join(f"{c} IS NOT NULL" for c in PREPARED_COLUMNS))


def with_prepared(body: str, source: str = "flights") -> str:
    """Prefix ``body`` with a ``prepared`` CTE over ``source``."""
    return f"WITH prepared AS ({prepared_sql(source)}) {body}"


def mean_delay_sql(keys) -> str:
    k = ", ".join(keys)
    return with_prepared(
        f"SELECT {k}, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay "
        f"FROM prepared GROUP BY {k}")


def flight_date(year: str, month: str, day: str) -> str:
    y, m, d = year, int_text(month), int_text(day)
    return (f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)")
