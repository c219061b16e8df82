"""Column expressions for flight records, all evaluated inside the JVM."""

from tarmac.functions.calendar import day_type, flight_date, month_name, weekday_name
from tarmac.functions.clock import clock_to_minutes, rush_hour_band, rush_hour_band_of_clock
from tarmac.functions.parsing import integer_text

__all__ = [
    "clock_to_minutes", "day_type", "flight_date", "integer_text", "month_name",
    "rush_hour_band", "rush_hour_band_of_clock", "weekday_name",
]
