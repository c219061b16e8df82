"""Column names and roles of on-time flight records.

Raw records hold 29 string columns in the order an on-time extract delivers
them. The prepared table keeps what is known at take-off, typed, plus two
derived bands. Column roles default to the delay model's choices and are
passed as arguments wherever a caller may want others.
"""

# The 29 columns of a raw on-time record, in extract order.
RAW_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns only known after take-off; no model or profile may use them.
LEAKAGE_COLUMNS = (
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
)

CANCELLATION_COLUMNS = ("Cancelled", "CancellationCode")

# Text columns converted to integers.
INTEGER_COLUMNS = ("Year", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut")

# hhmm clock text columns converted to minutes after midnight.
CLOCK_COLUMNS = ("DepTime", "CRSDepTime", "CRSArrTime")

LABEL = "ArrDelay"

# The 19 columns of the prepared table, in order.
PREPARED_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "CRSElapsedTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiOut",
    "RushHour", "TypeDAY",
)

# Categorical model inputs, in feature-block order.
CATEGORICAL_COLUMNS = ("Year", "Dest", "Origin", "RushHour", "TypeDAY")

# Numeric model inputs appended after the one-hot blocks.
NUMERIC_FEATURES = ("DepTime", "DepDelay", "TaxiOut")

# Numeric columns considered as model inputs.
NUMERIC_CANDIDATES = (
    "DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay",
    "Distance", "TaxiOut",
)

# Calendar columns correlated with the label after reading them as integers.
CALENDAR_CANDIDATES = ("Month", "DayofMonth", "DayOfWeek")

# Grouping columns of the delay profile.
PROFILE_DIMENSIONS = (
    "DayOfWeek", "Month", "DayofMonth", "Origin", "Dest", "TailNum",
    "FlightNum", "UniqueCarrier",
)

# Calendar dimensions whose full number range is always listed: (column, first, last).
CALENDAR_RANGES = (("DayOfWeek", 1, 7), ("Month", 1, 12), ("DayofMonth", 1, 31))

FEED_TIMESTAMP = "received_at"
