"""Small raw flight records built for tests; all values are made up."""

from tarmac.schema import RAW_COLUMNS

VALID = {
    "Year": "2007", "Month": "7", "DayofMonth": "5", "DayOfWeek": "4", "DepTime": "1845",
    "CRSDepTime": "1835", "ArrTime": "2316", "CRSArrTime": "2310", "UniqueCarrier": "BX",
    "FlightNum": "5837", "TailNum": "N1934OW", "ActualElapsedTime": "271",
    "CRSElapsedTime": "275", "AirTime": "242", "ArrDelay": "6", "DepDelay": "10",
    "Origin": "QHH", "Dest": "OMC", "Distance": "1751", "TaxiIn": "6", "TaxiOut": "23",
    "Cancelled": "0", "CancellationCode": None, "Diverted": "0", "CarrierDelay": "NA",
    "WeatherDelay": "NA", "NASDelay": "NA", "SecurityDelay": "NA", "LateAircraftDelay": "NA",
}

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def record(**changes):
    row = dict(VALID)
    row.update(changes)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_frame(spark, records):
    return spark.createDataFrame(records, RAW_SCHEMA)
