"""Declared schemas of the raw inputs.

Raw files are read under these schemas rather than trusting file footers, so
a file with an extra or re-typed column fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from tarmac.presets import MEASUREMENTS, SKY


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_S, _I, _L, _D = StringType(), IntegerType(), LongType(), DoubleType()

FLIGHTS = _fields([
    ("flight_id", _L), ("YEAR", _I), ("QUARTER", _I), ("MONTH", _I),
    ("DAY_OF_MONTH", _I), ("DAY_OF_WEEK", _I), ("FL_DATE", _S),
    ("OP_UNIQUE_CARRIER", _S), ("OP_CARRIER_AIRLINE_ID", _I), ("TAIL_NUM", _S),
    ("OP_CARRIER_FL_NUM", _I), ("ORIGIN_AIRPORT_ID", _I), ("ORIGIN", _S),
    ("ORIGIN_CITY_NAME", _S), ("ORIGIN_STATE_ABR", _S), ("DEST_AIRPORT_ID", _I),
    ("DEST", _S), ("DEST_CITY_NAME", _S), ("DEST_STATE_ABR", _S),
    ("CRS_DEP_TIME", _I), ("DEP_TIME", _D), ("DEP_DELAY", _D),
    ("DEP_DELAY_NEW", _D), ("DEP_DEL15", _D), ("DEP_TIME_BLK", _S),
    ("TAXI_OUT", _D), ("TAXI_IN", _D), ("CANCELLED", _D),
    ("CANCELLATION_CODE", _S), ("DIVERTED", _D), ("DISTANCE", _D),
    ("DISTANCE_GROUP", _I), ("CARRIER_DELAY", _D), ("WEATHER_DELAY", _D),
    ("NAS_DELAY", _D), ("SECURITY_DELAY", _D), ("LATE_AIRCRAFT_DELAY", _D),
])

# Columns of the flights stage: everything known at scheduling time plus the
# outcome, without the columns only known after departure or about arrival.
FLIGHT_STAGE_COLUMNS = [
    "flight_id", "YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK",
    "FL_DATE", "OP_UNIQUE_CARRIER", "TAIL_NUM", "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR",
    "DEST_AIRPORT_ID", "DEST", "DEST_CITY_NAME", "DEST_STATE_ABR",
    "CRS_DEP_TIME", "DEP_DELAY", "DEP_DELAY_NEW", "DEP_TIME_BLK", "TAXI_OUT",
    "CANCELLED", "DISTANCE", "DISTANCE_GROUP", "CARRIER_DELAY",
    "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

_WEATHER_ORDER = [
    "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
    "REPORT_TYPE", "SOURCE", "HourlyAltimeterSetting",
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature",
    "HourlyPrecipitation", "HourlyPresentWeatherType", "HourlyPressureChange",
    "HourlyPressureTendency", "HourlyRelativeHumidity", "HourlySkyConditions",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility",
    "HourlyWetBulbTemperature", "HourlyWindDirection", "HourlyWindGustSpeed",
    "HourlyWindSpeed", "Sunrise", "Sunset", "AWND", "CDSD", "CLDD", "DSNW",
    "HDSD", "HTDD", "NormalsCoolingDegreeDay", "NormalsHeatingDegreeDay",
]
assert set(MEASUREMENTS) | {SKY} <= set(_WEATHER_ORDER)

# Raw weather is delivered as text in every column.
WEATHER = _fields([(name, _S) for name in _WEATHER_ORDER])

STATIONS = _fields([
    ("station_id", _S), ("lat", _D), ("lon", _D), ("neighbor_id", _S),
    ("neighbor_name", _S), ("neighbor_state", _S), ("neighbor_call", _S),
    ("neighbor_lat", _D), ("neighbor_lon", _D), ("distance_to_neighbor", _D),
])

# The airports dimension is an all-text CSV export.
AIRPORTS = _fields([(name, _S) for name in [
    "id", "ident", "type", "name", "latitude_deg", "longitude_deg",
    "elevation_ft", "continent", "iso_country", "iso_region", "municipality",
    "scheduled_service", "gps_code", "iata_code", "local_code", "keywords",
]])

ZONES = StructType([
    StructField("zone", _S, True),
    StructField("ring", ArrayType(StructType([
        StructField("lon", _D, True), StructField("lat", _D, True)]), True), True),
])

TABLES = {
    "flights": FLIGHTS,
    "weather": WEATHER,
    "stations": STATIONS,
    "airports": AIRPORTS,
    "zones": ZONES,
}
