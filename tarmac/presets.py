"""Fixed values of the flight-delay study, kept in one place.

Operators take these as arguments; the plans pass the values below.
"""

from __future__ import annotations

# Hourly weather measurements, in the order every output lists them.
MEASUREMENTS = [
    "HourlyAltimeterSetting",
    "HourlyDewPointTemperature",
    "HourlyDryBulbTemperature",
    "HourlyPrecipitation",
    "HourlyPressureChange",
    "HourlyPressureTendency",
    "HourlyRelativeHumidity",
    "HourlySeaLevelPressure",
    "HourlyStationPressure",
    "HourlyVisibility",
    "HourlyWetBulbTemperature",
    "HourlyWindDirection",
    "HourlyWindGustSpeed",
    "HourlyWindSpeed",
]
SKY = "HourlySkyConditions"

# Measurements typed as double; the rest are integers truncated toward zero.
DOUBLE_MEASUREMENTS = {
    "HourlyAltimeterSetting",
    "HourlyPrecipitation",
    "HourlyPressureChange",
    "HourlySeaLevelPressure",
    "HourlyStationPressure",
    "HourlyVisibility",
}
MEASUREMENT_TYPES = {m: ("double" if m in DOUBLE_MEASUREMENTS else "int") for m in MEASUREMENTS}

# Measurements whose text first loses every character but digits, '.' and '-'.
SCRUBBED_MEASUREMENTS = {"HourlyPressureChange"}

# Sentinel constants standing for a missing typed measurement.
SENTINELS = {
    "HourlyAltimeterSetting": 99999,
    "HourlySeaLevelPressure": 99999,
    "HourlyStationPressure": 99999,
    "HourlyDryBulbTemperature": 9999,
    "HourlyDewPointTemperature": 9999,
    "HourlyWetBulbTemperature": 9999,
    "HourlyWindGustSpeed": 9999,
    "HourlyPrecipitation": 99,
    "HourlyRelativeHumidity": 99,
    "HourlyPressureTendency": 999,
    "HourlyPressureChange": 999,
    "HourlyVisibility": 999999,
    "HourlyWindDirection": 99999,
    "HourlyWindSpeed": 99999,
}
SKY_SENTINEL = "no_data"

# Airports whose weather station call sign differs from their gps_code.
STATION_CALL_OVERRIDES = {
    "ISN": "KISN",
    "PSE": "TJMZ",
    "PPG": "PHKO",
    "SJU": "TJIG",
    "GUM": "PASY",
}

# Sky-cover codes counted in the sky-condition text.
SKY_CODES = ["SCT", "OVC", "FEW", "BKN", "VV", "SKC", "CLR"]
# Flag groups: obscured sky, broken or overcast ceiling, clear sky.
SKY_FLAG_GROUPS = {
    "sky_obscured": ["VV"],
    "sky_ceiling": ["BKN", "OVC"],
    "sky_clear": ["CLR", "SKC"],
}
# Cover codes whose first layer height is extracted.
SKY_HEIGHT_CODES = ["FEW", "SCT", "BKN", "OVC"]

# Pandemic phases by UTC date: (first day, code). Before the first day: 0.
C19_PHASES = [
    ("2020-01-17", 1),
    ("2020-03-15", 4),
    ("2020-08-06", 3),
    ("2021-04-02", 2),
]
C19_BEFORE = 0

# Delay threshold in minutes; a departure this late or later is delayed.
DELAY_MINUTES = 15

# Delay-cause columns, in tie-break order.
CAUSE_COLUMNS = [
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]

# Calendar span of the study and the holiday-proximity radius in days.
CALENDAR_START = "2014-12-31"
CALENDAR_END = "2021-12-31"
HOLIDAY_RADIUS = 2

# US federal holidays. ("fixed", month, day, first_year) moves a Saturday to
# Friday and a Sunday to Monday; ("nth", month, weekday, n) is the n-th
# weekday of the month; ("last", month, weekday) the last one. Weekdays use
# 1 = Monday ... 7 = Sunday.
US_FEDERAL_HOLIDAYS = [
    ("fixed", 1, 1, None),    # New Year's Day
    ("nth", 1, 1, 3),         # Birthday of Martin Luther King, Jr.
    ("nth", 2, 1, 3),         # Washington's Birthday
    ("last", 5, 1),           # Memorial Day
    ("fixed", 6, 19, 2021),   # Juneteenth, from 2021
    ("fixed", 7, 4, None),    # Independence Day
    ("nth", 9, 1, 1),         # Labor Day
    ("nth", 10, 1, 2),        # Columbus Day
    ("fixed", 11, 11, None),  # Veterans Day
    ("nth", 11, 4, 4),        # Thanksgiving Day
    ("fixed", 12, 25, None),  # Christmas Day
]

# Split years by UTC departure year.
TRAIN_LAST_YEAR = 2019
VALIDATE_YEAR = 2020
TEST_YEAR = 2021

# Seed of the repeatable hash draws.
SAMPLE_SEED = 42

# Categorical model inputs, indexed and one-hot encoded.
CATEGORICAL_FEATURES = [
    "YEAR",
    "QUARTER",
    "DAY_OF_MONTH",
    "DAY_OF_WEEK",
    "DISTANCE_GROUP",
    "OP_UNIQUE_CARRIER",
    "DEP_TIME_BLK",
    "ORIGIN_AIRPORT_ID",
    "DEST_AIRPORT_ID",
]
# Numeric model inputs that are standardised.
NUMERIC_FEATURES = (["DISTANCE"]
                    + [f"origin_{m}" for m in MEASUREMENTS]
                    + [f"dest_{m}" for m in MEASUREMENTS])
# Trailing aircraft history rates, used as given.
HISTORY_FEATURES = ["perc_delays_last1d", "perc_cancellation_last1d"]

# Further inputs of the full modelling stage: scaled numbers, 0/1 marks used as given, categories.
STAGE_NUMERIC_FEATURES = (NUMERIC_FEATURES + ["elevation_ft"]
                          + [f"{side}_{code}" for side in ("origin", "dest") for code in SKY_CODES])
STAGE_MARKS = ["holiday", "holiday_in2DayRange"] + [f"{c}_missing" for c in NUMERIC_FEATURES if c != "DISTANCE"]
STAGE_CATEGORIES = ["type", "c19"]
