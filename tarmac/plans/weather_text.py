"""Row-level jobs over raw weather text: typing, sentinels, sky text, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numeric import lenient_number, safe_ratio, scrub_numeric
from tarmac.functions.sky import token_flag, token_value
from tarmac.operators.clean import cast_columns, fill_sentinels, sentinels_to_null as to_null
from tarmac.plans.common import tables
from tarmac.presets import (MEASUREMENT_TYPES, MEASUREMENTS, SCRUBBED_MEASUREMENTS, SENTINELS, SKY,
                            SKY_FLAG_GROUPS, SKY_HEIGHT_CODES, SKY_SENTINEL)


def typed_measurements(weather: DataFrame) -> DataFrame:
    """Type the 14 hourly measurements leniently; other columns stay as they are."""
    return cast_columns(weather, MEASUREMENT_TYPES, SCRUBBED_MEASUREMENTS)


def weather_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw weather row with its measurements typed; junk becomes NULL."""
    (weather,) = tables(spark, data_dir, "weather")
    return typed_measurements(weather.select("STATION", "DATE", *MEASUREMENTS))


def sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather rows with each missing measurement set to its sentinel constant."""
    (weather,) = tables(spark, data_dir, "weather")
    typed = typed_measurements(weather.select("STATION", "DATE", *MEASUREMENTS, SKY))
    return fill_sentinels(typed, {**SENTINELS, SKY: SKY_SENTINEL})


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather rows with measurements equal to their sentinel turned into NULL."""
    (weather,) = tables(spark, data_dir, "weather")
    return to_null(typed_measurements(weather.select("STATION", "DATE", *MEASUREMENTS)), SENTINELS)


def sky_cover_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather row: obscured sky, broken/overcast ceiling and clear-sky flags."""
    (weather,) = tables(spark, data_dir, "weather")
    return weather.select("STATION", "DATE", *[token_flag(SKY, codes).alias(name)
                                               for name, codes in SKY_FLAG_GROUPS.items()])


def sky_layer_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather row: base height of the first FEW, SCT, BKN and OVC layer."""
    (weather,) = tables(spark, data_dir, "weather")
    return weather.select("STATION", "DATE", *[token_value(SKY, code).alias(f"{code.lower()}_height")
                                               for code in SKY_HEIGHT_CODES])


def weather_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measurement: rows, NULLs, and present values unreadable as numbers."""
    (weather,) = tables(spark, data_dir, "weather")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASUREMENTS:
        kind = MEASUREMENT_TYPES[m]
        typed = scrub_numeric(m, kind) if m in SCRUBBED_MEASUREMENTS else lenient_number(m, kind)
        aggs += [F.count_if(F.col(m).isNull()).alias(f"{m}__null"),
                 F.count_if(F.col(m).isNotNull() & typed.isNull()).alias(f"{m}__bad")]
    wide = weather.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(f"{m}__null").alias("n_null"),
                              F.col(f"{m}__bad").alias("n_unreadable")) for m in MEASUREMENTS])
    long = wide.select("n_rows", F.inline(rows))
    return long.select("column_name", "n_rows", "n_null", "n_unreadable",
                       safe_ratio(F.col("n_unreadable"), F.col("n_rows") - F.col("n_null")).alias("share_unreadable"))


_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def duck_number_sql(col: str, kind: str, scrub: bool) -> str:
    text = f"regexp_replace({col}, '[^0-9.\\-]', '', 'g')" if scrub else f"trim({col})"
    num = f"CASE WHEN regexp_matches({text}, {_DECIMAL}) THEN TRY_CAST({text} AS DOUBLE) END"
    return num if kind == "double" else f"TRY_CAST(trunc({num}) AS INTEGER)"


def duck_typed_sql(cols=MEASUREMENTS) -> str:
    return ", ".join(f"{duck_number_sql(m, MEASUREMENT_TYPES[m], m in SCRUBBED_MEASUREMENTS)} AS {m}" for m in cols)


WEATHER_NUMERIC_CAST_SQL = f"SELECT STATION, DATE, {duck_typed_sql()} FROM weather"

def _duck_type_name(m: str) -> str:
    return "DOUBLE" if MEASUREMENT_TYPES[m] == "double" else "INTEGER"


SENTINEL_FILL_SQL = (
    "SELECT STATION, DATE, "
    + ", ".join(f"coalesce({m}, CAST({SENTINELS[m]} AS {_duck_type_name(m)})) AS {m}" for m in MEASUREMENTS)
    + f", coalesce({SKY}, '{SKY_SENTINEL}') AS {SKY}"
    + f" FROM (SELECT STATION, DATE, {duck_typed_sql()}, {SKY} FROM weather)"
)

SENTINELS_TO_NULL_SQL = (
    "SELECT STATION, DATE, "
    + ", ".join(f"CASE WHEN {m} <> {SENTINELS[m]} THEN {m} END AS {m}" for m in MEASUREMENTS)
    + f" FROM ({WEATHER_NUMERIC_CAST_SQL})"
)

SKY_COVER_FLAGS_SQL = f"""
SELECT STATION, DATE,
  CASE WHEN coalesce(regexp_matches({SKY}, '(^|[^A-Za-z])VV:'), false) THEN 1 ELSE 0 END AS sky_obscured,
  CASE WHEN coalesce(regexp_matches({SKY}, '(^|[^A-Za-z])(BKN|OVC):'), false) THEN 1 ELSE 0 END AS sky_ceiling,
  CASE WHEN coalesce(regexp_matches({SKY}, '(^|[^A-Za-z])(CLR|SKC):'), false) THEN 1 ELSE 0 END AS sky_clear
FROM weather
"""

SKY_LAYER_HEIGHT_SQL = "SELECT STATION, DATE, " + ", ".join(
    f"CASE WHEN regexp_matches(regexp_extract({SKY}, '(^|[^A-Za-z]){c}:[0-9]{{2}} ([^ ]*)', 2), '^[0-9]+$') "
    f"THEN TRY_CAST(regexp_extract({SKY}, '(^|[^A-Za-z]){c}:[0-9]{{2}} ([^ ]*)', 2) AS INTEGER) END AS {c.lower()}_height"
    for c in SKY_HEIGHT_CODES) + " FROM weather"

WEATHER_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {m} IS NOT NULL AND ({duck_number_sql(m, MEASUREMENT_TYPES[m], m in SCRUBBED_MEASUREMENTS)}) IS NULL) AS n_unreadable, "
    f"CASE WHEN count({m}) > 0 THEN (count(*) FILTER (WHERE {m} IS NOT NULL AND ({duck_number_sql(m, MEASUREMENT_TYPES[m], m in SCRUBBED_MEASUREMENTS)}) IS NULL)) / count({m}) END AS share_unreadable "
    f"FROM weather" for m in MEASUREMENTS)
