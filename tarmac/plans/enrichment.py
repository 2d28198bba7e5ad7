"""Departure times, the hourly weather stage and the flight-weather join.

The join stage attaches to every flight its origin time zone, its UTC
departure, the nearest weather station of both airports, the origin reading
of the hour before departure and the destination reading two hours after
(a stand-in for a forecast, so it is the one feature allowed to look ahead).
Time matches are exact hour buckets on both sides, which turns the time
match into an equi-join on (station, hour) instead of a range join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import lenient_number
from tarmac.functions.timeparts import local_timestamp, parse_date, parse_local_timestamp, shift_time, time_bucket, to_utc
from tarmac.operators.dedup import distinct_by_key
from tarmac.operators.geo import assign_timezone, zone_index
from tarmac.operators.lookup import bounded_broadcast, fits_broadcast
from tarmac.plans.common import tables
from tarmac.plans.dimensions import AIRPORT_LOOKUP_SQL, ZONE_EDGES_SQL, airport_lookup, locate_points_sql
from tarmac.presets import MEASUREMENTS, SKY
from tarmac.sources.stages import checkpoint_stage, publish_stage, stage_root

WEATHER_TEXT = [*MEASUREMENTS, SKY]
HOURLY_COLUMNS = ["STATION", "obs_local", "obs_utc", "hour_utc", "zone", "REPORT_TYPE", *WEATHER_TEXT]
DEPARTURE_COLUMNS = ["flight_id", "dep_local", "dep_utc", "origin_zone", "origin_station", "dest_station"]
ENRICHED_COLUMNS = DEPARTURE_COLUMNS + [f"{side}_{c}" for side in ("origin", "dest") for c in WEATHER_TEXT]


# ---------------------------------------------------------------- weather

def us_hourly_observations(weather: DataFrame, source: str = "7", name_pattern: str = r"\sUS$") -> DataFrame:
    """Readings of the hourly US feed: SOURCE equal to ``source`` and NAME ending in whitespace + 'US'.

    The equality is pushed into the Parquet scan.
    """
    return weather.where((F.col("SOURCE") == source) & F.col("NAME").rlike(name_pattern))


def hourly_weather(weather: DataFrame, zones: DataFrame, index=None,
                   columns: Sequence[str] = HOURLY_COLUMNS) -> DataFrame:
    """One reading per (station, UTC hour) from raw observations, with ``columns``.

    Local times convert to UTC in the zone of each reading's coordinates;
    readings without a parseable time or a zone are dropped. The latest
    reading of the hour wins; exact ties go to the smallest report type,
    then to the smallest measurement texts in order, NULLs first.

    Coordinates are few, so they are located first and written. Readings then meet their zone in
    a broadcast and are shuffled only once, by station and hour.
    """
    obs = us_hourly_observations(weather)
    places = checkpoint_stage(obs.select("LONGITUDE", "LATITUDE").distinct(), "weather_places")
    located = assign_timezone(places, lenient_number("LONGITUDE"), lenient_number("LATITUDE"), zones, index=index)
    obs = obs.select("STATION", "LONGITUDE", "LATITUDE", "REPORT_TYPE", *WEATHER_TEXT,
                     parse_local_timestamp("DATE").alias("obs_local")).where(F.col("obs_local").isNotNull())
    obs = obs.join(bounded_broadcast(located.where(F.col("zone").isNotNull())), ["LONGITUDE", "LATITUDE"])
    obs = obs.withColumn("obs_utc", to_utc("obs_local", "zone"))
    obs = obs.withColumn("hour_utc", time_bucket("obs_utc", "hour"))
    return latest_readings(obs, columns)


def latest_readings(readings: DataFrame, columns: Sequence[str] = HOURLY_COLUMNS) -> DataFrame:
    """The reading of each station and hour that stands: the latest, then the smallest in its texts.

    What decides is also what is kept, so every column goes through the shuffle once. Trailing
    columns that are not asked for are left out, as they decide only between readings that agree
    in all others. Few readings share an hour, so they are sorted after the shuffle, not before it too.
    """
    order = ["REPORT_TYPE", *WEATHER_TEXT, "obs_local", "zone"]
    order = order[:1 + max([i for i, c in enumerate(order) if c in columns], default=0)]
    w = Window.partitionBy("STATION", "hour_utc").orderBy(F.col("obs_utc").desc(), *order)
    keyed = readings.select("STATION", "hour_utc", "obs_utc", *order).repartition("STATION", "hour_utc")
    return keyed.withColumn("_place", F.row_number().over(w)).where(F.col("_place") == 1).select(*columns)


def weather_ingest(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """The hourly weather stage: one UTC-aligned reading per station and hour, written as Parquet.

    A complete run makes its version the stage's current one, as in the flights stage.
    """
    weather, zones = tables(spark, data_dir, "weather", "zones")
    return publish_stage(hourly_weather(weather, zones), stage_dir or stage_root(spark, "weather_hourly", data_dir))


# ---------------------------------------------------------------- departures

def with_departure(flights: DataFrame, lookup: DataFrame, checked: bool = False) -> DataFrame:
    """Add dep_local, origin_zone and dep_utc (plus origin/dest stations when known).

    ``lookup`` is the small per-airport table of :func:`airport_lookup`,
    broadcast once its size is checked (``checked`` says it already was); it
    is joined for the origin and, when it carries stations, for the destination.
    """
    f = flights.withColumn("dep_local", local_timestamp(parse_date("FL_DATE"), "CRS_DEP_TIME"))
    lk = F.broadcast(lookup) if checked else bounded_broadcast(lookup)
    has_station = "station" in lookup.columns
    origin_cols = [F.col("iata_code").alias("_o_code"), F.col("zone").alias("origin_zone")]
    if has_station:
        origin_cols.append(F.col("station").alias("origin_station"))
    f = f.join(lk.select(*origin_cols), F.col("ORIGIN") == F.col("_o_code"), "left").drop("_o_code")
    if has_station:
        dest = lk.select(F.col("iata_code").alias("_d_code"), F.col("station").alias("dest_station"))
        f = f.join(dest, F.col("DEST") == F.col("_d_code"), "left").drop("_d_code")
    return f.withColumn("dep_utc", to_utc("dep_local", "origin_zone"))


def departure_frame(flights: DataFrame, airports: DataFrame, zones: DataFrame,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Distinct flights with local and UTC scheduled departure and origin zone."""
    cols = list(dict.fromkeys(["FL_DATE", "CRS_DEP_TIME", "ORIGIN", *carry]))
    f = distinct_by_key(flights, "flight_id", cols)
    return with_departure(f, airport_lookup(airports, zones))


def departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's local and UTC scheduled departure and its two weather-match hours."""
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    d = departure_frame(flights, airports, zones)
    return d.select("flight_id", "dep_local", F.col("origin_zone").alias("zone"), "dep_utc",
                    time_bucket(shift_time("dep_utc", -1)).alias("hour_minus_1h"),
                    time_bucket(shift_time("dep_utc", 2)).alias("hour_plus_2h"))


# ---------------------------------------------------------------- join

def _salted_keys(station: str, hour: F.Column) -> tuple[F.Column, F.Column]:
    """Join keys where a NULL station or hour becomes a per-flight key that matches nothing.

    NULL keys would otherwise all hash into one shuffle partition.
    """
    missing = F.col(station).isNull() | hour.isNull()
    k_station = F.when(missing, F.concat(F.lit("~"), F.col("flight_id").cast("string"))).otherwise(F.col(station))
    k_hour = F.when(missing, F.lit(0).cast("timestamp")).otherwise(hour)
    return k_station, k_hour


def join_observation(fact: DataFrame, obs: DataFrame, station: str, ts: str, offset_hours: int,
                     prefix: str, readings: Sequence[str] = WEATHER_TEXT) -> DataFrame:
    """Left-join the reading of ``station`` at hour floor(``ts`` + offset).

    An exact hour-bucket equi-join; a missing hour gives NULLs and never
    drops or repeats a fact row, since ``obs`` is unique per (STATION, hour_utc).
    """
    k_station, k_hour = _salted_keys(station, time_bucket(shift_time(ts, offset_hours)))
    left = fact.withColumns({"_k_station": k_station, "_k_hour": k_hour})
    right = obs.select(F.col("STATION").alias("_k_station"), F.col("hour_utc").alias("_k_hour"),
                       F.col("hour_utc").alias(f"{prefix}hour"), *[F.col(c).alias(f"{prefix}{c}") for c in readings])
    return left.join(right, ["_k_station", "_k_hour"], "left").drop("_k_station", "_k_hour")


def enrich_flights(flights: DataFrame, airports: DataFrame, stations: DataFrame, zones: DataFrame,
                   weather_hourly: DataFrame, carry: Sequence[str] = (), index=None,
                   matched_hours: bool = False, readings: Sequence[str] = WEATHER_TEXT,
                   derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The join stage: one row per distinct flight with departure, stations and weather.

    ``carry`` lists extra flight columns to keep; ``matched_hours`` adds ``origin_hour`` and
    ``dest_hour``, the hours of the readings found (NULL without one); ``readings`` names the
    weather columns to attach. ``derive`` may add columns to the flights, or drop some of them,
    while their rows are still narrow. Weather is first reduced to
    the stations some airport actually uses (a broadcast semi-join), so the
    two shuffles on (station, hour) move only readings that can match.
    """
    cols = list(dict.fromkeys(["FL_DATE", "CRS_DEP_TIME", "ORIGIN", "DEST", *carry]))
    f = distinct_by_key(flights, "flight_id", cols)
    lookup = airport_lookup(airports, zones, stations, index)
    small = fits_broadcast(lookup)
    f = with_departure(f, lookup, checked=small) if small else with_departure(f, lookup)
    plain = f.columns
    f = derive(f) if derive else f
    derived = [c for c in f.columns if c not in plain]
    in_use = lookup.where(F.col("station").isNotNull()).select(F.col("station").alias("STATION")).distinct()
    # Stations in use are at most the lookup's rows, so the lookup's check bounds them too.
    obs = weather_hourly.join(F.broadcast(in_use) if small else in_use, "STATION", "left_semi")
    f = join_observation(f, obs, "origin_station", "dep_utc", -1, "origin_", readings)
    f = join_observation(f, obs, "dest_station", "dep_utc", 2, "dest_", readings)
    hours = ["origin_hour", "dest_hour"] if matched_hours else []
    columns = [*DEPARTURE_COLUMNS, *[f"{side}_{c}" for side in ("origin", "dest") for c in readings]]
    return f.select(*columns, *[c for c in carry if c not in columns], *derived, *hours)


def enriched_from_tables(spark: SparkSession, data_dir: str, carry: Sequence[str] = (),
                         matched_hours: bool = False) -> DataFrame:
    """:func:`enrich_flights` over the raw tables of ``data_dir`` (not written)."""
    flights, airports, stations, zones, weather = tables(
        spark, data_dir, "flights", "airports", "stations", "zones", "weather")
    index = zone_index(zones)
    return enrich_flights(flights, airports, stations, zones, hourly_weather(weather, zones, index), carry,
                          index=index, matched_hours=matched_hours)


def audit_join(before: DataFrame, after: DataFrame, key: str = "flight_id",
               group: str = "ORIGIN", after_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct rows, distinct keys and distinct ``group`` values before and after a join.

    ``after_cols`` are the columns whose distinct combinations count as the
    after stage's distinct rows (all columns when None).
    """
    def measures(df: DataFrame, stage: str, row_cols: Sequence[str]) -> DataFrame:
        def long(wide: DataFrame, names: Sequence[str]) -> DataFrame:
            pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
                              for m in names])
            return wide.select(F.lit(stage).alias("stage"), F.inline(pairs))

        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(key).alias("distinct_flights"),
                        F.count_distinct(group).alias("distinct_origins"))
        distinct_rows = df.select(*row_cols).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        return long(counts, ["rows", "distinct_flights", "distinct_origins"]).unionByName(
            long(distinct_rows, ["distinct_rows"]))

    return measures(before, "before", before.columns).unionByName(
        measures(after, "after", after_cols or after.columns))


def flights_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined stage, written as Parquet, with its before/after audit.

    The audit proves that every flight appears exactly once; a mismatch raises instead of
    passing a broken stage downstream. ``join_audit`` reports more about the same join.
    """
    (flights,) = tables(spark, data_dir, "flights")
    stage = checkpoint_stage(enriched_from_tables(spark, data_dir), "flights_weather")
    expected = flights.agg(F.count_distinct("flight_id")).first()[0]
    rows, found = stage.agg(F.count(F.lit(1)), F.count_distinct("flight_id")).first()
    if not expected == rows == found:
        raise AssertionError(f"{expected} flights became {rows} rows of {found} flights")
    return stage.select(*ENRICHED_COLUMNS)


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct flights and distinct origins before and after enrichment."""
    (flights,) = tables(spark, data_dir, "flights")
    stage = checkpoint_stage(enriched_from_tables(spark, data_dir, carry=["ORIGIN"]), "flights_weather")
    return audit_join(flights, stage, after_cols=ENRICHED_COLUMNS)


# ---------------------------------------------------------------- SQL twins

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _utc_sql(local: str, zone: str) -> str:
    """Local wall clock in ``zone`` to a UTC TIMESTAMP, taking the earlier instant when ambiguous."""
    t1 = f"timezone({zone}, {local})"
    return (f"timezone('UTC', CASE WHEN timezone({zone}, {t1} - INTERVAL 1 HOUR) = {local} "
            f"THEN {t1} - INTERVAL 1 HOUR ELSE {t1} END)")


_DEP_LOCAL_SQL = """CASE WHEN CRS_DEP_TIME >= 0 AND CRS_DEP_TIME % 100 <= 59 AND CRS_DEP_TIME // 100 <= 24
     AND regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS TIMESTAMP)
       + to_minutes(CAST((CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100 AS BIGINT)) END"""

DEPARTURE_TIMES_SQL = f"""
WITH lookup AS ({AIRPORT_LOOKUP_SQL}),
f AS (SELECT DISTINCT flight_id, FL_DATE, CRS_DEP_TIME, ORIGIN FROM flights),
dl AS (SELECT f.flight_id, {_DEP_LOCAL_SQL} AS dep_local, o.zone FROM f LEFT JOIN lookup o ON f.ORIGIN = o.iata_code),
du AS (SELECT flight_id, dep_local, zone, {_utc_sql('dep_local', 'zone')} AS dep_utc FROM dl)
SELECT flight_id, dep_local, zone, dep_utc,
       date_trunc('hour', dep_utc - INTERVAL 1 HOUR) AS hour_minus_1h,
       date_trunc('hour', dep_utc + INTERVAL 2 HOUR) AS hour_plus_2h
FROM du
"""

_TEXT = ", ".join(WEATHER_TEXT)
_TEXT_ORDER = ", ".join(f"{c} NULLS FIRST" for c in WEATHER_TEXT)

HOURLY_WEATHER_SQL = f"""
WITH edges AS ({ZONE_EDGES_SQL}),
wobs AS (
  SELECT STATION, REPORT_TYPE, {_TEXT},
         CASE WHEN regexp_full_match(DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') END AS obs_local,
         CASE WHEN regexp_matches(trim(LONGITUDE), {_NUM}) THEN TRY_CAST(trim(LONGITUDE) AS DOUBLE) END AS px,
         CASE WHEN regexp_matches(trim(LATITUDE), {_NUM}) THEN TRY_CAST(trim(LATITUDE) AS DOUBLE) END AS py
  FROM weather WHERE SOURCE = '7' AND regexp_matches(NAME, '\\sUS$')),
wpts AS (SELECT DISTINCT px, py FROM wobs WHERE px IS NOT NULL AND py IS NOT NULL),
wloc AS ({locate_points_sql('wpts')}),
wz AS (SELECT w.*, l.zone, {_utc_sql('w.obs_local', 'l.zone')} AS obs_utc
       FROM wobs w JOIN wloc l ON w.px = l.px AND w.py = l.py WHERE w.obs_local IS NOT NULL),
ranked AS (SELECT *, date_trunc('hour', obs_utc) AS hour_utc,
                  row_number() OVER (PARTITION BY STATION, date_trunc('hour', obs_utc)
                                     ORDER BY obs_utc DESC, REPORT_TYPE NULLS FIRST, {_TEXT_ORDER},
                                              obs_local, zone) AS rn
           FROM wz)
SELECT STATION, obs_local, obs_utc, hour_utc, zone, REPORT_TYPE, {_TEXT} FROM ranked WHERE rn = 1
"""

WEATHER_INGEST_SQL = HOURLY_WEATHER_SQL


def enrichment_sql(extra: str = "") -> str:
    """SQL of the join stage; ``extra`` adds flight columns (prefixed ``du.``)."""
    origin = ", ".join(f"o.{c} AS origin_{c}" for c in WEATHER_TEXT)
    dest = ", ".join(f"d.{c} AS dest_{c}" for c in WEATHER_TEXT)
    return f"""
WITH lookup AS ({AIRPORT_LOOKUP_SQL}),
hourly AS ({HOURLY_WEATHER_SQL}),
f AS (SELECT DISTINCT * EXCLUDE (DEP_TIME, TAXI_IN, DIVERTED, CANCELLATION_CODE, DEP_DEL15,
                                  OP_CARRIER_AIRLINE_ID) FROM flights),
dl AS (SELECT f.*, {_DEP_LOCAL_SQL} AS dep_local, o.zone AS origin_zone, o.station AS origin_station,
              ds.station AS dest_station
       FROM f LEFT JOIN lookup o ON f.ORIGIN = o.iata_code LEFT JOIN lookup ds ON f.DEST = ds.iata_code),
du AS (SELECT dl.*, {_utc_sql('dep_local', 'origin_zone')} AS dep_utc FROM dl)
SELECT du.flight_id, du.dep_local, du.dep_utc, du.origin_zone, du.origin_station, du.dest_station,
       {origin}, {dest}{extra}
FROM du
LEFT JOIN hourly o ON o.STATION = du.origin_station AND o.hour_utc = date_trunc('hour', du.dep_utc - INTERVAL 1 HOUR)
LEFT JOIN hourly d ON d.STATION = du.dest_station AND d.hour_utc = date_trunc('hour', du.dep_utc + INTERVAL 2 HOUR)
"""


FLIGHTS_WEATHER_ENRICHMENT_SQL = enrichment_sql()

JOIN_AUDIT_SQL = f"""
WITH e AS MATERIALIZED ({enrichment_sql(', du.ORIGIN')})
SELECT 'before' AS stage, 'rows' AS measure, CAST(count(*) AS BIGINT) AS value FROM flights
UNION ALL SELECT 'before', 'distinct_rows', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM flights)
UNION ALL SELECT 'before', 'distinct_flights', CAST(count(DISTINCT flight_id) AS BIGINT) FROM flights
UNION ALL SELECT 'before', 'distinct_origins', CAST(count(DISTINCT ORIGIN) AS BIGINT) FROM flights
UNION ALL SELECT 'after', 'rows', CAST(count(*) AS BIGINT) FROM e
UNION ALL SELECT 'after', 'distinct_rows', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * EXCLUDE (ORIGIN) FROM e)
UNION ALL SELECT 'after', 'distinct_flights', CAST(count(DISTINCT flight_id) AS BIGINT) FROM e
UNION ALL SELECT 'after', 'distinct_origins', CAST(count(DISTINCT ORIGIN) AS BIGINT) FROM e
"""
