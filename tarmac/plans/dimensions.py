"""Dimension jobs: the airports lookup, nearest weather stations and airport time zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numeric import lenient_number
from tarmac.operators.clean import missing_markers_to_null
from tarmac.operators.geo import assign_timezone
from tarmac.operators.lookup import bounded_broadcast, duplicate_keys, nearest_per_key, pick_first
from tarmac.plans.common import tables
from tarmac.presets import STATION_CALL_OVERRIDES
from tarmac.sources.stages import checkpoint_stage

AIRPORT_COLUMNS = ["iata_code", "ident", "type", "gps_code", "station_call", "elevation_ft",
                   "latitude_deg", "longitude_deg", "iso_region"]


def override_code(key: str, default: str, mapping: dict[str, str]) -> F.Column:
    """``mapping[key]`` where present, else ``default``."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(key)), F.col(default))


def clean_airports(airports: DataFrame) -> DataFrame:
    """Every airport with trimmed text and real NULLs for 'nan' and empty values."""
    return missing_markers_to_null(airports)


def airport_dimension(airports: DataFrame) -> DataFrame:
    """One row per IATA code, typed, with its weather-station call sign.

    Where several airports share a code, an airport that is not closed wins,
    then the smallest numeric id.
    """
    a = clean_airports(airports).where(F.col("iata_code").isNotNull())
    carry = ["ident", "type", "gps_code", "elevation_ft", "latitude_deg", "longitude_deg", "iso_region", "id"]
    order = [F.coalesce(F.col("type") == "closed", F.lit(False)), F.col("id").try_cast("bigint"), F.col("id")]
    one = pick_first(a, ["iata_code"], order, carry)
    return one.select(
        "iata_code", "ident", "type", "gps_code",
        override_code("iata_code", "gps_code", STATION_CALL_OVERRIDES).alias("station_call"),
        lenient_number("elevation_ft", "int").alias("elevation_ft"),
        lenient_number("latitude_deg").alias("latitude_deg"),
        lenient_number("longitude_deg").alias("longitude_deg"),
        "iso_region")


def shared_codes(airports: DataFrame) -> DataFrame:
    """IATA codes held by more than one airport, with how many and their types."""
    a = clean_airports(airports)
    dups = duplicate_keys(a, "iata_code")
    return (a.join(F.broadcast(dups.select("iata_code")), "iata_code", "left_semi")
            .groupBy("iata_code").agg(F.count(F.lit(1)).alias("n_airports"),
                                      F.array_sort(F.collect_set("type")).alias("types")))


def airports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airports lookup: one row per IATA code with its station call sign.

    Also writes the report of codes held by several airports as the
    ``airport_shared_codes`` stage, since the lookup silently picks one.
    """
    (airports,) = tables(spark, data_dir, "airports")
    checkpoint_stage(shared_codes(airports), "airport_shared_codes")
    return airport_dimension(airports)


def airport_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IATA codes shared by several airports, which the lookup has to resolve."""
    (airports,) = tables(spark, data_dir, "airports")
    return shared_codes(airports)


def nearest_stations(stations: DataFrame) -> DataFrame:
    """Per call sign, the nearest weather station; ties go to the smaller station id."""
    return nearest_per_key(stations, "neighbor_call", "distance_to_neighbor", "station_id")


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station call sign, the nearest weather station and its distance."""
    (stations,) = tables(spark, data_dir, "stations")
    return nearest_stations(stations)


def airport_zones(airports_dim: DataFrame, zones: DataFrame, index=None) -> DataFrame:
    """The airport dimension with each airport's IANA time zone."""
    return assign_timezone(airports_dim, F.col("longitude_deg"), F.col("latitude_deg"), zones, index=index)


def airport_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport with an IATA code and the time zone containing it."""
    airports, zones = tables(spark, data_dir, "airports", "zones")
    return airport_zones(airport_dimension(airports), zones).select("iata_code", "zone")


def airport_lookup(airports: DataFrame, zones: DataFrame, stations: DataFrame | None = None,
                   index=None) -> DataFrame:
    """Per IATA code: type, elevation, time zone and (given stations) nearest station."""
    dim = airport_zones(airport_dimension(airports), zones, index)
    cols = ["iata_code", "type", "elevation_ft", "zone"]
    if stations is None:
        return dim.select(*cols)
    near = bounded_broadcast(nearest_stations(stations).select(
        F.col("neighbor_call").alias("station_call"), F.col("station_id").alias("station")))
    return dim.join(near, "station_call", "left").select(*cols, "station")


AIRPORTS_LOAD_SQL = """
WITH a AS (
  SELECT CASE WHEN trim(id) IN ('', 'nan') THEN NULL ELSE trim(id) END AS id,
         CASE WHEN trim(ident) IN ('', 'nan') THEN NULL ELSE trim(ident) END AS ident,
         CASE WHEN trim(type) IN ('', 'nan') THEN NULL ELSE trim(type) END AS type,
         CASE WHEN trim(gps_code) IN ('', 'nan') THEN NULL ELSE trim(gps_code) END AS gps_code,
         CASE WHEN trim(iata_code) IN ('', 'nan') THEN NULL ELSE trim(iata_code) END AS iata_code,
         CASE WHEN trim(elevation_ft) IN ('', 'nan') THEN NULL ELSE trim(elevation_ft) END AS elevation_ft,
         CASE WHEN trim(latitude_deg) IN ('', 'nan') THEN NULL ELSE trim(latitude_deg) END AS latitude_deg,
         CASE WHEN trim(longitude_deg) IN ('', 'nan') THEN NULL ELSE trim(longitude_deg) END AS longitude_deg,
         CASE WHEN trim(iso_region) IN ('', 'nan') THEN NULL ELSE trim(iso_region) END AS iso_region
  FROM airports),
r AS (
  SELECT *, row_number() OVER (PARTITION BY iata_code
             ORDER BY coalesce(type = 'closed', false), TRY_CAST(id AS BIGINT) NULLS FIRST, id NULLS FIRST) AS rn
  FROM a WHERE iata_code IS NOT NULL)
SELECT iata_code, ident, type, gps_code,
       CASE iata_code WHEN 'ISN' THEN 'KISN' WHEN 'PSE' THEN 'TJMZ' WHEN 'PPG' THEN 'PHKO'
                      WHEN 'SJU' THEN 'TJIG' WHEN 'GUM' THEN 'PASY' ELSE gps_code END AS station_call,
       TRY_CAST(trunc(CASE WHEN regexp_matches(elevation_ft, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                           THEN TRY_CAST(elevation_ft AS DOUBLE) END) AS INTEGER) AS elevation_ft,
       CASE WHEN regexp_matches(latitude_deg, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN TRY_CAST(latitude_deg AS DOUBLE) END AS latitude_deg,
       CASE WHEN regexp_matches(longitude_deg, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN TRY_CAST(longitude_deg AS DOUBLE) END AS longitude_deg,
       iso_region
FROM r WHERE rn = 1
"""

NEAREST_STATION_SQL = """
SELECT neighbor_call, station_id, distance_to_neighbor FROM (
  SELECT neighbor_call, station_id, distance_to_neighbor,
         row_number() OVER (PARTITION BY neighbor_call ORDER BY distance_to_neighbor, station_id) AS rn
  FROM stations
  WHERE neighbor_call IS NOT NULL AND station_id IS NOT NULL AND distance_to_neighbor IS NOT NULL)
WHERE rn = 1
"""

# Zone edges: edge i joins vertex i to the next one, the last joining the first.
ZONE_EDGES_SQL = """
SELECT zone, ring[i].lon AS x1, ring[i].lat AS y1,
       ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2
FROM (SELECT zone, ring, unnest(range(1, len(ring) + 1)) AS i FROM zones)
"""


def locate_points_sql(points: str, edges: str = "edges") -> str:
    """SQL resolving each (px, py) of ``points`` to the smallest containing zone."""
    return f"""
SELECT px, py, min(zone) AS zone FROM (
  SELECT p.px, p.py, e.zone,
         bool_or((e.x2 - e.x1) * (p.py - e.y1) = (e.y2 - e.y1) * (p.px - e.x1)
                 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
         sum(CASE WHEN ((e.y1 > p.py) != (e.y2 > p.py))
                   AND p.px < e.x1 + (e.x2 - e.x1) * (p.py - e.y1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings
  FROM {points} p, {edges} e GROUP BY 1, 2, 3)
WHERE on_edge OR crossings % 2 = 1
GROUP BY px, py
"""


AIRPORT_TIMEZONES_SQL = f"""
WITH dim AS ({AIRPORTS_LOAD_SQL}),
edges AS ({ZONE_EDGES_SQL}),
pts AS (SELECT DISTINCT longitude_deg AS px, latitude_deg AS py FROM dim
        WHERE longitude_deg IS NOT NULL AND latitude_deg IS NOT NULL),
located AS ({locate_points_sql('pts')})
SELECT d.iata_code, l.zone FROM dim d LEFT JOIN located l ON d.longitude_deg = l.px AND d.latitude_deg = l.py
"""

# Per IATA code: type, elevation, zone and nearest station (CTE body).
AIRPORT_LOOKUP_SQL = f"""
WITH dim AS ({AIRPORTS_LOAD_SQL}),
edges AS ({ZONE_EDGES_SQL}),
pts AS (SELECT DISTINCT longitude_deg AS px, latitude_deg AS py FROM dim
        WHERE longitude_deg IS NOT NULL AND latitude_deg IS NOT NULL),
located AS ({locate_points_sql('pts')}),
near AS ({NEAREST_STATION_SQL})
SELECT d.iata_code, d.type, d.elevation_ft, l.zone, n.station_id AS station
FROM dim d LEFT JOIN located l ON d.longitude_deg = l.px AND d.latitude_deg = l.py
LEFT JOIN near n ON n.neighbor_call = d.station_call
"""

AIRPORT_CODE_CONFLICTS_SQL = """
WITH a AS (
  SELECT CASE WHEN trim(iata_code) IN ('', 'nan') THEN NULL ELSE trim(iata_code) END AS iata_code,
         CASE WHEN trim(type) IN ('', 'nan') THEN NULL ELSE trim(type) END AS type
  FROM airports)
SELECT iata_code, count(*) AS n_airports, list_sort(list(DISTINCT type) FILTER (WHERE type IS NOT NULL)) AS types
FROM a WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1
"""
