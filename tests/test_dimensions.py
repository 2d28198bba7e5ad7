from pyspark.sql import functions as F

from tarmac.operators.geo import locate_points
from tarmac.plans import dimensions as dims
from tarmac.plans import enrichment as enr
from tests.oracle import assert_same


def test_airports_load(spark, odd_dir):
    assert_same(dims.airports_load(spark, odd_dir), odd_dir, dims.AIRPORTS_LOAD_SQL)


def test_nearest_station(spark, odd_dir):
    assert_same(dims.nearest_station(spark, odd_dir), odd_dir, dims.NEAREST_STATION_SQL)


def test_airport_timezones(spark, mid_dir):
    assert_same(dims.airport_timezones(spark, mid_dir), mid_dir, dims.AIRPORT_TIMEZONES_SQL)


def test_shared_edge_gets_one_zone(spark):
    square = lambda x0: [(x0, 0.0), (x0 + 1.0, 0.0), (x0 + 1.0, 1.0), (x0, 1.0)]
    zones = spark.createDataFrame([("A/Left", [{"lon": x, "lat": y} for x, y in square(0.0)]),
                                   ("B/Right", [{"lon": x, "lat": y} for x, y in square(1.0)])],
                                  "zone string, ring array<struct<lon:double,lat:double>>")
    pts = spark.createDataFrame([(0.5, 0.5), (1.5, 0.5), (1.0, 0.5), (3.0, 3.0), (0.0, 0.0)], "_px double, _py double")
    got = {(r["_px"], r["_py"]): r["zone"] for r in locate_points(pts, zones).collect()}
    assert got == {(0.5, 0.5): "A/Left", (1.5, 0.5): "B/Right", (1.0, 0.5): "A/Left", (0.0, 0.0): "A/Left"}


def test_departure_times(spark, odd_dir):
    assert_same(enr.departure_times(spark, odd_dir), odd_dir, enr.DEPARTURE_TIMES_SQL)


def test_departure_time_edges(spark):
    from tarmac.functions.timeparts import local_timestamp, to_utc
    df = spark.createDataFrame([(5,), (45,), (930,), (2359,), (2400,), (1275,), (None,), (2500,)], "t int")
    got = [r[0] for r in df.select(local_timestamp(F.lit("2019-03-09").cast("date"), "t").cast("string")).collect()]
    assert got == ["2019-03-09 00:05:00", "2019-03-09 00:45:00", "2019-03-09 09:30:00", "2019-03-09 23:59:00",
                   "2019-03-10 00:00:00", None, None, None]
    ny = spark.createDataFrame([("2019-03-10 02:30:00",), ("2019-11-03 01:30:00",)], "t string")
    utc = [r[0] for r in ny.select(to_utc(F.col("t").cast("timestamp_ntz"), F.lit("America/New_York"))
                                   .cast("string")).collect()]
    assert utc == ["2019-03-10 07:30:00", "2019-11-03 05:30:00"]


def test_weather_ingest(spark, odd_dir):
    assert_same(enr.weather_ingest(spark, odd_dir), odd_dir, enr.WEATHER_INGEST_SQL)


def test_flights_weather_enrichment(spark, odd_dir):
    df = enr.flights_weather_enrichment(spark, odd_dir)
    assert_same(df, odd_dir, enr.FLIGHTS_WEATHER_ENRICHMENT_SQL)


def test_join_audit(spark, mid_dir):
    assert_same(enr.join_audit(spark, mid_dir), mid_dir, enr.JOIN_AUDIT_SQL)


def test_airport_code_conflicts(spark, odd_dir):
    assert_same(dims.airport_code_conflicts(spark, odd_dir), odd_dir, dims.AIRPORT_CODE_CONFLICTS_SQL)
