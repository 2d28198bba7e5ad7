"""Edge cases of single operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from tarmac.models.prep import category_index_table
from tarmac.operators.clean import mask_causes
from tarmac.operators.lookup import nearest_per_key
from tarmac.operators.profile import moving_average, rate_by
from tarmac.plans import ingest
from tarmac.plans.enrichment import hourly_weather, join_observation, us_hourly_observations
from tarmac.presets import MEASUREMENTS, SKY
from tarmac.sources.schemas import WEATHER


def _weather_rows(spark, rows):
    # Made-up stations and readings for the test.
    full = []
    for station, date, source, name in rows:
        r = {f.name: None for f in WEATHER.fields}
        r.update(STATION=station, DATE=date, SOURCE=source, NAME=name, LONGITUDE="0.5", LATITUDE="0.5",
                 REPORT_TYPE="FM-15", HourlyDryBulbTemperature=date[-5:-3])
        full.append(r)
    return spark.createDataFrame(full, WEATHER)


def _square_zone(spark):
    ring = [{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0}, {"lon": 0.0, "lat": 1.0}]
    return spark.createDataFrame([("Etc/UTC", ring)], "zone string, ring array<struct<lon:double,lat:double>>")


def test_source_and_country_filter(spark):
    w = _weather_rows(spark, [("A", "2019-01-01T10:51:00", "7", "X, NY US"), ("B", "2019-01-01T10:51:00", "6", "X, NY US"),
                              ("C", "2019-01-01T10:51:00", "7", "COLUMBUS")])
    assert [r["STATION"] for r in us_hourly_observations(w).collect()] == ["A"]


def test_latest_reading_of_the_hour_wins(spark):
    w = _weather_rows(spark, [("A", "2019-01-01T10:05:00", "7", "X, NY US"), ("A", "2019-01-01T10:51:00", "7", "X, NY US")])
    rows = hourly_weather(w, _square_zone(spark)).collect()
    assert len(rows) == 1
    assert rows[0]["hour_utc"] == dt.datetime(2019, 1, 1, 10) and rows[0]["obs_local"] == dt.datetime(2019, 1, 1, 10, 51)


def test_nearest_station_ties_go_to_lower_id(spark):
    pairs = spark.createDataFrame([("K1", "200", 3.0), ("K1", "100", 3.0), ("K1", "050", 4.0), ("K2", None, 1.0),
                                   ("K2", "300", None)],
                                  "neighbor_call string, station_id string, distance_to_neighbor double")
    got = {r["neighbor_call"]: r["station_id"] for r in
           nearest_per_key(pairs, "neighbor_call", "distance_to_neighbor", "station_id").collect()}
    assert got == {"K1": "100"}


def test_weather_hours_before_and_after_departure(spark):
    obs = spark.createDataFrame([("S", dt.datetime(2020, 5, 1, 9), "before"), ("S", dt.datetime(2020, 5, 1, 12), "after")],
                                "STATION string, hour_utc timestamp, HourlySkyConditions string")
    for m in MEASUREMENTS:
        obs = obs.withColumn(m, F.lit(None).cast("string"))
    fact = spark.createDataFrame([(1, "S", dt.datetime(2020, 5, 1, 10, 40)), (2, "S", dt.datetime(2020, 5, 1, 15)),
                                  (3, None, None)], "flight_id long, st string, dep_utc timestamp")
    out = join_observation(fact, obs, "st", "dep_utc", -1, "origin_")
    out = join_observation(out, obs, "st", "dep_utc", 2, "dest_")
    got = {r["flight_id"]: (r[f"origin_{SKY}"], r[f"dest_{SKY}"]) for r in out.collect()}
    assert got == {1: ("before", "after"), 2: (None, None), 3: (None, None)}


def test_moving_average_needs_a_full_frame(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 9)], "d int, v double")
    got = [r["m"] for r in moving_average(df, ["d"], {"m": "v"}).orderBy("d").collect()]
    assert got == [None] * 6 + [4.0, 5.0]


def test_group_without_delays_keeps_rate_zero(spark):
    df = spark.createDataFrame([("A", 0, 0), ("A", 0, 1), ("B", 1, 0)], "k string, is_delayed int, is_cancelled int")
    got = {r["k"]: (r["delay_rate"], r["cancel_rate"]) for r in rate_by(df, ["k"]).collect()}
    assert got == {"A": (0.0, 0.5), "B": (1.0, 0.0)}


def test_cause_masking(spark):
    df = spark.createDataFrame([(0, 7.0), (1, None), (1, 7.9)], "delay15 int, CARRIER_DELAY double")
    assert [r[0] for r in mask_causes(df, ["CARRIER_DELAY"], "delay15").select("CARRIER_DELAY").collect()] == [0, 0, 7]


def test_index_order_and_unseen_values(spark):
    from tarmac.models.prep import prep_pipeline
    train = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 1.0), ("c", 1.0)], "cat string, x double")
    prep = prep_pipeline({"x": (1.0, 0.0)}, categorical=["cat"], history=[]).fit(train)
    assert list(prep.stages[0].labelsArray[0]) == ["c", "a", "b"]
    test = spark.createDataFrame([("c", 1.0), (None, 1.0), ("zzz", 1.0)], "cat string, x double")
    vecs = [r["features"].toArray().tolist() for r in prep.transform(test).collect()]
    assert vecs == [[0.0, 1.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0]]


def test_a_feature_without_training_values_keeps_its_extra_index(spark):
    train = spark.createDataFrame([("x", None), ("y", None)], "a string, b string")
    got = {(r.feature, r.value): r["index"] for r in category_index_table(train, ["a", "b"]).collect()}
    assert got == {("a", "x"): 0, ("a", "y"): 1, ("a", None): 2, ("b", None): 0}


def test_profiles_see_added_columns(spark, small_dir, tmp_path):
    for table in ingest.INPUT_TABLES:
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        (df.withColumn("added", F.lit(None).cast("int")) if table == "flights" else df).write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = ({r.table_name: r.n_columns for r in ingest.stage_profile(spark, str(d)).collect()} for d in (small_dir, tmp_path))
    assert after["flights"] == before["flights"] + 1 and after["weather"] == before["weather"]
    assert ingest.null_profile(spark, str(tmp_path)).where("column_name = 'added' and share = 1").count() == 1
