import datetime as dt

from pyspark.sql import functions as F
from tarmac.plans import features
from tests.oracle import assert_same


def test_regime_codes(spark):
    from tarmac.functions.flags import regime_code
    df = spark.createDataFrame([("2020-01-16",), ("2020-01-17",), ("2020-03-15",), ("2020-08-06",), ("2021-04-02",),
                                (None,)], "d string")
    assert [r[0] for r in df.select(regime_code(F.col("d").cast("date"))).collect()] == [0, 1, 4, 3, 2, None]


def test_flights_clean_stage(spark, odd_dir):
    assert_same(features.flights_clean_stage(spark, odd_dir), odd_dir, features.FLIGHTS_CLEAN_STAGE_SQL)


def test_holiday_delay_effect(spark, odd_dir):
    assert_same(features.holiday_delay_effect(spark, odd_dir), odd_dir, features.HOLIDAY_DELAY_EFFECT_SQL)


def test_daily_delay_counts(spark, odd_dir):
    assert_same(features.daily_delay_counts(spark, odd_dir), odd_dir, features.DAILY_DELAY_COUNTS_SQL)


def test_daily_delay_rate(spark, odd_dir):
    assert_same(features.daily_delay_rate(spark, odd_dir), odd_dir, features.DAILY_DELAY_RATE_SQL)


def test_aircraft_delay_history(spark, odd_dir):
    assert_same(features.aircraft_delay_history(spark, odd_dir), odd_dir, features.AIRCRAFT_DELAY_HISTORY_SQL)


def test_aircraft_month_delay_rate(spark, odd_dir):
    assert_same(features.aircraft_month_delay_rate(spark, odd_dir), odd_dir, features.AIRCRAFT_MONTH_DELAY_RATE_SQL)


def _history_rows(spark, rows):
    df = spark.createDataFrame(rows, "flight_id long, aircraft string, dep_utc timestamp, is_delayed int, "
                                     "is_cancelled int")
    return {r["flight_id"]: (r["n_flights_1d"], r["perc_delays_last1d"])
            for r in features.aircraft_history(df).collect()}


def test_history_fixture_and_no_lookahead(spark):
    t = dt.datetime
    base = [(1, "N1", t(2020, 3, 1, 8), 1, 0), (2, "N1", t(2020, 3, 1, 12), 0, 0),
            (3, "N1", t(2020, 3, 2, 8), 1, 0), (4, "N1", t(2020, 3, 20, 8), 0, 0),
            (5, None, t(2020, 3, 1, 9), 1, 0), (6, "N1", None, 0, 0)]
    got = _history_rows(spark, base)
    assert got[1] == (0, None) and got[2] == (1, 1.0) and got[3] == (2, 0.5) and got[4] == (0, None)
    assert got[5] == (-1, -1.0) and got[6] == (None, None)
    # Flipping a flight's own outcome or a later flight's never changes earlier values.
    flipped = [(i, a, ts, 1 - d if i >= 3 else d, c) for i, a, ts, d, c in base]
    again = _history_rows(spark, flipped)
    assert all(again[i] == got[i] for i in (1, 2, 3))


def test_history_chunk_boundary(spark):
    t = dt.datetime
    # Flights straddling a 7-day chunk edge still see their prior day.
    rows = [(i, "N9", t(1970, 1, 7, 20) + dt.timedelta(hours=3 * i), 0, 0) for i in range(12)]
    got = _history_rows(spark, rows)
    for i in range(12):
        expected = sum(1 for j in range(12) if 1 <= 3 * (i - j) <= 24)
        assert got[i][0] == expected


def test_inbound_leg_delays(spark, odd_dir, mid_dir):
    for data_dir in (odd_dir, mid_dir):
        assert_same(features.inbound_leg_delays(spark, data_dir), data_dir, features.INBOUND_LEG_DELAYS_SQL)


def test_inbound_leg_is_the_latest_flown_leg_or_none(spark):
    t = dt.datetime
    rows = [(1, "N1", t(2020, 3, 1, 8), "AAA", "BBB", 20.0, 0.0), (2, "N1", t(2020, 3, 1, 9), "AAA", "BBB", 5.0, 1.0),
            (3, "N1", t(2020, 3, 1, 12), "BBB", "CCC", None, 0.0),  # 2 was cancelled, so 1 brought it in
            (4, "N1", t(2020, 3, 1, 14), "BBB", "AAA", 0.0, 0.0),   # 3 flew elsewhere; 1 doesn't take its place
            (5, "N1", t(2020, 3, 2, 14), "AAA", "BBB", 0.0, 0.0),   # exactly 24 hours after 4
            (6, None, t(2020, 3, 1, 13), "BBB", "AAA", 0.0, 0.0), (7, "N1", None, "BBB", "AAA", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "flight_id long, aircraft string, dep_utc timestamp, ORIGIN string, DEST string, "
                                     "DEP_DELAY double, CANCELLED double")
    got = {r[0]: tuple(r[1:]) for r in features.inbound_legs(df).collect()}
    none = (None, None, None)
    assert got == {1: none, 2: none, 3: (1, 20.0, 240), 4: none, 5: (4, 0.0, 1440), 6: none, 7: none}
