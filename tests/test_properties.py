"""Property checks against plain-Python reference implementations, and plan-shape checks."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.numeric import lenient_number
from tarmac.functions.timeparts import local_timestamp


def _py_local(date, hhmm):
    if date is None or hhmm is None or hhmm < 0:
        return None
    h, m = divmod(hhmm, 100)
    if m > 59 or h > 24:
        return None
    return dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=h, minutes=m)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-100, 2600)), min_size=1, max_size=60))
def test_local_timestamp_matches_python(spark, values):
    day = dt.date(2020, 2, 28)
    df = spark.createDataFrame([(v,) for v in values], "t int")
    got = [r[0] for r in df.select(local_timestamp(F.lit(day), "t")).collect()]
    assert got == [_py_local(day, v) for v in values]


def _py_number(text, kind):
    import re
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    x = float(t)
    if kind == "int":
        x = int(x)
        return x if -2**31 <= x < 2**31 else None
    return x


text_values = st.one_of(st.none(), st.sampled_from(["T", "VRB", "M", "*", "nan", "NaN", "", "45s", "10.00V"]),
                        st.floats(-1e6, 1e6, allow_nan=False).map(lambda f: f"{f:.3f}"),
                        st.integers(-99999, 99999).map(str),
                        st.text(alphabet="0123456789.+- s", max_size=6))


@settings(max_examples=5, deadline=None)
@given(st.lists(text_values, min_size=1, max_size=60))
def test_lenient_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(lenient_number("v", "double"), lenient_number("v", "int")).collect()
    for (d, i), v in zip(got, values):
        assert d == _py_number(v, "double") and i == _py_number(v, "int"), v


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_and_rates_ignore_partitioning(spark, small_dir):
    from tarmac.plans.common import distinct_flights
    from tarmac.operators.profile import rate_by
    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    a = sorted(rate_by(distinct_flights(flights, ["ORIGIN"]), ["ORIGIN"]).collect(), key=str)
    b = sorted(rate_by(distinct_flights(flights.repartition(13, "DEST"), ["ORIGIN"]), ["ORIGIN"]).collect(), key=str)
    assert a == b


flight_rows = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 60 * 24 * 20),
                                 st.booleans(), st.booleans()), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(flight_rows)
def test_aircraft_history_matches_brute_force(spark, rows):
    from tarmac.plans.features import aircraft_history
    base = dt.datetime(2019, 12, 25)
    data = [(i, a, base + dt.timedelta(minutes=m), int(d), int(c)) for i, (a, m, d, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "flight_id long, aircraft string, dep_utc timestamp, is_delayed int, "
                                     "is_cancelled int")
    got = {r["flight_id"]: (r["n_flights_1d"], r["n_delayed_1d"], r["n_cancelled_1d"]) for r in
           aircraft_history(df).collect()}
    for i, a, t, _, _ in data:
        if a is None:
            assert got[i] == (-1, -1, -1)
            continue
        window = [r for r in data if r[1] == a and t - dt.timedelta(hours=24) <= r[2] <= t - dt.timedelta(hours=1)]
        assert got[i] == (len(window), sum(r[3] for r in window), sum(r[4] for r in window))


def test_weather_scan_pushes_filter_and_prunes_columns(spark, small_dir):
    from tarmac.plans.common import tables
    from tarmac.plans.enrichment import hourly_weather
    weather, zones = tables(spark, small_dir, "weather", "zones")
    plan = _physical(hourly_weather(weather, zones))
    assert "EqualTo(SOURCE,7)" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "weather" in line]
    assert scans and all("Sunrise" not in s and "HourlyPresentWeatherType" not in s for s in scans)


def test_weather_readings_are_shuffled_once(spark, small_dir):
    from tarmac.plans.common import tables
    from tarmac.plans.enrichment import hourly_weather
    weather, zones = tables(spark, small_dir, "weather", "zones")
    hourly = hourly_weather(weather, zones, columns=["STATION", "hour_utc", "HourlyWindSpeed"])
    moved = [line for line in _physical(hourly).splitlines() if "Exchange hashpartitioning" in line and "STATION" in line]
    assert len(moved) == 1 and "Aggregate" not in _physical(hourly).split("BroadcastExchange")[0]


def test_carrier_rates_scan_reads_only_needed_columns(spark, small_dir):
    from tarmac.plans import reports
    plan = _physical(reports.carrier_delay_rates(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "TAIL_NUM" not in scan and "OP_UNIQUE_CARRIER" in scan and "DEP_DELAY" in scan
