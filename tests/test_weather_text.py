from pyspark.sql import functions as F

from tarmac.functions.numeric import lenient_number, scrub_numeric
from tarmac.plans import weather_text as wt
from tests.oracle import assert_same


def test_lenient_number_edge_values(spark):
    df = spark.createDataFrame([("1026.7",), ("45s",), ("T",), ("nan",), ("NaN",), (" 12 ",), ("",), (None,),
                                ("-3.9",), ("1e3",), ("10.00V",)], "v string")
    got = [r[0] for r in df.select(lenient_number("v", "int")).collect()]
    assert got == [1026, None, None, None, None, 12, None, None, -3, None, None]


def test_scrub_numeric_edge_values(spark):
    df = spark.createDataFrame([("+0.03",), ("-0.02s",), ("s",), (None,)], "v string")
    assert [r[0] for r in df.select(scrub_numeric("v")).collect()] == [0.03, -0.02, None, None]


def test_weather_numeric_cast(spark, odd_dir):
    assert_same(wt.weather_numeric_cast(spark, odd_dir), odd_dir, wt.WEATHER_NUMERIC_CAST_SQL)


def test_sentinel_fill(spark, odd_dir):
    df = wt.sentinel_fill(spark, odd_dir)
    assert_same(df, odd_dir, wt.SENTINEL_FILL_SQL)
    assert df.where(F.greatest(*[F.col(c).isNull() for c in df.columns[2:]])).count() == 0


def test_sentinels_to_null(spark, odd_dir):
    assert_same(wt.sentinels_to_null(spark, odd_dir), odd_dir, wt.SENTINELS_TO_NULL_SQL)


def test_fill_then_null_round_trip(spark, odd_dir):
    from tarmac.operators.clean import sentinels_to_null
    from tarmac.presets import MEASUREMENTS, SENTINELS
    filled = wt.sentinel_fill(spark, odd_dir).drop("HourlySkyConditions")
    back = sentinels_to_null(filled, SENTINELS)
    typed = wt.weather_numeric_cast(spark, odd_dir)
    # Rows whose true value equals a sentinel are the stated exception.
    clash = F.greatest(*[F.coalesce(F.col(m) == SENTINELS[m], F.lit(False)) for m in MEASUREMENTS])
    assert back.exceptAll(typed.where(~clash)).where(~clash).count() == 0


def test_sky_cover_flags(spark, odd_dir):
    assert_same(wt.sky_cover_flags(spark, odd_dir), odd_dir, wt.SKY_COVER_FLAGS_SQL)


def test_sky_layer_height(spark, odd_dir):
    assert_same(wt.sky_layer_height(spark, odd_dir), odd_dir, wt.SKY_LAYER_HEIGHT_SQL)


def test_weather_value_audit(spark, odd_dir):
    assert_same(wt.weather_value_audit(spark, odd_dir), odd_dir, wt.WEATHER_VALUE_AUDIT_SQL)
