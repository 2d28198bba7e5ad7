"""Delay and cancellation reports over distinct flights.

Each job counts every flight_id once (copies of a delivery are identical),
treats a NULL delay as on time, and keeps groups with no delays at rate 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import safe_ratio
from tarmac.functions.stats import p_value
from tarmac.functions.timeparts import parse_date
from tarmac.operators.profile import moving_average, rate_by, ranked, share_of_total, top_k
from tarmac.plans.common import flight_outcomes, tables


def carrier_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by share of delayed departures, with cancellation share.

    rank 1 is the highest delay share; ties go to the smaller carrier code.
    """
    f = flight_outcomes(spark, data_dir, ["OP_UNIQUE_CARRIER"])
    rates = rate_by(f, ["OP_UNIQUE_CARRIER"])
    return ranked(rates, [F.col("delay_rate").desc(), F.col("OP_UNIQUE_CARRIER").asc_nulls_first()])


CARRIER_DELAY_RATES_SQL = """
WITH f AS (SELECT DISTINCT flight_id, OP_UNIQUE_CARRIER, DEP_DELAY, CANCELLED FROM flights),
g AS (
  SELECT OP_UNIQUE_CARRIER, count(*) AS n_flights,
         CAST(sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_delayed,
         CAST(sum(CASE WHEN CANCELLED = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_cancelled
  FROM f GROUP BY OP_UNIQUE_CARRIER)
SELECT OP_UNIQUE_CARRIER, n_flights, n_delayed, n_cancelled,
       n_delayed / n_flights AS delay_rate, n_cancelled / n_flights AS cancel_rate,
       CAST(row_number() OVER (ORDER BY n_delayed / n_flights DESC, OP_UNIQUE_CARRIER ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
"""


def airport_monthly_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and cancellation share of each origin airport by month of year."""
    f = flight_outcomes(spark, data_dir, ["ORIGIN", "MONTH"])
    return rate_by(f, ["ORIGIN", "MONTH"])


AIRPORT_MONTHLY_DELAY_RATE_SQL = """
WITH f AS (SELECT DISTINCT flight_id, ORIGIN, MONTH, DEP_DELAY, CANCELLED FROM flights)
SELECT ORIGIN, MONTH, count(*) AS n_flights,
       CAST(sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_delayed,
       CAST(sum(CASE WHEN CANCELLED = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_cancelled,
       sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) / count(*) AS delay_rate,
       sum(CASE WHEN CANCELLED = 1 THEN 1 ELSE 0 END) / count(*) AS cancel_rate
FROM f GROUP BY ORIGIN, MONTH
"""


def monthly_flight_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, delays and cancellations per calendar month of FL_DATE."""
    f = flight_outcomes(spark, data_dir, ["FL_DATE"])
    f = f.withColumn("month", F.trunc(parse_date("FL_DATE"), "month"))
    return rate_by(f, ["month"]).select("month", "n_flights", "n_delayed", "n_cancelled")


MONTHLY_FLIGHT_VOLUME_SQL = """
WITH f AS (SELECT DISTINCT flight_id, FL_DATE, DEP_DELAY, CANCELLED FROM flights),
d AS (SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN date_trunc('month', try_strptime(FL_DATE, '%Y-%m-%d'))::DATE END AS month FROM f)
SELECT month, count(*) AS n_flights,
       CAST(sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_delayed,
       CAST(sum(CASE WHEN CANCELLED = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_cancelled
FROM d GROUP BY month
"""


def time_block_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All and delayed departures by scheduled hourly time block for each year."""
    f = flight_outcomes(spark, data_dir, ["YEAR", "DEP_TIME_BLK"])
    return (rate_by(f, ["YEAR", "DEP_TIME_BLK"])
            .select("YEAR", "DEP_TIME_BLK", "n_flights", "n_delayed",
                    F.col("delay_rate").alias("share_delayed")))


TIME_BLOCK_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, YEAR, DEP_TIME_BLK, DEP_DELAY FROM flights)
SELECT YEAR, DEP_TIME_BLK, count(*) AS n_flights,
       CAST(sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_delayed,
       sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) / count(*) AS share_delayed
FROM f GROUP BY YEAR, DEP_TIME_BLK
"""


def delay_histogram(spark: SparkSession, data_dir: str, width: int = 15) -> DataFrame:
    """Flights per ``width``-minute group of DEP_DELAY_NEW, with each group's share."""
    f = flight_outcomes(spark, data_dir, ["DEP_DELAY_NEW"]).where(F.col("DEP_DELAY_NEW").isNotNull())
    counts = (f.groupBy((F.floor(F.col("DEP_DELAY_NEW") / width) * width).cast("int").alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("n_flights")))
    return share_of_total(counts, "n_flights")


DELAY_HISTOGRAM_SQL = """
WITH f AS (SELECT DISTINCT flight_id, DEP_DELAY_NEW FROM flights WHERE DEP_DELAY_NEW IS NOT NULL),
g AS (SELECT CAST(floor(DEP_DELAY_NEW / 15) * 15 AS INTEGER) AS bucket_start, count(*) AS n_flights FROM f GROUP BY 1)
SELECT bucket_start, n_flights, n_flights / sum(n_flights) OVER () AS share FROM g
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each outcome class, and its size relative to the largest."""
    f = flight_outcomes(spark, data_dir, [])
    counts = f.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    return share_of_total(counts, "n").withColumn(
        "ratio_to_largest", safe_ratio(F.col("n"), F.max("n").over(everything)))


CLASS_BALANCE_SQL = """
WITH f AS (SELECT DISTINCT flight_id, DEP_DELAY, CANCELLED FROM flights),
l AS (SELECT CASE WHEN CANCELLED = 1 THEN 2 WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END AS label FROM f),
g AS (SELECT CAST(label AS INTEGER) AS label, count(*) AS n FROM l GROUP BY 1)
SELECT label, n, n / sum(n) OVER () AS share, n / max(n) OVER () AS ratio_to_largest FROM g
"""


def top_delay_airports(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` origin airports with the highest delay share; ties by code."""
    f = flight_outcomes(spark, data_dir, ["ORIGIN"]).where(F.col("ORIGIN").isNotNull())
    rates = rate_by(f, ["ORIGIN"]).select("ORIGIN", "n_flights", "delay_rate")
    return top_k(rates, [F.col("delay_rate").desc(), F.col("ORIGIN").asc()], k)


TOP_DELAY_AIRPORTS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, ORIGIN, DEP_DELAY FROM flights WHERE ORIGIN IS NOT NULL),
g AS (SELECT ORIGIN, count(*) AS n_flights,
             sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) / count(*) AS delay_rate FROM f GROUP BY ORIGIN)
SELECT ORIGIN, n_flights, delay_rate,
       CAST(row_number() OVER (ORDER BY delay_rate DESC, ORIGIN ASC) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 50
"""


def route_delay_ranking(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` origin-destination routes with the highest delay share.

    Ties go to the busier route, then to the smaller origin and destination.
    """
    f = (flight_outcomes(spark, data_dir, ["ORIGIN", "DEST"])
         .where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull()))
    rates = rate_by(f, ["ORIGIN", "DEST"]).select("ORIGIN", "DEST", "n_flights", "delay_rate")
    order = [F.col("delay_rate").desc(), F.col("n_flights").desc(), F.col("ORIGIN").asc(), F.col("DEST").asc()]
    return top_k(rates, order, k)


ROUTE_DELAY_RANKING_SQL = """
WITH f AS (SELECT DISTINCT flight_id, ORIGIN, DEST, DEP_DELAY FROM flights
           WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL),
g AS (SELECT ORIGIN, DEST, count(*) AS n_flights,
             sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) / count(*) AS delay_rate FROM f GROUP BY ORIGIN, DEST)
SELECT ORIGIN, DEST, n_flights, delay_rate,
       CAST(row_number() OVER (ORDER BY delay_rate DESC, n_flights DESC, ORIGIN ASC, DEST ASC) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 50
"""


def approx_distinct_aircraft(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct aircraft per carrier and year (HyperLogLog++).

    The sketch is merged map-side, so the estimate costs one small shuffle
    whatever the fleet size; ``rsd`` is the relative standard deviation.
    """
    (flights,) = tables(spark, data_dir, "flights")
    tail = F.trim("TAIL_NUM")
    aircraft = F.when(tail != "", tail)
    return (flights.groupBy("OP_UNIQUE_CARRIER", "YEAR")
            .agg(F.approx_count_distinct(aircraft, rsd).cast("double").alias("n_aircraft_est")))


def seasonal_delay_profile(spark: SparkSession, data_dir: str, first_year: int = 2015,
                           last_year: int = 2019) -> DataFrame:
    """Delay share by calendar day pooled over ``first_year``..``last_year``.

    29 February is left out, so days are numbered 1 to 365 as in a common
    year; the weekly mean covers this and the six previous day rows.
    """
    f = flight_outcomes(spark, data_dir, ["FL_DATE"])
    d = parse_date("FL_DATE")
    f = (f.withColumn("_d", d)
         .where(F.year("_d").between(first_year, last_year)
                & ~((F.month("_d") == 2) & (F.dayofmonth("_d") == 29))))
    days = (f.groupBy(F.month("_d").alias("month"), F.dayofmonth("_d").alias("day_of_month"))
            .agg(F.count(F.lit(1)).alias("n_flights"), F.sum("is_delayed").cast("bigint").alias("n_delayed")))
    days = days.withColumns({
        "day_index": F.dayofyear(F.make_date(F.lit(2015), F.col("month"), F.col("day_of_month"))),
        "delay_rate": safe_ratio(F.col("n_delayed"), F.col("n_flights")),
    })
    days = moving_average(days, ["day_index"], {"avg7_delay_rate": "delay_rate"})
    return days.select("day_index", "month", "day_of_month", "n_flights", "n_delayed",
                       "delay_rate", "avg7_delay_rate")


SEASONAL_DELAY_PROFILE_SQL = """
WITH f AS (SELECT DISTINCT flight_id, FL_DATE, DEP_DELAY FROM flights),
d AS (SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(FL_DATE, '%Y-%m-%d')::DATE END AS dt FROM f),
p AS (SELECT month(dt) AS month, day(dt) AS day_of_month, count(*) AS n_flights,
             CAST(sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_delayed
      FROM d WHERE year(dt) BETWEEN 2015 AND 2019 AND NOT (month(dt) = 2 AND day(dt) = 29)
      GROUP BY 1, 2),
q AS (SELECT CAST(dayofyear(make_date(2015, month, day_of_month)) AS INTEGER) AS day_index,
             CAST(month AS INTEGER) AS month, CAST(day_of_month AS INTEGER) AS day_of_month,
             n_flights, n_delayed, n_delayed / n_flights AS delay_rate FROM p)
SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(delay_rate) OVER w END AS avg7_delay_rate
FROM q WINDOW w AS (ORDER BY day_index ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

CHI_SQUARE_FEATURES = ["OP_UNIQUE_CARRIER", "DEP_TIME_BLK", "DISTANCE_GROUP", "MONTH", "DAY_OF_WEEK", "ORIGIN"]


def chi_square_tests(spark: SparkSession, data_dir: str, features=tuple(CHI_SQUARE_FEATURES)) -> DataFrame:
    """Pearson chi-square test of independence of each attribute from the label.

    The statistic over all cells, empty ones included, equals
    N * (sum over non-empty cells of O^2 / (R * C)) - N, so only observed
    (category, label) counts are aggregated; no cross product is built.
    """
    from tarmac.operators.profile import melt_dimensions

    f = flight_outcomes(spark, data_dir, list(features))
    cells = (melt_dimensions(f, list(features), ["label"], "feature", "value")
             .groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("o")))
    per_feature = Window.partitionBy("feature")
    cells = cells.withColumns({
        "r": F.sum("o").over(Window.partitionBy("feature", "value")),
        "c": F.sum("o").over(Window.partitionBy("feature", "label")),
        "n": F.sum("o").over(per_feature),
    })
    stats = cells.groupBy("feature").agg(
        (F.first("n") * F.sum(F.col("o").cast("double") ** 2 / (F.col("r").cast("double") * F.col("c")))
         - F.first("n")).alias("statistic"),
        ((F.count_distinct(F.struct("value")) - 1) * (F.count_distinct("label") - 1)).cast("int").alias("dof"))
    stats = stats.withColumn("statistic", F.greatest(F.col("statistic"), F.lit(0.0)))
    return stats.withColumn("p_value", p_value(F.col("statistic"), F.col("dof")))


def airport_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport and year: delay share and its change from the airport's previous year.

    The previous-year lookup is a window per airport over its (few) yearly
    rows, after the flights are aggregated.
    """
    f = flight_outcomes(spark, data_dir, ["ORIGIN", "YEAR"]).where(F.col("ORIGIN").isNotNull())
    yearly = rate_by(f, ["ORIGIN", "YEAR"]).select("ORIGIN", "YEAR", "n_flights", "delay_rate")
    w = Window.partitionBy("ORIGIN").orderBy("YEAR")
    prev_year, prev_rate = F.lag("YEAR").over(w), F.lag("delay_rate").over(w)
    return yearly.withColumn("change_from_previous_year",
                             F.when(prev_year == F.col("YEAR") - 1, F.col("delay_rate") - prev_rate))


AIRPORT_DELAY_TREND_SQL = """
WITH f AS (SELECT DISTINCT flight_id, ORIGIN, YEAR, DEP_DELAY FROM flights WHERE ORIGIN IS NOT NULL),
y AS (SELECT ORIGIN, YEAR, count(*) AS n_flights,
             sum(CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END) / count(*) AS delay_rate FROM f GROUP BY 1, 2)
SELECT ORIGIN, YEAR, n_flights, delay_rate,
       CASE WHEN lag(YEAR) OVER (PARTITION BY ORIGIN ORDER BY YEAR) = YEAR - 1
            THEN delay_rate - lag(delay_rate) OVER (PARTITION BY ORIGIN ORDER BY YEAR) END AS change_from_previous_year
FROM y
"""
