"""Breakdowns of flights by several dimensions at once.

Each flight is melted into one (dimension, value) row per dimension and a
single group-by aggregates them all, the DataFrame form of GROUPING SETS:
one scan, one shuffle, every dimension over the same population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numeric import safe_ratio
from tarmac.operators.clean import mask_causes
from tarmac.operators.lookup import bounded_broadcast
from tarmac.operators.profile import melt_dimensions, rate_by
from tarmac.plans.common import distinct_flights, tables
from tarmac.plans.dimensions import AIRPORTS_LOAD_SQL, airport_dimension
from tarmac.presets import CAUSE_COLUMNS

RATE_DIMENSIONS = ["ORIGIN_AIRPORT_ID", "type", "ORIGIN_CITY_NAME", "ORIGIN", "OP_UNIQUE_CARRIER",
                   "ORIGIN_STATE_ABR", "DISTANCE_GROUP"]
PERCENTILE_DIMENSIONS = ["MONTH", "OP_UNIQUE_CARRIER", "type", "DEP_TIME_BLK"]
SLICE_DIMENSIONS = ["type", "cause", "ORIGIN_STATE_ABR", "MONTH", "DAY_OF_WEEK"]


def flights_with_airport_type(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Distinct flights with ``cols``, outcome flags and the origin airport's type."""
    flights, airports = tables(spark, data_dir, "flights", "airports")
    f = distinct_flights(flights, list(dict.fromkeys([*cols, "ORIGIN"])))
    types = bounded_broadcast(airport_dimension(airports).select(F.col("iata_code").alias("_code"), "type"))
    return f.join(types, F.col("ORIGIN") == F.col("_code"), "left").drop("_code")


def delay_rates_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and cancellation shares per value of seven flight and airport dimensions, in one pass."""
    f = flights_with_airport_type(spark, data_dir, [d for d in RATE_DIMENSIONS if d != "type"])
    long = melt_dimensions(f, RATE_DIMENSIONS, ["is_delayed", "is_cancelled"])
    return rate_by(long, ["dimension", "value"])


def _percentile_input(spark: SparkSession, data_dir: str) -> DataFrame:
    f = flights_with_airport_type(spark, data_dir, ["MONTH", "OP_UNIQUE_CARRIER", "DEP_TIME_BLK", "DEP_DELAY_NEW"])
    f = f.where(F.col("DEP_DELAY_NEW").isNotNull())
    return melt_dimensions(f, PERCENTILE_DIMENSIONS, ["DEP_DELAY_NEW"])


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 75th percentile of DEP_DELAY_NEW per group, interpolated linearly.

    ``percentile`` keeps a count per distinct value, so its state is bounded
    by the number of distinct delay minutes, not by the group's rows.
    """
    long = _percentile_input(spark, data_dir)
    out = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("DEP_DELAY_NEW", [0.5, 0.75]).alias("_p"))
    return out.select("dimension", "value", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p75"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 75th percentile per group with a mergeable quantile sketch.

    The rank error is at most 1 / ``accuracy`` of the group size.
    """
    long = _percentile_input(spark, data_dir)
    out = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("DEP_DELAY_NEW", [0.5, 0.75], accuracy).alias("_p"))
    return out.select("dimension", "value", "n", F.col("_p")[0].cast("double").alias("p50"),
                      F.col("_p")[1].cast("double").alias("p75"))


def dominant_cause(cols=tuple(CAUSE_COLUMNS)) -> F.Column:
    """Name of the largest delay-cause column; ties go to the earlier column, NULL if none is positive."""
    top = F.greatest(*[F.col(c) for c in cols])
    expr = F.when(top.isNull() | (top <= 0), F.lit(None).cast("string"))
    for c in cols:
        expr = expr.when(F.col(c) == top, F.lit(c))
    return expr


def stand_in_prediction(hhmm: str = "CRS_DEP_TIME", at: int = 1700) -> F.Column:
    """A rule-based prediction: delayed (1) for departures scheduled at ``at`` or later."""
    return F.when(F.col(hhmm) >= at, 1).otherwise(0)


def delay_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per origin airport, year and reported cause, ranked within airport and year.

    One aggregation holds all five causes side by side; ranking sorts that short array.
    """
    (flights,) = tables(spark, data_dir, "flights")
    f = mask_causes(distinct_flights(flights, ["ORIGIN", "YEAR", *CAUSE_COLUMNS]), CAUSE_COLUMNS, "is_delayed")
    causes = [F.struct((-F.sum(c)).alias("owed"), F.lit(i).alias("place"), F.lit(c).alias("cause"),
                       F.count_if(F.col(c) > 0).alias("n_flights")) for i, c in enumerate(CAUSE_COLUMNS)]
    total = sum((F.sum(c) for c in CAUSE_COLUMNS), F.lit(0))
    g = f.groupBy("ORIGIN", "YEAR").agg(total.alias("total"), F.array_sort(F.array(*causes)).alias("causes"))
    return (g.select("ORIGIN", "YEAR", "total", F.posexplode("causes").alias("pos", "c"))
            .select("ORIGIN", "YEAR", "c.cause", "c.n_flights", (-F.col("c.owed")).alias("minutes"),
                    safe_ratio(-F.col("c.owed"), F.col("total")).alias("share"), (F.col("pos") + 1).alias("rank")))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the evening-departure rule by airport type, dominant cause, state, month and weekday."""
    f = flights_with_airport_type(spark, data_dir, ["CRS_DEP_TIME", "ORIGIN_STATE_ABR", "MONTH", "DAY_OF_WEEK",
                                                    *CAUSE_COLUMNS])
    f = f.withColumns({"cause": dominant_cause(),
                       "correct": (stand_in_prediction() == F.col("label")).cast("int")})
    long = melt_dimensions(f, SLICE_DIMENSIONS, ["correct"])
    out = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"),
                                                  F.sum("correct").cast("bigint").alias("n_correct"))
    return out.withColumn("accuracy", safe_ratio(F.col("n_correct"), F.col("n")))


_TYPED_FLIGHTS_SQL = f"""
dim AS ({AIRPORTS_LOAD_SQL}),
f AS (SELECT DISTINCT * FROM flights),
t AS (SELECT f.*, dim.type,
             CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END AS is_delayed,
             CASE WHEN CANCELLED = 1 THEN 1 ELSE 0 END AS is_cancelled,
             CASE WHEN CANCELLED = 1 THEN 2 WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END AS label
      FROM f LEFT JOIN dim ON f.ORIGIN = dim.iata_code)
"""


def _melt_sql(dims: list[str], measures: str) -> str:
    return " UNION ALL ".join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, {measures} FROM t"
                              for d in dims)


DELAY_RATES_BY_DIMENSION_SQL = f"""
WITH {_TYPED_FLIGHTS_SQL},
m AS ({_melt_sql(RATE_DIMENSIONS, 'is_delayed, is_cancelled')})
SELECT dimension, value, count(*) AS n_flights, CAST(sum(is_delayed) AS BIGINT) AS n_delayed,
       CAST(sum(is_cancelled) AS BIGINT) AS n_cancelled, sum(is_delayed) / count(*) AS delay_rate,
       sum(is_cancelled) / count(*) AS cancel_rate
FROM m GROUP BY dimension, value
"""

DELAY_PERCENTILES_SQL = f"""
WITH {_TYPED_FLIGHTS_SQL},
m AS ({_melt_sql(PERCENTILE_DIMENSIONS, 'DEP_DELAY_NEW')})
SELECT dimension, value, count(*) AS n,
       quantile_cont(DEP_DELAY_NEW, 0.5) AS p50, quantile_cont(DEP_DELAY_NEW, 0.75) AS p75
FROM m WHERE DEP_DELAY_NEW IS NOT NULL GROUP BY dimension, value
"""

CAUSE_SQL = ("CASE WHEN greatest(" + ", ".join(CAUSE_COLUMNS) + ") IS NULL OR greatest("
              + ", ".join(CAUSE_COLUMNS) + ") <= 0 THEN NULL "
              + " ".join(f"WHEN {c} = greatest({', '.join(CAUSE_COLUMNS)}) THEN '{c}'" for c in CAUSE_COLUMNS)
              + " END")

ERROR_SLICES_SQL = f"""
WITH {_TYPED_FLIGHTS_SQL},
c AS (SELECT *, {CAUSE_SQL} AS cause,
             CASE WHEN (CASE WHEN CRS_DEP_TIME >= 1700 THEN 1 ELSE 0 END) = label THEN 1 ELSE 0 END AS correct
      FROM t),
m AS ({_melt_sql(SLICE_DIMENSIONS, 'correct').replace(' FROM t', ' FROM c')})
SELECT dimension, value, count(*) AS n, CAST(sum(correct) AS BIGINT) AS n_correct, sum(correct) / count(*) AS accuracy
FROM m GROUP BY dimension, value
"""

_CAUSE_ROWS = " UNION ALL ".join(
    f"SELECT ORIGIN, YEAR, '{c}' AS cause, {i} AS place, CASE WHEN DEP_DELAY >= 15 "
    f"THEN coalesce(CAST(trunc({c}) AS BIGINT), 0) ELSE 0 END AS m FROM f" for i, c in enumerate(CAUSE_COLUMNS))

DELAY_CAUSE_MINUTES_SQL = f"""
WITH f AS (SELECT DISTINCT flight_id, ORIGIN, YEAR, DEP_DELAY, {', '.join(CAUSE_COLUMNS)} FROM flights),
c AS (SELECT ORIGIN, YEAR, cause, place, count(*) FILTER (WHERE m > 0) AS n_flights, CAST(sum(m) AS BIGINT) AS minutes
      FROM ({_CAUSE_ROWS}) GROUP BY ALL)
SELECT ORIGIN, YEAR, cause, n_flights, minutes,
       minutes / nullif(sum(minutes) OVER (PARTITION BY ORIGIN, YEAR), 0) AS share,
       CAST(row_number() OVER (PARTITION BY ORIGIN, YEAR ORDER BY minutes DESC, place) AS INTEGER) AS rank
FROM c
"""
