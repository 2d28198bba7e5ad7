"""Per-flight features: the clean stage, aircraft history and calendar-based reports.

History features only look backwards from the prediction time (an hour
before departure), so they can be computed once over all years before any
split; changing a flight's own outcome or any later flight never changes
its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.flags import regime_code
from tarmac.functions.numeric import safe_ratio
from tarmac.functions.sky import token_count
from tarmac.functions.timeparts import parse_date
from tarmac.operators.calendar import holiday_calendar, join_calendar
from tarmac.operators.clean import mask_causes
from tarmac.operators.profile import moving_average, rate_by
from tarmac.operators.windows import chunked_rows, spread_null_key
from tarmac.plans.common import tables, with_outcomes
from tarmac.plans.enrichment import DEPARTURE_TIMES_SQL, departure_frame, enriched_from_tables, enrichment_sql
from tarmac.presets import CAUSE_COLUMNS, SKY, SKY_CODES
from tarmac.sources.stages import checkpoint_stage

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

CLEAN_COLUMNS = (["flight_id", "label", "delay15", "holiday", "holiday_in2DayRange", "c19", *CAUSE_COLUMNS]
                 + [f"origin_{c}" for c in SKY_CODES])


def clean_features(enriched: DataFrame, calendar: DataFrame) -> DataFrame:
    """Typed, labelled flight features from the join stage.

    Needs DEP_DELAY, CANCELLED and the cause columns carried through the join.
    """
    f = with_outcomes(enriched).withColumn("delay15", F.col("is_delayed"))
    f = join_calendar(f, calendar, F.to_date("dep_local"))
    f = mask_causes(f, CAUSE_COLUMNS, "delay15")
    sky = f"origin_{SKY}"
    f = f.withColumns({"c19": regime_code("dep_utc"),
                       **{f"origin_{code}": token_count(sky, code) for code in SKY_CODES}})
    return f


def flights_clean_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean stage: label, holiday flags, pandemic phase, masked causes and sky counts, written as Parquet."""
    enriched = enriched_from_tables(spark, data_dir, carry=["DEP_DELAY", "CANCELLED", *CAUSE_COLUMNS])
    clean = clean_features(enriched, holiday_calendar(spark)).select(*CLEAN_COLUMNS)
    return checkpoint_stage(clean, "flights_clean")


def holiday_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and cancellation shares by holiday proximity of FL_DATE and pandemic phase."""
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    f = with_outcomes(departure_frame(flights, airports, zones, carry=["DEP_DELAY", "CANCELLED"]))
    f = join_calendar(f, holiday_calendar(spark), parse_date("FL_DATE")).withColumn("c19", regime_code("dep_utc"))
    return rate_by(f, ["holiday_in2DayRange", "c19"])


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    f = with_outcomes(departure_frame(flights, airports, zones, carry=["DEP_DELAY", "CANCELLED"]))
    f = f.where(F.col("dep_utc").isNotNull()).withColumn("day", F.to_date("dep_utc"))
    return (f.groupBy("day").agg(F.count(F.lit(1)).alias("n_flights"),
                                 F.count_if(F.col("label") == 0).alias("n_on_time"),
                                 F.count_if(F.col("label") == 1).alias("n_delayed"),
                                 F.count_if(F.col("label") == 2).alias("n_cancelled"))
            .withColumn("c19", regime_code("day")))


def daily_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed, on-time and cancelled departures per UTC day, with phase and 7-row moving means."""
    d = moving_average(_daily(spark, data_dir), ["day"], {"avg7_delayed": "n_delayed", "avg7_on_time": "n_on_time"})
    return d.select("day", "n_delayed", "n_on_time", "n_cancelled", "c19", "avg7_delayed", "avg7_on_time")


def daily_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed and cancelled shares per UTC day, with phase and the mean of the last 7 daily rates."""
    d = _daily(spark, data_dir).withColumns({
        "delay_rate": safe_ratio(F.col("n_delayed"), F.col("n_flights")),
        "cancel_rate": safe_ratio(F.col("n_cancelled"), F.col("n_flights"))})
    d = moving_average(d, ["day"], {"avg7_delay_rate": "delay_rate", "avg7_cancel_rate": "cancel_rate"})
    return d.select("day", "n_flights", "delay_rate", "cancel_rate", "c19", "avg7_delay_rate", "avg7_cancel_rate")


def aircraft_key(col: str = "TAIL_NUM") -> Column:
    """The aircraft registration trimmed of spaces; empty text is NULL."""
    tail = F.trim(F.col(col))
    return F.when(tail != "", tail)


def entity_history(df: DataFrame, entity: str, ts: str, flags: dict[str, str], lookback_us: int, gap_us: int,
                   chunk_us: int = 7 * DAY_US) -> DataFrame:
    """Per row: count of the entity's rows and sums of 0/1 ``flags`` in [ts - lookback, ts - gap].

    Adds ``n_rows`` and one column per flag. Rows are cut into per-entity
    time chunks with a replicated look-back margin, so a hot entity is
    spread over many window partitions and NULL entities or times are
    spread one per row; results are exact for every row.
    """
    t = F.unix_micros(F.col(ts))
    key = spread_null_key(F.when(F.col(ts).isNotNull(), F.col(entity)), F.col("flight_id"))
    rows = chunked_rows(df.withColumns({"_key": key, "_t": F.coalesce(t, F.lit(0))}), F.col("_t"),
                        chunk_us, lookback_us)
    w = Window.partitionBy("_key", "_chunk").orderBy("_t").rangeBetween(-lookback_us, -gap_us)
    out = rows.withColumns({"n_rows": F.count(F.lit(1)).over(w),
                            **{name: F.coalesce(F.sum(src).over(w), F.lit(0)).cast("bigint")
                               for name, src in flags.items()}})
    return out.where(F.col("_primary")).drop("_key", "_t", "_chunk", "_primary")


def aircraft_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct flight: the aircraft's flights, delays and cancellations in the prior day."""
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    f = with_outcomes(departure_frame(flights, airports, zones, carry=["TAIL_NUM", "DEP_DELAY", "CANCELLED"]))
    return aircraft_history(f.withColumn("aircraft", aircraft_key()))


def aircraft_history(f: DataFrame) -> DataFrame:
    """Trailing one-day aircraft history up to an hour before departure, with rates.

    NULL aircraft gives -1 for all five values; a NULL departure time gives NULL.
    """
    h = entity_history(f, "aircraft", "dep_utc", {"n_delayed_1d": "is_delayed", "n_cancelled_1d": "is_cancelled"},
                       DAY_US, HOUR_US)
    h = h.withColumn("n_flights_1d", F.col("n_rows").cast("bigint")).withColumns({
        "perc_delays_last1d": safe_ratio(F.col("n_delayed_1d"), F.col("n_flights_1d")),
        "perc_cancellation_last1d": safe_ratio(F.col("n_cancelled_1d"), F.col("n_flights_1d"))})
    cols = ["n_flights_1d", "n_delayed_1d", "n_cancelled_1d", "perc_delays_last1d", "perc_cancellation_last1d"]
    types = dict(h.dtypes)
    return h.withColumns({c: F.when(F.col("aircraft").isNull(), F.lit(-1).cast(types[c]))
                          .when(F.col("dep_utc").isNull(), F.lit(None).cast(types[c]))
                          .otherwise(F.col(c)) for c in cols})


def aircraft_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's aircraft history over the prior day, never looking ahead."""
    h = aircraft_history_frame(spark, data_dir)
    return h.select("flight_id", "aircraft", "dep_utc", "n_flights_1d", "n_delayed_1d", "n_cancelled_1d",
                    "perc_delays_last1d", "perc_cancellation_last1d")


def inbound_legs(f: DataFrame) -> DataFrame:
    """The leg that brought each flight's aircraft in, if its latest flight of the prior day did.

    Needs flight_id, aircraft, dep_utc, ORIGIN, DEST, DEP_DELAY and CANCELLED. The latest flight
    that wasn't cancelled and left 1 to 24 hours earlier counts only if it flew to ``ORIGIN``.
    """
    t = F.unix_micros("dep_utc")
    key = spread_null_key(F.when(t.isNotNull(), F.col("aircraft")), F.col("flight_id"))
    rows = chunked_rows(f.withColumns({"_key": key, "_t": F.coalesce(t, F.lit(0))}), F.col("_t"), 7 * DAY_US, DAY_US)
    w = Window.partitionBy("_key", "_chunk").orderBy("_t").rangeBetween(-DAY_US, -HOUR_US)
    flown = F.when(~F.col("CANCELLED").eqNullSafe(1.0), F.struct("_t", "flight_id", "DEST", "DEP_DELAY"))
    rows = rows.withColumn("_leg", F.max(flown).over(w)).where("_primary")
    leg = F.when(F.col("_leg.DEST") == F.col("ORIGIN"), F.col("_leg"))
    return rows.select("flight_id", leg["flight_id"].alias("inbound_flight_id"), leg["DEP_DELAY"].alias("inbound_delay"),
                       F.floor((F.col("_t") - leg["_t"]) / 60_000_000).alias("minutes_between"))


def inbound_leg_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's inbound leg with that leg's delay, to see how lateness is passed on."""
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    f = departure_frame(flights, airports, zones, carry=["DEST", "TAIL_NUM", "DEP_DELAY", "CANCELLED"])
    return inbound_legs(f.withColumn("aircraft", aircraft_key()))


def aircraft_month_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's delay and cancellation share over the flight's whole UTC month.

    This month-bucketed rate includes the flight itself and later flights of
    the month, so it leaks the outcome; it is kept to compare against the
    leak-free trailing history, never as a model input.
    """
    flights, airports, zones = tables(spark, data_dir, "flights", "airports", "zones")
    f = with_outcomes(departure_frame(flights, airports, zones, carry=["TAIL_NUM", "DEP_DELAY", "CANCELLED"]))
    f = f.withColumns({"aircraft": aircraft_key(), "_month": F.date_trunc("month", "dep_utc")})
    key = spread_null_key(F.when(F.col("_month").isNotNull(), F.col("aircraft")), F.col("flight_id"))
    w = Window.partitionBy(key, "_month")
    f = f.withColumns({"_n": F.count(F.lit(1)).over(w), "_d": F.sum("is_delayed").over(w),
                       "_c": F.sum("is_cancelled").over(w)})
    missing = F.col("aircraft").isNull() | F.col("_month").isNull()
    return f.select("flight_id", "aircraft",
                    F.when(missing, F.lit(-1)).otherwise(F.col("_n")).cast("bigint").alias("n_flights_month"),
                    F.when(missing, F.lit(-1.0)).otherwise(safe_ratio(F.col("_d"), F.col("_n"))).alias("perc_delays_month"),
                    F.when(missing, F.lit(-1.0)).otherwise(safe_ratio(F.col("_c"), F.col("_n")))
                    .alias("perc_cancellation_month"))


# ---------------------------------------------------------------- SQL twins

def _duck_rule(rule: tuple) -> str:
    kind = rule[0]
    if kind == "fixed":
        _, m, d, first = rule
        h = f"make_date(y, {m}, {d})"
        obs = (f"CASE dayofweek({h}) WHEN 6 THEN {h} - INTERVAL 1 DAY WHEN 0 THEN {h} + INTERVAL 1 DAY "
               f"ELSE {h} END")
        return obs if first is None else f"CASE WHEN y >= {first} THEN {obs} END"
    if kind == "nth":
        _, m, wd, n = rule
        first = f"make_date(y, {m}, 1)"
        return f"{first} + INTERVAL (({wd} - isodow({first}) + 7) % 7 + {7 * (n - 1)}) DAY"
    _, m, wd = rule
    last = f"last_day(make_date(y, {m}, 1))"
    return f"{last} - INTERVAL ((isodow({last}) - {wd} + 7) % 7) DAY"


def holiday_calendar_sql(start: str = "2014-12-31", end: str = "2021-12-31") -> str:
    from tarmac.presets import US_FEDERAL_HOLIDAYS
    y0, y1 = int(start[:4]) - 1, int(end[:4]) + 1
    rules = " UNION ALL ".join(f"SELECT CAST({_duck_rule(r)} AS DATE) AS h FROM years" for r in US_FEDERAL_HOLIDAYS)
    return f"""
WITH years AS (SELECT CAST(unnest(range({y0}, {y1 + 1})) AS INTEGER) AS y),
hol AS (SELECT DISTINCT h FROM ({rules}) WHERE h IS NOT NULL),
days AS (SELECT CAST(unnest(range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS usa_date)
SELECT usa_date,
       CASE WHEN usa_date IN (SELECT h FROM hol) THEN 1 ELSE 0 END AS holiday,
       CASE WHEN EXISTS (SELECT 1 FROM hol WHERE abs(datediff('day', h, usa_date)) <= 2) THEN 1 ELSE 0 END
         AS holiday_in2DayRange
FROM days
"""


HOLIDAY_CALENDAR_SQL = holiday_calendar_sql()

_C19_SQL = """CASE WHEN {d} IS NULL THEN NULL WHEN {d} >= DATE '2021-04-02' THEN 2 WHEN {d} >= DATE '2020-08-06' THEN 3
  WHEN {d} >= DATE '2020-03-15' THEN 4 WHEN {d} >= DATE '2020-01-17' THEN 1 ELSE 0 END"""


def _sky_count_sql(col: str, code: str) -> str:
    return f"CAST(len(regexp_extract_all({col}, '(^|[^A-Za-z]){code}:')) AS INTEGER)"


FLIGHTS_CLEAN_STAGE_SQL = f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL}),
e AS ({enrichment_sql(', du.DEP_DELAY, du.CANCELLED, ' + ', '.join('du.' + c for c in CAUSE_COLUMNS))}),
l AS (SELECT e.*, CASE WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END AS delay15,
             CASE WHEN CANCELLED = 1 THEN 2 WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END AS label FROM e)
SELECT flight_id, CAST(label AS INTEGER) AS label, CAST(delay15 AS INTEGER) AS delay15,
       CAST(cal.holiday AS INTEGER) AS holiday, CAST(cal.holiday_in2DayRange AS INTEGER) AS holiday_in2DayRange,
       CAST({_C19_SQL.format(d='CAST(dep_utc AS DATE)')} AS INTEGER) AS c19,
       {', '.join(f"CAST(CASE WHEN delay15 = 0 THEN 0 ELSE coalesce(TRY_CAST(trunc({c}) AS INTEGER), 0) END AS INTEGER) AS {c}"
                  for c in CAUSE_COLUMNS)},
       {', '.join(f"{_sky_count_sql('origin_HourlySkyConditions', c)} AS origin_{c}" for c in SKY_CODES)}
FROM l LEFT JOIN cal ON cal.usa_date = CAST(l.dep_local AS DATE)
"""

_DEPARTURES_WITH_OUTCOMES = f"""
d AS ({DEPARTURE_TIMES_SQL}),
o AS (SELECT DISTINCT flight_id, FL_DATE, TAIL_NUM, DEP_DELAY, CANCELLED FROM flights),
x AS (SELECT d.*, o.FL_DATE, o.TAIL_NUM,
             CASE WHEN o.DEP_DELAY >= 15 THEN 1 ELSE 0 END AS is_delayed,
             CASE WHEN o.CANCELLED = 1 THEN 1 ELSE 0 END AS is_cancelled,
             CASE WHEN o.CANCELLED = 1 THEN 2 WHEN o.DEP_DELAY >= 15 THEN 1 ELSE 0 END AS label
      FROM d JOIN o USING (flight_id))
"""

HOLIDAY_DELAY_EFFECT_SQL = f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL}), {_DEPARTURES_WITH_OUTCOMES},
y AS (SELECT x.*, cal.holiday_in2DayRange,
             {_C19_SQL.format(d='CAST(dep_utc AS DATE)')} AS c19 FROM x
      LEFT JOIN cal ON cal.usa_date = CASE WHEN regexp_full_match(FL_DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                           THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) END)
SELECT CAST(holiday_in2DayRange AS INTEGER) AS holiday_in2DayRange, CAST(c19 AS INTEGER) AS c19,
       count(*) AS n_flights, CAST(sum(is_delayed) AS BIGINT) AS n_delayed,
       CAST(sum(is_cancelled) AS BIGINT) AS n_cancelled, sum(is_delayed) / count(*) AS delay_rate,
       sum(is_cancelled) / count(*) AS cancel_rate
FROM y GROUP BY 1, 2
"""

_DAILY_SQL = f"""
{_DEPARTURES_WITH_OUTCOMES},
days AS (SELECT CAST(dep_utc AS DATE) AS day, count(*) AS n_flights,
                count(*) FILTER (WHERE label = 0) AS n_on_time, count(*) FILTER (WHERE label = 1) AS n_delayed,
                count(*) FILTER (WHERE label = 2) AS n_cancelled
         FROM x WHERE dep_utc IS NOT NULL GROUP BY 1)
"""

DAILY_DELAY_COUNTS_SQL = f"""
WITH {_DAILY_SQL}
SELECT day, n_delayed, n_on_time, n_cancelled, CAST({_C19_SQL.format(d='day')} AS INTEGER) AS c19,
       CASE WHEN count(*) OVER w = 7 THEN avg(n_delayed) OVER w END AS avg7_delayed,
       CASE WHEN count(*) OVER w = 7 THEN avg(n_on_time) OVER w END AS avg7_on_time
FROM days WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DAILY_DELAY_RATE_SQL = f"""
WITH {_DAILY_SQL},
r AS (SELECT *, n_delayed / n_flights AS delay_rate, n_cancelled / n_flights AS cancel_rate FROM days)
SELECT day, n_flights, delay_rate, cancel_rate, CAST({_C19_SQL.format(d='day')} AS INTEGER) AS c19,
       CASE WHEN count(*) OVER w = 7 THEN avg(delay_rate) OVER w END AS avg7_delay_rate,
       CASE WHEN count(*) OVER w = 7 THEN avg(cancel_rate) OVER w END AS avg7_cancel_rate
FROM r WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

AIRCRAFT_DELAY_HISTORY_SQL = f"""
WITH {_DEPARTURES_WITH_OUTCOMES},
a AS (SELECT *, CASE WHEN trim(TAIL_NUM) <> '' THEN trim(TAIL_NUM) END AS aircraft FROM x),
h AS (SELECT a.flight_id, count(b.flight_id) AS n, coalesce(sum(b.is_delayed), 0) AS nd,
             coalesce(sum(b.is_cancelled), 0) AS nc
      FROM a LEFT JOIN a b ON a.aircraft = b.aircraft AND b.dep_utc BETWEEN a.dep_utc - INTERVAL 24 HOUR
                                                                      AND a.dep_utc - INTERVAL 1 HOUR
      GROUP BY a.flight_id)
SELECT a.flight_id, a.aircraft, a.dep_utc,
       CAST(CASE WHEN a.aircraft IS NULL THEN -1 WHEN a.dep_utc IS NULL THEN NULL ELSE h.n END AS BIGINT) AS n_flights_1d,
       CAST(CASE WHEN a.aircraft IS NULL THEN -1 WHEN a.dep_utc IS NULL THEN NULL ELSE h.nd END AS BIGINT) AS n_delayed_1d,
       CAST(CASE WHEN a.aircraft IS NULL THEN -1 WHEN a.dep_utc IS NULL THEN NULL ELSE h.nc END AS BIGINT) AS n_cancelled_1d,
       CASE WHEN a.aircraft IS NULL THEN -1.0 WHEN a.dep_utc IS NULL OR h.n = 0 THEN NULL ELSE h.nd / h.n END
         AS perc_delays_last1d,
       CASE WHEN a.aircraft IS NULL THEN -1.0 WHEN a.dep_utc IS NULL OR h.n = 0 THEN NULL ELSE h.nc / h.n END
         AS perc_cancellation_last1d
FROM a JOIN h USING (flight_id)
"""

AIRCRAFT_MONTH_DELAY_RATE_SQL = f"""
WITH {_DEPARTURES_WITH_OUTCOMES},
a AS (SELECT *, CASE WHEN trim(TAIL_NUM) <> '' THEN trim(TAIL_NUM) END AS aircraft,
             date_trunc('month', dep_utc) AS m FROM x),
g AS (SELECT aircraft, m, count(*) AS n, sum(is_delayed) AS nd, sum(is_cancelled) AS nc
      FROM a WHERE aircraft IS NOT NULL AND m IS NOT NULL GROUP BY 1, 2)
SELECT a.flight_id, a.aircraft,
       CAST(CASE WHEN a.aircraft IS NULL OR a.m IS NULL THEN -1 ELSE g.n END AS BIGINT) AS n_flights_month,
       CASE WHEN a.aircraft IS NULL OR a.m IS NULL THEN -1.0 ELSE g.nd / g.n END AS perc_delays_month,
       CASE WHEN a.aircraft IS NULL OR a.m IS NULL THEN -1.0 ELSE g.nc / g.n END AS perc_cancellation_month
FROM a LEFT JOIN g ON a.aircraft = g.aircraft AND a.m = g.m
"""

INBOUND_LEG_DELAYS_SQL = f"""
WITH d AS ({DEPARTURE_TIMES_SQL}),
o AS (SELECT DISTINCT flight_id, ORIGIN, DEST, nullif(trim(TAIL_NUM), '') AS aircraft, DEP_DELAY, CANCELLED FROM flights),
x AS MATERIALIZED (SELECT o.*, d.dep_utc FROM o JOIN d USING (flight_id)),
p AS (SELECT a.flight_id, a.ORIGIN, b.flight_id AS leg, b.DEST, b.DEP_DELAY,
             date_diff('minute', b.dep_utc, a.dep_utc) AS minutes_between,
             row_number() OVER (PARTITION BY a.flight_id ORDER BY b.dep_utc DESC, b.flight_id DESC) AS rn
      FROM x a JOIN x b ON a.aircraft = b.aircraft AND b.CANCELLED IS DISTINCT FROM 1
       AND b.dep_utc BETWEEN a.dep_utc - INTERVAL 24 HOUR AND a.dep_utc - INTERVAL 1 HOUR)
SELECT x.flight_id, p.leg AS inbound_flight_id, p.DEP_DELAY AS inbound_delay, p.minutes_between
FROM x LEFT JOIN p ON p.flight_id = x.flight_id AND p.rn = 1 AND p.DEST = p.ORIGIN
"""
