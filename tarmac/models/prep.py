"""The modelling table and its fitted feature preparation.

The modelling table holds one row per distinct flight with its split, label,
target, categorical and typed numeric inputs and the trailing aircraft
history. Preparation (category indexes, one-hot slots, standardisation) is
fitted on training rows only and applied unchanged to every other row, so
no statistic of the validation or test years leaks into training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.flags import regime_code
from tarmac.operators.calendar import holiday_calendar, join_calendar
from tarmac.operators.geo import zone_index
from tarmac.operators.lookup import bounded_broadcast
from tarmac.operators.profile import melt_dimensions
from tarmac.plans.common import tables, with_outcomes
from tarmac.plans.dimensions import airport_dimension
from tarmac.plans.enrichment import WEATHER_TEXT, enrich_flights, hourly_weather
from tarmac.plans.features import aircraft_key, aircraft_history
from tarmac.plans.weather_stats import carried_readings
from tarmac.plans.weather_text import typed_measurements
from tarmac.presets import (CATEGORICAL_FEATURES, HISTORY_FEATURES, MEASUREMENTS, NUMERIC_FEATURES, SKY_CODES,
                            STAGE_CATEGORIES, STAGE_MARKS, STAGE_NUMERIC_FEATURES, TEST_YEAR,
                            TRAIN_LAST_YEAR, VALIDATE_YEAR)
from tarmac.sources.stages import checkpoint_stage

FLIGHT_INPUTS = [*CATEGORICAL_FEATURES, "DISTANCE", "TAIL_NUM", "DEP_DELAY", "DEP_DELAY_NEW", "CANCELLED"]


def split_of(ts: str = "dep_utc") -> F.Column:
    """'train' up to the last training year, then 'validate' and 'test' by UTC year; else NULL."""
    y = F.year(F.col(ts))
    return (F.when(y <= TRAIN_LAST_YEAR, "train").when(y == VALIDATE_YEAR, "validate")
            .when(y == TEST_YEAR, "test"))


def _with_history(flights: DataFrame) -> DataFrame:
    """Outcomes and trailing aircraft history, while rows hold no weather yet."""
    return aircraft_history(with_outcomes(flights).withColumn("aircraft", aircraft_key()))


def model_table(flights: DataFrame, airports: DataFrame, stations: DataFrame, zones: DataFrame,
                weather: DataFrame | None = None, weather_hourly: DataFrame | None = None) -> DataFrame:
    """One row per distinct flight with everything the models use, before any fitting.

    Give raw ``weather`` or an already reduced ``weather_hourly`` stage.
    """
    index = zone_index(zones)
    hourly = weather_hourly if weather_hourly is not None else \
        hourly_weather(weather, zones, index, ["STATION", "hour_utc", *MEASUREMENTS])
    hourly = typed_measurements(hourly).select("STATION", "hour_utc", *MEASUREMENTS)
    e = enrich_flights(flights, airports, stations, zones, hourly, carry=FLIGHT_INPUTS, index=index,
                       readings=MEASUREMENTS, derive=_with_history)
    e = e.withColumn("split", split_of())
    keep = ["flight_id", "split", "dep_utc", "label", "is_delayed", "is_cancelled", "DEP_DELAY_NEW",
            *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, *HISTORY_FEATURES]
    return e.select(*keep)


def stage_table(flights: DataFrame, airports: DataFrame, stations: DataFrame, zones: DataFrame,
                weather: DataFrame) -> DataFrame:
    """The modelling table with gaps filled and every further input, for flights with a UTC departure.

    A missing weather value is taken from the station's latest reading of up to three hours
    before; if there is none it stays NULL and its ``_missing`` mark is 1. Adds sky-cover
    counts, holiday marks, the pandemic phase, and the origin airport's type and elevation.
    """
    index = zone_index(zones)
    hourly = carried_readings(hourly_weather(weather, zones, index, ["STATION", "hour_utc", *WEATHER_TEXT]))
    e = enrich_flights(flights, airports, stations, zones, hourly, carry=FLIGHT_INPUTS + ["ORIGIN"], index=index,
                       readings=[*MEASUREMENTS, *SKY_CODES],
                       derive=lambda f: _with_history(f.where(F.col("dep_utc").isNotNull())))
    e = join_calendar(e, holiday_calendar(flights.sparkSession), F.to_date("dep_local"))
    origin = airport_dimension(airports).select(F.col("iata_code").alias("ORIGIN"), "type", "elevation_ft")
    e = e.join(bounded_broadcast(origin), "ORIGIN", "left")
    e = e.withColumns({"split": split_of(), "c19": regime_code("dep_utc"),
                       **{f"{c}_missing": F.col(c).isNull().cast("int") for c in NUMERIC_FEATURES if c != "DISTANCE"}})
    return e.select("flight_id", "split", "dep_utc", "label", "is_delayed", "is_cancelled", "DEP_DELAY_NEW",
                    *CATEGORICAL_FEATURES, *STAGE_CATEGORIES, *STAGE_NUMERIC_FEATURES, *HISTORY_FEATURES, *STAGE_MARKS)


def model_table_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(*tables(spark, data_dir, "flights", "airports", "stations", "zones", "weather"))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table written as a stage partitioned by split.

    Fits iterate over files instead of the whole lineage, and every filter on
    the split prunes whole partitions at the scan.
    """
    table = model_table_from(spark, data_dir)
    stage = checkpoint_stage(table, "model_input", partition_by=["split"])
    return stage.select(*table.columns)


#: Rows of one training task. Written rows take some 30 bytes each, but trees and perceptrons
#: hold them as dense vectors of several kilobytes, so files are too coarse a measure of work.
ROWS_PER_TASK = 50_000


def training_tasks(rows: DataFrame) -> int:
    """Tasks over which :func:`spread` deals ``rows``, or 0 if their files keep every core busy as they are."""
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else 0


def spread(rows: DataFrame, key: str = "flight_id") -> DataFrame:
    """``rows`` in tasks of bounded size, so that no training task grows with the table."""
    tasks = training_tasks(rows)
    return rows.repartition(tasks, key) if tasks else rows


# ---------------------------------------------------------------- fitted preparation

def numeric_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column over training rows (one aggregation).

    A constant column has its value as mean and a deviation of exactly 0, which sums of partial
    results only come near to. Columns are stacked into rows and grouped by their place, because one
    aggregate over dozens of columns is too long to be compiled.
    """
    x, constant = F.col("x"), F.min("x") == F.max("x")
    stacked = train.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("place", "x"))
    found = stacked.groupBy("place").agg(
        F.when(constant, F.min(x)).otherwise(F.avg(x)).alias("mean"),
        F.when(constant & (F.count(x) > 1), F.lit(0.0)).otherwise(F.stddev_samp(x)).alias("sd")).collect()
    return dict.fromkeys(cols, (None, None)) | {cols[r["place"]]: (r["mean"], r["sd"]) for r in found}


def z_expression(col: str, mean: float | None, sd: float | None) -> str:
    """SQL for the standardised value: NULL stays NULL; a zero or missing deviation gives 0."""
    if mean is None:
        return f"CASE WHEN {col} IS NULL THEN NULL ELSE 0.0 END"
    if sd is None or sd == 0:
        return f"CASE WHEN {col} IS NULL THEN NULL ELSE 0.0 END"
    return f"(CAST({col} AS DOUBLE) - ({mean!r})) / ({sd!r})"


def prep_pipeline(stats: dict[str, tuple], categorical: Sequence[str] = CATEGORICAL_FEATURES,
                  history: Sequence[str] = HISTORY_FEATURES, extra_categorical: Sequence[str] = ()) -> Pipeline:
    """Indexes, one-hot slots, standardised numerics and the assembled ``features`` vector.

    NULL and unseen categories share the extra index, which the one-hot
    encoder drops, so they encode as all zeros. Missing numerics become 0
    after scaling; missing history rates become -1, as 0 would mean a clean record.
    """
    cats = [*categorical, *extra_categorical]
    idx = [f"{c}__idx" for c in cats]
    ohe = [f"{c}__ohe" for c in cats]
    indexer = StringIndexer(inputCols=list(cats), outputCols=idx, handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True)
    zs = [f"coalesce({z_expression(c, *stats[c])}, 0.0) AS {c}__z" for c in stats]
    rates = [f"coalesce(CAST({h} AS DOUBLE), -1.0) AS {h}__v" for h in history]
    scale = SQLTransformer(statement=f"SELECT *, {', '.join(zs + rates)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in stats] + [f"{h}__v" for h in history] + ohe,
                                outputCol="features")
    return Pipeline(stages=[indexer, encoder, scale, assembler])


def fit_prep(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, extra_categorical: Sequence[str] = (),
             history: Sequence[str] = HISTORY_FEATURES) -> PipelineModel:
    """Fit the preparation on training rows only; columns in ``history`` enter the vector as they are."""
    return prep_pipeline(numeric_stats(train, numeric), history=history, extra_categorical=extra_categorical).fit(train)


def feature_names(prep: PipelineModel, numeric: Sequence[str] = NUMERIC_FEATURES,
                  history: Sequence[str] = HISTORY_FEATURES) -> list[str]:
    """Readable names of the slots of ``features``: numeric names, then 'column=value' per one-hot slot."""
    indexer = prep.stages[0]
    names = [*numeric, *history]
    for col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names


def slot_names(prep: PipelineModel) -> list[str]:
    """The inputs of the assembled vector, one per slot, whatever the preparation was fitted with."""
    indexer, assembler = prep.stages[0], prep.stages[-1]
    single = [c for c in assembler.getInputCols() if not c.endswith("__ohe")]
    return single + [f"{col}={v}" for col, labels in zip(indexer.getInputCols(), indexer.labelsArray) for v in labels]


# ---------------------------------------------------------------- long-form views

def category_index_table(train: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per feature: training values indexed by falling count (ties by value), plus the NULL/unseen index.

    Counting is one group-by over (feature, value); the ranking window runs
    per feature over its distinct values only.
    """
    from pyspark.sql import Window
    long = melt_dimensions(train, list(cols), [], "feature", "value").where(F.col("value").isNotNull())
    features = train.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("feature").orderBy(F.col("_n").desc(), F.col("value").asc())
    seen = counts.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("index"))
    sizes = counts.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("_size"))
    extra = features.join(sizes, "feature", "left") \
        .select("feature", F.lit(None).cast("string").alias("value"), F.coalesce("_size", F.lit(0)).alias("index"))
    return seen.unionByName(extra)


def one_hot_table(flights: DataFrame, index: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """One row per (flight, feature): the slot of the flight's value, NULL for NULL or unseen values.

    The index is bounded by the number of distinct training values and is
    broadcast behind a size check.
    """
    long = melt_dimensions(flights, list(cols), ["flight_id"], "feature", "value")
    sizes = index.where(F.col("value").isNull()).select("feature", F.col("index").alias("size"))
    seen = index.where(F.col("value").isNotNull()).withColumnRenamed("index", "slot")
    out = long.join(bounded_broadcast(seen), ["feature", "value"], "left")
    return out.join(F.broadcast(sizes), "feature", "left").select("flight_id", "feature", "size", "slot")
