"""Ingest and table profiling: the flights stage, table shapes and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tarmac.functions.numeric import safe_ratio
from tarmac.operators.dedup import distinct_by_key
from tarmac.plans.common import tables
from tarmac.sources.readers import scan_parquet, table_path
from tarmac.sources.schemas import FLIGHT_STAGE_COLUMNS
from tarmac.sources.stages import publish_stage, stage_root

INPUT_TABLES = ["flights", "weather", "stations", "airports", "zones"]


def flights_stage(flights: DataFrame) -> DataFrame:
    """One row per flight_id with the stage columns, raw values unchanged.

    Columns only known after departure or about arrival are left out.
    """
    return distinct_by_key(flights, "flight_id", FLIGHT_STAGE_COLUMNS).select(*FLIGHT_STAGE_COLUMNS)


def flights_ingest(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Read raw flights under the declared schema, drop repeated deliveries, write the flights stage.

    A complete run makes its version the stage's current one, for ``read_stage`` to find. A rerun
    replaces it, and a run that stopped is never read.
    """
    (flights,) = tables(spark, data_dir, "flights")
    return publish_stage(flights_stage(flights), stage_dir or stage_root(spark, "flights", data_dir))


FLIGHTS_INGEST_SQL = ("SELECT DISTINCT " + ", ".join(FLIGHT_STAGE_COLUMNS) + " FROM flights")


def table_shape(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) and column count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each input table, as its files declare them."""
    return table_shape({name: scan_parquet(spark, table_path(data_dir, name)) for name in INPUT_TABLES})


STAGE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns FROM {t}" for t in INPUT_TABLES)


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column in one pass: NULL, or NaN in floating-point columns.

    Text such as 'nan' is not missing here. Columns with none are listed with 0.
    """
    def missing(field):
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
                      for i, f in enumerate(fields)])
    return (wide.select(F.lit(table_name).alias("table_name"), "n_rows", F.inline(pairs))
            .select("table_name", "column_name", "n_rows", "n_missing",
                    safe_ratio(F.col("n_missing"), F.col("n_rows")).alias("share")))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw flight and weather tables."""
    flights, weather = (scan_parquet(spark, table_path(data_dir, name)) for name in ("flights", "weather"))
    return null_profile_of(flights, "flights").unionByName(null_profile_of(weather, "weather"))


def null_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in columns:
        cond = f"{name} IS NULL OR isnan({name})" if dtype in ("double", "float") else f"{name} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {cond}) AS n_missing, "
                     f"(count(*) FILTER (WHERE {cond})) / count(*) AS share FROM {table}")
    return " UNION ALL ".join(parts)


def _null_profile_sql() -> str:
    from tarmac.sources.schemas import FLIGHTS, WEATHER
    return " UNION ALL ".join([
        null_profile_sql("flights", [(f.name, f.dataType.simpleString()) for f in FLIGHTS.fields]),
        null_profile_sql("weather", [(f.name, f.dataType.simpleString()) for f in WEATHER.fields]),
    ])


NULL_PROFILE_SQL = _null_profile_sql()
