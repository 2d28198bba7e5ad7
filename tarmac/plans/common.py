"""Inputs shared by the jobs: raw tables and per-flight outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.flags import is_cancelled, is_delayed, outcome_label
from tarmac.operators.dedup import distinct_by_key
from tarmac.session import use_utc
from tarmac.sources.readers import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read raw tables from ``data_dir`` under their declared schemas."""
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def with_outcomes(flights: DataFrame, delay: str = "DEP_DELAY", cancelled: str = "CANCELLED") -> DataFrame:
    """Add 0/1 ``is_delayed`` and ``is_cancelled`` columns and the three-class ``label``."""
    d, c = is_delayed(delay), is_cancelled(cancelled)
    return flights.withColumns({
        "is_delayed": d.cast("int"),
        "is_cancelled": c.cast("int"),
        "label": outcome_label(d, c),
    })


def distinct_flights(flights: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per flight_id with ``cols`` plus outcome flags."""
    needed = list(dict.fromkeys([*cols, "DEP_DELAY", "CANCELLED"]))
    return with_outcomes(distinct_by_key(flights, "flight_id", needed))


def flight_outcomes(spark: SparkSession, data_dir: str, cols: Sequence[str]) -> DataFrame:
    """Distinct flights of ``data_dir`` with ``cols`` and outcome flags."""
    (flights,) = tables(spark, data_dir, "flights")
    return distinct_flights(flights, cols)


def as_text(col: str) -> F.Column:
    return F.col(col).cast("string")
