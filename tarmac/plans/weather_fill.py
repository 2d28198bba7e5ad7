"""Weather values that stay missing after the gap fill, estimated from the rest of the reading."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.weather_stats import MEASUREMENTS, weather_gap_fill
from tarmac.sources.stages import checkpoint_stage

#: Share of the known cells held out to prove the estimates, and the seed of their choice.
HELD_OUT, SEED = 0.1, 42
#: Times of day and year, which every row has, beside the measurements.
CYCLES = ["day_sin", "day_cos", "year_sin", "year_cos"]


def cell_draw(column: str) -> Column:
    """A number from 0 to 1 for a station's hour and ``column``, the same in every run and time zone."""
    seconds = F.unix_seconds("hour_utc")
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    hour = F.lpad((F.pmod(seconds, F.lit(86400)) / 3600).cast("int").cast("string"), 2, "0")
    cell = F.concat(F.lit(f"{SEED}:"), "STATION", F.lit(":"), day, F.lit("T"), hour, F.lit(f":{column}"))
    return F.conv(F.substring(F.md5(cell), 1, 8), 16, 10).cast("double") / 2 ** 32


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairwise counts, sums and products of all columns, NULLs left out; one table per task."""
    total = 0
    for batch in batches:
        x = batch.to_numpy(dtype=float)
        known = (~np.isnan(x)).astype(float)
        x = np.nan_to_num(x)
        total = total + np.stack([known.T @ known, x.T @ known, x.T @ x])
    if np.ndim(total):
        yield pd.DataFrame({"slot": np.arange(total.size), "value": total.ravel()})


def fit_joint(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of all (double) columns, each pair over the rows that have both.

    Only three numbers per pair of columns reach the driver. The covariances are brought to
    the nearest matrix that can be inverted, as pairs with different rows needn't fit together.
    """
    width = len(rows.columns)
    parts = rows.mapInPandas(_moments, "slot int, value double").groupBy("slot").agg(F.sum("value")).collect()
    table = np.zeros(3 * width * width)
    for slot, value in parts:
        table[slot] = value
    n, sums, products = table.reshape(3, width, width)
    n = np.maximum(n, 1)
    cov = products / n - (sums / n) * (sums / n).T
    scale = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    values, vectors = np.linalg.eigh(cov / np.outer(scale, scale))
    cov = (vectors * np.maximum(values, 1e-3)) @ vectors.T * np.outer(scale, scale)
    return np.diag(sums / n), cov


def regress_missing(x: np.ndarray, means: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """``x`` with every NaN replaced by its linear regression on the values that its row has."""
    out = x.copy()
    patterns, members = np.unique(np.isnan(x), axis=0, return_inverse=True)
    for i, missing in enumerate(patterns):
        rows = np.flatnonzero(members.ravel() == i)
        if missing.any():
            weights = np.linalg.solve(cov[np.ix_(~missing, ~missing)], cov[np.ix_(~missing, missing)])
            out[np.ix_(rows, missing)] = means[missing] + (x[np.ix_(rows, ~missing)] - means[~missing]) @ weights
    return out


def estimate_cells(hourly: DataFrame) -> DataFrame:
    """One row per missing or held-out cell of ``hourly`` with its regression estimate.

    A measurement is regressed on time and on whichever other measurements its row has, all
    taken as differences from their station's mean. Held-out values serve neither the fit
    nor any estimate. A column without a known value has no estimates.
    """
    hourly = checkpoint_stage(hourly.select("STATION", "hour_utc", *MEASUREMENTS), "filled-weather")
    held = {c: F.col(c).isNotNull() & (cell_draw(c) < HELD_OUT) for c in MEASUREMENTS}
    known = hourly.select("STATION", "hour_utc", *[F.when(~held[c], F.col(c).cast("double")).alias(c) for c in MEASUREMENTS],
                          F.array(*[F.when(held[c], F.col(c).cast("double")) for c in MEASUREMENTS]).alias("actual"))
    overall = known.agg(*[F.avg(c) for c in MEASUREMENTS]).first()
    usual = known.groupBy("STATION").agg(F.array(*[F.coalesce(F.avg(c), F.lit(mean).cast("double"))
                                                  for c, mean in zip(MEASUREMENTS, overall)]).alias("usual"))
    day, year = (2 * np.pi * F.unix_seconds("hour_utc") / period for period in (86400, 365.2425 * 86400))
    rows = checkpoint_stage(known.join(usual, "STATION").select(
        "STATION", "hour_utc", "actual", "usual", *[(F.col(c) - F.col("usual")[i]).alias(c) for i, c in enumerate(MEASUREMENTS)],
        F.sin(day).alias("day_sin"), F.cos(day).alias("day_cos"), F.sin(year).alias("year_sin"), F.cos(year).alias("year_cos")),
        "weather-differences")
    inputs = MEASUREMENTS + CYCLES
    means, cov = fit_joint(rows.select(inputs))

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            full = regress_missing(batch[inputs].to_numpy(dtype=float), means, cov)[:, :len(MEASUREMENTS)]
            yield batch[["STATION", "hour_utc", "actual", "usual"]].assign(
                unknown=list(batch[MEASUREMENTS].isna().to_numpy()), difference=list(full))

    done = rows.mapInPandas(estimate, "STATION string, hour_utc timestamp, actual array<double>, usual array<double>, "
                                      "unknown array<boolean>, difference array<double>")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("unknown")[i].alias("unknown"),
                               F.nanvl(F.col("actual")[i], F.lit(None)).alias("actual"),
                               F.nanvl(F.col("usual")[i] + F.col("difference")[i], F.lit(None)).alias("estimate"))
                      for i, c in enumerate(MEASUREMENTS)])
    return (done.select("STATION", "hour_utc", F.inline(cells)).where("unknown")
            .select("STATION", "hour_utc", "column_name", "actual", "estimate"))


def weather_regression_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for the cells that the gap fill leaves empty, and for held-out ones to compare with."""
    return estimate_cells(weather_gap_fill(spark, data_dir))
