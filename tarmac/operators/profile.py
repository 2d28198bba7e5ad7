"""Grouped rates, counts and distribution summaries.

Every aggregate here is a single conditional aggregation over one population,
so zero-rate groups are kept and each input is scanned once. Partial
aggregation combines hot groups map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import safe_ratio


def rate_by(df: DataFrame, keys: Sequence[str], delayed: str = "is_delayed",
            cancelled: str = "is_cancelled") -> DataFrame:
    """Flights, delayed and cancelled counts and shares per group of ``keys``.

    ``delayed`` and ``cancelled`` are 0/1 integer columns; one row per flight.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.sum(delayed).cast("bigint").alias("n_delayed"),
                 F.sum(cancelled).cast("bigint").alias("n_cancelled"))
            .withColumns({"delay_rate": safe_ratio(F.col("n_delayed"), F.col("n_flights")),
                          "cancel_rate": safe_ratio(F.col("n_cancelled"), F.col("n_flights"))}))


def melt_dimensions(df: DataFrame, dims: Sequence[str], keep: Sequence[str],
                    name: str = "dimension", value: str = "value") -> DataFrame:
    """One row per (input row, dimension) with the dimension's value as text.

    Lets one group-by compute per-dimension aggregates for several
    dimensions in a single pass, like GROUPING SETS.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias(name), F.col(d).cast("string").alias(value)) for d in dims])
    return df.select(*keep, F.inline(pairs))


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number already-aggregated rows from 1 in ``order`` (a small, bounded result)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition, so nothing close to the whole input is sorted in
    one task.
    """
    return ranked(df.orderBy(*order).limit(k), order, name)


def share_of_total(df: DataFrame, count: str, name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over the whole (aggregated, small) frame."""
    return df.withColumn(name, safe_ratio(F.col(count), F.sum(count).over(Window.partitionBy())))


def moving_average(df: DataFrame, order: Sequence[str], cols: dict[str, str], n: int = 7) -> DataFrame:
    """Mean of each column over the current and ``n - 1`` preceding rows.

    Frames are rows, not calendar units; the mean is NULL until a full frame
    of ``n`` rows exists. Meant for aggregated series (one row per day).
    """
    w = Window.orderBy(*order).rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(w) == n
    return df.withColumns({out: F.when(full, F.avg(src).over(w)) for out, src in cols.items()})
