"""Dimension lookups: checked broadcasts, nearest-per-key picks and enrichment joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default row bound for broadcasting a lookup side.
BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so the planner falls back to a shuffle join (and AQE may still
    broadcast it if its runtime size turns out small).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (NULLs first).

    Written as ``min(struct(order..., carry...))`` so the pick is a
    partially-aggregated group-by: hot keys are combined map-side before the
    shuffle instead of being sorted whole in one task.
    """
    fields = []
    for i, o in enumerate(order):
        fields.append((F.col(o) if isinstance(o, str) else o).alias(f"_o{i}"))
    fields += [F.col(c).alias(c) for c in carry]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def nearest_per_key(pairs: DataFrame, key: str, distance: str, tie: str,
                    carry: Sequence[str] = ()) -> DataFrame:
    """For each ``key``, the row with the smallest ``distance``; ties by smallest ``tie``.

    Rows with a NULL key, distance or tie value are ignored.
    """
    valid = pairs.where(F.col(key).isNotNull() & F.col(distance).isNotNull() & F.col(tie).isNotNull())
    cols = [tie, distance, *[c for c in carry if c not in (tie, distance)]]
    return pick_first(valid, [key], [distance, tie], cols)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))
