"""Removing repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str = "flight_id", cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` when rows sharing a key are copies.

    Selecting ``cols`` first prunes the scan and narrows the shuffle; the
    partial aggregate drops copies that meet in the same task map-side.
    """
    if cols is not None:
        keep = [key] + [c for c in cols if c != key]
        df = df.select(*keep)
    return df.dropDuplicates([key])
