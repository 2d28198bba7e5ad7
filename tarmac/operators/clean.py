"""Typing, trimming, sentinel handling and cause masking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import lenient_number, null_if_missing_text, scrub_numeric


def cast_columns(df: DataFrame, types: Mapping[str, str], scrubbed: Sequence[str] = ()) -> DataFrame:
    """Type text columns leniently in one projection.

    Junk becomes NULL instead of failing; integers truncate toward zero.
    Columns in ``scrubbed`` first lose every character but digits, '.' and '-'.
    """
    return df.withColumns({
        c: (scrub_numeric(c, kind) if c in scrubbed else lenient_number(c, kind))
        for c, kind in types.items()
    })


def missing_markers_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim text and turn the CSV markers 'nan' and '' into NULL."""
    if cols is None:
        cols = df.columns
    return df.withColumns({c: null_if_missing_text(c) for c in cols})


def fill_sentinels(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant per column, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()
    })


def sentinels_to_null(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Turn values equal to a column's missing-value code into NULL."""
    return df.withColumns({c: F.when(F.col(c) != F.lit(v), F.col(c)) for c, v in values.items()})


def mask_causes(df: DataFrame, cols: Sequence[str], when_zero: str) -> DataFrame:
    """Delay causes as integers: NULL becomes 0, and all are 0 where ``when_zero`` is 0."""
    return df.withColumns({
        c: F.when(F.col(when_zero) == 0, F.lit(0)).otherwise(F.coalesce(F.col(c).try_cast("int"), F.lit(0)))
        for c in cols
    })
