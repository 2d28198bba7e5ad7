"""Lenient numeric parsing of delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def lenient_number(col: Column | str, kind: str = "double") -> Column:
    """Read trimmed text as a decimal number; anything else becomes NULL.

    Suffixed values ('45s'), trace markers ('T'), 'VRB', 'M', '*', 'nan',
    'NaN' and empty text all give NULL instead of failing under ANSI mode.
    ``kind='int'`` truncates toward zero ('1026.7' gives 1026).
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if kind == "double":
        return number
    if kind in ("int", "bigint"):
        return number.try_cast(kind)
    raise ValueError(f"unsupported kind {kind!r}")


def scrub_numeric(col: Column | str, kind: str = "double") -> Column:
    """Delete every character but digits, '.' and '-', then read leniently.

    '+0.03' gives 0.03, '-0.02s' gives -0.02 and 's' gives NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    return lenient_number(F.regexp_replace(text, r"[^0-9.\-]", ""), kind)


def null_if_missing_text(col: Column | str) -> Column:
    """Trim text and turn the markers 'nan' and '' into NULL."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when((text != "") & (text != "nan"), text)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
