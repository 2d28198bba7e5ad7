"""Outcome flags, labels and calendar regimes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.presets import C19_BEFORE, C19_PHASES, DELAY_MINUTES


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def is_delayed(delay: Column | str = "DEP_DELAY", at_least: float = DELAY_MINUTES) -> Column:
    """True when the departure delay reaches the threshold; NULL delay is False."""
    return F.coalesce(_c(delay) >= at_least, F.lit(False))


def is_cancelled(cancelled: Column | str = "CANCELLED") -> Column:
    """True when the cancellation flag is 1; NULL is False."""
    return F.coalesce(_c(cancelled) == 1, F.lit(False))


def outcome_label(delayed: Column, cancelled: Column) -> Column:
    """2 if cancelled, else 1 if delayed, else 0."""
    return F.when(cancelled, 2).when(delayed, 1).otherwise(0)


def flight_label(delay: str = "DEP_DELAY", cancelled: str = "CANCELLED") -> Column:
    """The study's three-class outcome of a flight row."""
    return outcome_label(is_delayed(delay), is_cancelled(cancelled))


def regime_code(day: Column | str, boundaries: Sequence[tuple[str, int]] = tuple(C19_PHASES),
                before: int = C19_BEFORE) -> Column:
    """Code of the regime a date falls in; each boundary date starts its code.

    ``day`` is a date (or an instant in a UTC session). NULL gives NULL.
    """
    d = F.to_date(_c(day))
    expr = F.when(d.isNull(), F.lit(None).cast("int"))
    for start, code in sorted(boundaries, reverse=True):
        expr = expr.when(d >= F.lit(start).cast("date"), code)
    return expr.otherwise(before)
