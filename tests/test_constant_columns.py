"""Columns that hold one value everywhere, in rows that lie in several partitions."""

from __future__ import annotations

import math

import numpy as np
from tarmac.models.prep import numeric_stats, prep_pipeline


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(29.92,)] * 70, "alt double").repartition(7)
    assert numeric_stats(df, ["alt"]) == {"alt": (29.92, 0.0)}


def test_missing_history_is_told_from_a_clean_record(spark):
    rows = [("a", 1.0, None), ("a", 3.0, 0.0), ("b", 2.0, 0.5)]
    df = spark.createDataFrame(rows, "kind string, x double, rate double")
    prep = prep_pipeline(numeric_stats(df, ["x"]), ["kind"], ["rate"]).fit(df)
    assert [r.features.toArray()[1] for r in prep.transform(df).collect()] == [-1.0, 0.0, 0.5]
