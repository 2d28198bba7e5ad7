"""Regression estimates of missing weather values: which cells get one, and how good they are."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import numpy as np

from tarmac.plans import weather_fill


def test_cells_are_drawn_by_their_name(spark):
    row = spark.createDataFrame([("S1", dt.datetime(2020, 3, 1, 7))], "STATION string, hour_utc timestamp")
    expected = int(hashlib.md5(b"42:S1:2020-03-01T07:x").hexdigest()[:8], 16) / 2 ** 32
    assert row.select(weather_fill.cell_draw("x")).first()[0] == expected


def test_regression_uses_what_a_row_has():
    rng = np.random.default_rng(0)
    a = rng.normal(0, 1, 5000)
    x = np.stack([a, 2 * a + 1, rng.normal(0, 1, 5000)], axis=1)
    means, cov = x.mean(axis=0), np.cov(x.T) + 1e-9 * np.eye(3)
    full = weather_fill.regress_missing(np.array([[1, np.nan, 0], [np.nan, 5, np.nan], [np.nan] * 3, [1, 2, 3]]), means, cov)
    assert abs(full[0, 1] - 3) < 0.01 and abs(full[1, 0] - 2) < 0.01
    assert np.allclose(full[2], means) and full[3].tolist() == [1, 2, 3]
