"""Hard negatives against a comparison of all rows with each other."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives
from tarmac.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    def usable(row):
        return row[2] is not None and row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])

    known = [(i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label, _ in filter(usable, rows)]
    out = []
    for i, label, vector in known:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), j, kind) for j, kind, other in known if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, k) for s, k, kind in scored if kind != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(i, j, rank, k, -score, -s) for rank, (s, k) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # many blocks, clusters, slices and steps
        for name, value in {"BLOCK_BYTES": 2000, "SLICE_BYTES": 3000, "MEMBERS": 3, "STEP": 16}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.6], int(rng.integers(4)), 0) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 3, 0) for i in range(60)]  # one vector many times: ties
    rows += [(2000, None, 1, 0), (2001, [1.0, None], 1, 0), (2002, [float("nan")] * 8, 1, 0), (2003, [float("inf")] * 8, 1, 0),
             (2004, [1.0] * 8, None, 0), (2010, [0.0] * 8, 1, 0), (2011, [0.5, 0.25], 2, 0), (2020, [], 1, 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mine_hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(i * 2 ** 13), float(2 ** 18 + i)], i % 2, 0) for i in range(1, 30)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 7 == 0)


def test_scores_beyond_64_bits_are_refused(spark):
    with pytest.raises(ValueError):
        mine_hard_negatives(spark.createDataFrame([(0, [1e15], 1, 0)], SCHEMA), F.col("id") == 0)


def test_repeated_ids_count_once_and_empty_tables_give_nothing(spark):
    rows = [(0, [1.0, 0.0], 1, 0), (0, [1.0, 0.0], 1, 0), (1, [1.0, 0.1], 1, 0), (2, [0.5, 0.0], 2, 0), (2, [0.5, 0.0], 2, 0)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 0).collect() == []
