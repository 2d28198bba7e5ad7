"""Exact deduplication against DuckDB and on small odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tarmac.llm import queries
from tarmac.llm.exact_dedup import copy_groups, drop_copies


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    expected = con.execute(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, queries.exact_copies(spark, data_dir).collect())) == sorted(expected)


def test_largest_id_stays_and_only_ascii_is_folded(spark):
    rows = [(1, "Ab É", 0), (2, "aB É", 0), (3, "ab é", 0), (4, None, 0), (5, "", 0), (6, "K", 0), (7, "K", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copy_groups(docs).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True),
                   6: (6, 1, True), 7: (7, 1, True)}
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7]


def test_rare_copies_beyond_the_broadcast_are_found(spark, monkeypatch):
    import tarmac.llm.exact_dedup as dedup
    monkeypatch.setattr(dedup, "HEAVY", 2)
    monkeypatch.setattr(dedup, "TRACKED", 4)
    docs = spark.range(300).selectExpr("id as doc_id", "cast(id % 60 as string) as text").repartition(4)
    got = copy_groups(docs).collect()
    assert len(got) == 300 and all(r.group_size == 5 and r.keep_id == 240 + r.doc_id % 60 for r in got)


def test_empty_table(spark):
    assert copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
