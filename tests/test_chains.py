"""Chains of late flights against recursive SQL, and links of any length."""

from __future__ import annotations

from tarmac.plans import chains
from tests.oracle import assert_same


def test_delay_chains(spark, odd_dir, mid_dir):
    for data_dir in (odd_dir, mid_dir):
        assert_same(chains.delay_chains(spark, data_dir), data_dir, chains.DELAY_CHAINS_SQL)


def test_links_are_followed_over_any_distance(spark):
    # One chain of 40 links, two branches that leave it, and a row by itself.
    up = {i: i - 1 if i else None for i in range(41)} | {50: 7, 51: 50, 60: 40, 99: None}
    links = spark.createDataFrame(list(up.items()), "id long, up long").repartition(5)
    got = {r.id: (r.root, r.steps) for r in chains.follow_links(links).collect()}
    assert got == {i: (0, i) for i in range(41)} | {50: (0, 8), 51: (0, 9), 60: (0, 41), 99: (99, 0)}
    assert chains.follow_links(links.limit(0)).collect() == []
