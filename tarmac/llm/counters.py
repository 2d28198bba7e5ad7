"""Fixed-size tables of counts, filled in parallel and added up on the cluster."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.arrowmap import map_batches

#: Counts per shuffled row.
BLOCK = 1 << 14


def sum_by_class(df: DataFrame, size: int, count: Callable[[pa.RecordBatch], Iterator[tuple[str, np.ndarray]]]) \
        -> dict[str, np.ndarray]:
    """Add up tables of ``size`` counts per class over all rows of ``df``.

    ``count`` turns a batch into (class, slots) pairs: each slot is counted once per
    occurrence. A task keeps one table per class and sends it as compressed blocks; tasks
    that add up the blocks keep one block per key. The result holds classes x ``size``
    numbers, however many rows there are.
    """
    def fill(batches: Iterator[pa.RecordBatch]):
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, slots in count(batch):
                if name not in tables:
                    tables[name] = np.zeros(size, dtype=np.int64)
                if len(slots) * 8 > size:
                    tables[name] += np.bincount(slots, minlength=size)
                else:
                    np.add.at(tables[name], slots, 1)
        for name, table in tables.items():
            for low in range(0, size, BLOCK):
                if table[low:low + BLOCK].any():
                    yield {"name": [name], "low": [low], "counts": [zlib.compress(table[low:low + BLOCK].tobytes(), 1)]}

    def add_up(batches: Iterator[pa.RecordBatch]):
        total: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, low, counts in zip(*(batch[c].to_pylist() for c in ("name", "low", "counts"))):
                total[name, low] = total.get((name, low), 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        for (name, low), counts in total.items():
            yield {"name": [name], "low": [low], "counts": [zlib.compress(counts.tobytes(), 1)]}

    schema = "name string, low long, counts binary"
    tables: dict[str, np.ndarray] = {}
    for row in map_batches(map_batches(df, fill, schema).repartition("name", "low"), add_up, schema).toLocalIterator():
        table = tables.setdefault(row["name"], np.zeros(size, dtype=np.int64))
        part = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
        table[row["low"]:row["low"] + len(part)] = part
    return tables
