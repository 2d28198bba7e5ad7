"""Row-wise work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def give_back_memory() -> None:
    """Return what a task used to the machine, as its worker process waits for further tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, list]]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` whose function yields plain column lists or arrays, typed by ``schema``."""
    target = to_arrow_schema(_parse_datatype_string(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in target],
                schema=target)
        give_back_memory()

    return df.mapInArrow(run, schema)


def replace_column(df: DataFrame, source: str, target: str, kind: str,
                   work: Callable[[pa.Array], list | pa.Array], keep_source: bool = False,
                   finish: Callable[[], None] | None = None) -> DataFrame:
    """``df`` with ``source`` gone and ``target`` (of type ``kind``) last, made batch by batch from it.

    A column that was already called ``target`` is replaced. ``finish`` is called at a task's end.
    """
    kept = [c for c in df.columns if c != target and (keep_source or c != source)]
    schema = StructType([df.schema[c] for c in kept] + list(_parse_datatype_string(f"`{target}` {kind}")))

    def columns(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield {c: batch[c] for c in kept} | {target: work(batch[source])}
        if finish:
            finish()

    return map_batches(df.select(*kept, *[c for c in [source] if c not in kept]), columns, schema)
