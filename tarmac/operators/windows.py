"""Window building blocks that stay distributed when keys are hot.

Spark evaluates a window partition in one task. These helpers keep every
window partition bounded: trailing-history frames are cut into time chunks
with a replicated look-back margin, NULL keys are spread instead of forming
one giant partition, and global running counts run over distinct values
split by range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_null_key(key: Column, salt: Column) -> Column:
    """A partition key where every NULL ``key`` row gets its own value from ``salt``.

    Rows of a NULL key are never related to each other, so splitting them
    apart keeps them from piling into one task.
    """
    return F.when(key.isNull(), F.concat(F.lit("\u0000"), salt.cast("string"))).otherwise(key.cast("string"))


def chunked_rows(df: DataFrame, ts_micros: Column, chunk_micros: int, lookback_micros: int) -> DataFrame:
    """Assign each row to a time chunk and copy rows near a chunk's end into the next one.

    Adds ``_chunk`` and ``_primary``. A frame that looks back at most
    ``lookback_micros`` from a primary row lies entirely inside that row's
    chunk, so a window partitioned by (key, ``_chunk``) gives exact results
    for primary rows while no partition holds more than one chunk of a key.
    """
    if lookback_micros > chunk_micros:
        raise ValueError("the look-back must not exceed the chunk length")
    chunk = F.floor(ts_micros / chunk_micros)
    near_end = ts_micros >= (chunk + 1) * chunk_micros - lookback_micros
    copies = F.when(near_end, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    out = df.withColumns({"_chunk0": chunk, "_primary": F.explode(copies)})
    return out.withColumn("_chunk", F.when(F.col("_primary"), F.col("_chunk0")).otherwise(F.col("_chunk0") + 1)
                          ).drop("_chunk0")


def prefix_counts(values: DataFrame, order: str, counts: Sequence[str], partitions: int = 64) -> DataFrame:
    """Running totals of ``counts`` over rows strictly before each ``order`` value.

    ``values`` must hold one row per distinct ``order`` value (a number, date or timestamp;
    NULL comes first). About equal ranges are fixed once, as literal limits taken from
    approximate percentiles, so a row's range follows from its value alone however often
    the plan runs. Each range computes local running sums and its totals; the (few) range
    totals are accumulated into offsets and broadcast back. The result is exact. Adds
    ``before_<c>`` for each count column.
    """
    place = F.col(order).cast("double")
    shares = F.array(*[F.lit(i / partitions) for i in range(1, partitions)])
    limits = values.agg(F.percentile_approx(place, shares, 1000)).first()[0] or []
    passed = [F.when(place > F.lit(x), 1).otherwise(0) for x in sorted(set(limits))]
    ranged = values.withColumn("_part", sum(passed, F.lit(0)))
    local = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumns({f"_local_{c}": F.coalesce(F.sum(c).over(local), F.lit(0)) for c in counts})
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in counts])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}")
                                       for c in counts])
    out = ranged.join(F.broadcast(offsets), "_part")  # one row per range
    return out.select(*values.columns, *[(F.col(f"_off_{c}") + F.col(f"_local_{c}")).cast("bigint").alias(f"before_{c}")
                                         for c in counts])
