"""Similarity join of texts on word n-grams, by vertical partitioning.

All distinct n-grams stand in one global order, common ones last. Two sets can only reach
the wanted Jaccard similarity if they share one of their first few n-grams, so these bring
possible partners together. Their overlap is then counted fragment by fragment of the
global order and summed per pair, inside the task, so pairs never become rows: a task
returns one link per text to the smallest text it is connected with. That keeps large
groups of near copies linear in what is shuffled and written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches
from tarmac.llm.components import connected_components
from tarmac.llm.members import split_by_listing
from tarmac.llm.wordhash import shingle_sets
from tarmac.sources.stages import checkpoint_stage

#: Counters of the frequency sketch that sets the global order, and counters per row of it.
SLOTS, BLOCK = 1 << 18, 1 << 12
#: Fragments whose sizes bound the overlap of a pair before its sets are fetched.
CELLS = 256
#: Texts that share an n-gram and are compared pair by pair at most, beside one.
SHORT_RUN = 31
#: A comparison task holds two parts of a hub, each of at most this many n-grams (beside one
#: text) and this many texts. Cells of the matrix that holds one fragment of them.
PART_WEIGHT, MOST_TEXTS, FRAGMENT_CELLS = 1 << 19, 1 << 10, 1 << 22


PROFILE = "doc long, n long, same long, cells binary, fragment binary, block int, counts binary"


def similar_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable over
    links, for every row. A NULL or wordless text has no shingles and is its own component;
    a text shorter than ``width`` words is one shingle. Ids must be unique and not NULL.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    profile = checkpoint_stage(map_batches(texts, _profiler(width), PROFILE), "shingles")
    sizes = profile.where("block is null").drop("block", "counts")
    levels = texts.sparkSession.sparkContext.broadcast(_levels(profile))
    hits = map_batches(texts, _prefixes(width, percent, levels), "gram long, doc long, n int")
    groups = checkpoint_stage(_meetings(hits, percent), "meetings")
    groups = _within_reach(groups, sizes, percent)
    groups = _alike_in_fragment(groups, sizes, percent)
    links = _equal_sets(sizes).union(_compared(texts, groups, sizes, width, percent))
    found = connected_components(links)
    return (sizes.join(found, sizes["doc"] == found["vertex"], "left")
            .select(sizes["doc"].alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without those similar to a row of smaller id (see ``similar_components``)."""
    groups = similar_components(docs, width, percent, id_col, text_col)
    extra = checkpoint_stage(groups.where(F.col(id_col) != F.col("component_id")).select(id_col), "similar")
    maybe, kept = split_by_listing(docs, id_col, extra)
    return kept.union(maybe.join(extra.hint("merge"), id_col, "left_anti").select(docs.columns))


def _profiler(width: int):
    """Per text: set size, hash of the set, shingles per fragment; per task: the frequency sketch."""
    def work(batches: Iterator[pa.RecordBatch]):
        sketch = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            n, same, cells, fragments = [], [], [], []
            for _, grams in shingle_sets(batch["text"], width):
                n.append(len(grams))
                same.append(int(grams.sum(dtype=np.uint64).view(np.int64)))
                cells.append(np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=CELLS),
                                        255).astype(np.uint8).tobytes())
                # A quarter of the order, in half the bits: texts that differ here differ as a whole.
                # Unrelated texts differ in all of it, which is well above what a similar pair may.
                part = grams[:np.searchsorted(grams, np.uint64(1 << 62))] >> np.uint64(30)
                fragments.append(np.unique(part).astype("<u4").tobytes())
                np.add.at(sketch, (grams & np.uint64(SLOTS - 1)).astype(np.int64), 1)
            rows = len(n)
            yield {"doc": batch["doc"], "n": n, "same": same, "cells": cells, "fragment": fragments,
                   "block": [None] * rows, "counts": [None] * rows}
        if sketch.any():
            parts = [x.astype("<u4").tobytes() for x in sketch.reshape(-1, BLOCK)]
            none = [None] * len(parts)
            yield {"doc": none, "n": none, "same": none, "cells": none, "fragment": none, "block": range(len(parts)), "counts": parts}
    return work


def _levels(profile: DataFrame) -> np.ndarray:
    """How common each slot's n-grams are: 0 for the bulk, one more for each doubling of what exceeds it.

    The bulk of the slots varies by the root of its counts, so n-grams stand out that are few
    beside all those of a large corpus.
    """
    def add_up(batches: Iterator[pa.RecordBatch]):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
        yield {"block": list(total), "counts": [x.tobytes() for x in total.values()]}

    parts = (profile.where("block is not null").select("block", "counts")
             .repartition(SLOTS // BLOCK, "block"))
    counts = np.zeros((SLOTS // BLOCK, BLOCK), dtype=np.int64)
    for row in map_batches(parts, add_up, "block int, counts binary").collect():  # SLOTS counters in all
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    usual, high = np.quantile(counts, (0.5, 0.84))
    return np.ceil(np.log2(np.maximum((counts - usual) / (6 * (high - usual) + 16), 1))).astype(np.uint8)


def _prefixes(width: int, percent: int, levels):
    """The first n-grams of each set in the global order; equal sets of one task only once."""
    def work(batches: Iterator[pa.RecordBatch]):
        seen: set[tuple[int, int]] = set()
        level = levels.value
        for batch in batches:
            docs = batch["doc"].to_numpy(zero_copy_only=False)
            grams_out, docs_out, sizes_out = [], [], []
            for row, grams in shingle_sets(batch["text"], width):
                n = len(grams)
                key = (n, int(grams.sum(dtype=np.uint64)))
                if n == 0 or key in seen:
                    continue
                seen.add(key)
                first = n - (percent * n + 99) // 100 + 1
                common = level[(grams & np.uint64(SLOTS - 1)).astype(np.int64)]
                if common.any():
                    grams = grams[np.argsort(common, kind="stable")]
                grams_out.append(grams[:first].view(np.int64))
                docs_out.append(np.full(first, docs[row]))
                sizes_out.append(np.full(first, n, dtype=np.int32))
            if grams_out:
                yield {"gram": np.concatenate(grams_out), "doc": np.concatenate(docs_out),
                       "n": np.concatenate(sizes_out)}
    return work


def _meetings(hits: DataFrame, percent: int) -> DataFrame:
    """Texts that share a leading n-gram, as (``hub``, ``doc``, ``pair``).

    Texts of one n-gram are ordered by size and cut where the next is too large for any
    link across. A run of up to ``SHORT_RUN`` texts gives its few pairs; in a longer one
    every text meets only the first, its hub. All windows look back or a few rows ahead,
    so memory stays constant however common the n-gram is.
    """
    order = Window.partitionBy("gram").orderBy("n", "doc")
    cut = F.coalesce(F.col("n") * percent > F.lag("n").over(order) * 100, F.lit(True))
    runs = hits.withColumn("cut", cut).withColumn("run", F.sum(F.col("cut").cast("int")).over(order))
    runs = (runs.withColumn("hub", F.last(F.when(F.col("cut"), F.col("doc")), True).over(order))
            .withColumn("back", F.collect_list(F.struct("run", "doc")).over(order.rowsBetween(-SHORT_RUN, -1)))
            .withColumn("back", F.filter("back", lambda r: r["run"] == F.col("run"))["doc"]))
    # A run is long if one of its texts has SHORT_RUN others before it.
    full = F.when(F.size("back") == SHORT_RUN, F.col("run"))
    runs = runs.withColumn("long", F.coalesce(F.max(full).over(order.rowsBetween(0, SHORT_RUN)) >= F.col("run"), F.lit(False)))
    met = F.when(F.col("long"), F.array("hub")).otherwise(F.col("back"))
    return (runs.where("not cut").select(F.explode(met).alias("hub"), "doc", (~F.col("long")).alias("pair"))
            .groupBy("hub", "doc").agg(F.min("pair").alias("pair")))


def _within_reach(groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose fragment sizes already rule out the overlap they would need."""
    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, CELLS)
                    for c in ("cells", "hub_cells"))
            both = batch["n"].to_numpy() + batch["hub_n"].to_numpy()
            least = np.minimum(a, b)
            most = np.where((least == 255).any(axis=1), both, least.sum(axis=1, dtype=np.int64))
            keep = pa.array(~batch["pair"].to_numpy(zero_copy_only=False).astype(bool)
                            | (most * (100 + percent) >= percent * both))
            yield {"hub": batch["hub"].filter(keep), "doc": batch["doc"].filter(keep)}

    near = sizes.select("doc", "n", "cells")
    hubs = near.toDF("hub", "hub_n", "hub_cells")
    return checkpoint_stage(map_batches(groups.join(near, "doc").join(hubs, "hub"), work, "hub long, doc long"),
                            "partners")


def _equal_sets(sizes: DataFrame) -> DataFrame:
    """Links from each text to the smallest id with the same set."""
    full = sizes.where("n > 0").select("doc", "n", "same")
    first = full.groupBy("n", "same").agg(F.min("doc").alias("low"), F.count("*").alias("copies")).where("copies > 1")
    return full.join(first, ["n", "same"]).where("doc <> low").select("doc", "low").toDF("src", "dst")


def _members(groups: DataFrame) -> DataFrame:
    return groups.select("doc").union(groups.select("hub"))


def _tasks(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each text the comparison tasks it takes part in.

    The texts of a hub are cut into parts of bounded weight, and every two parts meet in
    one task, so no task's memory grows with the hub.
    """
    order = Window.partitionBy("hub").orderBy("n", "doc")
    weight = F.col("n") + PART_WEIGHT // MOST_TEXTS
    members = (groups.union(groups.select("hub", "hub")).distinct().join(sizes.select("doc", "n"), "doc")
               .withColumn("part", F.floor((F.sum(weight).over(order) - weight) / PART_WEIGHT)))
    last = members.groupBy("hub").agg(F.max("part").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    return (members.join(last, "hub").select("doc", "n", "hub", "part", "last", other.alias("other"))
            .where("last = 0 or part <> other")
            .groupBy("doc", "n").agg(F.collect_list(F.struct("hub", F.least("part", "other").alias("low"),
                                                             F.greatest("part", "other").alias("high"))).alias("tasks")))


def _alike_in_fragment(groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Regroup the texts of each hub by how little they differ in the first fragment alone."""
    met, _ = split_by_listing(sizes, "doc", _members(groups))
    rows = (met.select("doc", F.col("fragment").alias("grams")).join(_tasks(groups, sizes), "doc")
            .select(F.explode("tasks").alias("task"), "doc", "n", "grams").select("task.*", "doc", "n", "grams"))
    alike = _linked(rows, percent, "<u4").toDF("doc", "hub").distinct()
    return checkpoint_stage(alike.select("hub", "doc"), "alike")


def _compared(texts: DataFrame, groups: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links among the texts that share a hub, one per text and comparison task."""
    def sets(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            docs, tasks = batch["doc"].to_pylist(), batch["tasks"].to_pylist()
            for row, grams in shingle_sets(batch["text"], width):
                copies = len(tasks[row])
                yield {"hub": [t["hub"] for t in tasks[row]], "low": [t["low"] for t in tasks[row]],
                       "high": [t["high"] for t in tasks[row]], "doc": [docs[row]] * copies,
                       "n": [len(grams)] * copies, "grams": [grams.tobytes()] * copies}

    compared, _ = split_by_listing(texts, "doc", _members(groups))
    rows = map_batches(compared.join(_tasks(groups, sizes), "doc"), sets,
                       "hub long, low long, high long, doc long, n long, grams binary")
    return _linked(rows, percent, "<u8")


def _linked(rows: DataFrame, percent: int, kind: str) -> DataFrame:
    """Compare the texts of each task, whose rows arrive one after the other."""
    def work(batches: Iterator[pa.RecordBatch]):
        task, docs, sizes, grams = None, [], [], []
        for batch in batches:
            for *key, doc, n, packed in zip(*(batch[c].to_pylist() for c in ("hub", "low", "high", "doc", "n", "grams"))):
                if key != task:
                    yield _links(docs, sizes, grams, percent)
                    task, docs, sizes, grams = key, [], [], []
                docs.append(doc)
                sizes.append(n)
                grams.append(np.frombuffer(packed, kind))
        yield _links(docs, sizes, grams, percent)

    task = ["hub", "low", "high"]
    return map_batches(rows.repartition(*task).sortWithinPartitions(*task), work, "src long, dst long")


def _links(docs: list[int], sizes: list[int], grams: list[np.ndarray], percent: int) -> dict[str, list]:
    """One link from each text to the smallest id that it reaches within the task.

    Sets of ``sizes`` n-grams link when those of their n-grams that are given differ in no
    more than a pair of this similarity may.
    """
    links: dict[str, list] = {"src": [], "dst": []}
    if len(docs) < 2:
        return links
    n, given = np.array(sizes), np.array([len(g) for g in grams])
    differ = given[:, None] + given[None, :] - 2 * overlaps(grams)
    linked = differ * (100 + percent) <= (100 - percent) * (n[:, None] + n[None, :])
    left = np.ones(len(docs), dtype=bool)
    for start in np.argsort(docs, kind="stable"):
        if not left[start]:
            continue
        left[start] = False
        reached = np.flatnonzero(linked[start] & left)
        while len(reached):
            left[reached] = False
            links["src"] += [docs[i] for i in reached]
            links["dst"] += [docs[start]] * len(reached)
            reached = np.flatnonzero(linked[reached].any(axis=0) & left)
    return links


def overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections: partial counts per fragment of the order, summed."""
    if len(grams) == 2:
        both = len(np.intersect1d(*grams, assume_unique=True))
        return np.array([[len(grams[0]), both], [both, len(grams[1])]])
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, ids, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = times > 1
    position = np.cumsum(shared) - 1
    keep = shared[ids]
    owner, ids = owner[keep], position[ids[keep]]
    total = np.zeros((len(grams), len(grams)), dtype=np.float32)
    fragment = max(FRAGMENT_CELLS // len(grams), 1)
    order = np.argsort(ids, kind="stable")
    owner, ids = owner[order], ids[order]
    for low in range(0, int(shared.sum()), fragment):
        a, b = np.searchsorted(ids, (low, low + fragment))
        part = np.zeros((len(grams), fragment), dtype=np.float32)
        part[owner[a:b], ids[a:b] - low] = 1
        total += part @ part.T
    return total.astype(np.int64)
