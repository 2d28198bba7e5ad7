"""Hard negatives for contrastive training, found on candidate lists that near anchors share.

Anchors that point in similar directions form a cluster. For each cluster the candidates are
sorted once by an upper bound of the score that any of its members can reach with them: the
angle to the cluster's centre less the cluster's own spread. Every member walks that list and
stops where the bound proves that no later candidate can enter its result, so results are
exact while far candidates are never compared.

Anchors are handled in blocks of bounded size. A block is broadcast and meets every row of the
table where it lies; no task or driver holds more than one block and a slice of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches
from tarmac.operators.lookup import pick_first
from tarmac.session import new_run_path
from tarmac.sources.stages import checkpoint_stage, write_stage

#: Bytes of anchor vectors broadcast at once, and of candidates whose list is sorted at once.
BLOCK_BYTES, SLICE_BYTES = 16 << 20, 16 << 20
#: Anchors per cluster at most, rounds of clustering, and candidates compared per step of a walk.
MEMBERS, ROUNDS, STEP = 128, 5, 1024
#: Added to the cosine in a bound, more than rounding can take away.
SLACK = 1e-6
NONE = np.iinfo(np.int64).min
EXACT = 1 << 53


def vector_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of a list column side by side; shorter ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector stays zero."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return vectors / np.maximum(norms, 1e-300)[:, None], norms


@dataclass
class Cluster:
    members: np.ndarray  # positions of its anchors in the block
    centre: np.ndarray
    spread: float  # largest angle between the centre and a member


def cluster_anchors(vectors: np.ndarray) -> list[Cluster]:
    """Group anchors by direction, in groups of at most ``MEMBERS``."""
    units, _ = directions(vectors)
    rng = np.random.default_rng(7)
    centres = units[rng.choice(len(units), min(len(units), -(-2 * len(units) // MEMBERS)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, directions(sums)[0], centres)
    nearest, clusters = np.argmax(units @ centres.T, axis=1), []
    for c in np.unique(nearest):
        members = np.flatnonzero(nearest == c)
        for part in np.array_split(members, -(-len(members) // MEMBERS)):
            angles = np.arccos(np.clip(units[part] @ centres[c], -1, 1))
            clusters.append(Cluster(part, centres[c], float(angles.max())))
    return clusters


@dataclass
class Searches:
    """What is sought for the anchors of a block: one search per anchor, or several.

    A search takes the ``size`` best rows whose score lies in ``low`` .. ``high`` and whose label
    is the anchor's (``same``) or another one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # position of each search's anchor
    low: np.ndarray
    high: np.ndarray
    same: bool
    size: int


class Best:
    """The best rows found so far for every search: higher scores first, then smaller ids."""

    def __init__(self, searches: int, size: int):
        self.scores = np.full((searches, size), NONE)
        self.ids = np.full((searches, size), np.iinfo(np.int64).max)

    def add(self, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(search)
        kept = self.scores[touched] != NONE
        who = np.concatenate([np.repeat(touched, kept.sum(axis=1)), search])
        scores = np.concatenate([self.scores[touched][kept], scores])
        ids = np.concatenate([self.ids[touched][kept], ids])
        order = np.lexsort((ids, -scores, who))
        who, scores, ids = who[order], scores[order], ids[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        fits = place < self.scores.shape[1]
        self.scores[who[fits], place[fits]] = scores[fits]
        self.ids[who[fits], place[fits]] = ids[fits]


def walk(cluster: Cluster, sought: Searches, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
         exact: bool) -> None:
    """Let the searches of a cluster's members walk the candidates in the order of their bounds."""
    units, norms = directions(vectors)
    angles = np.arccos(np.clip(units @ cluster.centre, -1, 1))
    bounds = norms * (np.cos(np.maximum(angles - cluster.spread, 0)) + SLACK)
    order = np.argsort(-bounds)
    lengths = directions(sought.vectors[cluster.members])[1]
    place = np.searchsorted(cluster.members, sought.anchor)
    place[place == len(cluster.members)] = 0
    active = np.flatnonzero(cluster.members[place] == sought.anchor)
    for start in range(0, len(order), STEP):
        # The weakest score that still counts for a search, against the best that is left.
        needed = np.maximum(best.scores[active, -1], sought.low[active])
        active = active[bounds[order[start]] * lengths[place[active]] >= needed]
        if not len(active):
            return
        now = order[start:start + STEP]
        anchors, row = np.unique(sought.anchor[active], return_inverse=True)
        left, right = sought.vectors[anchors], vectors[now].T
        scores = (left @ right if exact else left.astype(np.int64) @ right.astype(np.int64)).astype(np.int64)
        fits = (sought.labels[anchors][:, None] == labels[now]) == sought.same
        fits &= sought.ids[anchors][:, None] != ids[now]
        scores, fits = scores[row], fits[row]
        fits &= (scores >= np.maximum(best.scores[active, -1], sought.low[active])[:, None]) & (scores <= sought.high[active][:, None])
        if scores.shape[1] > sought.size:
            top = np.partition(np.where(fits, scores, NONE), -sought.size, axis=1)[:, -sought.size]
            fits &= scores >= top[:, None]
        search, at = np.nonzero(fits)
        if len(search):
            best.add(active[search], scores[search, at], ids[now[at]])


def find_best(rows: DataFrame, sought: Searches) -> DataFrame:
    """``search`` (position), ``id`` and ``score`` of the best rows of every search, with their ``rank``."""
    width = sought.vectors.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((sought, cluster_anchors(sought.vectors)))
    longest = float(np.abs(sought.vectors).max(initial=0))

    def scan(batches: Iterator[pa.RecordBatch]):
        sought, clusters = shared.value
        best = Best(len(sought.anchor), sought.size)

        def compare(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            vectors = vector_matrix(table["vector"], width)
            exact = longest * np.abs(vectors).max(initial=0) * width < EXACT
            for cluster in clusters:
                walk(cluster, sought, best, table["id"].to_numpy(), table["label"].to_numpy(), vectors, exact)

        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch) * width * 8
            if size >= SLICE_BYTES:
                compare(held)
                held, size = [], 0
        if held:
            compare(held)
        search, place = np.nonzero(best.scores != NONE)
        yield {"search": search, "id": best.ids[search, place], "score": best.scores[search, place]}

    found = map_batches(rows, scan, "search long, id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sought.size)


def whole_vectors(vectors: DataFrame, id_col: str, label: Column, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` with whole components, of the rows that take part, one per id."""
    x = F.col(vector_col)
    usable = x.isNotNull() & label.isNotNull() & F.col(id_col).isNotNull() & F.coalesce(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), whole.alias("vector"))
    rows = checkpoint_stage(rows, "whole-vectors")
    if rows.select("id").groupBy("id").count().where("count > 1").isEmpty():
        return rows
    return checkpoint_stage(pick_first(rows, ["id"], ["label", "vector"], ["label", "vector"]), "distinct-vectors")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label: Column | str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor's best rows of its own label, the best rows of other labels that score a little less.

    Each component becomes ``floor(scale * x)`` and a score is the whole-number inner product with
    the anchor, so results don't depend on rounding. ``is_anchor`` is a condition on ``id``. A
    negative's score lies within ``band``, in percent of the positive's; a positive with a score
    under 0 has none. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Rows with a NULL id or label, or a vector that is NULL or has a NULL or non-finite component,
    take no part. Vectors of different lengths are compared as if the shorter ended in zeros. Of
    rows with one id, the smallest in label and vector counts. Equal scores are ordered by id.
    Components so large that a score may pass 64 bits raise an error.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, F.col(label) if isinstance(label, str) else label, vector_col, scale)
    anchors = rows.where(is_anchor)
    n = anchors.count()
    width, longest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width, longest = width or 1, longest or 0
    if width * longest ** 2 * max(band) >= 1 << 63:
        raise ValueError(f"components up to {longest} give scores beyond 64 bits; use a smaller scale")
    blocks = -(-n * width * 8 // BLOCK_BYTES)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n:
        return spark.createDataFrame([], schema)
    root = new_run_path(spark, "hard-negatives")
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not len(chosen):
            write_stage(spark.createDataFrame([], schema), f"{root}/block={block}")
            continue
        ids, labels = chosen["id"].to_numpy(), chosen["label"].to_numpy()
        matrix = vector_matrix(pa.concat_arrays(chosen["vector"].chunks), width)
        free = np.full(len(ids), np.iinfo(np.int64).max)
        alike = find_best(rows, Searches(ids, labels, matrix, np.arange(len(ids)), -free, free, True, positives)).toArrow()
        anchor, positive, score = (alike[c].to_numpy() for c in ("search", "id", "score"))
        low, high = -(-band[0] * score // 100), band[1] * score // 100
        unlike = find_best(rows, Searches(ids, labels, matrix, anchor, low, high, False, negatives))
        pairs = spark.createDataFrame(pa.table({"search": np.arange(len(anchor)), "anchor_id": ids[anchor],
                                                "positive_id": positive, "positive_score": score}))
        result = unlike.join(F.broadcast(pairs), "search").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        write_stage(result, f"{root}/block={block}")
    return spark.read.schema(schema).parquet(root).drop("block")
