"""Toxicity from confirmed examples and unlabelled text.

Few toxic texts are ever confirmed, and what nobody has reported isn't therefore harmless. The
classifiers learn from confirmed toxic texts and from all texts, of which a known share is
toxic: the risk of calling unlabelled text harmless is corrected by that share, and kept from
going below zero, where a flexible model would only learn the examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches
from tarmac.llm.counters import sum_by_class
from tarmac.llm.wordhash import FOLD, find_spans, text_slices

#: Hashed words, of which at most so many are inputs of the classifiers.
WORDS, INPUTS = 1 << 18, 256
#: Least number of toxic texts with a word, and how many standard errors its share must lie above that of all texts.
LEAST_TEXTS, ERRORS = 3, 5.0
#: Rows fitted on at most: confirmed toxic texts, and texts of any kind, the first by a hash of their id.
TOXIC_ROWS, OTHER_ROWS = 20_000, 40_000
#: Classifiers whose scores are averaged, passes and steps at least, rows per step, learning rate and weight decay.
CLASSIFIERS, PASSES, STEPS, BATCH, RATE, DECAY = 5, 40, 600, 2048, 0.05, 1e-4

#: Letters and all bytes beyond ASCII make up words.
_LETTER = (FOLD >= 97) & (FOLD <= 122) | (np.arange(256) >= 128)


@dataclass
class ToxicityModel:
    """One weight per input word and one constant for each classifier."""

    inputs: np.ndarray
    weights: np.ndarray  # classifiers x inputs
    constants: np.ndarray


def word_slots(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the distinct slots of its words, A-Z folded."""
    for first, octets, offsets in text_slices(texts):
        words = find_spans(FOLD[octets], offsets, _LETTER[octets])
        slots = (words.hashes & np.uint64(WORDS - 1)).astype(np.int64)
        for row in range(len(offsets) - 1):
            yield first + row, np.unique(slots[words.bounds[row]:words.bounds[row + 1]])


def telling_words(toxic: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Slots of words that toxic texts use clearly more often; the last number of each table counts its texts."""
    rate, usual = toxic[:-1] / max(toxic[-1], 1), every[:-1] / max(every[-1], 1)
    error = np.sqrt((usual + 1 / max(every[-1], 1)) / max(toxic[-1], 1))
    excess = np.where(toxic[:-1] >= LEAST_TEXTS, (rate - usual) / error, 0)
    best = np.argsort(-excess, kind="stable")[:INPUTS]
    return np.sort(best[excess[best] > ERRORS])


def fit_classifier(toxic: np.ndarray, every: np.ndarray, prior: float, seed: int) -> tuple[np.ndarray, float]:
    """Logistic classifier under the non-negative positive-unlabelled risk, by Adam.

    ``toxic`` and ``every`` are 0/1 rows of confirmed and of all texts. Where the corrected risk
    of the unlabelled texts falls below zero in a step, that step goes back on it instead.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(toxic.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square, step, late = np.zeros_like(weights), np.zeros_like(weights), 0, []
    ones = [np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32) for rows in (toxic, every)]
    parts = -(-len(every) // BATCH)
    passes = max(PASSES, -(-STEPS // parts))
    for turn in range(passes):
        for part in np.array_split(rng.permutation(len(every)), parts):
            known, unknown = ones[0][rng.integers(len(toxic), size=min(len(toxic), BATCH))], ones[1][part]
            as_known, as_unknown = known @ weights, unknown @ weights
            # Mean slopes of log(1 + exp(-z)) for toxic and of log(1 + exp(z)) for harmless.
            toxic_slope = known.T @ (-1 / (1 + np.exp(as_known))) / len(known)
            harmless_known = known.T @ (1 / (1 + np.exp(-as_known))) / len(known)
            harmless_every = unknown.T @ (1 / (1 + np.exp(-as_unknown))) / len(unknown)
            risk = np.logaddexp(0, as_unknown).mean() - prior * np.logaddexp(0, as_known).mean()
            corrected = harmless_every - prior * harmless_known
            slope = prior * toxic_slope + corrected if risk >= 0 else -corrected
            slope[:-1] += DECAY * weights[:-1]
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope * slope
            weights = weights - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        if 2 * turn >= passes:
            late.append(weights)
    weights = np.mean(late, axis=0)  # steps of a fixed length wander about the optimum
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the texts that ``labels`` (``id_col``, ``toxic``) confirms as toxic and from all ``docs``.

    Words are chosen by their counts in at most ``TOXIC_ROWS`` confirmed texts, against those in
    all texts. The classifiers are fitted on the confirmed texts and on at most ``OTHER_ROWS`` of
    all. The share of toxic texts is that among labelled ones. Labels that are NULL or without a
    document don't count. Without a confirmed text nothing is toxic.
    """
    marks = labels.where("toxic IS NOT NULL").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    n_labelled, n_toxic = marks.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    prior = min(max(n_toxic / max(n_labelled, 1), 1e-6), 0.9)
    confirmed = (marks.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(TOXIC_ROWS)
                 .select("id", F.lit(True).alias("toxic")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.join(F.broadcast(confirmed), "id", "left").select("id", F.coalesce("toxic", F.lit(False)).alias("toxic"), "text")

    def count(batch: pa.RecordBatch):
        toxic = batch["toxic"].to_pylist()
        for row, slots in word_slots(batch["text"]):
            slots = np.append(slots, WORDS)
            yield "every", slots
            if toxic[row]:
                yield "toxic", slots

    counts = sum_by_class(rows.select("toxic", "text"), WORDS + 1, count)
    if "toxic" not in counts:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros((1, 0)), np.array([np.log(1e-6)]))
    inputs = telling_words(counts["toxic"], counts["every"])
    share = OTHER_ROWS / max(int(counts["every"][-1]), 1)

    def choose(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = np.zeros((len(batch), len(inputs)), dtype=bool)
            for row, slots in word_slots(batch["text"]):
                found[row] = np.isin(inputs, slots, assume_unique=True)
            yield {"toxic": batch["toxic"], "place": batch["place"],
                   "inputs": [bits.tobytes() for bits in np.packbits(found, axis=1)]}

    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = map_batches(rows.withColumn("place", place).where((F.col("place") < 1.2 * share) | F.col("toxic"))
                         .select("toxic", "place", "text"), choose, "toxic boolean, place double, inputs binary")

    def first(chosen: DataFrame, most: int) -> np.ndarray:
        packed = [bytes(r.inputs) for r in chosen.orderBy("place", "inputs").limit(most).select("inputs").collect()]
        bits = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        return np.unpackbits(bits, axis=1, count=len(inputs)).astype(np.float32) if len(inputs) else np.zeros((len(packed), 0), np.float32)

    toxic, every = first(sample.where("toxic"), TOXIC_ROWS), first(sample.where(F.col("place") < 1.2 * share), OTHER_ROWS)
    every = every if len(every) else toxic
    fitted = [fit_classifier(toxic, every, prior, seed) for seed in range(CLASSIFIERS)]
    return ToxicityModel(inputs, np.array([w for w, _ in fitted]), np.array([c for _, c in fitted]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of each whole text; NULL and empty texts have no words and a low score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]):
        model = shared.value
        for batch in batches:
            evidence = np.repeat(model.constants[None], len(batch), axis=0)
            for row, slots in word_slots(batch["text"]):
                evidence[row] += model.weights[:, np.isin(model.inputs, slots, assume_unique=True)].sum(axis=1)
            yield {"id": batch["id"], "score": (1 / (1 + np.exp(-evidence))).mean(axis=1)}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, work, "id long, score double").withColumnRenamed("id", id_col)
