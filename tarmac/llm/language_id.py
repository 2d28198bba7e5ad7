"""Language identification with error-correcting output codes.

Each language has a codeword. One binary character-n-gram classifier per bit predicts
whether a text belongs to the languages whose codeword has that bit. The codeword with
the smallest total loss over all bits wins, so a few wrong bits are corrected; when
another codeword is nearly as close, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import give_back_memory, map_batches
from tarmac.llm.counters import sum_by_class
from tarmac.llm.wordhash import FOLD, text_slices

#: Hashed byte trigrams; the most bits in a codeword; n-grams whose evidence counts in full;
#: the score under which a prediction is ambiguous.
FEATURES, MOST_BITS, FULL_EVIDENCE, AMBIGUOUS = 1 << 16, 31, 40, 0.6
UNDETERMINED = "und"

#: Bytes with letters folded and everything else in ASCII turned into a space.
_LETTERS = np.where((FOLD >= 97) & (FOLD <= 122) | (FOLD >= 128), FOLD, 32).astype(np.uint32)


@dataclass
class LanguageModel:
    """Codewords (languages x bits, +1 or -1), n-gram weights (n-grams x bits) and bit reliabilities."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def trigrams(octets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the hashed trigram that ends there; rows begin with two spaces."""
    now = _LETTERS[octets]
    starts = offsets[:-1][np.diff(offsets) > 0]
    last = np.empty_like(now)
    last[1:] = now[:-1]
    last[starts] = 32
    second = np.empty_like(now)
    second[1:] = last[:-1]
    second[starts] = 32
    packed = (second << np.uint32(16)) | (last << np.uint32(8)) | now
    return ((packed * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


BLANK = int(trigrams(np.array([32], np.uint8), np.array([0, 1]))[0])


def codewords(languages: int) -> np.ndarray:
    """Rows of +1 and -1, one per language, with columns that split the languages differently."""
    splits = (1 << max(languages - 1, 0)) - 1
    if splits <= MOST_BITS:
        picked = range(1, splits + 1)
        return np.array([[1 if i and (c >> (i - 1)) & 1 else -1 for c in picked] for i in range(languages)]
                        ).reshape(languages, splits)
    best, rng = None, np.random.default_rng(11)
    for _ in range(200):
        codes = rng.permuted(np.where(np.arange(languages) % 2, 1, -1)[:, None].repeat(MOST_BITS, 1), axis=0)
        apart = (MOST_BITS - codes @ codes.T)[~np.eye(languages, dtype=bool)].min()
        if best is None or apart > best[0]:
            best = apart, codes
    return best[1]


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row of ``labelled`` whose language is not NULL.

    Each language weighs the same, however many rows it has. A table without labelled
    rows gives a model that leaves every text undetermined.
    """
    def count(batch: pa.RecordBatch):
        names = batch["lang"].to_pylist()
        for first, octets, offsets in text_slices(batch["text"]):
            grams = trigrams(octets, offsets)
            for row in range(len(offsets) - 1):
                yield names[first + row], grams[offsets[row]:offsets[row + 1]]

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    counts = sum_by_class(rows, FEATURES, count)
    languages = sorted(counts)
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    table = np.array([counts[x] for x in languages], dtype=np.float64)
    table[:, BLANK] = 0
    shares = (table + 0.1) / (table + 0.1).sum(axis=1, keepdims=True)
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = np.log((shares.T @ ones) / ones.sum(axis=0)) - np.log((shares.T @ zeros) / zeros.sum(axis=0))
    weights[BLANK] = 0
    # How far a bit's classifier moves the right way on average over the languages.
    reliability = np.maximum((shares @ weights * codes).mean(axis=0), 1e-6)
    return LanguageModel(languages, codes, weights.astype(np.float32), reliability / reliability.sum())


def decode(model: LanguageModel, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row of bit log-odds, and its share of the total closeness."""
    loss = np.logaddexp(0, -evidence[:, None, :] * model.codes[None]) @ (model.reliability * model.codes.shape[1])
    close = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / close.sum(axis=1)


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text of a batch."""
    rows, bits = len(texts), model.codes.shape[1]
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return np.full(rows, UNDETERMINED, dtype=object), np.zeros(rows)
    evidence = np.zeros((rows, bits))
    for first, octets, offsets in text_slices(texts):
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            continue
        grams, starts = trigrams(octets, offsets), offsets[:-1][filled]
        told = np.add.reduceat((grams != BLANK).astype(np.int64), starts)
        share = np.minimum(told, FULL_EVIDENCE) / np.maximum(told, 1)
        for bit in range(bits):
            evidence[first + filled, bit] = share * np.add.reduceat(model.weights[:, bit][grams], starts,
                                                                    dtype=np.float64)
    best, score = decode(model, evidence)
    names = np.array(model.languages, dtype=object)[best]
    return np.where(letters, names, UNDETERMINED), np.where(letters, score, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of each whole text.

    Returns ``id_col``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``. A text that
    is NULL, has no letter, or meets a model without languages is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            names, score = predict(shared.value, batch["text"])
            yield {"id": batch["id"], "lang_pred": names.tolist(), "score": score, "ambiguous": score < AMBIGUOUS}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, work, "id long, lang_pred string, score double, ambiguous boolean") \
        .withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with a determined, unambiguous language, without moving any text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = predict(shared.value, batch.column(place))
            yield batch.filter(pa.array((names != UNDETERMINED) & (score >= AMBIGUOUS)))
        give_back_memory()

    return docs.mapInArrow(work, docs.schema)
