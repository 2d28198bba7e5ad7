"""Document quality by weak supervision.

Simple rules each vote for or against a text, or abstain. Expectation-maximisation over
the counts of all vote patterns estimates how far each rule can be trusted on good and on
poor texts, and a text is kept when its posterior probability of being good is high
enough, instead of having to pass every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches
from tarmac.llm.wordhash import find_spans, find_words, mix, text_slices
from tarmac.sources.stages import checkpoint_stage

#: Words per window whose repetition counts.
WINDOW = 8
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long,"
            " n_capitals long, n_distinct long")
#: Posterior from which a text is kept, EM steps, pseudo-counts as a share of all texts, and
#: imagined good texts that every rule judges rightly, as such a share.
KEEP_FROM, EM_STEPS, PSEUDO, TRUST = 0.5, 200, 1e-4, 0.05

_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))


def _votes() -> dict[str, Column]:
    """Each rule as 1 (good), -1 (poor) or 0 (abstains)."""
    def vote(good: Column, poor: Column) -> Column:
        return F.when(poor, -1).when(good, 1).otherwise(0)

    words = F.greatest("n_words", F.lit(1))
    length, symbols, repeated = F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_repeat_words") / words
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    capitals = F.col("n_capitals") / F.greatest("word_chars", F.lit(1))
    distinct, long_enough = F.col("n_distinct") / words, F.col("n_words") >= 50
    return {
        "word_length": vote(length.between(3, 12), (length < 2) | (length > 20)),
        "symbols": vote(symbols < 0.05, symbols > 0.2),
        "repeated_lines": vote((lines == 0) & (F.col("n_lines") > 2), lines > 0.3),
        "repeated_words": vote((repeated < 0.1) & long_enough, repeated > 0.25),
        "capitals": vote(capitals < 0.2, capitals > 0.5),
        "distinct_words": vote((distinct > 0.3) & long_enough, (distinct < 0.1) & long_enough),
    }


RULES = ["word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "distinct_words"]


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text that the rules look at; NULL and wordless texts count zero."""
    names = [part.split()[0] for part in MEASURES.split(",")]

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            table = np.zeros((len(batch), len(names)), dtype=np.int64)
            for first, octets, offsets in text_slices(batch["text"]):
                table[first:first + len(offsets) - 1] = _measures(octets, offsets)
            yield {"id": batch["id"]} | dict(zip(names, table.T))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, work, f"id long, {MEASURES}").withColumnRenamed("id", id_col)


def _measures(octets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words = find_words(octets, offsets)
    lines = find_spans(octets, offsets, octets != 10)
    inside = np.zeros(len(octets) + 1, dtype=np.int64)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside)[:-1].astype(bool)
    sums = [np.concatenate([[0], np.cumsum(kind)]) for kind in
            (inside & ~_CONTINUES[octets], _SYMBOL[octets], _CAPITAL[octets])]
    chars, symbols, capitals = (total[offsets[1:]] - total[offsets[:-1]] for total in sums)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    factors = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
    windows = np.zeros(max(len(words.hashes) - WINDOW + 1, 0), dtype=np.uint64)
    for j in range(WINDOW):
        windows += words.hashes[j:j + len(windows)] * factors[j]
    out = np.zeros((len(offsets) - 1, 8), dtype=np.int64)
    for row in range(len(offsets) - 1):
        a, b = words.bounds[row], words.bounds[row + 1]
        own = lines.hashes[lines.bounds[row]:lines.bounds[row + 1]][filled[lines.bounds[row]:lines.bounds[row + 1]]]
        out[row] = (b - a, chars[row], symbols[row], len(own) - len(np.unique(own)),
                    _repeated(windows[a:b - WINDOW + 1]) if b - a > WINDOW else 0, len(own), capitals[row],
                    len(np.unique(words.hashes[a:b])))
    return out


def _repeated(windows: np.ndarray) -> int:
    """Words covered by windows that occur twice or more."""
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    gaps = np.minimum(np.diff(starts), WINDOW)
    return int(gaps.sum()) + WINDOW


def fit_votes(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Posterior probability of being good for each vote pattern (patterns x rules, -1/0/1).

    Texts are good, or poor in the way that one of the rules is made for; each rule has an
    accuracy on every kind, estimated among its votes (abstentions say nothing). At first
    each vote against a text leaves a quarter of its chance to be good. A rule that mostly
    fires together with others so loses its say where it stands alone, while one that finds a
    kind of its own keeps it.
    """
    for_it, against = (patterns > 0).astype(float), (patterns < 0).astype(float)
    extra, trust = PSEUDO * counts.sum() + 1e-9, TRUST * counts.sum()
    votes = against.sum(axis=1, keepdims=True)
    good = 0.25 ** votes
    kinds = np.hstack([good, (1 - good) * against / np.maximum(votes, 1)])
    own = np.arange(patterns.shape[1])
    for _ in range(EM_STEPS):
        weight = kinds * counts[:, None]
        right, cast = weight.T @ for_it + extra, weight.T @ (for_it + against) + 2 * extra
        right[0] += trust
        cast[0] += trust
        yes = right / cast
        yes[own + 1, own] = np.minimum(yes[own + 1, own], 0.5)
        odds = np.log(weight.sum(axis=0) + extra) + for_it @ np.log(yes.T) + against @ np.log1p(-yes.T)
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return kinds[:, 0]


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, ``quality`` (posterior) and ``good`` (at least ``KEEP_FROM``) of every text.

    The measures of all texts are written once; only the counts of vote patterns, at most
    three to the number of rules, come to the driver.
    """
    measured = checkpoint_stage(measure_texts(docs, id_col, text_col), "text-measures")
    votes = _votes()
    pattern = F.array(*[votes[rule].cast("int") for rule in RULES])
    seen = measured.groupBy(pattern.alias("votes")).agg(F.count("*").alias("texts")).collect()
    if not seen:
        return measured.withColumn("quality", F.lit(0.0)).withColumn("good", F.lit(False))
    posterior = fit_votes(np.array([r["votes"] for r in seen]), np.array([r["texts"] for r in seen], dtype=float))
    table = docs.sparkSession.createDataFrame([(r["votes"], float(p)) for r, p in zip(seen, posterior)],
                                              "votes array<int>, quality double")
    return (measured.withColumn("votes", pattern).join(F.broadcast(table), "votes", "left").drop("votes")
            .withColumn("good", F.col("quality") >= KEEP_FROM))
