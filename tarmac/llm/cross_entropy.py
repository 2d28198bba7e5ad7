"""Language-model scoring by cross-entropy difference.

Two character trigram models share one vocabulary, order and smoothing: one is counted over
the texts of a target, the other over all texts. A document's score is the mean over its
characters of target loss minus background loss, so lower means closer to the target.

Characters are whole Unicode code points, and the models are a table with one row per
distinct trigram, which grows with the corpus and stays on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches
from tarmac.llm.wordhash import text_slices
from tarmac.sources.stages import checkpoint_stage

#: Bits per character (three fit a long) and the weight of the next shorter context.
BITS, SMOOTHING = 21, 8.0
#: Trigrams whose chances are sent to every task (16 bytes each).
FREQUENT = 1 << 19
MODELS = ("target", "background")

_LEAD = np.array([0, 0x7F, 0x1F, 0x0F, 0x07], dtype=np.int64)


def char_grams(octets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each character the trigram that ends there, and the bounds of the rows; rows begin after spaces."""
    begins = np.append((octets & 0xC0) != 0x80, True)
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    widths = np.minimum(np.diff(starts), 4)
    starts = starts[:-1]
    signs = octets[starts] & _LEAD[widths]
    for further in range(1, 4):
        longer = np.flatnonzero(widths > further)
        signs[longer] = signs[longer] << 6 | octets[starts[longer] + further] & 0x3F
    bounds = np.searchsorted(starts, offsets)
    position = np.arange(len(signs)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = signs.copy()
    for back in (1, 2):
        earlier = np.full_like(signs, ord(" "))
        earlier[back:] = signs[:-back]
        grams |= np.where(position >= back, earlier, ord(" ")) << (BITS * back)
    return grams, bounds


def count_grams(rows: DataFrame) -> DataFrame:
    """``gram`` and how often it occurs in all ``text`` and in that of ``chosen`` rows, added up before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            chosen = batch["chosen"].to_numpy(zero_copy_only=False).astype(np.int64)
            for first, octets, offsets in text_slices(batch["text"]):
                grams, bounds = char_grams(octets, offsets)
                distinct, at = np.unique(grams, return_inverse=True)
                target = np.bincount(at, np.repeat(chosen[first:first + len(bounds) - 1], np.diff(bounds)), len(distinct))
                yield {"gram": distinct, "target": target.astype(np.int64), "background": np.bincount(at, minlength=len(distinct))}

    return (map_batches(rows, count, "gram long, target long, background long")
            .groupBy("gram").agg(*(F.sum(m).alias(m) for m in MODELS)))


def log_chances(counts: DataFrame) -> DataFrame:
    """Log probability of each trigram's last character per model, smoothed with ever shorter contexts, and its count ``n``.

    ``counts`` has one row per trigram of the shared vocabulary, with its count in each model.
    """
    def add_up(table: DataFrame, key: Column, name: str, prefix: str) -> DataFrame:
        return table.groupBy(key.alias(name)).agg(*(F.sum(m).alias(prefix + m) for m in MODELS))

    def last(characters: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit((1 << BITS * characters) - 1))

    pairs = add_up(counts, last(2), "gram", "")
    singles = add_up(pairs, last(1), "last", "single_")
    signs, *sizes = singles.agg(F.count("*"), *(F.sum("single_" + m) for m in MODELS)).first()
    sizes = dict(zip(MODELS, sizes))

    def smooth(count: Column, shorter: Column, total: Column) -> Column:
        return (count + SMOOTHING * shorter) / (total + SMOOTHING)

    pairs = (pairs.withColumn("last", last(1)).withColumn("context", F.shiftright("gram", BITS))
             .join(singles, "last").join(add_up(pairs, F.shiftright("gram", BITS), "context", "context_"), "context"))
    pairs = pairs.select(F.col("gram").alias("pair"), *(
        smooth(F.col(m), smooth(F.col("single_" + m), F.lit(1 / max(signs, 1)), F.lit(sizes[m] or 0)),
               F.col("context_" + m)).alias("pair_" + m) for m in MODELS))
    rows = (counts.withColumn("pair", last(2)).withColumn("context", F.shiftright("gram", BITS))
            .join(pairs, "pair").join(add_up(counts, F.shiftright("gram", BITS), "context", "context_"), "context"))
    return rows.select("gram", *(F.log(smooth(F.col(m), F.col("pair_" + m), F.col("context_" + m))).cast("float").alias(m)
                                 for m in MODELS), F.col("background").alias("n"))


def frequent_grams(models: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ``FREQUENT`` most common trigrams in order, and their log chances in both models."""
    top = models.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram", *MODELS).toArrow()
    grams = top["gram"].to_numpy()
    order = np.argsort(grams)
    return grams[order], np.array([top[m].to_numpy()[order] for m in MODELS], dtype=np.float32)


def known_losses(rows: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per row of ``rows`` one row with its trigrams and the sum of the log chances of frequent ones.

    Its other trigrams follow, each in a row with its ``gram`` and count ``n`` in that text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def work(batches: Iterator[pa.RecordBatch]):
        known, chances = shared.value
        for batch in batches:
            for first, octets, offsets in text_slices(batch["text"]):
                grams, bounds = char_grams(octets, offsets)
                n, text = len(bounds) - 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                distinct, at = np.unique(grams, return_inverse=True)
                place = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
                found = known[place] == distinct if len(known) else np.zeros(len(distinct), dtype=bool)
                sums = [np.bincount(text, np.where(found, c[place] if len(known) else 0, 0)[at], n) for c in chances]
                own = slice(first, first + n)
                ids = {"row": batch["row"][own], "id": batch["id"][own]}
                yield ids | {"gram": pa.nulls(n, pa.int64()), "n": np.diff(bounds)} | dict(zip(MODELS, sums))
                rare = np.flatnonzero(~found[at])
                if len(rare):
                    pairs, times = np.unique(text[rare] * len(distinct) + at[rare], return_counts=True)
                    text, which = pa.array(pairs // len(distinct)), pairs % len(distinct)
                    nothing = np.zeros(len(pairs))
                    yield {name: c.take(text) for name, c in ids.items()} | {"gram": distinct[which], "n": times} | dict.fromkeys(MODELS, nothing)

    return map_batches(rows, work, "row long, id long, gram long, n long, target double, background double")


def cross_entropy_difference(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score texts by how much better a model of the target texts predicts them than one of all texts.

    ``targets`` holds the ``id_col`` of the target texts. Returns for each row of ``docs``
    ``id_col``, ``n_tokens`` (characters), ``target_loss``, ``background_loss`` and ``score``,
    their difference, in nats per token. NULL and empty texts have no tokens and a score of 0; so
    has every text when there is no target text.

    The chances of the most common trigrams go to every task, which adds them up where the text
    lies. Only rare trigrams become rows and are joined with the rest of the model.
    """
    text = F.col(text_col).alias("text")
    chosen = targets.select(id_col).distinct().withColumn("chosen", F.lit(True))
    # Always by a shuffle, so that the job behaves alike however many targets there are.
    rows = docs.select(id_col, text).join(chosen.hint("merge"), id_col, "left").select(
        F.coalesce("chosen", F.lit(False)).alias("chosen"), "text")
    counts = checkpoint_stage(count_grams(rows), "gram-counts")
    if not counts.agg(F.sum("target")).first()[0]:
        counts = counts.withColumn("target", F.col("background"))
    models = checkpoint_stage(log_chances(counts), "gram-chances")

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), text)
    told = checkpoint_stage(known_losses(rows, frequent_grams(models)), "known-losses")
    rare = told.where("gram IS NOT NULL").select("row", "id", "gram", F.col("n").alias("times")).join(models, "gram")
    rare = rare.select("row", "id", F.lit(0).cast("long").alias("n"), *[(F.col("times") * F.col(m)).alias(m) for m in MODELS])
    losses = [F.coalesce(-F.sum(m) / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0)).alias(m + "_loss") for m in MODELS]
    return (told.where("gram IS NULL").drop("gram").unionByName(rare).groupBy("row", "id")
            .agg(F.sum("n").alias("n_tokens"), *losses)
            .select(F.col("id").alias(id_col), "n_tokens", "target_loss", "background_loss",
                    (F.col("target_loss") - F.col("background_loss")).alias("score")))
