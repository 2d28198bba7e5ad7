"""Toxicity scores on held-out rows. All words and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm.toxicity import fit_classifier, fit_toxicity, score_toxicity

DOCS, LABELS = "doc_id long, text string, toxic int", "doc_id long, toxic int"
INSULTS = ["blorgh", "snarf", "Gribbel", "zwuck"]


def corpus(n, seed=1):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "ne", "ru", "sa") for b in ("na", "ri", "to", "ve", "ku")]
    docs, labels = [], []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(5, 60)), rng.random() < 0.15
        if toxic:
            text[rng.randrange(len(text)):0] = rng.sample(INSULTS, 2)
        docs.append((i, " ".join(text), 5))
        labels.append((i, int(toxic)))
    return docs, labels


def test_finds_held_out_toxic_texts_from_few_confirmed_ones(spark):
    docs, labels = corpus(1500)
    known = [row for row in labels if row[0] % 3 == 0] + [(3, None), (10 ** 6, 1)]
    docs += [(5000, None, 1), (5001, "", 1), (5002, "… 12", 1), (5003, "lona " * 100_000 + "snarf blorgh", 1), (5004, "lona " * 100_000, 1)]
    table = spark.createDataFrame(docs, DOCS).repartition(4)
    scores = dict(map(tuple, score_toxicity(table, fit_toxicity(table, spark.createDataFrame(known, LABELS))).collect()))
    wrong = [i for i, toxic in labels if i % 3 and (scores[i] >= 0.5) != bool(toxic)]
    assert len(scores) == len(docs) and len(wrong) <= 5
    assert max(scores[i] for i in (5000, 5001, 5002, 5004)) < 0.3 and scores[5003] > 0.5
    assert all(0 <= s <= 1 for s in scores.values())


def test_the_corrected_risk_recovers_the_share_of_toxic_texts():
    rng = np.random.default_rng(5)
    toxic = (rng.random((6000, 2)) < [0.8, 0.5]).astype(float)
    every = (rng.random((40_000, 2)) < [0.1, 0.5]).astype(float)
    every[:8000, 0] = rng.random(8000) < 0.8
    weights, constant = fit_classifier(toxic, every, 0.2, 0)
    chance = 1 / (1 + np.exp(-(every @ weights + constant)))
    assert abs(chance.mean() - 0.2) < 0.05 and abs(weights[1]) < 0.5
    assert chance[every[:, 0] == 1].min() > 0.5 > chance[every[:, 0] == 0].max()


def test_without_confirmed_texts_or_documents_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a snarf", 0), (2, None, 0)], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert all(r.score < 0.01 for r in score_toxicity(docs, fit_toxicity(docs, none)).collect())
    model = fit_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], LABELS))
    assert score_toxicity(docs, model).where(F.col("score") > 0.01).count() == 0
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_one_confirmed_text_is_enough_to_run(spark):
    docs = spark.createDataFrame([(1, "a snarf", 0), (2, "b", 0)], DOCS)
    assert score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame([(1, 1), (2, 0)], LABELS))).count() == 2
