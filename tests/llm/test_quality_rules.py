"""Measures against a plain Python count, and what the votes decide."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tarmac.llm.quality_rules import fit_votes, judge_texts, measure_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b c d e f g h", "x " * 40, "é 漢 #*$\n\n é 漢 #*$"]
    for _ in range(150):
        lines = [" ".join(rng.choices(["é", "b", "c#", "漢&"], k=rng.randint(0, 12))) for _ in range(4)]
        texts.append("\n".join(rng.choices(lines, k=rng.randint(1, 9))))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:6] for r in measure_texts(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_one_strong_vote_against_a_text_can_decide():
    patterns = np.array([[1, 1, 1], [1, -1, 1], [-1, 1, -1], [0, 0, 0]])
    good = fit_votes(patterns, np.array([900.0, 50.0, 40.0, 10.0]))
    assert good[0] > 0.9 and good[3] > 0.5 and good[1] < 0.5 and good[2] < 0.5


def test_a_rule_that_only_echoes_others_cannot_decide_alone():
    # The last rule fires with two others on poor texts, and now and then by itself.
    patterns = np.array([[1, 1, 1, 1], [1, -1, -1, -1], [1, 1, 1, -1], [-1, 1, 1, 1]])
    good = fit_votes(patterns, np.array([9000.0, 500.0, 10.0, 400.0]))
    assert good[0] > 0.9 and good[2] > 0.5 and good[1] < 0.1 and good[3] < 0.5


def test_a_good_text_with_one_weak_vote_against_it_stays(spark):
    # Texts are made up for the test: junk repeats lines and with them words, one good text only a short line.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    line = lambda n: " ".join(word() for _ in range(n))
    clean = ["\n".join(line(30) for _ in range(3)) for _ in range(190)]
    junk = ["\n".join([line(9)] * 20) for _ in range(9)]
    texts = clean + junk + ["\n".join([line(60), "yes", "yes", "yes"])]
    good = {r.doc_id: r.good for r in judge_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(good[i] for i in range(190)) and not any(good[i] for i in range(190, 199)) and good[199]


def test_clean_texts_stay_and_junk_goes(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    clean = [" ".join(word() for _ in range(80)) for _ in range(95)]
    junk = ["*** ### " * 40, "&&& " + " ".join(word() + "***" for _ in range(60))] * 3
    docs = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")
    good = {r.doc_id: r.good for r in judge_texts(docs).collect()}
    assert all(good[i] for i in range(95)) and not any(good[i] for i in range(95, 101))
    assert judge_texts(docs.limit(0)).count() == 0
