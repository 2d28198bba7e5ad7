"""Fitted operators: held-out accuracy, targets that must be met, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import queries
from tarmac.llm.cross_entropy import BITS, cross_entropy_difference, log_chances
from tarmac.llm.language_id import codewords, decode, fit_languages, identify_languages, keep_identified, LanguageModel
from tarmac.llm.mixing import calibrate, fit_rates, mix_documents, mixing_rates


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = queries.document_languages(spark, data_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_a_wrong_bit_is_corrected():
    codes = codewords(4)
    model = LanguageModel(list("abcd"), codes, np.zeros((1, 7), np.float32), np.full(7, 1 / 7))
    evidence = codes * 6.0
    evidence[:, 2] *= -1
    best, score = decode(model, evidence)
    assert best.tolist() == [0, 1, 2, 3] and (score > 0.9).all()
    many = codewords(40)
    assert len({tuple(c) for c in many}) == 40


def test_texts_without_letters_or_models_without_languages(spark):
    docs = spark.createDataFrame([(1, None, None, 0.5), (2, "", "en", 1.0), (3, "12 ?!", "en", 1.0), (4, "the cat", "en", 1.0),
                                  (5, "die Katze", "de", 1.0)], "doc_id long, text string, lang string, score double")
    model = fit_languages(docs)
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de"}
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5]
    nothing = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_rates_meet_the_target_mix(spark):
    rows = [(i, 100 + i % 7, [0.9, 0.1] if i % 3 else [0.2, 0.8]) for i in range(300)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    fitted = fit_rates(members, ["a", "b"], {"a": 3, "b": 1}).collect()
    totals = sum(r.rate * r.n_tokens * np.array(r.posterior) for r in fitted)
    assert all(r.rate >= 0 for r in fitted) and abs(totals[0] / totals.sum() - 0.75) < 0.01


def test_the_mix_by_held_out_true_labels_is_near_the_target(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels, held_out = queries.domain_labels(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rates = mixing_rates(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where(~held_out), queries.TARGET_MIX)
    used = dict(rates.join(labels.where(held_out), "doc_id").groupBy("domain").agg(F.sum(F.col("rate") * F.col("n_tokens"))).collect())
    assert all(abs(used[d] / sum(used.values()) - share) < 0.02 for d, share in queries.TARGET_MIX.items())


def test_overconfident_scores_are_calibrated():
    rng = np.random.default_rng(1)
    odds = rng.normal(0, 1, 20_000)
    truth = (rng.random(20_000) > 1 / (1 + np.exp(-odds))).astype(int)
    slope, shift = calibrate(np.stack([5 * odds + 3, np.zeros(20_000)], axis=1), truth)
    assert abs(slope - 0.2) < 0.01 and abs(3 * slope + shift[0] - shift[1]) < 0.05


def test_a_target_out_of_reach_is_reported_and_unwanted_domains_alone_change_nothing(spark):
    members = spark.createDataFrame([(i, 10, [0.6, 0.4]) for i in range(20)], "doc_id long, n_tokens long, posterior array<double>")
    with pytest.warns(UserWarning, match="closest"):
        fit_rates(members, ["a", "b"], {"a": 0.9, "b": 0.1})
    assert {r.rate for r in fit_rates(members, ["a", "b"], {"c": 1.0}).collect()} == {1.0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mixing_rates(docs, spark.createDataFrame([], "doc_id long, domain string"), {"good": 1.0}).collect() == []
    assert identify_languages(docs, fit_languages(docs)).collect() == []


def test_mixing_keeps_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 0.1) for i, t in enumerate([None, "", "a b c", "a b d"])],
                                 "doc_id long, text string, rate double")
    labels = spark.createDataFrame([(2, "good"), (9, "good"), (3, None)], "doc_id long, domain string")
    assert {r.rate for r in mixing_rates(docs, labels, {"good": 1.0}).collect()} == {1.0}
    kept = mix_documents(docs, labels, {"good": 1.0})
    assert kept.columns == docs.columns and kept.count() == 4
    assert mix_documents(docs, labels.limit(0), {"good": 1.0}).count() == 4


def test_a_scarce_domain_leaves_the_whole_domain_alone(spark):
    # Texts and labels are made up for the test.
    rows = [(i, f"the cat sat on mat {i}", "good") for i in range(400)] + [(400, "vile slur hate spew", "toxic")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    kept = mix_documents(docs, docs.select("doc_id", "domain"), {"good": 0.96, "poor": 0.03, "toxic": 0.01}, whole="good")
    assert kept.where("domain = 'good'").count() == 400


def test_toxic_documents_go_and_good_ones_stay(spark):
    # Texts and labels are made up for the test.
    rows = [(i, f"vile slur hate spew {i}" if i % 40 == 0 else f"the cat sat on mat {i}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.expr("if(doc_id % 40 = 0, 'toxic', 'good')").alias("domain"))
    kept = mix_documents(docs, labels, queries.TARGET_MIX, whole="good")
    assert {r.doc_id for r in kept.collect()} == {i for i in range(800) if i % 40}


def test_chances_sum_to_one_and_targets_score_lower(spark):
    counts, signs = np.random.default_rng(0).integers(0, 5, (6 ** 3, 2)).tolist(), [ord(c) for c in " abжи中"]
    grams = [a << 2 * BITS | b << BITS | c for a in signs for b in signs for c in signs]
    table = spark.createDataFrame([(g, *n) for g, n in zip(grams, counts)], "gram long, target long, background long")
    chances = np.array([r[1:3] for r in sorted(log_chances(table).collect(), key=lambda r: grams.index(r.gram))])
    assert np.allclose(np.exp(chances).reshape(-1, 6, 2).sum(axis=1), 1)
    texts = ["the cat sat on the mat"] * 5 + ["zzz qqq xxx"] * 5 + [None, ""]
    docs = spark.createDataFrame([(i, t, i < 5) for i, t in enumerate(texts)], "doc_id long, text string, score boolean")
    score = {r.doc_id: r.score for r in cross_entropy_difference(docs, docs.where("score")).collect()}
    assert max(score[i] for i in range(5)) < 0 < min(score[i] for i in range(5, 10)) and score[10] == score[11] == 0
    assert {r.score for r in cross_entropy_difference(docs, docs.limit(0)).collect()} == {0.0}


@pytest.mark.parametrize("frequent", [0, 7, 1 << 19])
def test_scores_equal_a_direct_count_whatever_is_sent_to_the_tasks(spark, monkeypatch, frequent):
    import tarmac.llm.cross_entropy as scoring
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    texts = ["the cat sat on the mat", "a dog sat", "", None, "the the the", "жаба и cat", "a dog sat", "x"]
    grams = [[("  " + t)[i:i + 3] for i in range(len(t))] for t in (t or "" for t in texts)]
    signs = len({g[2] for text in grams for g in text})

    def loss(text, rows):
        def chance(gram):
            seen = [g for r in rows for g in grams[r]]
            value = 1 / signs
            for width in (1, 2, 3):
                context = sum(g[3 - width:2] == gram[3 - width:2] for g in seen)
                same = sum(g[3 - width:] == gram[3 - width:] for g in seen)
                value = (same + scoring.SMOOTHING * value) / (context + scoring.SMOOTHING)
            return value
        return -sum(np.log(chance(g)) for g in text) / max(len(text), 1)

    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row long").repartition(3)
    got = {r.doc_id: (r.n_tokens, r.score) for r in cross_entropy_difference(docs, docs.where("doc_id in (0, 4)")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(grams):
        assert got[i][0] == len(text) and abs(got[i][1] - (loss(text, [0, 4]) - loss(text, range(len(texts))))) < 1e-5
    assert cross_entropy_difference(docs.limit(0), docs).collect() == []


def test_texts_in_any_script_are_told_apart(spark):
    texts = ["кот спит дома"] * 5 + ["лев ушёл туда"] * 5 + ["猫在家里睡觉"] * 5 + ["狗去外面跑步"] * 5
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in cross_entropy_difference(docs, docs.where("doc_id % 10 < 5")).collect()}
    assert rows[0].score < 0 < rows[5].score and rows[10].score < 0 < rows[15].score
    assert rows[0].n_tokens == 13 and rows[10].n_tokens == 6
