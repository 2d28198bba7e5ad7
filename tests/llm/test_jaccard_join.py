"""The Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tarmac.llm.jaccard_join import _links, _profiler, keep_one_of_similar, similar_components
from tarmac.llm.members import split_by_listing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_sets(texts, width):
    fold = {i: i + 32 for i in range(65, 91)}
    out = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").translate(fold))
        out[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return out


def brute(texts, width, percent):
    sets = word_sets(texts, width)
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in keys}


def made_up_texts(seed):
    """Random words with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(30))
    texts = {}
    for _ in range(12):
        base = [word() for _ in range(rng.choice([2, 5, 12, 60, 150]))]
        for _ in range(rng.randint(1, 14)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                words[rng.randrange(len(words))] = word()
            text = " ".join(words)
            texts[len(texts) * 3 + 1] = rng.choice([text, text.upper(), text + "\n", text + " " + passage])
    texts |= {0: None, 2: "", 3: " \t\n", 5: "one", 6: "ONE", 8: "one two three", 9: passage, 11: "x " * 400}
    return texts


def test_components_equal_brute_force(spark):
    for seed in range(3):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
        for width, percent in ((4, 85), (5, 80)):
            got = {r[0]: (r[1], r[2]) for r in similar_components(docs, width, percent).collect()}
            assert got == brute(texts, width, percent)


def test_large_group_is_cut_into_parts(spark, monkeypatch):
    import tarmac.llm.jaccard_join as join
    monkeypatch.setattr(join, "PART_WEIGHT", 1 << 9)
    monkeypatch.setattr(join, "MOST_TEXTS", 4)
    texts = made_up_texts(7)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in similar_components(docs, 4, 85).collect()}
    assert got == brute(texts, 4, 85)


def test_keeps_one_row_of_each_group_and_all_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "A b c d e f", 8), (3, None, None), (4, "", 1)],
                                 "doc_id long, text string, component_id int")
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_components(docs).collect() == []


def test_unrelated_texts_part_before_their_full_sets_are_compared():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(rng.randint(60, 200))) for _ in range(80)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(80)), "text": texts})
    found = next(_profiler(5)(iter([batch])))
    fragments = [np.frombuffer(x, "<u4") for x in found["fragment"]]
    assert _links(found["doc"].to_pylist(), found["n"], fragments, 80)["src"] == []


def test_listed_rows_are_told_apart(spark):
    rows = spark.createDataFrame([(i * 10**12 - 5, i) for i in range(300)] + [(None, -1)], "id long, x int")
    listed = rows.where("x % 50 = 0").select("id")
    maybe, rest = (part.collect() for part in split_by_listing(rows, "id", listed))
    assert sorted(r["x"] for r in maybe + rest) == list(range(-1, 300))
    assert {0, 50, 100, 150, 200, 250} <= {r["x"] for r in maybe} and len(maybe) < 20
