"""The filter audit against applying all orders of filters one by one."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from tarmac.llm.filter_audit import audit_filters

DOCS, LABELS = "doc_id long, text string, source string, id string, kept int", "doc_id long, quality int, toxic int"


def brute_force(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = {}
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {name for name, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < i}.items() if bad}
    out, total = {}, defaultdict(int)
    for part in {d[2] for d in docs}:
        ids = [d[0] for d in docs if d[2] == part]
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                total[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in ids) - len(gone), sum(fails[i] == {name} for i in ids),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone)]
    return sorted((*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items())


def test_equals_applying_every_order(spark):
    plain = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(9)]
    texts = [*plain, plain[0], plain[0] + " #", "Short", None, "", " \x0b  ", "same " * 80, plain[1].upper(), plain[2] + " A|B",
             plain[3], "É" * 70, "a " * 30_000, "\x1c".join(plain[:2])]
    docs = [(i * 3 % 67, text, ["", "web", "book"][i % 3], "x", 7) for i, text in enumerate(texts)]
    docs.append((500, plain[8], "copies only", "x", 7))
    labels = [(d[0], n % 2, n % 3 == 0) for n, d in enumerate(docs) if n % 4] + [(9999, 1, 1)]
    labels = [(i, q, int(t)) for i, q, t in labels]
    got = audit_filters(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, labels)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(1, "a #", "s", "", 0), (1, "a", "s", "", 0), (None, "b", "s", "", 0)], DOCS)
    rows = {r.filter_order + str(r.step): r for r in audit_filters(docs, labels).collect()}
    assert len(rows) == 600 and rows["DABCE1"].removed == 2 and rows["ABCDE5"].kept == 1
    assert audit_filters(docs.limit(0), labels).collect() == []
