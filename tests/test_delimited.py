"""CSV records with quotes, line breaks and missing fields."""

from __future__ import annotations

import os
import tempfile

from tarmac.sources.delimited import import_csv, scan_csv, split_broken


def test_quoted_and_broken_records(spark):
    # The text is made up for the test, broken records included.
    lines = ["a,b,c", "1,x,y", '2,"comma, ""quoted""","two\nlines"', '3,"",', " 4 ,nan,\\", "5,short", '6,"too, many",z,more', "7,ü,$"]
    path = os.path.join(tempfile.mkdtemp(prefix="tarmac-test-csv-"), "records.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")
    good, bad = split_broken(scan_csv(spark, path, ["a", "b", "c"]).cache())
    assert sorted(map(tuple, good.collect()), key=str) == [(" 4 ", "nan", "\\"), ("1", "x", "y"), ("2", 'comma, "quoted"', "two\nlines"),
                                                  ("3", "", None), ("7", "ü", "$")]
    assert sorted(r[0] for r in bad.collect()) == sorted(
        r.broken_record for r in import_csv(spark, path, ["a", "b", "c"], "records").where("broken_record IS NOT NULL").collect())
    assert sorted(r[0] for r in bad.collect()) == ["5,short", '6,"too, many",z,more']
