"""How document filters interact: what each removes alone, after others, and in every order.

Each filter stores one table of the ids that fail it. What survives a set of filters is the
documents left after anti-joins with their tables, so every order of filters is told from the
survivors of the sets that it passes through, and no document is judged twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.stages import checkpoint_stage

SPACE = r"\x20\x09-\x0D"
COUNTS = ("kept", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that look at one text only (NULL counts as empty)."""
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": n_words < 50, "B": 100 * n_distinct < 65 * n_words, "C": 100 * capitals > 5 * F.char_length(text),
            "D": text.rlike(r"[#$%&*|]")}


def failing_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, DataFrame]:
    """One stored table of failing ids per filter: the conditions of :func:`text_failures`, and copies (``E``).

    A document fails as a copy if a smaller id has the same text. The first id of every text is
    found by a group-by that is added up before its shuffle, and all other ids fail.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rules = text_failures(text)
    judged = checkpoint_stage(docs.select(F.col(id_col).alias("id"), *[c.alias(name) for name, c in rules.items()],
                                          F.unhex(F.sha2(text, 256)).alias("digest")), "judged-texts")
    failing = {name: judged.where(name).select("id") for name in rules}
    first = judged.groupBy("digest").agg(F.min("id").alias("id"))
    failing["E"] = judged.select("id").join(first, "id", "left_anti")
    return {name: checkpoint_stage(ids, f"failing-{name}") for name, ids in failing.items()}


def survivor_counts(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``part``, ``filters`` (bit i: the i-th filter) and what is left after them, for every set of filters.

    ``docs`` has ``id``, ``part`` and 0/1 columns ``good`` and ``toxic``.
    """
    def count(rows: DataFrame, filters: int) -> DataFrame:
        return rows.groupBy("part").agg(F.count("*").alias("kept"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")) \
            .withColumn("filters", F.lit(filters))

    names = list(failing)
    sets = []
    for filters in range(1 << len(names)):
        left = docs
        for i, name in enumerate(names):
            if filters >> i & 1:
                left = left.join(failing[name], "id", "left_anti")
        sets.append(count(left, filters))
    return reduce(DataFrame.unionByName, sets)


def filter_orders(names: Sequence[str]) -> list[tuple[str, int, str, int, int]]:
    """Every order of the filters, step by step: order, step, filter, and the sets before and after it."""
    rows = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | 1 << names.index(name)
            rows.append(("".join(order), step, name, before, after))
            before = after
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """What every filter does at every step of all orders, per value of the column ``part``.

    Returns ``part``, ``filter_order``, ``step`` and the counts ``kept`` after the step, ``removed``
    by it, ``redundant`` (fails it, but was removed before), ``unique_fails`` (fails it alone),
    ``good_lost`` and ``toxic_lost`` (removed here with quality 1 or toxic 1), and ``shapley``
    (removed by this filter, summed over all orders). Zeros are included.

    Rows with one id are judged together: what one of them fails, all fail. A row without an id
    is in no table of failing ids and survives everything. Of several labels of a document the
    largest count. An empty table has no parts and gives no rows.
    """
    spark = docs.sparkSession
    failing = failing_ids(docs, id_col, text_col)
    names = list(failing)
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(*[
        F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = docs.select(F.col(id_col).alias("id"), F.col(part).alias("part")).join(marks, "id", "left") \
        .na.fill(0, ["good", "toxic"])
    # Documents that fail nothing survive every set of filters, so only the others are joined.
    suspects = reduce(DataFrame.unionByName, failing.values()).distinct()
    rows = checkpoint_stage(rows.join(suspects.withColumn("fails", F.lit(True)), "id", "left"), "audited-ids")
    clean = rows.where("fails IS NULL").groupBy("part").agg(
        F.count("*").alias("kept"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    left = survivor_counts(rows.where("fails"), failing)
    everywhere = clean.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("filters"))
    nothing = rows.select("part").distinct().select(
        "part", *[F.lit(0).cast("long").alias(c) for c in COUNTS], F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("filters"))
    sums = left.unionByName(everywhere).unionByName(nothing).groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in COUNTS])
    sums = checkpoint_stage(sums, "filter-survivors")

    orders = spark.createDataFrame(filter_orders(names), "filter_order string, step int, name string, before int, after int")
    before = sums.select("part", F.col("filters").alias("before"), *[F.col(c).alias(f"{c}_before") for c in COUNTS])
    after = sums.withColumnRenamed("filters", "after")
    everyone = (1 << len(names)) - 1
    effects = (spark.createDataFrame([(name, b, b | 1 << i) for i, name in enumerate(names) for b in range(everyone + 1) if not b >> i & 1],
                                     "name string, before int, after int")
               .join(before, "before").join(after, ["part", "after"])
               .select("part", "name", "before", "kept", (F.col("kept_before") - F.col("kept")).alias("removed"),
                       (F.col("good_before") - F.col("good")).alias("good_lost"),
                       (F.col("toxic_before") - F.col("toxic")).alias("toxic_lost")))
    last = F.col("before") == F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(everyone & ~(1 << i)))])[F.col("name")]
    steps = F.broadcast(orders).join(effects, ["name", "before"])
    whole = steps.groupBy("part", "name").agg(
        F.max(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(last, F.col("removed"))).alias("unique_fails"), F.sum("removed").alias("shapley"))
    return steps.join(whole, ["part", "name"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", "shapley")
