"""Exact duplicate removal with a heavy-hitter split.

A frequent-items sketch of the Misra-Gries family finds the digests that may be very
common. Their exact counts and winners are aggregated map-side and broadcast (at most
``HEAVY`` rows), so copies of a viral text never meet in one task. All other digests are
rare by the sketch's guarantee and go through an ordinary shuffle. Everything runs as
built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.stages import checkpoint_stage

#: Digests broadcast at most, and digests the sketch tracks. A digest that makes up more than
#: about 1/HEAVY of all rows is always among those broadcast.
HEAVY, TRACKED = 1000, 8192
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """Text with only A-Z turned into a-z; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the copy of its text that stays.

    Texts are equal when identical after folding A-Z; NULL counts as empty. The largest
    id stays. Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``digest``
    (SHA-256 in lowercase hex). Rows repeated with the same id are all marked as kept.
    Other columns of ``docs`` are not read.
    """
    digests = checkpoint_stage(docs.select(F.col(id_col).alias("doc"),
                                           F.unhex(F.sha2(folded(F.col(text_col)), 256)).alias("digest")), "digests")
    key = F.hex("digest")
    heavy = (digests.agg(F.expr(f"approx_top_k(hex(digest), {HEAVY}, {TRACKED})").alias("top"))
             .select(F.explode("top.item").alias("item")).select(F.unhex("item").alias("digest")))
    winners = checkpoint_stage(digests.join(F.broadcast(heavy), "digest", "left_semi")
                               .groupBy("digest").agg(F.max("doc").alias("keep_id"), F.count("*").alias("group_size"))
                               .where("group_size > 1"), "frequent-digests")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    rare = (marked.where("group_size is null").select("doc", "digest")
            .withColumn("keep_id", F.max("doc").over(same)).withColumn("group_size", F.count("*").over(same)))
    columns = [F.col("doc").alias(id_col), "keep_id", "group_size", F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
               F.lower(key).alias("digest")]
    return marked.where("group_size is not null").select(*columns).unionByName(rare.select(*columns))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without those whose text a row of larger id repeats."""
    extra = copy_groups(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(extra, id_col, "left_anti").select(docs.columns)
