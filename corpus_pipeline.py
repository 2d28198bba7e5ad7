"""Prepare the documents table for language-model training, stage by stage.

Documents without a determinable language go, then exact copies, then all but one of each
group of near copies. The rest is drawn to the target domain mix and encoded as byte-level
BPE ids. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_bpe, exact_dedup, jaccard_join, language_id, mixing, queries
from tarmac.sources.readers import scan_parquet, table_path
from tarmac.sources.stages import checkpoint_stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_identified(docs, language_id.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_similar(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs, queries.domain_labels(spark, sf_dir), queries.TARGET_MIX, whole="good")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids in place of texts, with ``n_tokens`` and whether the ids decode to the very text."""
    ids = byte_bpe.encode_texts(docs, check=True)
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix_domains),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one is written and read again before the next."""
    docs = scan_parquet(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = checkpoint_stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
