"""Corpus jobs over the text tables: each applies one operator to its whole table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``, ``pages``,
``labels`` and ``conversations`` as Parquet, and returns one row per input row with
counts and digests that make results easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (byte_bpe, chat_format, cross_entropy, exact_dedup, filter_audit, hard_negatives, jaccard_join,
                        language_id, mixing, page_text, piece_counts, quality_rules, toxicity)
from tarmac.sources.readers import scan_parquet, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name))


#: DuckDB counterpart of ``exact_copies``.
EXACT_COPIES_SQL = """
WITH folded AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM folded WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_dedup.copy_groups(_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return jaccard_join.similar_components(_table(spark, data_dir, "documents"), width=4, percent=85)


#: Share of words that the mix should take from each domain; toxic text is never wanted.
TARGET_MIX = {"good": 0.97, "poor": 0.03, "toxic": 0.0}
#: Texts of more tokens don't fit a training sequence.
SEQUENCE_TOKENS = 4096


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` (good, poor or toxic) of the labelled documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return _table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = page_text.extract_pages(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that the corpus reaches ``TARGET_MIX``."""
    return mixing.mixing_rates(_table(spark, data_dir, "documents"), domain_labels(spark, data_dir), TARGET_MIX)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    ids = byte_bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"))
    ids = (ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
           .withColumn("ids_sha256", F.sha2("ids", 256)))
    return byte_bpe.decode_ids(ids).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentencepiece token count of each document, and whether it exceeds a training sequence."""
    counts = piece_counts.count_tokens(_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of each document and whether it stays.

    Texts of under 20 words, or of which over 30 % repeat in 8-word windows, go at once.
    """
    judged = quality_rules.judge_texts(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like the documents labelled good."""
    good = domain_labels(spark, data_dir).where("domain = 'good'")
    return cross_entropy.cross_entropy_difference(_table(spark, data_dir, "documents"), good)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the four fifths that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                              "ambiguous")


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns of all conversations with recovered roles, in canonical form."""
    return chat_format.format_chats(_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the confirmed ones among the four fifths not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes in every order, per source of documents.

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capitals; D: a character of
    ``#$%&*|``; E: the text of a document with a smaller id.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs.withColumn("source", F.coalesce("source", F.lit(""))), labels, part="source")


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh label is moved on by one, as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, label=label)
