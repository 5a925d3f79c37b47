"""Jobs over a data folder: each runs one operator over a whole table.

Every job is a function ``(spark, data_dir) -> DataFrame`` with the settings
used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.byte_bpe import encode_documents
from spendlens.llm.katz import katz_scores
from spendlens.llm.language_id import identify_languages
from spendlens.llm.license_scan import scan_licenses
from spendlens.llm.near_duplicates import similar_documents
from spendlens.llm.nearest import nearest_vectors
from spendlens.llm.preference_quality import preference_scores
from spendlens.llm.quality_rules import quality_verdicts
from spendlens.llm.repeated_spans import remove_repeated_spans
from spendlens.llm.source_divergence import source_divergence
from spendlens.llm.source_mix import mix_sources
from spendlens.llm.token_alignment import align_tokenizers
from spendlens.llm.url_filter import judge_urls

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _fold(key: str, folds: int) -> Column:
    """A row's fold, from a checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the text these decode to."""
    encoded = encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates."""
    return similar_documents(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, _fold("doc_id", 3) != 1)
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses whose notices each document holds."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a word-pair model of nine tenths of them."""
    return katz_scores(_table(spark, data_dir, "documents"), _fold("doc_id", 10) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(_table(spark, data_dir, "documents")).drop("copies")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each repeated passage left in its first place only."""
    return remove_repeated_spans(_table(spark, data_dir, "documents"))


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from pairs of three quarters of the labelled ones."""
    return preference_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _fold("doc_id", 4) != 2)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's words differ from the other sources of its language."""
    return source_divergence(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    return align_tokenizers(_table(spark, data_dir, "documents"))
