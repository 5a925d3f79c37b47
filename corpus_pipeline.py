"""From raw documents to token ids: languages, near duplicates, repeated passages, mix, tokens.

``STAGES`` lists the steps in order. Each takes the rows that the step before
it kept and returns those it keeps itself, with the columns of ``documents``;
the last returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.byte_bpe import encode_documents
from spendlens.llm.language_id import identify_languages, language_samples
from spendlens.llm.near_duplicates import similar_documents
from spendlens.llm.repeated_spans import remove_repeated_spans
from spendlens.llm.source_mix import mixed_documents
from spendlens.plans.workspace import fresh_root

MOST_SENT = 2_000_000  # ids, 32 MB


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from the columns of ``docs``."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents for which one language is likelier than all others together.

    Null texts and texts without letters have none. Without labelled texts to
    learn from, every text with letters stays.
    """
    labelled = F.col("lang").isNotNull()
    samples = language_samples(docs, labelled)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    names = tuple(unused_name(docs, name) for name in ("lang_pred", "lang_score"))
    return identify_languages(docs, labelled, samples=samples, names=names).where(F.col(names[1]) > 0.5).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Up to MOST_SENT ids to drop are sent to every task, so that the texts stay
    where they are; beyond that, both sides are shuffled.
    """
    path = fresh_root(spark, "near-duplicates")
    similar_documents(docs.select("doc_id", "text")).where("component_id <> doc_id").select("doc_id").write.parquet(path)
    extra = spark.read.parquet(path)
    extra = F.broadcast(extra) if extra.count() <= MOST_SENT else extra
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated passage in its first document only."""
    return remove_repeated_spans(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its share of the words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, as little-endian 32-bit integers."""
    return encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    root = fresh_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
