"""Every job over the smallest sample tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm import jobs

COLUMNS = {
    jobs.token_digests: ("documents", "doc_id n_tokens ids_sha256 decoded_sha256"),
    jobs.near_duplicate_classes: ("documents", "doc_id n_shingles component_id"),
    jobs.document_languages: ("documents", "doc_id held_out lang_pred score"),
    jobs.document_licenses: ("documents", "doc_id licenses containment"),
    jobs.document_likelihoods: ("documents", "doc_id held_out n_tokens n_known train_tokens base_score score"),
    jobs.document_quality: ("documents", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    jobs.source_mixture: ("documents", "doc_id size source_size target taken"),
    jobs.page_verdicts: ("pages", "page_id host path rule verdict score"),
    jobs.documents_without_repeats: ("documents", "doc_id text lang source n_chars"),
    jobs.learned_quality: ("documents", "doc_id held_out score predicted"),
    jobs.aligned_tokens: ("documents", "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256"),
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda f: f.__name__)
def test_one_row_per_row(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.001")
    table, columns = COLUMNS[job]
    out = job(spark, folder).persist()
    assert out.columns == columns.split()
    key = out.columns[0]
    rows = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(key)
    assert out.count() == rows.count()
    assert rows.exceptAll(out.select(key)).isEmpty()


def test_nearest_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = jobs.nearest_embeddings(spark, folder)
    n = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).where("vec_id % 20 = 0").count()
    assert out.count() == 20 * n


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("lang IS NOT NULL").select("doc_id", "lang")
    right = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = jobs.learned_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = found.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right"))
    assert all(r.right > 0.9 for r in right.collect())


def test_source_audit(spark, data_root):
    out = jobs.source_audit(spark, os.path.join(data_root, "sf0.001"))
    assert out.columns == "lang source part item value rank".split()
    assert out.select("part").distinct().count() == 2


def test_documents_stay_by_their_language(spark):
    """The languages are made up, each with letters of its own."""
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice(letters) for _ in range(80)), letters) for i, letters in enumerate(("abcde", "fghij", "klmno"))]
    rows += [(3, rows[0][1][10:50], None), (4, "xyz", None), (5, "12 + 3", None), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda df: sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, df, "").collect())
    assert kept(docs) == [0, 1, 2, 3]
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [0, 1, 2, 3, 4]


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "ids"] and out.count() > 0


def test_stages_with_repeated_rows_null_keys_and_clashing_columns(spark):
    """Each text is made-up prose of its own, half of them without a key."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(None if i % 2 else i, " ".join(word() for _ in range(40)), "aa", "s1", 7) for i in range(40)]
    names = {"lang_score": "x", "lang_pred": "y", "copies": 3, "size": 1}
    docs = spark.createDataFrame(rows + rows[:4], "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.withColumns({name: F.lit(value) for name, value in names.items()}).persist()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert sorted(kept.collect(), key=repr) == sorted(docs.collect(), key=repr), name
    assert corpus_pipeline.encode(spark, docs, "").count() == 44
