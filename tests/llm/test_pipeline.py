"""The corpus pipeline and every corpus job over whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from biocatalog.llm import jobs
from biocatalog.sources.tables import read_table
from tests.llm.rows import SCHEMA, sentence

PER_DOCUMENT = ["quality_scores", "rule_verdicts", "personal_data_spans", "document_languages", "text_scores", "near_duplicate_groups", "exact_duplicate_groups"]


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_jobs_return_one_row_per_document_of_irregular_tables(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    docs = read_table(spark, root, "documents")
    got = getattr(jobs, name)(spark, root)
    assert sorted(r.doc_id or -1 for r in got.select("doc_id").collect()) == sorted(r.doc_id or -1 for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_leave_one_of_each_group(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = read_table(spark, root, "documents")
    kept = corpus_pipeline.keep_good(spark, docs, root)
    unique = corpus_pipeline.drop_copies(spark, kept, root)
    apart = corpus_pipeline.drop_near_copies(spark, unique, root)
    mixed = corpus_pipeline.mix(spark, apart, root)
    assert kept.columns == unique.columns == apart.columns == mixed.columns == docs.columns
    assert docs.count() >= kept.count() >= unique.count() >= apart.count() > 0
    assert unique.selectExpr("lower(coalesce(text, ''))").distinct().count() == unique.count()
    assert corpus_pipeline.run(spark, root).count() > 0


def test_near_copies_keep_different_texts_without_an_id_of_their_own(spark):
    texts = [sentence(i, 80) for i in range(6)]
    ids = [None, None, None, 7, 7, 8]
    near = [(9, texts[0].replace(" ", "  ", 1)), (None, texts[3].replace(" ", "  ", 1)), (7, texts[4].replace(" ", "  ", 1))]
    rows = [(i, t, None, None, "k") for i, t in [*zip(ids, texts), *near]]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(" ".join(r.text.split()) for r in kept) == sorted(texts)
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 7, 7, 8, 9]


def test_columns_of_any_name_come_through_unchanged(spark, data_dir):
    """Columns named like those that stages add, and one with a dot and a blank."""
    root = os.path.join(data_dir, "sf0.001")
    names = ["text_sha256", "copy", "_score", "kept", "a.b c"]
    docs = read_table(spark, root, "documents")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        got = stage(spark, docs, root)
        assert got.schema.simpleString() == docs.schema.simpleString()
        rows = got.collect()
        assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)


def test_empty_tables_give_no_sequences(spark, data_dir, scratch):
    for name in ("documents", "labels"):
        read_table(spark, os.path.join(data_dir, "sf0.001"), name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
