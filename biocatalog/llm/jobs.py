"""Jobs over the text corpus: one function of ``(spark, root)`` per product.

``root`` holds the tables ``documents`` (``doc_id, text, lang, source``),
``labels`` (``doc_id, quality``), ``pages`` (``page_id, url, html``) and
``embeddings`` (``vec_id, embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biocatalog.llm import (
    backoff_scoring,
    block_search,
    exact_dedup,
    language_id,
    middle_filling,
    mixing,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    warc,
    whitening,
)
from biocatalog.llm.vectors import scaled
from biocatalog.session import fresh_output_path
from biocatalog.sources.tables import read_table

# Target shares of the mixed text by source; the other sources share the rest.
SOURCE_TARGETS = {"src0": 0.20, "src1": 0.10, "src2": 0.10}
# Documents with a lower quality score are poor.
LEAST_QUALITY = 0.3
# Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
VOCABULARY = "byte_bpe_50k.tiktoken"


def fold(folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id, so that it never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with sources repeated or thinned to their target shares."""
    return mixing.mix_sources(read_table(spark, root, "documents"), SOURCE_TARGETS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each record:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to, intact``."""
    records = warc.mark_revisits(read_table(spark, root, "pages"))
    archives = warc.write_archives(records, fresh_output_path(spark, "warc"))
    ends = warc.read_archives(spark, archives, with_data=False).filter("last")
    return ends.select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of("refers_to").alias("refers_to"), "intact"
    )


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """The quality model of four folds of the labelled documents; the fifth is held out."""
    return quality_classifier.fit(docs, labels.filter(fold(5) != 0))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, root, "documents")
    scored = quality_classifier.score(docs.select("doc_id", "text"), fit_quality(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether quality rules keep it."""
    return quality_rules.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    docs = read_table(spark, root, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit(personal_data.labelled_passages(docs)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``. The
    languages are learnt from two of three folds."""
    docs = read_table(spark, root, "documents")
    model = language_id.learn(docs.filter(fold(3) != 1))
    return language_id.identify(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences. ``vocabulary`` is
    a byte-level rank file (default: that of the folder ``TOKENIZER_DIR``)."""
    return packing.pack_documents(read_table(spark, root, "documents"), read_vocabulary(vocabulary), SEQUENCE_TOKENS)


def read_vocabulary(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under one model of the documents in six
    of seven folds."""
    scored = backoff_scoring.score(read_table(spark, root, "documents"), fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten with the greatest inner product, in
    steps of 1/1024 a component."""
    vectors = scaled(read_table(spark, root, "embeddings"), "vec_id", 1024)
    return block_search.most_similar(vectors, F.col("vec_id") % 100 == 0)


def middle_filled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-middle form and of the text restored from it."""
    return middle_filling.digests(middle_filling.output_pieces(read_table(spark, root, "documents")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the 16 leading principal components, in steps of 1/64 a component."""
    return whitening.whiten(scaled(read_table(spark, root, "embeddings"), "vec_id", 64, 1_000_000), "vec_id")
