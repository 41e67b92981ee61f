"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written to the shared folder and read again, so a lost executor never repeats a
finished stage.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biocatalog.llm import exact_dedup, jobs, mixing, packing, quality_classifier, simhash
from biocatalog.llm.storage import stored
from biocatalog.sources.tables import read_table

READ_COLUMNS = ("doc_id", "text", "source")


def keeps_columns(stage):
    """A stage that returns every column of its documents as it was, whatever its
    name: those that no operator reads have other names meanwhile."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        names = {c: c if c in READ_COLUMNS else f"other_column_{i}" for i, c in enumerate(docs.columns)}
        kept = stage(spark, docs.select(*[docs[f"`{c}`"].alias(name) for c, name in names.items()]), root)
        return kept.select(*[kept[name].alias(c) for c, name in names.items()])

    return run_stage


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = jobs.fit_quality(docs, read_table(spark, root, "labels"))
    return quality_classifier.score(docs, model, "_score").filter(F.col("_score") >= jobs.LEAST_QUALITY).drop("_score")


@keeps_columns
def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text; of equal texts the one with the largest id."""
    kept = exact_dedup.exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256").distinct()
    return _rows_of(docs.withColumn("text_sha256", exact_dedup.digest(F.col("text"))), kept, ["text_sha256"]).select(docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id (a
    null id only if there is no other). Different texts may share an id or have
    none: among them the digest of the text decides."""
    hashed = docs.withColumn("text_sha256", exact_dedup.digest(F.col("text")))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_sha256")
    groups = simhash.near_duplicates(hashed.select(row.alias("doc_id"), "text"))
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id.doc_id", "doc_id.text_sha256").distinct()
    return _rows_of(hashed, kept, ["text_sha256"]).select(docs.columns)


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources repeated or thinned to their target shares."""
    return mixing.mix_sources(docs, jobs.SOURCE_TARGETS).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences: each document's token ids and their place."""
    return packing.pack_documents(docs, jobs.read_vocabulary(), jobs.SEQUENCE_TOKENS, keep_ids=True)


def _rows_of(docs: DataFrame, kept: DataFrame, keys: list[str]) -> DataFrame:
    """One row of ``docs`` for each row of ``kept``, matched by ``doc_id`` (also
    null) and ``keys``."""
    match = docs["doc_id"].eqNullSafe(kept["doc_id"])
    for key in keys:
        match = match & (docs[key] == kept[key])
    return docs.join(kept, match, "left_semi").dropDuplicates(["doc_id", *keys])


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
