"""Aliquot-level operators: cleaning, grouping, vocab lookups and tags.

Aliquots are identified by ``(case, aliquot_submitter_id)``: the catalogs work
within one case at a time, so every grouping and join keeps ``case`` in the
key. A pooled aliquot (made from several samples) has one row per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biocatalog import vocab
from biocatalog.functions import (
    clean_nulls,
    cpt_number,
    crc32_hex,
    crc32_hex_padded,
    hashids_decode,
    hashids_encode,
    literal_map,
    split_notes,
)
from biocatalog.operators.joins import frequent_keys, join_facts
from biocatalog.schemas import ALIQUOT_COLUMNS

ALIQUOT_KEY = ["case", "aliquot_submitter_id"]
CLEANED_ALIQUOT_COLUMNS = ["sample_type", "preservation_method", "analyte_type", "aliquot_annotation"]


def clean_aliquots(aliquot_rows: DataFrame, distinct: bool = True) -> DataFrame:
    """Aliquot rows with `None`, `null` and empty text read as null in the
    sample type, preservation, analyte type and annotation columns; distinct
    unless the caller de-duplicates a narrower projection itself."""
    cleaned = clean_nulls(aliquot_rows.select(*ALIQUOT_COLUMNS), CLEANED_ALIQUOT_COLUMNS)
    return cleaned.distinct() if distinct else cleaned


def aliquots_of_cases(aliquots: DataFrame, cases: DataFrame) -> DataFrame:
    """Aliquot rows whose case is among ``cases`` (a table with a `case` column)."""
    return join_facts(aliquots, cases.select("case"), "case", "left_semi", hot=frequent_keys(aliquots.select("case"), "case"))


def filter_dna_aliquots(aliquots: DataFrame) -> DataFrame:
    """Distinct ``(case, aliquot_submitter_id)`` with an analyte type exactly `DNA`."""
    return aliquots.filter(F.col("analyte_type") == "DNA").select(*ALIQUOT_KEY).distinct()


def sample_code_columns(sample_type: Column, version: str) -> tuple[Column, Column]:
    """(short name, code) of a sample type in the v3 or v2 vocabulary; null
    for unknown text (exact, case-sensitive match)."""
    table = vocab.SAMPLE_TYPES_V3 if version == "v3" else vocab.SAMPLE_TYPES_V2
    short = F.try_element_at(literal_map((t, s) for t, s, _ in table), sample_type)
    code = F.try_element_at(literal_map((t, c) for t, _, c in table), sample_type)
    return short, code


def lookup_sample_codes(aliquots: DataFrame, version: str) -> DataFrame:
    """Distinct ``(case, aliquot_submitter_id, sample_type)`` with the short
    name and code of the sample type (null when the version does not know it)."""
    short, code = sample_code_columns(F.col("sample_type"), version)
    return (
        aliquots.select(*ALIQUOT_KEY, "sample_type")
        .distinct()
        .select(*ALIQUOT_KEY, "sample_type", short.alias("short_name"), code.alias("code"))
    )


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def annotation_code_v2(annotation: Column) -> Column:
    """Legacy code of an annotation: exact match of the text without leading
    and trailing spaces against the built-in dictionary; `UNK` otherwise."""
    code = F.try_element_at(literal_map(vocab.ANNOTATION_CODES_V2), F.trim(annotation))
    return F.coalesce(code, F.lit(vocab.UNKNOWN_ANNOTATION_CODE))


def annotated_aliquots(aliquots: DataFrame) -> DataFrame:
    """Distinct ``(case, aliquot_submitter_id, aliquot_annotation)`` with a
    non-blank annotation."""
    return (
        aliquots.select(*ALIQUOT_KEY, "aliquot_annotation").filter(~is_blank(F.col("aliquot_annotation"))).distinct()
    )


def lookup_annotation_codes_v2(aliquots: DataFrame) -> DataFrame:
    """Legacy annotation code of every non-blank aliquot annotation."""
    return annotated_aliquots(aliquots).withColumn("ann_code", annotation_code_v2(F.col("aliquot_annotation")))


def lookup_annotation_codes_user(aliquots: DataFrame, codes: DataFrame) -> DataFrame:
    """Annotation codes from a user dictionary ``(aliquot_annotation, ann_code)``.

    The trimmed annotation must equal a dictionary entry exactly; no match
    gives `UNK`.
    """
    return with_user_codes(annotated_aliquots(aliquots), codes).select(*ALIQUOT_KEY, "aliquot_annotation", "ann_code")


def with_user_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``rows`` with the code ``ann_code`` of their annotation in a user dictionary."""
    dictionary = codes.select(F.col("aliquot_annotation").alias("_text"), F.col("ann_code").alias("_code"))
    matched = rows.withColumn("_text", F.trim("aliquot_annotation")).join(dictionary, "_text", "left")
    return matched.withColumn("ann_code", F.coalesce("_code", F.lit(vocab.UNKNOWN_ANNOTATION_CODE))).drop("_text", "_code")


def merge_annotation_notes(aliquots: DataFrame) -> DataFrame:
    """One row per aliquot: its distinct notes (annotations split on `;`),
    sorted in code-point order and joined with `;`; null when none."""
    text = F.col("aliquot_annotation")
    notes = F.when(text.isNotNull() & ~text.isin("None", ""), split_notes(text)).otherwise(F.array().cast("array<string>"))
    return (
        aliquots.select(*ALIQUOT_KEY, notes.alias("_notes"))
        .groupBy(*ALIQUOT_KEY)
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_notes")))).alias("_merged"))
        .select(
            *ALIQUOT_KEY,
            F.when(F.size("_merged") > 0, F.array_join("_merged", ";")).alias("notes"),
            F.size("_merged").cast("int").alias("n_notes"),
        )
    )


def collect_sample_ids(aliquots: DataFrame) -> DataFrame:
    """Every aliquot row with ``sample_ids``: the distinct samples of its
    aliquot, sorted and joined with `,`. A window over the aliquot key adds
    the list without a second shuffle."""
    rows = aliquots.select("case", "sample_submitter_id", "aliquot_submitter_id", "aliquot_id").distinct()
    per_aliquot = Window.partitionBy(*ALIQUOT_KEY)
    ids = F.array_join(F.array_sort(F.collect_set("sample_submitter_id").over(per_aliquot)), ",")
    return rows.withColumn("sample_ids", ids)


def resolve_aliquots(aliquots: DataFrame) -> DataFrame:
    """One row per aliquot with its least sample type and annotation and the
    number of distinct values of each (more than one signals a conflict).
    The counts are sizes of per-aliquot sets, so the job is one aggregation
    with a map-side partial step and a single shuffle."""
    return aliquots.groupBy(*ALIQUOT_KEY).agg(
        F.min("sample_type").alias("sample_type"),
        F.min("aliquot_annotation").alias("aliquot_annotation"),
        F.size(F.collect_set("sample_type")).alias("n_sample_types"),
        F.size(F.collect_set("aliquot_annotation")).alias("n_annotations"),
    )


def annotation_class(annotation: Column) -> Column:
    """v3 class of an annotation, by priority: REP, ADD, DUP, other text ANN,
    none ALQ (substrings compared ignoring case)."""
    lowered = F.lower(annotation)
    expr = F.when(annotation.isNull(), F.lit("ALQ"))
    for needle, cls in vocab.ANNOTATION_CLASSES:
        expr = expr.when(lowered.contains(needle), F.lit(cls))
    return expr.otherwise(F.lit("ANN"))


def aliquot_tag_v3(annotation: Column, aliquot: Column) -> Column:
    """`<class>_<CRC-32 hex of the aliquot name>`, for every aliquot."""
    return F.concat(annotation_class(annotation), F.lit("_"), crc32_hex(aliquot))


def aliquot_hash_v2(aliquot: Column) -> Column:
    """Legacy aliquot hash: Hashids of the number of a `CPT` name (null when
    the name has no number), else the CRC-32 padded to 8 hex digits."""
    return F.when(aliquot.startswith("CPT"), hashids_encode(cpt_number(aliquot))).otherwise(crc32_hex_padded(aliquot))


def classify_annotations(aliquots: DataFrame) -> DataFrame:
    rows = aliquots.select(*ALIQUOT_KEY, "aliquot_annotation").distinct()
    return rows.withColumn("ann_class", annotation_class(F.col("aliquot_annotation")))


def tag_aliquots_v3(aliquots: DataFrame) -> DataFrame:
    rows = aliquots.select(*ALIQUOT_KEY, "aliquot_annotation").distinct()
    return rows.withColumn("aliquot_tag", aliquot_tag_v3(F.col("aliquot_annotation"), F.col("aliquot_submitter_id")))


def tag_aliquots_v2(aliquots: DataFrame) -> DataFrame:
    """Legacy tags `<code>_<hash>` of annotated aliquots."""
    coded = lookup_annotation_codes_v2(aliquots)
    hashed = aliquot_hash_v2(F.col("aliquot_submitter_id"))
    return coded.select(
        *ALIQUOT_KEY,
        "ann_code",
        F.when(hashed.isNotNull(), F.concat("ann_code", F.lit("_"), hashed)).alias("aliquot_tag"),
    )


def decode_aliquot_tags(tags: DataFrame) -> DataFrame:
    """The aliquot number behind the Hashids part of each `CPT` aliquot's tag."""
    code = F.regexp_extract("aliquot_tag", r"^[^_]*_(.*)$", 1)
    return tags.filter(F.col("aliquot_submitter_id").startswith("CPT") & F.col("aliquot_tag").isNotNull()).select(
        *ALIQUOT_KEY, "aliquot_tag", hashids_decode(code).alias("number")
    )
