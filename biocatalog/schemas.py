"""Declared schemas of the input tables, saved lookups and outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


ALIQUOT_COLUMNS = [
    "case",
    "sample_submitter_id",
    "sample_id",
    "sample_type",
    "preservation_method",
    "aliquot_submitter_id",
    "aliquot_id",
    "analyte_type",
    "aliquot_annotation",
]
READ_GROUP_COLUMNS = [
    "case",
    "aliquot_submitter_id",
    "read_group_submitter_id",
    "library_strategy",
    "experiment_name",
    "target_capture_kit_target_region",
]
READS_COLUMNS = [
    "case",
    "aliquot_submitter_id",
    "alignment",
    "experimental_strategy",
    "data_format",
    "file_name",
    "file_size",
    "uuid",
    "md5sum",
    "state",
]
METHYLATION_COLUMNS = [
    "case",
    "aliquot_submitter_id",
    "alignment",
    "submitter_id",
    "uuid",
    "channel",
    "file_name",
    "file_size",
    "data_format",
    "experimental_strategy",
    "md5sum",
    "state",
]
DEMOGRAPHIC_COLUMNS = ["case", "disease", "ethnicity", "gender", "race", "days_to_birth"]

# Columns of the unioned file table, in output order.
FILE_COLUMNS = [
    "source",
    "case",
    "aliquot_submitter_id",
    "alignment",
    "submitter_id",
    "experimental_strategy",
    "data_format",
    "channel",
    "file_name",
    "file_size",
    "uuid",
    "md5sum",
    "state",
]

ALIQUOTS = StructType(_strings(*ALIQUOT_COLUMNS))
READ_GROUPS = StructType(_strings(*READ_GROUP_COLUMNS))
READS = StructType(
    _strings("case", "aliquot_submitter_id", "alignment", "experimental_strategy", "data_format", "file_name")
    + [StructField("file_size", LongType())]
    + _strings("uuid", "md5sum", "state")
)
METHYLATION = StructType(
    _strings("case", "aliquot_submitter_id", "alignment", "submitter_id", "uuid", "channel", "file_name")
    + [StructField("file_size", LongType())]
    + _strings("data_format", "experimental_strategy", "md5sum", "state")
)
DEMOGRAPHICS = StructType(
    _strings("case", "disease", "ethnicity", "gender", "race") + [StructField("days_to_birth", IntegerType())]
)
CASE_LIST = StructType([StructField("line_no", LongType()), StructField("line", StringType())])
RUN_LOGS = StructType(
    [StructField("path", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)
API_RESPONSES = StructType(
    _strings("case", "entity", "anchor_type", "anchor")
    + [StructField("attempt", IntegerType()), StructField("fetched_at", TimestampNTZType())]
    + _strings("body")
)
SUFFIX_RULES = StructType([StructField("rule_order", LongType()), StructField("line", StringType())])
ANNOTATION_CODES = StructType(_strings("aliquot_annotation", "ann_code"))

TABLE_SCHEMAS = {
    "aliquot_rows": ALIQUOTS,
    "read_group_rows": READ_GROUPS,
    "submitted_files": READS,
    "harmonized_files": READS,
    "methylation_files": METHYLATION,
    "demographic_rows": DEMOGRAPHICS,
    "case_list": CASE_LIST,
    "run_logs": RUN_LOGS,
    "api_responses": API_RESPONSES,
    "suffix_rules": SUFFIX_RULES,
    "annotation_codes": ANNOTATION_CODES,
}

# --- Elements that saved lookups list, body {"data": {"<entity>": [...]}}.
# Numbers are read as text. ---

_NOTES = ArrayType(StructType(_strings("notes")))
_ALIQUOTS = ArrayType(StructType(_strings("submitter_id", "id", "analyte_type") + [StructField("annotations", _NOTES)]))
_ANALYTES = ArrayType(StructType(_strings("submitter_id", "id", "analyte_type") + [StructField("aliquots", _ALIQUOTS)]))
_PORTIONS = ArrayType(StructType([StructField("analytes", _ANALYTES)]))

# Fields of each entity; a sample holds its aliquots in either of two layouts.
ENTITY_FIELDS = {
    "sample": ["submitter_id", "id", "sample_type", "preservation_method", "aliquots", "portions"],
    "read_group": ["submitter_id", "library_strategy", "experiment_name", "target_capture_kit_target_region"],
    "submitted_aligned_reads": ["experimental_strategy", "data_format", "id", "file_name", "file_size", "md5sum", "state"],
    "submitted_unaligned_reads": ["experimental_strategy", "data_format", "id", "file_name", "file_size", "md5sum", "state"],
    "aligned_reads": ["experimental_strategy", "data_format", "id", "file_name", "file_size", "md5sum", "state"],
    "raw_methylation_array": ["submitter_id", "id", "channel", "file_name", "file_size", "data_format", "experimental_strategy", "md5sum", "state"],
    "demographic": ["ethnicity", "gender", "race", "days_to_birth"],
}
_NESTED = {"aliquots": _ALIQUOTS, "portions": _PORTIONS}
# One type that reads the elements of every entity.
LOOKUP_ELEMENT = StructType(
    [StructField(name, _NESTED.get(name, StringType())) for name in dict.fromkeys(f for fields in ENTITY_FIELDS.values() for f in fields)]
)
