"""Catalog builders: every data file of the listed cases with a consistent
name and metadata record.

Plan shape (both versions): the aliquot side is reduced first (cleaned,
projected to the facts a catalog uses, de-duplicated, restricted to listed
cases that have read groups), then joined once to the unioned file table on
``(case, aliquot_submitter_id)``. All naming is column expressions after that
join, and one final ``distinct`` removes rows equal in every output column
(repeated file rows and pooled aliquots whose samples agree). In the join on
``case`` alone, cases with a large share of all aliquots are split.

Every file of these cases with a matching aliquot has a row. A file that fails
a check or has an unknown sample type has no name there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from biocatalog.operators import files as FL
from biocatalog.operators import quality as Q
from biocatalog.operators.joins import frequent_keys, join_facts
from biocatalog.operators.specimens import (
    ALIQUOT_KEY,
    aliquot_hash_v2,
    aliquot_tag_v3,
    annotation_class,
    annotation_code_v2,
    is_blank,
    sample_code_columns,
    with_user_codes,
)
from biocatalog.vocab import UNKNOWN_SAMPLE_TYPE

DEFAULT_PROJECT = "PROJECT"

CATALOG_V3_COLUMNS = [
    "dataset_name",
    "case",
    "disease",
    "experimental_strategy",
    "sample_type",
    "specimen_name",
    "filename",
    "filesize",
    "data_format",
    "data_variety",
    "alignment",
    "project",
    "uuid",
    "md5",
    "metadata",
]
CATALOG_V2_COLUMNS = [
    "sample_name",
    "case",
    "disease",
    "experimental_strategy",
    "short_sample_type",
    "aliquot",
    "filename",
    "filesize",
    "data_format",
    "result_type",
    "UUID",
    "MD5",
    "reference",
    "sample_type",
    "sample_id",
    "sample_metadata",
    "aliquot_annotation",
]


def nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def dataset_name_v3(case: Column, ann_class: Column, tag: Column, name_part: Column, variety: Column, code: Column, alignment: Column) -> Column:
    """`case[.tag].strategy[.variety].code[.hg38]`; null when the code is unknown."""
    name = F.concat_ws(
        ".",
        case,
        F.when(ann_class != "ALQ", tag),
        name_part,
        nonempty(variety),
        code,
        F.when(alignment == "harmonized", F.lit("hg38")),
    )
    return F.when(code.isNotNull(), name)


def metadata_json(tag: Column, annotation: Column, sample: Column, lane: Column, read: Column, index: Column, gdc_sample_type: Column, state: Column, preservation: Column) -> Column:
    """Compact JSON object of the non-empty values, in a fixed key order."""
    return F.to_json(
        F.struct(
            nonempty(tag).alias("aliquot_tag"),
            nonempty(annotation).alias("aliquot_annotation"),
            nonempty(sample).alias("sample"),
            nonempty(lane).alias("lane"),
            nonempty(read).alias("read"),
            nonempty(index).alias("index"),
            nonempty(gdc_sample_type).alias("gdc_sample_type"),
            nonempty(state).alias("state"),
            nonempty(preservation).alias("preservation_method"),
        )
    )


def v3_aliquot_facts(aliquots: DataFrame) -> DataFrame:
    """Distinct per-aliquot facts a v3 row uses, with tag, class and codes. A
    missing sample type reads as `unknown`."""
    sample_type = F.coalesce("sample_type", F.lit(UNKNOWN_SAMPLE_TYPE)).alias("sample_type")
    facts = aliquots.select(*ALIQUOT_KEY, sample_type, "preservation_method", "aliquot_annotation").distinct()
    short, code = sample_code_columns(F.col("sample_type"), "v3")
    return facts.select(
        "*",
        annotation_class(F.col("aliquot_annotation")).alias("ann_class"),
        aliquot_tag_v3(F.col("aliquot_annotation"), F.col("aliquot_submitter_id")).alias("aliquot_tag"),
        short.alias("short_name"),
        code.alias("code"),
    )


def with_v3_derivations(rows: DataFrame) -> DataFrame:
    """Add the filename tokens (sample, lane, read, index) and data variety;
    each token is extracted once and the variety is built from them."""
    tokens = FL.filename_token_columns(F.col("file_name"), F.col("data_format"), F.col("alignment"))
    with_tokens = rows.select("*", *tokens)
    variety = FL.data_variety(
        F.col("source"),
        F.col("channel"),
        F.col("file_name"),
        F.col("data_format"),
        F.col("alignment"),
        F.col("experimental_strategy"),
        token_columns=[F.col(t) for t in FL.TOKEN_PATTERNS],
    )
    return with_tokens.withColumn("data_variety", variety)


# Columns a v3 catalog row is computed from.
_V3_INPUTS = [
    "case",
    "disease",
    "source",
    "channel",
    "aliquot_submitter_id",
    "file_name",
    "file_size",
    "data_format",
    "alignment",
    "experimental_strategy",
    "uuid",
    "md5sum",
    "state",
    "sample_type",
    "preservation_method",
    "aliquot_annotation",
    "ann_class",
    "aliquot_tag",
    "short_name",
    "code",
]


def _of_live_cases(facts: DataFrame, aliquots: DataFrame, cases: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Aliquot facts of the listed cases with read groups, with their disease."""
    live = cases.select("case", "disease").join(read_groups.select("case").distinct(), "case", "left_semi")
    return join_facts(facts, live, "case", hot=frequent_keys(aliquots.select("case"), "case"))


def catalog_v3(
    cases: DataFrame,
    aliquots: DataFrame,
    read_groups: DataFrame,
    files: DataFrame,
    project: str = DEFAULT_PROJECT,
    checks: Observation | None = None,
) -> DataFrame:
    """The 15-column v3 catalog.

    ``cases``: (case, disease) of the case list; ``aliquots``: cleaned aliquot
    rows; ``files``: the unioned file table. A file of an aliquot with an
    unknown sample type has no name (``catalog_problem_files`` lists them);
    ``checks`` counts these rows while the catalog is computed.
    """
    facts = _of_live_cases(v3_aliquot_facts(aliquots), aliquots, cases, read_groups)
    inputs = files.join(facts, ALIQUOT_KEY, "inner").select(*_V3_INPUTS)
    if checks:
        inputs = Q.counted(inputs, checks, {"unknown_sample_type": F.col("code").isNull()}, ["case", "aliquot_submitter_id", "sample_type"])
    rows = with_v3_derivations(inputs)
    name = dataset_name_v3(
        F.col("case"),
        F.col("ann_class"),
        F.col("aliquot_tag"),
        FL.strategy_name_part(F.col("experimental_strategy")),
        F.col("data_variety"),
        F.col("code"),
        F.col("alignment"),
    )
    meta = metadata_json(
        F.col("aliquot_tag"),
        F.col("aliquot_annotation"),
        F.col("sample"),
        F.col("lane"),
        F.col("read"),
        F.col("index"),
        F.col("sample_type"),
        F.col("state"),
        F.col("preservation_method"),
    )
    return rows.select(
        name.alias("dataset_name"),
        "case",
        "disease",
        FL.strategy_v3(F.col("experimental_strategy")).alias("experimental_strategy"),
        F.col("short_name").alias("sample_type"),
        F.col("aliquot_submitter_id").alias("specimen_name"),
        F.col("file_name").alias("filename"),
        F.col("file_size").alias("filesize"),
        "data_format",
        "data_variety",
        "alignment",
        F.lit(project).alias("project"),
        "uuid",
        F.col("md5sum").alias("md5"),
        meta.alias("metadata"),
    ).distinct()


# --- v2 ---


def v2_aliquot_facts(aliquots: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """One row per aliquot: its sample type and annotation (with the number
    of distinct values of each, to detect conflicts), its sorted sample ids,
    legacy code, short name, annotation code and tag. One grouped aggregation
    with one shuffle: distinct values are counted as the sizes of small
    per-aliquot sets, which, unlike ``count_distinct``, needs no expanded
    second aggregation. ``codes`` is a user dictionary of annotation codes that
    replaces the built-in one."""
    resolved = aliquots.groupBy(*ALIQUOT_KEY).agg(
        F.min("sample_type").alias("sample_type"),
        F.min("aliquot_annotation").alias("aliquot_annotation"),
        F.size(F.collect_set("sample_type")).alias("n_sample_types"),
        F.size(F.collect_set("aliquot_annotation")).alias("n_annotations"),
        F.array_join(F.array_sort(F.collect_set("sample_submitter_id")), ",").alias("sample_id"),
    )
    short, code = sample_code_columns(F.col("sample_type"), "v2")
    annotated = ~is_blank(F.col("aliquot_annotation"))
    if codes is None:
        resolved = resolved.withColumn("ann_code", annotation_code_v2(F.col("aliquot_annotation")))
    else:
        resolved = with_user_codes(resolved, codes)
    hashed = aliquot_hash_v2(F.col("aliquot_submitter_id"))
    return resolved.select(
        "*",
        short.alias("short_name"),
        code.alias("code"),
        F.when(annotated, F.concat("ann_code", F.lit("_"), hashed)).alias("aliquot_tag"),
        (annotated & Q.bad_cpt_name(F.col("aliquot_submitter_id"))).alias("bad_cpt_name"),
    )


def fastq_read(file_name: Column) -> Column:
    return F.when(file_name.contains("_R1"), F.lit("R1")).when(file_name.contains("_R2"), F.lit("R2"))


def sample_name_v2(case: Column, name_part: Column, part: Column, has_part: Column, code: Column, tag: Column, alignment: Column, suffix: Column) -> Column:
    """`case.strategy[.part].code[.tag][.hg38]<suffix>`; null when a needed
    part or the code is missing."""
    head = F.concat_ws(".", case, name_part, F.when(has_part, part), code, tag, F.when(alignment == "harmonized", F.lit("hg38")))
    ok = code.isNotNull() & (~has_part | part.isNotNull())
    return F.when(ok, F.concat(head, F.coalesce(suffix, F.lit(""))))


def with_v2_derivations(rows: DataFrame) -> DataFrame:
    """Add the result type, the name's part (and whether it needs one) and the
    legacy errors of each file row."""
    name, fmt, strategy = F.col("file_name"), F.col("data_format"), F.col("experimental_strategy")
    rtype = FL.result_type(F.col("source"), F.col("channel"), name, fmt, strategy)
    return rows.select(
        "*",
        rtype.alias("result_type"),
        F.when(fmt == "FASTQ", fastq_read(name)).when((fmt == "IDAT") | FL.is_rna_bam(strategy, fmt), rtype).alias("part"),
        ((fmt == "FASTQ") | (fmt == "IDAT") | FL.is_rna_bam(strategy, fmt)).alias("has_part"),
        F.transform(Q.file_problems(), lambda p: p["check"]).alias("file_problems"),
    )


def _counted_legacy_rows(files: DataFrame, facts: DataFrame, cases: DataFrame, read_groups: DataFrame, checks: Observation) -> DataFrame:
    """Files joined to their aliquots' facts; ``checks`` counts the legacy errors,
    among them files of catalogued cases that have no aliquot."""
    live = cases.select("case").join(read_groups.select("case").distinct(), "case", "left_semi")
    rows = join_facts(files, live, "case", "left_semi").join(facts.withColumn("_known", F.lit(True)), ALIQUOT_KEY, "left")
    known = F.col("_known").isNotNull()
    problems = {
        "missing_aliquot": ~known,
        "several_sample_types": F.col("n_sample_types") > 1,
        "several_annotations": F.col("n_annotations") > 1,
        "bad_cpt_name": F.col("bad_cpt_name"),
        "unknown_sample_type": known & (F.col("n_sample_types") <= 1) & F.col("code").isNull(),
        **{name: F.array_contains("file_problems", name) for name in Q.FILE_PROBLEMS},
    }
    return Q.counted(rows, checks, problems, ["case", "aliquot_submitter_id", "uuid"]).filter(known).drop("_known")


def legacy_rows(
    cases: DataFrame,
    aliquots: DataFrame,
    read_groups: DataFrame,
    files: DataFrame,
    suffix_rules: DataFrame | None = None,
    codes: DataFrame | None = None,
    checks: Observation | None = None,
) -> DataFrame:
    """The rows of the legacy catalog, with the files' ``source`` and ``alignment``.

    ``suffix_rules``: parsed user suffix rules (``scan_suffix_rules``), or
    None; ``codes``: a user dictionary of annotation codes, or None for the
    built-in one. Files with a legacy error (conflicting aliquot, unhashable
    name, unknown v2 sample type, unreadable file name, wrong methylation
    strategy) have no name, and files without an aliquot have no row; ``checks``
    counts both while the rows are computed.
    """
    # The facts have a row for each aliquot, so repeats and further samples don't make a case larger.
    facts = _of_live_cases(v2_aliquot_facts(aliquots, codes), aliquots.select(*ALIQUOT_KEY).distinct(), cases, read_groups)
    sound = (F.col("n_sample_types") == 1) & (F.col("n_annotations") <= 1) & ~F.col("bad_cpt_name")
    facts = facts.withColumn("sound_aliquot", sound)
    if checks:
        rows = _counted_legacy_rows(with_v2_derivations(files), facts, cases, read_groups, checks)
    else:
        # Derived after the join, which then moves the files' own columns only.
        rows = with_v2_derivations(files.join(facts, ALIQUOT_KEY))
    if suffix_rules is not None:
        rows = FL.with_rule_suffix(rows, suffix_rules, "_suffix")
    else:
        rows = rows.withColumn("_suffix", F.lit(None).cast("string"))
    sample_name = sample_name_v2(
        F.col("case"),
        FL.strategy_name_part(F.col("experimental_strategy")),
        F.col("part"),
        F.col("has_part"),
        F.col("code"),
        F.col("aliquot_tag"),
        F.col("alignment"),
        F.col("_suffix"),
    )
    metadata = F.concat_ws(
        " ",
        F.when(F.col("aliquot_tag").isNotNull(), F.concat(F.lit("sample_tag="), F.col("aliquot_tag"))),
        F.when(nonempty(F.col("_suffix")).isNotNull(), F.concat(F.lit("local_meta="), F.col("_suffix"))),
    )
    return rows.select(
        F.when((F.size("file_problems") == 0) & F.col("sound_aliquot"), sample_name).alias("sample_name"),
        "case",
        "disease",
        "experimental_strategy",
        F.col("short_name").alias("short_sample_type"),
        F.col("aliquot_submitter_id").alias("aliquot"),
        F.col("file_name").alias("filename"),
        F.col("file_size").alias("filesize"),
        "data_format",
        "result_type",
        F.col("uuid").alias("UUID"),
        F.col("md5sum").alias("MD5"),
        FL.reference_build(F.col("alignment")).alias("reference"),
        "sample_type",
        "sample_id",
        metadata.alias("sample_metadata"),
        "aliquot_annotation",
        "source",
        "alignment",
    )


def catalog_v2(*tables: DataFrame, **options) -> DataFrame:
    """The 17-column legacy catalog; arguments as for :func:`legacy_rows`."""
    return legacy_rows(*tables, **options).select(*CATALOG_V2_COLUMNS).distinct()
