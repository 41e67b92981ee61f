"""Data-quality checks. Each returns every offending row instead of stopping
at the first one, so a run over all cases reports all problems at once.

Check tables are built from anti/semi joins and grouped counts. A catalog that is
to be published only without errors counts them while it is written
(:func:`counted` and :func:`write_checked`), so its joins run once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from biocatalog.operators.files import is_rna_bam, rna_bam_label, route
from biocatalog.operators.joins import frequent_keys, join_facts
from biocatalog.operators.specimens import (
    ALIQUOT_KEY,
    annotation_code_v2,
    is_blank,
    resolve_aliquots,
    sample_code_columns,
)
from biocatalog.session import publish_output, remove_output
from biocatalog.vocab import UNKNOWN_ANNOTATION_CODE, UNKNOWN_SAMPLE_TYPE


class DataQualityError(ValueError):
    """Raised instead of publishing a catalog whose rows have errors."""


def _fires(check: str, severity: str, df: DataFrame, *cols: str | Column) -> DataFrame:
    return df.select(F.lit(check).alias("check"), F.lit(severity).alias("severity"), *cols)


def cases_left_out(cases: DataFrame, aliquots: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Listed cases without aliquots, and those with aliquots but no read group:
    catalogs leave them out."""
    listed, with_aliquots = cases.select("case").distinct(), aliquots.select("case").distinct()
    without = listed.join(with_aliquots, "case", "left_anti")
    unread = listed.join(with_aliquots, "case", "left_semi").join(read_groups.select("case").distinct(), "case", "left_anti")
    return _fires("no_aliquots", "note", without, "case").unionByName(_fires("no_read_groups", "note", unread, "case"))


def check_case_coverage(
    cases: DataFrame,
    aliquots: DataFrame,
    read_groups: DataFrame,
    submitted: DataFrame,
    harmonized: DataFrame,
    files: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    """Listed cases lacking aliquots or read groups (notes: the case is left
    out of catalogs), or submitted reads, harmonized reads, catalog rows or
    demographics (warnings). ``files`` is the unioned file table."""
    listed = cases.select("case").distinct()
    with_aliquots = aliquots.select("case").distinct()
    with_rg = read_groups.select("case").distinct()
    live = listed.join(with_aliquots, "case", "left_semi").join(with_rg, "case", "left_semi")
    matched = files.select("case", "aliquot_submitter_id").distinct().join(
        aliquots.select(*ALIQUOT_KEY).distinct(), ALIQUOT_KEY, "left_semi"
    )

    def lacking(base: DataFrame, have: DataFrame) -> DataFrame:
        return base.join(have.select("case").distinct(), "case", "left_anti")

    checks = [
        cases_left_out(cases, aliquots, read_groups),
        _fires("no_submitted_reads", "warning", lacking(live, submitted), "case"),
        _fires("no_harmonized_reads", "warning", lacking(live, harmonized), "case"),
        _fires("no_catalog_rows", "warning", lacking(listed.join(with_aliquots, "case", "left_semi"), matched), "case"),
        _fires("no_demographics", "warning", lacking(listed, demographics), "case"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_vocabulary(
    cases: DataFrame, aliquots: DataFrame, read_groups: DataFrame, files: DataFrame
) -> DataFrame:
    """Unknown library strategies (error), sample types unknown to v3 for
    aliquots with read groups (error), sample types unknown to v2 for aliquots
    with files (error), and annotations without a v2 code (warning)."""
    listed = cases.select("case").distinct()
    # Distinct problem values come first: a case has few, however many rows it holds.
    strategies = read_groups.filter(route(F.col("library_strategy")).isNull()).select("case", F.col("library_strategy").alias("value"))
    bad_strategy = strategies.distinct().join(listed, "case", "left_semi")
    _, code_v3 = sample_code_columns(F.col("sample_type"), "v3")
    types = aliquots.filter(code_v3.isNull()).select("case", F.col("sample_type").alias("value")).distinct()
    bad_v3 = types.join(listed, "case", "left_semi").join(read_groups.select("case").distinct(), "case", "left_semi")
    with_files = aliquots.join(files.select(*ALIQUOT_KEY).distinct(), ALIQUOT_KEY, "left_semi")
    _, code_v2 = sample_code_columns(F.col("sample_type"), "v2")
    bad_v2 = with_files.filter(code_v2.isNull()).select("case", F.col("sample_type").alias("value"))
    annotation = F.col("aliquot_annotation")
    unknown_ann = aliquots.filter(
        ~is_blank(annotation) & (annotation_code_v2(annotation) == UNKNOWN_ANNOTATION_CODE)
    ).select("case", annotation.alias("value"))
    out = (
        _fires("unknown_library_strategy", "error", bad_strategy, "case", "value")
        .unionByName(_fires("unknown_sample_type_v3", "error", bad_v3, "case", "value"))
        .unionByName(_fires("unknown_sample_type_v2", "error", bad_v2, "case", "value"))
        .unionByName(_fires("unknown_annotation_v2", "warning", unknown_ann, "case", "value"))
    )
    return out.distinct()


def bad_cpt_name(aliquot: Column) -> Column:
    """A `CPT` name whose rest, without its first `_`, is not all digits."""
    rest = F.regexp_replace(F.substring(aliquot, 4, 1 << 30), "^([^_]*)_", "$1")
    return aliquot.startswith("CPT") & ~rest.rlike("^[0-9]+$")


def check_aliquot_consistency(files: DataFrame, aliquots: DataFrame) -> DataFrame:
    """Legacy checks on the aliquots of files: missing, several sample types
    or annotations, or an annotated `CPT` name that cannot be hashed."""
    used = files.select(*ALIQUOT_KEY).distinct()
    resolved = resolve_aliquots(aliquots)
    known = used.join(resolved, ALIQUOT_KEY, "inner")
    missing = used.join(resolved.select(*ALIQUOT_KEY), ALIQUOT_KEY, "left_anti")
    annotated = ~is_blank(F.col("aliquot_annotation"))
    out = (
        _fires("missing_aliquot", "error", missing, *ALIQUOT_KEY)
        .unionByName(_fires("several_sample_types", "error", known.filter(F.col("n_sample_types") > 1), *ALIQUOT_KEY))
        .unionByName(_fires("several_annotations", "error", known.filter(F.col("n_annotations") > 1), *ALIQUOT_KEY))
        .unionByName(
            _fires(
                "bad_cpt_name",
                "error",
                known.filter(annotated & bad_cpt_name(F.col("aliquot_submitter_id"))),
                *ALIQUOT_KEY,
            )
        )
    )
    return out


FILE_PROBLEMS = ["fastq_without_read", "unclassified_rna_bam", "bad_methylation_strategy"]


def file_problems() -> Column:
    """Legacy errors of a file row as an array of ``(check, detail)``: FASTQ
    without `_R1`/`_R2`, unclassifiable RNA-Seq BAM, methylation row with
    another strategy."""
    name = F.col("file_name")
    strategy = F.col("experimental_strategy")
    return F.array_compact(
        F.array(
            F.when(
                (F.col("data_format") == "FASTQ") & ~name.contains("_R1") & ~name.contains("_R2"),
                F.struct(F.lit("fastq_without_read").alias("check"), name.alias("detail")),
            ),
            F.when(
                is_rna_bam(strategy, F.col("data_format")) & rna_bam_label(name, "v2").isNull(),
                F.struct(F.lit("unclassified_rna_bam").alias("check"), name.alias("detail")),
            ),
            F.when(
                (F.col("source") == "methylation") & ~F.coalesce(strategy == "Methylation Array", F.lit(False)),
                F.struct(F.lit("bad_methylation_strategy").alias("check"), strategy.alias("detail")),
            ),
        )
    )


def file_check_problems(files: DataFrame) -> DataFrame:
    """Per-file legacy errors as rows ``(check, severity, source, uuid, detail)``."""
    return (
        files.select("source", "uuid", F.explode(file_problems()).alias("p"))
        .select(F.col("p.check").alias("check"), F.lit("error").alias("severity"), "source", "uuid", F.col("p.detail").alias("detail"))
    )


def check_files(files: DataFrame) -> DataFrame:
    return file_check_problems(files).dropDuplicates(["check", "source", "uuid"])


def catalog_problem_files(files: DataFrame, cases: DataFrame, aliquots: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Why a catalog leaves a file out or cannot name it: one row per distinct
    (version, source, uuid, reason) of the listed cases with read groups.

    Both versions leave out files without an aliquot; every other file listed
    here has a row without a name in that version's catalog."""
    live = cases.select("case").join(read_groups.select("case").distinct(), "case", "left_semi")
    own = files.select("source", "uuid", *ALIQUOT_KEY, F.transform(file_problems(), lambda p: p["check"]).alias("_checks")).distinct()
    own = join_facts(own, live, "case", "left_semi", hot=frequent_keys(files.select("case"), "case"))
    _, code_v3 = sample_code_columns(F.coalesce("sample_type", F.lit(UNKNOWN_SAMPLE_TYPE)), "v3")
    no_code = aliquots.groupBy(*ALIQUOT_KEY).agg(F.max(code_v3.isNull()).alias("_no_code_v3"))
    facts = resolve_aliquots(aliquots).join(no_code, ALIQUOT_KEY)
    _, code_v2 = sample_code_columns(F.col("sample_type"), "v2")
    unhashable = ~is_blank(F.col("aliquot_annotation")) & bad_cpt_name(F.col("aliquot_submitter_id"))
    rows = own.join(facts, ALIQUOT_KEY, "left")

    def reason(version: str, name: str, fires: Column) -> Column:
        return F.when(fires, F.struct(F.lit(version).alias("version"), F.lit(name).alias("reason")))

    missing = F.col("n_sample_types").isNull()
    reasons = F.array_compact(
        F.array(
            reason("v3", "missing_aliquot", missing),
            reason("v3", "unknown_sample_type", F.col("_no_code_v3")),
            reason("v2", "missing_aliquot", missing),
            reason("v2", "several_sample_types", F.col("n_sample_types") > 1),
            reason("v2", "several_annotations", F.col("n_annotations") > 1),
            reason("v2", "bad_cpt_name", unhashable & ~missing),
            reason("v2", "unknown_sample_type", (F.col("n_sample_types") <= 1) & code_v2.isNull()),
        )
    )
    checks = F.transform("_checks", lambda c: F.struct(F.lit("v2").alias("version"), c.alias("reason")))
    found = rows.select("source", "uuid", *ALIQUOT_KEY, F.explode(F.concat(reasons, checks)).alias("r"))
    one = found.groupBy("r.version", "source", "uuid", "r.reason").agg(F.min(F.struct(*ALIQUOT_KEY)).alias("_a"))
    return one.select("version", "source", "uuid", "reason", "_a.*")


def check_uuid_unique(catalog_rows: DataFrame) -> DataFrame:
    """uuids that are null or carry more than one distinct row."""
    rows = catalog_rows.distinct()
    counts = rows.groupBy("uuid").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("uuid").isNull() | (F.col("n_rows") > 1))


def counted(rows: DataFrame, checks: Observation, problems: dict[str, Column], example: Sequence[str]) -> DataFrame:
    """``rows`` as they are; while they are computed, ``checks`` counts those with
    each problem and notes the least of them by the columns ``example``."""
    named = F.concat_ws(" ", *[F.col(c).cast("string") for c in example])
    counts = [F.count_if(fires).alias(name) for name, fires in problems.items()]
    return rows.observe(checks, *counts, *[F.min(F.when(fires, named)).alias(f"{name}: first") for name, fires in problems.items()])


def write_checked(rows: DataFrame, checks: Observation, path: str) -> DataFrame:
    """Write ``rows`` as parquet to the new folder ``path`` and read them back,
    unless ``checks``, which observes them, counted a problem: then nothing is
    published and :class:`DataQualityError` tells how many rows have which."""
    spark, staged = rows.sparkSession, f"{path}-unchecked-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    found = [f"{name}: {n} rows, such as {checks.get[f'{name}: first']}" for name, n in checks.get.items() if not name.endswith(": first") and n]
    if found:
        remove_output(spark, staged)
        raise DataQualityError(f"not published: {'; '.join(found)}")
    publish_output(spark, staged, path)
    return spark.read.schema(rows.schema).parquet(path)
