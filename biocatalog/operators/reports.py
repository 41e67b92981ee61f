"""Project-level reports: demographics, case counts, storage and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.functions import clean_nulls
from biocatalog.operators.joins import frequent_keys, join_facts


def demographics_report(cases: DataFrame, demographics: DataFrame, own_disease: bool = False) -> DataFrame:
    """Demographic rows of listed cases (``cases``: case, disease, case_order),
    with the disease of the case list or, with ``own_disease``, of the record;
    rows are not de-duplicated. Sorted by case_order; the column is kept so the
    order survives any later shuffle."""
    records = clean_nulls(demographics, ["ethnicity", "gender", "race"])
    records, cases = (records, cases.drop("disease")) if own_disease else (records.drop("disease"), cases)
    return (
        records.join(cases.drop("first_line_no"), "case")
        .select("case_order", "case", "disease", "ethnicity", "gender", "race", "days_to_birth")
        .orderBy("case_order")
    )


def cases_without_demographics(cases: DataFrame, demographics: DataFrame) -> DataFrame:
    """Listed cases that have no demographic record."""
    return cases.join(demographics.select("case").distinct(), "case", "left_anti").select("case_order", "case", "disease")


def project_case_counts(cases: DataFrame) -> DataFrame:
    """Per disease (project): its number of listed cases and their sorted names."""
    return cases.groupBy("disease").agg(
        F.count(F.lit(1)).alias("n_cases"), F.array_sort(F.collect_list("case")).alias("cases")
    )


def storage_by_strategy(files: DataFrame, cases: DataFrame) -> DataFrame:
    """Bytes and files per (disease, strategy, alignment), each (source, uuid)
    counted once at its largest size. Two grouped aggregations, both partial
    (map-side) before their shuffle."""
    listed = join_facts(files, cases.select("case", "disease"), "case", hot=frequent_keys(files.select("case"), "case"))
    per_file = listed.groupBy("source", "uuid").agg(
        F.max("file_size").alias("file_size"),
        F.min(F.struct("case", "disease", "experimental_strategy", "alignment")).alias("_f"),
    )
    return (
        per_file.select(
            "_f.case", "_f.disease", "_f.experimental_strategy", F.coalesce("_f.alignment", F.lit("NA")).alias("alignment"), "file_size"
        )
        .groupBy("disease", "experimental_strategy", "alignment")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_distinct("case").alias("n_cases"),
            F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("total_bytes"),
            F.count_if(F.col("file_size").isNull()).alias("n_unknown_size"),
        )
    )


# Availability columns: (column, strategies, alignment or None for methylation).
AVAILABILITY_COLUMNS = [
    ("WGS.hg19", ["WGS"], "submitted_aligned"),
    ("WXS.hg19", ["WXS"], "submitted_aligned"),
    ("RNA.fq", ["RNA-Seq"], "submitted_unaligned"),
    ("miRNA.fq", ["miRNA-Seq"], "submitted_unaligned"),
    ("WGS.hg38", ["WGS"], "harmonized"),
    ("WXS.hg38", ["WXS"], "harmonized"),
    ("RNA.hg38", ["RNA-Seq"], "harmonized"),
    ("miRNA.hg38", ["miRNA-Seq"], "harmonized"),
    ("MethArray", None, None),
]
# Sample codes shown in the summary, in cell order.
AVAILABILITY_CODES = ["T", "N", "A"]


def case_availability_summary(catalog: DataFrame) -> DataFrame:
    """One row per (case, disease); per data type a cell repeating each sample
    code (T, N, A) once per file, runs joined by a space.

    ``catalog`` needs case, disease, experimental_strategy (as written in v2),
    alignment, code and source. Counting is one conditional aggregation per
    cell, so the whole summary is a single grouped aggregation."""
    aggs = []
    for name, strategies, alignment in AVAILABILITY_COLUMNS:
        if strategies is None:
            selects = F.col("source") == "methylation"
        else:
            selects = F.col("experimental_strategy").isin(strategies) & (F.col("alignment") == alignment)
        runs = [F.repeat(F.lit(code), F.count_if(selects & (F.col("code") == code)).cast("int")) for code in AVAILABILITY_CODES]
        aggs.append(F.concat_ws(" ", *[F.nullif(r, F.lit("")) for r in runs]).alias(name))
    return catalog.groupBy("case", "disease").agg(*aggs)
