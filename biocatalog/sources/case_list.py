"""User-supplied text inputs: the case list, suffix rules and annotation codes.

Each arrives as numbered raw lines ``(line_no, line)``; parsing keeps the
line order as a column so that "first listing wins" and "in file order" are
plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.operators.ordering import number_by_integer_key

UNKNOWN_DISEASE = "unknown"


def kept_case_lines(case_list: DataFrame) -> DataFrame:
    """Listed lines as ``(line_no, case, disease)``: empty lines and lines
    starting with `#` are skipped; a line splits on tab into case and disease,
    extra fields are ignored and a missing or empty disease is `unknown`."""
    fields = F.split(F.col("line"), "\t")
    disease = F.try_element_at(fields, F.lit(2))
    return case_list.filter((F.col("line") != "") & ~F.col("line").startswith("#")).select(
        "line_no",
        F.try_element_at(fields, F.lit(1)).alias("case"),
        F.when(F.coalesce(disease, F.lit("")) == "", F.lit(UNKNOWN_DISEASE)).otherwise(disease).alias("disease"),
    )


def listed_cases(case_list: DataFrame) -> DataFrame:
    """Distinct listed cases ``(case, disease, first_line_no)``; the first
    listing wins. Cheaper than :func:`scan_case_list` when only the list
    order, not its rank numbers, is needed."""
    first = F.min(F.struct("line_no", "disease"))
    return (
        kept_case_lines(case_list)
        .groupBy("case")
        .agg(first.alias("_first"))
        .select("case", F.col("_first.disease").alias("disease"), F.col("_first.line_no").alias("first_line_no"))
    )


def scan_case_list(case_list: DataFrame) -> DataFrame:
    """One row per listed case: ``(case, disease, case_order)``, where
    case_order is the 1-based rank of the case's first line among kept lines."""
    ranked = number_by_integer_key(kept_case_lines(case_list), "line_no", "rank")
    first = F.min(F.struct("rank", "disease"))
    return (
        ranked.groupBy("case")
        .agg(first.alias("_first"))
        .select("case", F.col("_first.disease").alias("disease"), F.col("_first.rank").alias("case_order"))
    )


def scan_suffix_rules(suffix_rules: DataFrame) -> DataFrame:
    """Suffix rules ``(rule_order, key, experimental_strategy, suffix)``.

    Blank lines and `#` lines are skipped. Tokens are split on runs of white
    space: the first is the key, the last the suffix, and any middle tokens,
    joined by one space, the strategy (null for a uuid rule). One-token lines
    are skipped.
    """
    tokens = F.split(F.trim(F.regexp_replace("line", r"[ \t\r\n\f\v]+", " ")), " ")
    n = F.size(tokens)
    middle = F.array_join(F.slice(tokens, 2, F.greatest(n - 2, F.lit(1))), " ")
    return (
        suffix_rules.withColumn("_tokens", tokens)
        .filter(~F.col("line").startswith("#"))
        .filter((F.size("_tokens") >= 2) & (F.try_element_at("_tokens", F.lit(1)) != ""))
        .select(
            "rule_order",
            F.try_element_at("_tokens", F.lit(1)).alias("key"),
            F.when(n >= 3, middle).alias("experimental_strategy"),
            F.try_element_at("_tokens", F.lit(-1)).alias("suffix"),
        )
    )
