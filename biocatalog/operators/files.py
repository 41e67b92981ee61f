"""File-level operators: the unioned file table and per-file derivations.

All derivations are ``when``/``regexp_extract``/``contains`` expressions over
columns of one row, so they run inside whole-stage code generation and add no
shuffle; only de-duplication and joins to aliquots shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog import vocab
from biocatalog.functions import literal_map
from biocatalog.operators.joins import join_facts
from biocatalog.schemas import FILE_COLUMNS

SOURCES = ("submitted", "harmonized", "methylation")


def union_file_sources(
    submitted: DataFrame, harmonized: DataFrame, methylation: DataFrame, na_alignment: bool = True
) -> DataFrame:
    """All rows of the three file tables (repeats kept) with a `source`
    column; `channel` and `submitter_id` only for methylation. A null
    alignment reads as the text `NA` unless ``na_alignment`` is false."""

    def column(name: str, source: str, present: set[str]) -> Column:
        if name == "source":
            return F.lit(source).alias("source")
        if name == "alignment" and na_alignment:
            return F.coalesce(F.col("alignment"), F.lit("NA")).alias("alignment")
        if name in present:
            return F.col(name)
        return F.lit(None).cast("string").alias(name)

    parts = [
        df.select(*[column(c, source, set(df.columns)) for c in FILE_COLUMNS])
        for source, df in zip(SOURCES, (submitted, harmonized, methylation))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_files(files: DataFrame) -> DataFrame:
    """Distinct file rows (all columns compared, nulls equal) with the number
    of input rows each stands for. Rows that share a uuid but differ stay."""
    return files.groupBy(*files.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def scan_file_tables(files: DataFrame) -> DataFrame:
    """The cleaned file table used to build catalogs: distinct rows without
    the methylation submitter id."""
    cols = [c for c in FILE_COLUMNS if c != "submitter_id"]
    return files.select(*cols).distinct()


# --- file-name derivations ---

TOKEN_PATTERNS = {
    "sample": r"_(S\d+)_",
    "lane": r"_(L\d\d\d)_",
    "read": r"_(R\d)",
    "index": r"_(I\d)_",
}


def has_name_tokens(data_format: Column, alignment: Column) -> Column:
    """Rows whose file names carry sequencer tokens: FASTQs and
    submitted_unaligned BAMs."""
    return (data_format == "FASTQ") | ((data_format == "BAM") & (alignment == "submitted_unaligned"))


def name_token(file_name: Column, token: str) -> Column:
    return F.nullif(F.regexp_extract(file_name, TOKEN_PATTERNS[token], 1), F.lit(""))


def filename_token_columns(file_name: Column, data_format: Column, alignment: Column) -> list[Column]:
    applies = has_name_tokens(data_format, alignment)
    return [F.when(applies, name_token(file_name, t)).alias(t) for t in TOKEN_PATTERNS]


def extract_filename_tokens(submitted: DataFrame) -> DataFrame:
    rows = submitted.select("uuid", "file_name", "data_format", "alignment").distinct()
    return rows.select(
        "uuid", "file_name", *filename_token_columns(F.col("file_name"), F.col("data_format"), F.col("alignment"))
    )


def is_rna_bam(strategy: Column, data_format: Column) -> Column:
    return (strategy == "RNA-Seq") & (data_format == "BAM")


def rna_bam_label(file_name: Column, version: str) -> Column:
    """First label of the version's priority list found in the file name:
    v3 returns '' when none matches, v2 returns null."""
    labels = vocab.RNA_BAM_LABELS_V3 if version == "v3" else vocab.RNA_BAM_LABELS_V2
    expr = None
    for label in labels:
        cond = file_name.contains(label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("") if version == "v3" else F.lit(None).cast("string"))


def classify_rna_bams(reads: DataFrame, version: str) -> DataFrame:
    rows = reads.filter(is_rna_bam(F.col("experimental_strategy"), F.col("data_format"))).select("uuid", "file_name")
    return rows.distinct().withColumn("label", rna_bam_label(F.col("file_name"), version))


def data_variety(
    source: Column,
    channel: Column,
    file_name: Column,
    data_format: Column,
    alignment: Column,
    strategy: Column,
    token_columns: list[Column] | None = None,
) -> Column:
    """v3 data variety: methylation channel; sequencer tokens joined by `_`;
    RNA-Seq BAM label; else ''. Never null. ``token_columns`` reuses tokens
    already extracted (sample, lane, read, index) instead of matching again."""
    parts = token_columns if token_columns is not None else [name_token(file_name, t) for t in TOKEN_PATTERNS]
    tokens = F.concat_ws("_", *parts)
    return (
        F.when(source == "methylation", F.coalesce(channel, F.lit("")))
        .when(has_name_tokens(data_format, alignment), tokens)
        .when(is_rna_bam(strategy, data_format), rna_bam_label(file_name, "v3"))
        .otherwise(F.lit(""))
    )


def result_type(source: Column, channel: Column, file_name: Column, data_format: Column, strategy: Column) -> Column:
    """v2 result type: RNA-Seq BAM label (null when unclassifiable),
    methylation channel, else `NA`."""
    return (
        F.when(is_rna_bam(strategy, data_format), rna_bam_label(file_name, "v2"))
        .when(source == "methylation", channel)
        .otherwise(F.lit("NA"))
    )


def _file_row_columns() -> dict[str, Column]:
    return {c: F.col(c) for c in FILE_COLUMNS}


def derive_data_variety(files: DataFrame) -> DataFrame:
    c = _file_row_columns()
    dv = data_variety(c["source"], c["channel"], c["file_name"], c["data_format"], c["alignment"], c["experimental_strategy"])
    return files.select("source", "uuid", dv.alias("data_variety")).distinct()


def derive_result_type(files: DataFrame) -> DataFrame:
    c = _file_row_columns()
    rt = result_type(c["source"], c["channel"], c["file_name"], c["data_format"], c["experimental_strategy"])
    return files.select("source", "uuid", rt.alias("result_type")).distinct()


def strategy_v3(strategy: Column) -> Column:
    return F.coalesce(F.try_element_at(literal_map(vocab.STRATEGY_V3.items()), strategy), strategy)


def strategy_name_part(strategy: Column) -> Column:
    return F.coalesce(F.try_element_at(literal_map(vocab.STRATEGY_NAME_PART.items()), strategy), strategy)


def normalize_strategy(files: DataFrame) -> DataFrame:
    s = F.col("experimental_strategy")
    return (
        files.select("experimental_strategy")
        .distinct()
        .select(
            "experimental_strategy",
            strategy_v3(s).alias("strategy_v3"),
            s.alias("strategy_v2"),
            strategy_name_part(s).alias("name_part"),
        )
    )


def reference_build(alignment: Column) -> Column:
    """v2 reference: submitted_aligned hg19, submitted_unaligned NA,
    harmonized hg38, anything else unchanged."""
    return (
        F.when(alignment == "submitted_aligned", F.lit("hg19"))
        .when(alignment == "submitted_unaligned", F.lit("NA"))
        .when(alignment == "harmonized", F.lit("hg38"))
        .otherwise(alignment)
    )


def derive_reference(files: DataFrame) -> DataFrame:
    return files.select("source", "uuid", "alignment").distinct().withColumn("reference", reference_build(F.col("alignment")))


# --- read-group routing ---


def route(library_strategy: Column) -> Column:
    return (
        F.when(library_strategy.isin(vocab.ALIGNED_STRATEGIES), F.lit("aligned"))
        .when(library_strategy.isin(vocab.UNALIGNED_STRATEGIES), F.lit("unaligned"))
        .otherwise(F.lit(None).cast("string"))
    )


def route_read_groups(read_groups: DataFrame) -> DataFrame:
    cols = ["case", "aliquot_submitter_id", "read_group_submitter_id", "library_strategy"]
    return read_groups.select(*cols).distinct().withColumn("route", route(F.col("library_strategy")))


# --- files and aliquots ---


def join_files_to_aliquots(files: DataFrame, aliquots: DataFrame) -> DataFrame:
    """Specimen facts of every file, matched on (case, aliquot_submitter_id).
    A pooled aliquot gives one row per sample; files without a match drop."""
    specimen = aliquots.select(
        "case", "aliquot_submitter_id", "sample_submitter_id", "sample_type", "preservation_method", "aliquot_annotation"
    ).distinct()
    return files.join(specimen, ["case", "aliquot_submitter_id"], "inner")


def orphan_files(files: DataFrame, aliquots: DataFrame) -> DataFrame:
    """Files whose aliquot is not among their case's aliquots, with the least
    other case that does hold an aliquot of that name."""
    rows = files.select("source", "uuid", "case", "aliquot_submitter_id")
    known = aliquots.select("case", "aliquot_submitter_id").distinct()
    # An outer join sorts all files once; Spark would take an anti-join apart into one for each file table.
    found = rows.join(known.withColumn("_known", F.lit(True)), ["case", "aliquot_submitter_id"], "left")
    # Only orphans are made distinct. Dealt by uuid for it, they leave the first join free to split a common aliquot.
    orphans = found.filter(F.col("_known").isNull()).drop("_known").repartition("uuid").distinct()
    holder = known.groupBy("aliquot_submitter_id").agg(F.min("case").alias("other_case"))
    return orphans.join(holder, "aliquot_submitter_id", "left").select(
        "source", "uuid", "case", "aliquot_submitter_id", "other_case"
    )


def match_suffix_rules(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Suffix of each file uuid from parsed rules ``(rule_order, key,
    experimental_strategy, suffix)``: every uuid rule on the file's uuid, then
    every aliquot rule whose strategy is the file's or `*`, each in rule
    order, concatenated. Only files with a match get a row."""
    keys = files.select("uuid", "aliquot_submitter_id", "experimental_strategy").distinct()
    uuid_rules = rules.filter(F.col("experimental_strategy").isNull()).select(
        F.col("key").alias("uuid"), F.lit(0).alias("_kind"), "rule_order", "suffix"
    )
    aliquot_rules = rules.filter(F.col("experimental_strategy").isNotNull()).select(
        F.col("key").alias("aliquot_submitter_id"),
        F.col("experimental_strategy").alias("_rule_strategy"),
        F.lit(1).alias("_kind"),
        "rule_order",
        "suffix",
    )
    by_uuid = keys.select("uuid").distinct().join(uuid_rules, "uuid")
    by_aliquot = (
        keys.join(aliquot_rules, "aliquot_submitter_id")
        .filter((F.col("_rule_strategy") == F.col("experimental_strategy")) | (F.col("_rule_strategy") == "*"))
        .select("uuid", "_kind", "rule_order", "suffix")
    )
    matches = by_uuid.unionByName(by_aliquot)
    ordered = F.array_sort(F.collect_list(F.struct("_kind", "rule_order", "suffix")))
    return matches.groupBy("uuid").agg(F.array_join(F.transform(ordered, lambda r: r["suffix"]), "").alias("suffix"))


def with_rule_suffix(rows: DataFrame, rules: DataFrame, name: str = "suffix") -> DataFrame:
    """``rows`` (with uuid, aliquot_submitter_id, experimental_strategy) plus
    the column ``name``: the suffixes of the rules matching each row, as in
    :func:`match_suffix_rules` (uuid rules, then aliquot rules whose strategy
    is the row's or `*`, each in rule order), null when none matches.

    The rules are aggregated per key first (one text per uuid, one sorted
    array per aliquot) and joined to the rows by two left joins; the matching
    is then a per-row filter."""
    by_uuid = (
        rules.filter(F.col("experimental_strategy").isNull())
        .groupBy(F.col("key").alias("uuid"))
        .agg(F.array_sort(F.collect_list(F.struct("rule_order", "suffix"))).alias("_uuid_rules"))
        .select("uuid", F.array_join(F.transform("_uuid_rules", lambda r: r["suffix"]), "").alias("_uuid_suffix"))
    )
    by_aliquot = (
        rules.filter(F.col("experimental_strategy").isNotNull())
        .groupBy(F.col("key").alias("aliquot_submitter_id"))
        .agg(F.array_sort(F.collect_list(F.struct("rule_order", "experimental_strategy", "suffix"))).alias("_aliquot_rules"))
    )
    joined = rows.join(by_uuid, "uuid", "left").join(by_aliquot, "aliquot_submitter_id", "left")
    strategy = F.col("experimental_strategy")
    matched = F.filter(
        F.coalesce(F.col("_aliquot_rules"), F.array().cast("array<struct<rule_order:bigint,experimental_strategy:string,suffix:string>>")),
        lambda r: (r["experimental_strategy"] == strategy) | (r["experimental_strategy"] == F.lit("*")),
    )
    suffix = F.concat(F.coalesce(F.col("_uuid_suffix"), F.lit("")), F.array_join(F.transform(matched, lambda r: r["suffix"]), ""))
    has_match = F.col("_uuid_suffix").isNotNull() | (F.size(matched) > 0)
    return joined.withColumn(name, F.when(has_match, suffix)).drop("_uuid_suffix", "_aliquot_rules").select(*rows.columns, name)


# --- capture regions ---

EXOME_STRATEGIES = ["WXS", "Targeted Sequencing"]
NO_REGION = ["", "null", "None", "Not Applicable"]


def exome_capture_inputs(files: DataFrame, read_groups: DataFrame, cases: DataFrame) -> DataFrame:
    """Capture target regions of every exome or targeted sequencing file of the
    listed ``cases``: those of the read groups with its case, aliquot and
    strategy, and how many of these have none.

    More than one region means that no single target fits the file."""
    chosen = files.filter(F.col("experimental_strategy").isin(EXOME_STRATEGIES))
    one = chosen.groupBy("source", "uuid").agg(F.min(F.struct("case", "aliquot_submitter_id", "experimental_strategy")).alias("_f"))
    one = join_facts(one.select("source", "uuid", "_f.*"), cases.select("case"), "case", "left_semi")
    region = F.col("target_capture_kit_target_region")
    groups = (
        read_groups.filter(F.col("library_strategy").isin(EXOME_STRATEGIES))
        .groupBy("case", "aliquot_submitter_id", F.col("library_strategy").alias("experimental_strategy"), "read_group_submitter_id")
        .agg(F.collect_set(F.when(~region.isin(NO_REGION), region)).alias("_regions"))
    )
    key = ["case", "aliquot_submitter_id", "experimental_strategy"]
    targets = groups.groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_regions")))).alias("_regions"),
        F.count(F.lit(1)).alias("_groups"),
        F.count_if(F.size("_regions") == 0).alias("_without"),
    )
    return one.join(targets, key, "left").select(
        "source",
        "uuid",
        *key,
        F.coalesce("_regions", F.array().cast("array<string>")).alias("capture_regions"),
        F.coalesce("_groups", F.lit(0)).cast("bigint").alias("n_read_groups"),
        F.coalesce("_without", F.lit(0)).cast("bigint").alias("n_without_region"),
    )
