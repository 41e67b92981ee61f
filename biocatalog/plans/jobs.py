"""Jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one parquet dataset per input table (see ``sources.tables``).
The jobs only compose operators; nothing is collected to the driver except
where a job writes output (export, discovery, streaming), which then reads
its written result back so the returned plan starts from durable files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from biocatalog import schemas
from biocatalog.functions import clean_nulls
from biocatalog.operators import analysis as AN
from biocatalog.operators import changes as CH
from biocatalog.operators import discovery as D
from biocatalog.operators import graph as G
from biocatalog.operators import files as FL
from biocatalog.operators import logs as LG
from biocatalog.operators import lookups as LK
from biocatalog.operators import quality as Q
from biocatalog.operators import reports as RP
from biocatalog.operators import specimens as SP
from biocatalog.operators.ordering import number_rows
from biocatalog.operators.joins import frequent_keys, join_facts
from biocatalog.plans import catalog as C
from biocatalog.session import fresh_output_path, remove_output, run_concurrently
from biocatalog.streaming import lookup_outcomes as ST
from biocatalog.sources import case_list as CL
from biocatalog.sources import flat_files as FF
from biocatalog.sources import graph as SG
from biocatalog.sources import responses as R
from biocatalog.sources.tables import read_optional_table, read_table

log = logging.getLogger(__name__)


# --- loading ---


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _cases(spark: SparkSession, root: str) -> DataFrame:
    """Listed cases (case, disease, first_line_no)."""
    return CL.listed_cases(_table(spark, root, "case_list"))


def _ranked_cases(spark: SparkSession, root: str) -> DataFrame:
    return CL.scan_case_list(_table(spark, root, "case_list"))


def _raw_aliquots(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "aliquot_rows")


def _aliquots(spark: SparkSession, root: str) -> DataFrame:
    return SP.clean_aliquots(_raw_aliquots(spark, root))


def _files(spark: SparkSession, root: str) -> DataFrame:
    """Union of the three file tables (absent tables count as empty)."""
    return FL.union_file_sources(
        read_optional_table(spark, root, "submitted_files"),
        read_optional_table(spark, root, "harmonized_files"),
        read_optional_table(spark, root, "methylation_files"),
    )


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "api_responses")


def _elements(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_elements(_responses(spark, root))


def _suffix_rules(spark: SparkSession, root: str) -> DataFrame:
    return CL.scan_suffix_rules(_table(spark, root, "suffix_rules"))


# --- case list and flat tables ---


def scan_case_list(spark: SparkSession, root: str) -> DataFrame:
    return _ranked_cases(spark, root)


def rebuild_case_tables_from_flat_files(spark: SparkSession, root: str) -> DataFrame:
    return SP.aliquots_of_cases(_aliquots(spark, root), _cases(spark, root))


def scan_suffix_rules(spark: SparkSession, root: str) -> DataFrame:
    return _suffix_rules(spark, root)


def scan_read_group_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _table(spark, root, "read_group_rows")
    return clean_nulls(rows, ["experiment_name", "target_capture_kit_target_region"]).distinct()


def scan_file_tables(spark: SparkSession, root: str) -> DataFrame:
    return FL.scan_file_tables(_files(spark, root))


# --- saved lookups ---


def triage_responses(spark: SparkSession, root: str) -> DataFrame:
    return R.triage_responses(_responses(spark, root))


def response_status_by_entity(spark: SparkSession, root: str) -> DataFrame:
    return LK.response_status_by_entity(R.triage_responses(_responses(spark, root)))


def pending_lookups(spark: SparkSession, root: str) -> DataFrame:
    return LK.pending_lookups(R.triage_responses(_responses(spark, root)))


def flatten_direct_aliquots(spark: SparkSession, root: str) -> DataFrame:
    return R.flatten_direct_aliquots(_elements(spark, root))


def flatten_portion_aliquots(spark: SparkSession, root: str) -> DataFrame:
    return R.flatten_portion_aliquots(_elements(spark, root))


def union_aliquot_layouts(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_aliquots(_elements(spark, root))


def decode_read_group_responses(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_read_groups(_elements(spark, root))


def decode_demographic_responses(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_demographics(_elements(spark, root), _cases(spark, root))


def decode_methylation_responses(spark: SparkSession, root: str) -> DataFrame:
    elements = _elements(spark, root)
    return D.decode_methylation(elements, R.decode_aliquots(elements))


def decode_submitted_read_responses(spark: SparkSession, root: str) -> DataFrame:
    elements = _elements(spark, root)
    return D.decode_submitted_reads(elements, R.decode_read_groups(elements))


def decode_harmonized_read_responses(spark: SparkSession, root: str) -> DataFrame:
    elements = _elements(spark, root)
    submitted = D.decode_submitted_reads(elements, R.decode_read_groups(elements))
    return D.decode_harmonized_reads(elements, submitted)


def _discover(spark: SparkSession, root: str, out: str) -> tuple[D.DiscoveredTables, DataFrame]:
    """The discovery tables of the listed cases, written under ``out``, and the
    decoded lookups that they were made from (``out``/elements)."""

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    elements = R.store_elements(_responses(spark, root), f"{out}/elements")
    return D.discover(elements, _cases(spark, root), save), elements


def discover_files_from_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole discovery: writes the six tables and the coverage report of the
    listed cases under ``out`` (a fresh folder under the shared checkpoint
    folder by default) and returns all discovered files, read back. One pass
    decodes the lookups of all entities; each hop reads only its own."""
    out = out or fresh_output_path(spark, "discovery")
    tables, _ = _discover(spark, root, out)
    files = D.discovered_files(tables)
    run_concurrently(
        {
            "coverage_report": lambda: Q.cases_left_out(_cases(spark, root), tables.aliquots, tables.read_groups)
            .write.mode("overwrite")
            .parquet(f"{out}/coverage_report"),
            "files": lambda: files.write.mode("overwrite").parquet(f"{out}/files"),
        }
    )
    remove_output(spark, f"{out}/elements")
    return spark.read.schema(files.schema).parquet(f"{out}/files")


def preview_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every path of the listed cases from read group to harmonized file, with
    marks for where a preview of a case would stop. A preview is a filter on
    ``case_order`` and the marks."""
    out = fresh_output_path(spark, "preview")
    tables, elements = _discover(spark, root, out)
    rows = D.preview_rows(elements, tables.read_groups)
    rows.write.parquet(f"{out}/paths")
    remove_output(spark, f"{out}/elements")
    return D.mark_preview(spark.read.schema(rows.schema).parquet(f"{out}/paths"), tables.aliquots, _ranked_cases(spark, root))


# --- specimens ---


def filter_dna_aliquots(spark: SparkSession, root: str) -> DataFrame:
    return SP.filter_dna_aliquots(_raw_aliquots(spark, root))


def lookup_sample_codes_v3(spark: SparkSession, root: str) -> DataFrame:
    return SP.lookup_sample_codes(_aliquots(spark, root), "v3")


def lookup_sample_codes_v2(spark: SparkSession, root: str) -> DataFrame:
    return SP.lookup_sample_codes(_aliquots(spark, root), "v2")


def lookup_annotation_codes_v2(spark: SparkSession, root: str) -> DataFrame:
    return SP.lookup_annotation_codes_v2(_aliquots(spark, root))


def lookup_annotation_codes_user(spark: SparkSession, root: str) -> DataFrame:
    return SP.lookup_annotation_codes_user(_aliquots(spark, root), _table(spark, root, "annotation_codes"))


def merge_annotation_notes(spark: SparkSession, root: str) -> DataFrame:
    return SP.merge_annotation_notes(_raw_aliquots(spark, root))


def collect_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    return SP.collect_sample_ids(_raw_aliquots(spark, root))


def resolve_aliquots(spark: SparkSession, root: str) -> DataFrame:
    return SP.resolve_aliquots(_aliquots(spark, root))


def classify_annotations(spark: SparkSession, root: str) -> DataFrame:
    return SP.classify_annotations(_aliquots(spark, root))


def tag_aliquots_v3(spark: SparkSession, root: str) -> DataFrame:
    return SP.tag_aliquots_v3(_aliquots(spark, root))


def tag_aliquots_v2(spark: SparkSession, root: str) -> DataFrame:
    return SP.tag_aliquots_v2(_aliquots(spark, root))


def decode_aliquot_tags(spark: SparkSession, root: str) -> DataFrame:
    return SP.decode_aliquot_tags(SP.tag_aliquots_v2(_aliquots(spark, root)))


# --- files ---


def union_file_sources(spark: SparkSession, root: str) -> DataFrame:
    return _files(spark, root)


def dedupe_files(spark: SparkSession, root: str) -> DataFrame:
    return FL.dedupe_files(_files(spark, root))


def route_read_groups(spark: SparkSession, root: str) -> DataFrame:
    return FL.route_read_groups(_table(spark, root, "read_group_rows"))


def extract_filename_tokens(spark: SparkSession, root: str) -> DataFrame:
    return FL.extract_filename_tokens(_table(spark, root, "submitted_files"))


def _sequencing_files(spark: SparkSession, root: str) -> DataFrame:
    cols = ["uuid", "file_name", "experimental_strategy", "data_format"]
    return _table(spark, root, "submitted_files").select(*cols).unionByName(_table(spark, root, "harmonized_files").select(*cols))


def classify_rna_bams_v3(spark: SparkSession, root: str) -> DataFrame:
    return FL.classify_rna_bams(_sequencing_files(spark, root), "v3")


def classify_rna_bams_v2(spark: SparkSession, root: str) -> DataFrame:
    return FL.classify_rna_bams(_sequencing_files(spark, root), "v2")


def derive_data_variety(spark: SparkSession, root: str) -> DataFrame:
    return FL.derive_data_variety(_files(spark, root))


def derive_result_type(spark: SparkSession, root: str) -> DataFrame:
    return FL.derive_result_type(_files(spark, root))


def normalize_strategy(spark: SparkSession, root: str) -> DataFrame:
    return FL.normalize_strategy(_files(spark, root))


def derive_reference(spark: SparkSession, root: str) -> DataFrame:
    return FL.derive_reference(_files(spark, root))


def orphan_files(spark: SparkSession, root: str) -> DataFrame:
    return FL.orphan_files(_files(spark, root), _raw_aliquots(spark, root))


def match_suffix_rules(spark: SparkSession, root: str) -> DataFrame:
    return FL.match_suffix_rules(_files(spark, root), _suffix_rules(spark, root))


def storage_by_strategy(spark: SparkSession, root: str) -> DataFrame:
    return RP.storage_by_strategy(_files(spark, root), _cases(spark, root))


def order_files_by_case_list(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated files of listed cases numbered as the catalog is written:
    by the case's list position, then by the row's whole-line text."""
    files = _files(spark, root)
    positions = _cases(spark, root).select("case", "first_line_no")
    rows = join_facts(files.distinct(), positions, "case", hot=frequent_keys(files.select("case"), "case"))
    text_cols = [c for c in rows.columns if c not in ("source", "first_line_no")]
    text_cols = [c for c in ["case", "aliquot_submitter_id", "alignment", "submitter_id", "experimental_strategy", "data_format", "channel", "file_name", "file_size", "uuid", "md5sum", "state"] if c in text_cols]
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in text_cols])
    rows = rows.select("case", "uuid", "first_line_no", line.alias("line"))
    numbered = number_rows(rows, ["first_line_no", "line"], "position")
    return numbered.select("position", "case", "uuid", "line")


def preview_first_case(spark: SparkSession, root: str) -> DataFrame:
    """Submitted files, with read groups, of the first listed case only. The
    first case is a top-1 of the kept lines, so only one row reaches the join."""
    first = CL.kept_case_lines(_table(spark, root, "case_list")).orderBy("line_no").limit(1).select("case")
    read_groups = _table(spark, root, "read_group_rows").select(*SP.ALIQUOT_KEY).distinct()
    files = _table(spark, root, "submitted_files").join(F.broadcast(first), "case", "left_semi")
    return (
        files.join(read_groups.join(F.broadcast(first), "case", "left_semi"), SP.ALIQUOT_KEY, "left_semi")
        .select("case", "aliquot_submitter_id", "file_name", "uuid", "experimental_strategy")
        .distinct()
    )


# --- files joined to aliquots ---


def _joined_rows(spark: SparkSession, root: str, derive: Callable[[DataFrame], DataFrame] = lambda files: files) -> DataFrame:
    """Distinct file rows, as stored, joined to (cleaned) aliquot rows on case
    and aliquot. ``derive`` adds columns to the file rows before the join, so that
    long texts used only there need not move with them."""
    files = FL.union_file_sources(
        read_optional_table(spark, root, "submitted_files"),
        read_optional_table(spark, root, "harmonized_files"),
        read_optional_table(spark, root, "methylation_files"),
        na_alignment=False,
    )
    return FL.join_files_to_aliquots(derive(files.distinct()), _aliquots(spark, root))


def join_files_to_aliquots(spark: SparkSession, root: str) -> DataFrame:
    return _joined_rows(spark, root).select(
        "source",
        "case",
        "aliquot_submitter_id",
        "uuid",
        "file_name",
        "experimental_strategy",
        "alignment",
        "channel",
        "sample_submitter_id",
        "sample_type",
        "preservation_method",
        "aliquot_annotation",
    )


def _v3_named_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _joined_rows(spark, root)
    short, code = SP.sample_code_columns(F.col("sample_type"), "v3")
    tokens = FL.filename_token_columns(F.col("file_name"), F.col("data_format"), F.col("alignment"))
    variety = FL.data_variety(
        F.col("source"), F.col("channel"), F.col("file_name"), F.col("data_format"), F.col("alignment"), F.col("experimental_strategy")
    )
    return rows.select(
        "*",
        SP.annotation_class(F.col("aliquot_annotation")).alias("ann_class"),
        SP.aliquot_tag_v3(F.col("aliquot_annotation"), F.col("aliquot_submitter_id")).alias("aliquot_tag"),
        code.alias("code"),
        variety.alias("data_variety"),
        *tokens,
    )


def name_datasets_v3(spark: SparkSession, root: str) -> DataFrame:
    rows = _v3_named_rows(spark, root)
    name = C.dataset_name_v3(
        F.col("case"),
        F.col("ann_class"),
        F.col("aliquot_tag"),
        FL.strategy_name_part(F.col("experimental_strategy")),
        F.col("data_variety"),
        F.col("code"),
        F.col("alignment"),
    )
    return rows.select("source", "case", "aliquot_submitter_id", "sample_submitter_id", "uuid", name.alias("dataset_name"))


def build_metadata_json(spark: SparkSession, root: str) -> DataFrame:
    rows = _v3_named_rows(spark, root)
    meta = C.metadata_json(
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
    return rows.select("source", "uuid", "sample_submitter_id", meta.alias("metadata"))


def _v2_named_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _joined_rows(spark, root, C.with_v2_derivations)
    rows = FL.with_rule_suffix(rows, _suffix_rules(spark, root), "_suffix")
    _, code = SP.sample_code_columns(F.col("sample_type"), "v2")
    annotated = ~SP.is_blank(F.col("aliquot_annotation"))
    tag = F.when(annotated, F.concat(SP.annotation_code_v2(F.col("aliquot_annotation")), F.lit("_"), SP.aliquot_hash_v2(F.col("aliquot_submitter_id"))))
    return rows.select("*", code.alias("code"), tag.alias("aliquot_tag"))


def name_samples_v2(spark: SparkSession, root: str) -> DataFrame:
    rows = _v2_named_rows(spark, root)
    sample_name = C.sample_name_v2(
        F.col("case"),
        FL.strategy_name_part(F.col("experimental_strategy")),
        F.col("part"),
        F.col("has_part"),
        F.col("code"),
        F.col("aliquot_tag"),
        F.col("alignment"),
        F.col("_suffix"),
    )
    return rows.select("source", "case", "aliquot_submitter_id", "sample_submitter_id", "uuid", sample_name.alias("sample_name"))


def build_metadata_pairs(spark: SparkSession, root: str) -> DataFrame:
    rows = _v2_named_rows(spark, root)
    pairs = F.concat_ws(
        " ",
        F.when(F.col("aliquot_tag").isNotNull(), F.concat(F.lit("sample_tag="), F.col("aliquot_tag"))),
        F.when(C.nonempty(F.col("_suffix")).isNotNull(), F.concat(F.lit("local_meta="), F.col("_suffix"))),
    )
    return rows.select("source", "uuid", "sample_submitter_id", pairs.alias("sample_metadata"))


def check_uuid_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_uuid_unique(join_files_to_aliquots(spark, root))


# --- checks ---


def check_case_coverage(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return Q.check_case_coverage(
        _cases(spark, root),
        _raw_aliquots(spark, root),
        _table(spark, root, "read_group_rows"),
        files.filter(F.col("source") == "submitted"),
        files.filter(F.col("source") == "harmonized"),
        files,
        _table(spark, root, "demographic_rows"),
    ).select("check", "severity", "case")


def check_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_vocabulary(_cases(spark, root), _aliquots(spark, root), _table(spark, root, "read_group_rows"), _files(spark, root))


def check_aliquot_consistency(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_aliquot_consistency(_files(spark, root), _aliquots(spark, root))


def check_files(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_files(_files(spark, root))


def catalog_problem_files(spark: SparkSession, root: str) -> DataFrame:
    """To read before publishing: every file that a catalog leaves out or
    cannot name, with the reasons."""
    return Q.catalog_problem_files(_files(spark, root), _cases(spark, root), _aliquots(spark, root), _table(spark, root, "read_group_rows"))


# --- catalogs and reports ---


def _catalog_aliquots(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned aliquot rows; the catalogs de-duplicate their own projection."""
    return SP.clean_aliquots(_raw_aliquots(spark, root), distinct=False)


def catalog_v3(spark: SparkSession, root: str, project: str = C.DEFAULT_PROJECT, checks: Observation | None = None) -> DataFrame:
    return C.catalog_v3(
        _cases(spark, root), _catalog_aliquots(spark, root), _table(spark, root, "read_group_rows"), _files(spark, root), project, checks
    )


def submitted_catalog_v3(spark: SparkSession, root: str, project: str = C.DEFAULT_PROJECT) -> DataFrame:
    """The v3 catalog restricted to submitted sequencing files."""
    files = FL.union_file_sources(
        _table(spark, root, "submitted_files"),
        spark.createDataFrame([], _table(spark, root, "submitted_files").schema),
        spark.createDataFrame([], read_optional_table(spark, root, "methylation_files").schema),
    )
    return C.catalog_v3(
        _cases(spark, root), _catalog_aliquots(spark, root), _table(spark, root, "read_group_rows"), files, project
    )


def _legacy_rows(spark: SparkSession, root: str, checks: Observation | None = None) -> DataFrame:
    files, rules = _files(spark, root), _suffix_rules(spark, root)
    return C.legacy_rows(_cases(spark, root), _aliquots(spark, root), _table(spark, root, "read_group_rows"), files, rules, checks=checks)


def catalog_v2(spark: SparkSession, root: str, checks: Observation | None = None) -> DataFrame:
    return _legacy_rows(spark, root, checks).select(*C.CATALOG_V2_COLUMNS).distinct()


def publish_catalog(spark: SparkSession, root: str, out: str | None = None, version: str = "v3") -> DataFrame:
    """Write a catalog to the new folder ``out``, but only if every file of its
    cases can be named; otherwise nothing is published and the error counts the
    rows of each problem. The checks run while the catalog is written."""
    build, checks = {"v3": catalog_v3, "v2": catalog_v2}[version], Observation()
    return Q.write_checked(build(spark, root, checks=checks), checks, out or fresh_output_path(spark, "catalog"))


def catalog_v3_from_responses(spark: SparkSession, root: str, out: str | None = None, project: str = C.DEFAULT_PROJECT) -> DataFrame:
    """The v3 catalog of the listed cases built end to end from saved lookups:
    discovery writes the per-case tables, the catalog reads them."""
    out = out or fresh_output_path(spark, "discovery")
    discover_files_from_responses(spark, root, out)
    tables = {n: spark.read.parquet(f"{out}/{n}") for n in ("aliquots", "read_groups", "submitted_reads", "harmonized_reads", "methylation_array")}
    files = FL.union_file_sources(tables["submitted_reads"], tables["harmonized_reads"], tables["methylation_array"])
    aliquots = SP.clean_aliquots(tables["aliquots"], distinct=False)
    return C.catalog_v3(_cases(spark, root), aliquots, tables["read_groups"], files, project)


def catalog_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """For the move from the legacy to the current catalog: each file's name in
    both, and how many files share it."""
    out = fresh_output_path(spark, "name-crosswalk")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    return CH.name_crosswalk(catalog_v2(spark, root), catalog_v3(spark, root), save)


def tumor_normal_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For somatic variant calling: each tumor sequencing file with the normal file
    of the same case to compare it with."""
    return AN.tumor_normal_pairs(catalog_v3(spark, root))


def realignment_inputs(spark: SparkSession, root: str) -> DataFrame:
    """For realignment: each read group that discovery finds with the submitted
    files that hold its reads."""
    out = fresh_output_path(spark, "realignment")
    tables, elements = _discover(spark, root, out)
    inputs = AN.realignment_inputs(tables.read_groups, D.submitted_by_read_group(elements, tables.read_groups))
    inputs.write.parquet(f"{out}/inputs")
    remove_output(spark, f"{out}/elements")
    return spark.read.schema(inputs.schema).parquet(f"{out}/inputs")


def exome_capture_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Capture target regions of the listed cases' exome and targeted files."""
    files = _files(spark, root).filter(F.col("source").isin("submitted", "harmonized"))
    return FL.exome_capture_inputs(files, _table(spark, root, "read_group_rows"), _cases(spark, root))


def catalogs_from_case_folders(spark: SparkSession, folder: str, project: str = C.DEFAULT_PROJECT) -> DataFrame:
    """Both catalogs of a stored discovery run, in one form (column ``version``).

    ``folder`` holds the text files ``cases.txt``, ``suffix_rules.txt`` and
    ``annotation_codes.txt`` and, under ``cases/<case>/``, each case's
    tab-separated tables. The listed cases' many small files are read in one pass and
    written as one table under the shared folder. The legacy catalog takes its annotation
    codes from the given dictionary."""
    cases = CL.listed_cases(FF.read_lines(spark, f"{folder}/cases.txt", "line_no"))
    rules = CL.scan_suffix_rules(FF.read_lines(spark, f"{folder}/suffix_rules.txt", "rule_order"))
    codes = FF.scan_annotation_codes(spark, f"{folder}/annotation_codes.txt")
    names = ["aliquots", "read_groups", "submitted_reads", "harmonized_reads", "methylation_array"]
    tables = FF.gather_case_folders(spark, f"{folder}/cases", fresh_output_path(spark, "case-tables"), names, cases)
    aliquots, read_groups = tables["aliquots"], tables["read_groups"]
    files = FL.union_file_sources(tables["submitted_reads"], tables["harmonized_reads"], tables["methylation_array"])
    v3 = C.catalog_v3(cases, aliquots, read_groups, files, project)
    v2 = C.catalog_v2(cases, aliquots, read_groups, files, rules, codes=codes)
    shared = ["case", "disease", "experimental_strategy"]
    file = ["filename", "filesize", "data_format", "uuid", "md5", "metadata"]
    v2 = v2.withColumnsRenamed({"UUID": "uuid", "MD5": "md5", "sample_metadata": "metadata"})
    return v3.select(
        F.lit("v3").alias("version"), F.col("dataset_name").alias("name"), *shared, "sample_type", F.col("specimen_name").alias("specimen"), *file
    ).unionByName(
        v2.select(
            F.lit("v2").alias("version"),
            F.col("sample_name").alias("name"),
            *shared,
            F.col("short_sample_type").alias("sample_type"),
            F.col("aliquot").alias("specimen"),
            *file,
        )
    )


def demographics_from_case_folders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The demographics report of a stored discovery run: the records of the listed
    cases' folders, in the order of ``<folder>/cases.txt``.

    Written under ``out`` as tab-separated ``report`` with one header line, and as
    ``missing_cases`` the listed cases without a record, of which a warning tells
    the number. The disease is that of the record. Repeated records stay."""
    out = out or fresh_output_path(spark, "demographics")
    cases = CL.scan_case_list(FF.read_lines(spark, f"{folder}/cases.txt", "line_no"))
    records = FF.gather_case_folders(spark, f"{folder}/cases", f"{out}/records", ["demographics"], cases)["demographics"]
    report = RP.demographics_report(cases, records, own_disease=True)
    FF.write_tsv(report, f"{out}/report", order_by=["case_order"], columns=schemas.DEMOGRAPHICS.names)
    _write_missing_cases(spark, cases, records, out)
    return report


def _write_missing_cases(spark: SparkSession, cases: DataFrame, records: DataFrame, out: str) -> None:
    RP.cases_without_demographics(cases, records).orderBy("case_order").write.mode("overwrite").parquet(f"{out}/missing_cases")
    if missing := spark.read.parquet(f"{out}/missing_cases").count():
        log.warning("%d listed cases have no demographic record; see %s/missing_cases", missing, out)


def export_catalog_tsv(spark: SparkSession, root: str, out: str | None = None, version: str = "v3") -> DataFrame:
    """Write a catalog as unquoted TSV, cases in list order and then rows by
    whole-line text, with the version's header line (v2's starts with `# `);
    returns the written lines. An empty v3 catalog has no header line either.
    Earlier output in ``out`` is replaced."""
    out = out or fresh_output_path(spark, f"catalog{version[1:]}")
    catalog = catalog_v3(spark, root) if version == "v3" else catalog_v2(spark, root)
    columns = catalog.columns
    staged = fresh_output_path(spark, "catalog-rows")
    catalog.write.parquet(staged)
    ordered = join_facts(spark.read.schema(catalog.schema).parquet(staged), _cases(spark, root).select("case", "first_line_no"), "case")
    FF.write_tsv(
        ordered,
        out,
        header="plain" if version == "v3" else "hash",
        order_by=["first_line_no"],
        columns=columns,
        header_if_empty=version != "v3",
    )
    remove_output(spark, staged)
    return spark.read.schema("line string").text(out)


def demographics_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Demographic records of the listed cases in list order. Writes them under
    ``out`` as ``report``, and as ``missing_cases`` the listed cases without a
    record, of which a warning tells the number."""
    out = out or fresh_output_path(spark, "demographics")
    cases, records = _ranked_cases(spark, root), _table(spark, root, "demographic_rows")
    RP.demographics_report(cases, records).write.mode("overwrite").parquet(f"{out}/report")
    _write_missing_cases(spark, cases, records, out)
    return spark.read.parquet(f"{out}/report").orderBy("case_order")


def project_case_counts(spark: SparkSession, root: str) -> DataFrame:
    return RP.project_case_counts(_cases(spark, root))


def case_availability_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per case, how many tumor (T), normal (N) and tissue-normal (A) files
    each data type has, by the legacy catalog's rows and the files' alignment."""
    columns = [*C.CATALOG_V2_COLUMNS, "source", "alignment"]
    catalog = _legacy_rows(spark, root).select(*columns).distinct()
    code = F.try_element_at(
        F.create_map(*[F.lit(x) for pair in [("tumor", "T"), ("blood_normal", "N"), ("tissue_normal", "A")] for x in pair]),
        F.col("short_sample_type"),
    )
    rows = catalog.select(
        "case",
        "disease",
        "experimental_strategy",
        "alignment",
        "source",
        code.alias("code"),
    )
    return RP.case_availability_summary(rows)


# --- logs ---


def count_problem_logs(spark: SparkSession, root: str) -> DataFrame:
    return LG.count_problem_logs(_table(spark, root, "run_logs"))


def top_problem_logs(spark: SparkSession, root: str) -> DataFrame:
    logs = _table(spark, root, "run_logs")
    return LG.top_problem_logs(logs, "error").unionByName(LG.top_problem_logs(logs, "warning"))


def distinct_log_messages(spark: SparkSession, root: str) -> DataFrame:
    logs = _table(spark, root, "run_logs")
    return LG.distinct_log_messages(logs, "error").unionByName(LG.distinct_log_messages(logs, "warning"))


# --- graph and streaming ---


def nodes_with_path_to(
    spark: SparkSession, root: str, target_type: str = "aligned_reads", out: str | None = None, anchor_type: str = "case"
) -> DataFrame:
    """For every node of ``anchor_type`` (by default every case) in the saved
    lookups, the distinct nodes of ``target_type`` (by default harmonized
    files) reachable below it.

    One pass decodes every lookup. The graph rows made from it and the edges by
    type are written under ``out``, and the walk reads them back, so its lineage
    starts from durable files."""
    out = out or fresh_output_path(spark, "graph")
    elements = R.store_elements(_responses(spark, root), f"{out}/elements")
    SG.graph_rows(elements).write.mode("overwrite").parquet(f"{out}/graph_rows")
    remove_output(spark, f"{out}/elements")
    above = G.types_above(target_type, SG.PARENT_TYPES)
    nodes, edges = SG.nodes_and_edges(spark.read.parquet(f"{out}/graph_rows").filter(F.col("type").isin(above)))
    edges.write.mode("overwrite").partitionBy("type").parquet(f"{out}/edges")
    edges = spark.read.schema(edges.schema).parquet(f"{out}/edges")
    anchors = nodes.filter(F.col("type") == anchor_type).select(F.col("id").alias("anchor")).distinct()
    return G.nodes_with_path_to(nodes, edges, anchors, target_type, SG.PARENT_TYPES)


def stream_lookup_outcomes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ST.run_lookup_outcomes(spark, root, out)
