"""Inputs for analyses: which files to realign together, and which to compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog.operators.discovery import ALIGNMENT_OF_ENTITY, READS_ENTITY
from biocatalog.operators.files import has_name_tokens, name_token, route
from biocatalog.operators.joins import join_facts

_READ_GROUP = ["case", "aliquot_submitter_id", "read_group_submitter_id", "library_strategy"]

TUMOR_TYPES = ["tumor", "recurrent_tumor", "metastatic", "additional_metastatic", "tumor_bone_marrow", "tumor_peripheral_blood"]
# Normal types, the one to prefer first.
NORMAL_TYPES = ["blood_normal", "buccal_normal", "tissue_normal"]
PAIRED_STRATEGIES = ["WGS", "WXS", "Targeted_Sequencing"]


def realignment_inputs(read_groups: DataFrame, submitted: DataFrame) -> DataFrame:
    """Each read group with the submitted files that hold its reads.

    ``submitted``: files by read group (column ``anchor``), as
    ``discovery.submitted_by_read_group`` gives them. The lists ``bams``, ``read1``,
    ``read2`` and ``other_files`` hold uuids in the order of file name and uuid, so
    that paired reads line up. ``layout``: `none` without files, `bam`, `paired`
    if both reads have equally many files, otherwise `incomplete`."""
    routes = F.create_map(*[F.lit(x) for name, entity in READS_ENTITY.items() for x in (ALIGNMENT_OF_ENTITY[entity], name)])
    read = F.when(has_name_tokens(F.col("data_format"), F.col("alignment")), name_token(F.col("file_name"), "read"))
    kind = F.when(F.col("data_format") == "BAM", "bams").when(read == "R1", "read1").when(read == "R2", "read2").otherwise("other_files")
    files = submitted.select("case", "aliquot_submitter_id", F.col("anchor").alias("read_group_submitter_id"), routes[F.col("alignment")].alias("_route"), "uuid", F.struct("file_name", "uuid", kind.alias("kind")).alias("file"))
    # Should lookups disagree about a file's name, the least one counts.
    files = files.groupBy(*files.columns[:-1]).agg(F.min("file").alias("file"))
    groups = read_groups.select(*_READ_GROUP).distinct().withColumn("_route", route(F.col("library_strategy")))
    rows = groups.join(files, [*_READ_GROUP[:3], "_route"], "left").groupBy(*_READ_GROUP).agg(F.array_sort(F.collect_set("file")).alias("files"))

    def uuids(kind: str) -> Column:
        return F.transform(F.filter("files", lambda f: f["kind"] == kind), lambda f: f["uuid"])

    lists = {kind: uuids(kind) for kind in ("bams", "read1", "read2", "other_files")}
    rows = rows.withColumns(lists)
    layout = (
        F.when(F.size("files") == 0, "none")
        .when(F.size("bams") == F.size("files"), "bam")
        .when((F.size("bams") == 0) & (F.size("read1") > 0) & (F.size("read1") == F.size("read2")), "paired")
        .otherwise("incomplete")
    )
    return rows.select(*_READ_GROUP, layout.alias("layout"), *lists)


def tumor_normal_pairs(catalog: DataFrame) -> DataFrame:
    """Each tumor BAM file of the current catalog with the normal file to compare it
    with: of equal case, strategy and alignment, the first by type (blood, buccal,
    tissue) and uuid. ``n_normals`` counts all that match; without any the normal
    file's columns are null. A pooled file of tumor and normal is neither."""
    bams = catalog.filter((F.col("data_format") == "BAM") & F.col("experimental_strategy").isin(PAIRED_STRATEGIES) & F.col("alignment").isin("submitted_aligned", "harmonized"))
    match = ["case", "experimental_strategy", "alignment"]
    place = F.array_position(F.array(*[F.lit(t) for t in NORMAL_TYPES]), F.col("sample_type"))
    files = bams.groupBy(*match, "uuid").agg(
        F.min("specimen_name").alias("aliquot"),
        F.coalesce(F.max(F.col("sample_type").isin(TUMOR_TYPES)), F.lit(False)).alias("tumor"),
        F.min(F.when(place > 0, place)).cast("int").alias("normal"),
    )
    normals = files.filter(~F.col("tumor") & F.col("normal").isNotNull())
    first = normals.groupBy(*match).agg(F.count(F.lit(1)).alias("n_normals"), F.min(F.struct("normal", "uuid", "aliquot")).alias("first"))
    tumors = files.filter(F.col("tumor") & F.col("normal").isNull()).select(*match, "uuid", "aliquot")
    return join_facts(tumors, first, match, "left").select(
        F.col("uuid").alias("tumor_uuid"),
        "alignment",
        "case",
        "experimental_strategy",
        F.col("aliquot").alias("tumor_aliquot"),
        F.col("first.uuid").alias("normal_uuid"),
        F.col("first.aliquot").alias("normal_aliquot"),
        F.get(F.array(*[F.lit(t) for t in NORMAL_TYPES]), F.col("first.normal") - 1).alias("normal_type"),
        F.coalesce("n_normals", F.lit(0)).cast("bigint").alias("n_normals"),
    )
