"""Discovery: from saved lookups to the per-case specimen and file tables.

Each "loop of remote lookups" of a per-case crawler becomes one equi-join
between the previous hop's table and the decoded lookups of the next entity,
keyed by the looked-up name (the lookup's anchor). Every hop ends with a
``distinct``: the graph is a DAG (pooled aliquots, read groups sharing one
file), so fan-in must be collapsed before the next join fans out again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.operators.files import route
from biocatalog.operators.joins import frequent_keys, join_facts
from biocatalog.operators.specimens import filter_dna_aliquots
from biocatalog.schemas import METHYLATION_COLUMNS, READS_COLUMNS
from biocatalog.session import run_concurrently
from biocatalog.sources import responses as R

READS_ENTITY = {"aligned": "submitted_aligned_reads", "unaligned": "submitted_unaligned_reads"}
ALIGNMENT_OF_ENTITY = {
    "submitted_aligned_reads": "submitted_aligned",
    "submitted_unaligned_reads": "submitted_unaligned",
}


def submitted_by_read_group(elements: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Submitted files of each read group (column ``anchor``), from lookups of
    the entity its library strategy routes to."""
    routed = read_groups.select(
        "case", "aliquot_submitter_id", F.col("read_group_submitter_id").alias("anchor"), route(F.col("library_strategy")).alias("route")
    ).filter(F.col("route").isNotNull())
    parts = []
    for route_name, entity in READS_ENTITY.items():
        files = R.reads_elements(elements, entity)
        matched = routed.filter(F.col("route") == route_name).join(files, "anchor")
        parts.append(matched.withColumn("alignment", F.lit(ALIGNMENT_OF_ENTITY[entity])).select("anchor", *READS_COLUMNS))
    return parts[0].unionByName(parts[1]).distinct()


def decode_submitted_reads(elements: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Submitted files of all read groups; a file that several share appears once."""
    return submitted_by_read_group(elements, read_groups).select(*READS_COLUMNS).distinct()


def decode_harmonized_reads(elements: DataFrame, submitted: DataFrame) -> DataFrame:
    """Harmonized files derived from each submitted file (lookups anchored on
    the submitted file's uuid); case and aliquot come from the submitted file."""
    parents = submitted.select("case", "aliquot_submitter_id", F.col("uuid").alias("anchor")).distinct()
    files = R.reads_elements(elements, "aligned_reads")
    return (
        parents.join(files, "anchor")
        .withColumn("alignment", F.lit("harmonized"))
        .select(*READS_COLUMNS)
        .distinct()
    )


def decode_methylation(elements: DataFrame, aliquots: DataFrame) -> DataFrame:
    """Array files of DNA aliquots, from lookups anchored on the aliquot name
    within the same case."""
    dna = filter_dna_aliquots(aliquots)
    files = R.methylation_elements(elements)
    return files.join(dna, ["case", "aliquot_submitter_id"], "left_semi").select(*METHYLATION_COLUMNS).distinct()


def decode_demographics(elements: DataFrame, cases: DataFrame) -> DataFrame:
    """Demographic records of listed cases, with the disease of the case list."""
    records = R.demographic_elements(elements)
    return (
        records.join(cases.select("case", "disease"), "case")
        .select("case", "disease", "ethnicity", "gender", "race", "days_to_birth")
        .distinct()
    )


@dataclass
class DiscoveredTables:
    """The six per-case tables a discovery run produces, for all cases."""

    aliquots: DataFrame
    read_groups: DataFrame
    submitted_reads: DataFrame
    harmonized_reads: DataFrame
    methylation_array: DataFrame
    demographics: DataFrame


def discover(elements: DataFrame, cases: DataFrame, save=None) -> DiscoveredTables:
    """Build the discovery tables of the listed ``cases`` from decoded lookups
    (``sources.responses.decode_elements``).

    Aliquots come from both sample layouts; read groups from lookups of those
    aliquots (same case); submitted files from their read groups by route;
    harmonized files from submitted ids; methylation from DNA aliquots. A case
    without read groups contributes no files at all, methylation included.

    ``save(df, name) -> DataFrame``, when given, persists each table as soon
    as it is built and returns the persisted copy, which the next hop reads:
    every hop then runs once, and a lost executor costs only its own hop.
    Tables that do not depend on each other are saved at the same time, in
    four waves: aliquots and demographics; read groups; submitted files and
    methylation arrays; harmonized files.
    """

    def wave(**tables: DataFrame) -> dict[str, DataFrame]:
        if save is None:
            return tables
        return run_concurrently({name: (lambda df=df, name=name: save(df, name)) for name, df in tables.items()})

    samples = elements.filter(F.col("entity") == "sample")
    hot = frequent_keys(samples, "anchor")
    listed = join_facts(samples, cases.select(F.col("case").alias("anchor")), "anchor", "left_semi", hot=hot)
    first = wave(aliquots=R.decode_aliquots(listed), demographics=decode_demographics(elements, cases))
    aliquots = first["aliquots"]
    read_groups = wave(
        read_groups=R.decode_read_groups(elements).join(
            aliquots.select("case", "aliquot_submitter_id").distinct(), ["case", "aliquot_submitter_id"], "left_semi"
        )
    )["read_groups"]
    in_use = join_facts(aliquots, read_groups.select("case").distinct(), "case", "left_semi", hot=hot)
    third = wave(
        submitted_reads=decode_submitted_reads(elements, read_groups),
        methylation_array=decode_methylation(elements, in_use),
    )
    submitted = third["submitted_reads"]
    harmonized = wave(harmonized_reads=decode_harmonized_reads(elements, submitted))["harmonized_reads"]
    return DiscoveredTables(aliquots, read_groups, submitted, harmonized, third["methylation_array"], first["demographics"])


DISCOVERED_FILE_COLUMNS = [
    "source",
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
    "channel",
]


def discovered_files(tables: DiscoveredTables) -> DataFrame:
    """All discovered files, one row per (source, uuid, case, aliquot); should
    lookups disagree about a file, the least row is kept, deterministically."""
    key = ["source", "uuid", "case", "aliquot_submitter_id"]
    rest = [c for c in DISCOVERED_FILE_COLUMNS if c not in key]

    def tagged(df: DataFrame, source: str) -> DataFrame:
        channel = F.col("channel") if "channel" in df.columns else F.lit(None).cast("string")
        return df.select(F.lit(source).alias("source"), *[c for c in READS_COLUMNS], channel.alias("channel"))

    files = (
        tagged(tables.submitted_reads, "submitted")
        .unionByName(tagged(tables.harmonized_reads, "harmonized"))
        .unionByName(tagged(tables.methylation_array.select(*READS_COLUMNS, "channel"), "methylation"))
    )
    picked = files.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in DISCOVERED_FILE_COLUMNS])


def preview_rows(elements: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Every path from a read group over its submitted files to the harmonized
    files derived from them; null where a path ends early."""
    submitted = submitted_by_read_group(elements, read_groups).withColumnsRenamed({"anchor": "read_group_submitter_id", "uuid": "submitted_uuid"})
    derived = R.reads_elements(elements, "aligned_reads").select(F.col("anchor").alias("submitted_uuid"), F.col("uuid").alias("harmonized_uuid")).distinct()
    files = submitted.join(derived, "submitted_uuid", "left")
    key = ["case", "aliquot_submitter_id", "read_group_submitter_id"]
    return read_groups.select(*key).distinct().join(files, key, "left")


def mark_preview(rows: DataFrame, aliquots: DataFrame, cases: DataFrame) -> DataFrame:
    """The paths of :func:`preview_rows` with their case's list position and two
    marks: ``first_read_group`` on all rows of the case's first read group (by
    its aliquot's least sample, then by name), ``first_harmonized`` on those of
    its first submitted file that has harmonized files. ``rows`` is read twice."""
    samples = aliquots.groupBy("case", "aliquot_submitter_id").agg(F.min("sample_submitter_id").alias("_sample"))
    rows = rows.join(samples, ["case", "aliquot_submitter_id"], "left")
    group = F.struct("_sample", "aliquot_submitter_id", "read_group_submitter_id")
    file = F.struct("aliquot_submitter_id", "alignment", "experimental_strategy", "data_format", "file_name", "submitted_uuid")
    firsts = rows.groupBy("case").agg(F.min(group).alias("_group"), F.min(F.when(F.col("harmonized_uuid").isNotNull(), file)).alias("_file"))
    per_case = cases.select("case", "case_order").join(firsts, "case")
    marked = join_facts(rows, per_case, "case", hot=frequent_keys(rows.select("case"), "case"))
    return marked.select(
        "case_order",
        "case",
        "aliquot_submitter_id",
        "read_group_submitter_id",
        "submitted_uuid",
        "harmonized_uuid",
        group.eqNullSafe(F.col("_group")).alias("first_read_group"),
        (F.col("submitted_uuid").isNotNull() & F.col("submitted_uuid").eqNullSafe(F.col("_file.submitted_uuid"))).alias("first_harmonized"),
    ).distinct()
