"""The metadata graph as two tables, ``nodes(id, type, submitter_id, case)``
and ``edges(parent_id, child_id, type)`` (the child's type), built from saved lookups.

The decoded elements of each entity become "graph rows"
``(case, parent_id, parent_name, child_id, type, submitter_id)``: a sample
yields its whole subtree (sample, portions, analytes, aliquots) in one
array built with higher-order functions. Entity ids come from the service
where it gives them; a read group is known by its submitter id, and portions
and demographic records, which carry no id, get one derived from their parent
(and position). Lookups anchored on an aliquot *name* (read groups, arrays)
record ``parent_name``; it is resolved to the aliquot's id within the same
case when edges are derived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog import schemas
from biocatalog.sources import responses as R

# Types of node that may stand right above each type.
PARENT_TYPES = {
    "case": [],
    "sample": ["case"],
    "portion": ["sample"],
    "analyte": ["portion"],
    "aliquot": ["sample", "analyte"],
    "read_group": ["aliquot"],
    "raw_methylation_array": ["aliquot"],
    "submitted_aligned_reads": ["read_group"],
    "submitted_unaligned_reads": ["read_group"],
    "aligned_reads": ["submitted_aligned_reads", "submitted_unaligned_reads"],
    "demographic": ["case"],
}

_ROW = "struct<parent_id:string,child_id:string,type:string,submitter_id:string>"


def _row(parent: Column, child: Column, type_: str, submitter: Column) -> Column:
    return F.struct(
        parent.alias("parent_id"), child.alias("child_id"), F.lit(type_).alias("type"), submitter.cast("string").alias("submitter_id")
    )


def _rows_or_empty(array: Column) -> Column:
    return F.coalesce(array, F.array().cast(f"array<{_ROW}>"))


def _sample_subtree(case: Column, e: Column) -> Column:
    """All rows below one sample element, the sample itself included."""
    sample_id = e["id"]

    def portion_id(i: Column) -> Column:
        return F.concat(sample_id, F.lit("/portion/"), i.cast("string"))

    direct = _rows_or_empty(F.transform(e["aliquots"], lambda a: _row(sample_id, a["id"], "aliquot", a["submitter_id"])))
    portions = _rows_or_empty(
        F.transform(e["portions"], lambda p, i: _row(sample_id, portion_id(i), "portion", F.lit(None)))
    )
    analytes = _rows_or_empty(
        F.flatten(
            F.transform(
                e["portions"],
                lambda p, i: _rows_or_empty(
                    F.transform(p["analytes"], lambda an: _row(portion_id(i), an["id"], "analyte", an["submitter_id"]))
                ),
            )
        )
    )
    nested = _rows_or_empty(
        F.flatten(
            F.transform(
                e["portions"],
                lambda p, i: _rows_or_empty(
                    F.flatten(
                        F.transform(
                            p["analytes"],
                            lambda an: _rows_or_empty(
                                F.transform(an["aliquots"], lambda a: _row(an["id"], a["id"], "aliquot", a["submitter_id"]))
                            ),
                        )
                    )
                ),
            )
        )
    )
    return F.concat(F.array(_row(case, sample_id, "sample", e["submitter_id"])), direct, portions, analytes, nested)


def graph_rows(elements: DataFrame) -> DataFrame:
    """One row per (parent, child) link of the decoded lookups, plus a node for
    each case that has samples."""
    cols = ["case", "parent_id", "parent_name", "child_id", "type", "submitter_id"]

    samples = R.elements_of(elements, "sample", "case")
    sample_rows = samples.select(F.col("anchor").alias("case"), F.explode(_sample_subtree(F.col("anchor"), F.col("e"))).alias("r"))
    sample_rows = sample_rows.select("case", "r.parent_id", F.lit(None).cast("string").alias("parent_name"), "r.child_id", "r.type", "r.submitter_id")
    case_rows = samples.select(
        F.col("anchor").alias("case"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(None).cast("string").alias("parent_name"),
        F.col("anchor").alias("child_id"),
        F.lit("case").alias("type"),
        F.col("anchor").alias("submitter_id"),
    )

    read_groups = R.decode_read_groups(elements).select(
        "case",
        F.lit(None).cast("string").alias("parent_id"),
        F.col("aliquot_submitter_id").alias("parent_name"),
        F.col("read_group_submitter_id").alias("child_id"),
        F.lit("read_group").alias("type"),
        F.col("read_group_submitter_id").alias("submitter_id"),
    )
    parts = [sample_rows, case_rows.select(*cols), read_groups]
    for entity in ("submitted_aligned_reads", "submitted_unaligned_reads", "aligned_reads"):
        files = R.elements_of(elements, entity)
        parts.append(
            files.select(
                "case",
                F.col("anchor").alias("parent_id"),
                F.lit(None).cast("string").alias("parent_name"),
                F.col("e.id").alias("child_id"),
                F.lit(entity).alias("type"),
                F.col("e.file_name").alias("submitter_id"),
            )
        )
    arrays = R.elements_of(elements, "raw_methylation_array", "aliquot")
    parts.append(
        arrays.select(
            "case",
            F.lit(None).cast("string").alias("parent_id"),
            F.col("anchor").alias("parent_name"),
            F.col("e.id").alias("child_id"),
            F.lit("raw_methylation_array").alias("type"),
            F.col("e.submitter_id").alias("submitter_id"),
        )
    )
    demographics = R.elements_of(elements, "demographic", "case")
    parts.append(
        demographics.select(
            F.col("anchor").alias("case"),
            F.col("anchor").alias("parent_id"),
            F.lit(None).cast("string").alias("parent_name"),
            F.concat(F.col("anchor"), F.lit("/demographic/"), F.md5(F.to_json(F.struct(*[f"e.{f}" for f in schemas.ENTITY_FIELDS["demographic"]])))).alias("child_id"),
            F.lit("demographic").alias("type"),
            F.lit(None).cast("string").alias("submitter_id"),
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def nodes_and_edges(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of graph rows; name-anchored links are resolved to the
    aliquot of that name in the same case."""
    nodes = rows.select(F.col("child_id").alias("id"), "type", "submitter_id", "case").distinct()
    aliquots = nodes.filter(F.col("type") == "aliquot").select(
        "case", F.col("submitter_id").alias("parent_name"), F.col("id").alias("parent_id")
    )
    by_id = rows.filter(F.col("parent_id").isNotNull()).select("parent_id", "child_id", "type")
    by_name = rows.filter(F.col("parent_name").isNotNull()).select("case", "parent_name", "child_id", "type").join(
        aliquots, ["case", "parent_name"]
    )
    edges = by_id.unionByName(by_name.select("parent_id", "child_id", "type")).distinct()
    return nodes, edges


def graph_from_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of every ok lookup."""
    return nodes_and_edges(graph_rows(R.decode_elements(responses)))
