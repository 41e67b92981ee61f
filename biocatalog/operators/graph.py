"""Graph walk: for each anchor, the distinct nodes of a type below it.

The types of the entity graph form an order (case, sample, portion, analyte,
aliquot, read group, submitted file, harmonized file), so the walk takes one
type after the other: the nodes reached of a type are the children, of that
type, of all nodes reached of the types above it. Each edge is read once, however
deep the graph, and no node is out of reach.

Every step ends with ``distinct``, so that diamond paths (pooled aliquots, files
shared by read groups) do not multiply rows; a recursive CTE would return a node
once per path. A parent with a large share of all edges is split over several
tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.operators.joins import frequent_keys, join_facts


def types_above(target: str, parent_types: Mapping[str, Sequence[str]]) -> list[str]:
    """``target`` and all types from which it can be reached, parents first."""
    order: list[str] = []

    def visit(kind: str) -> None:
        if kind not in order:
            for parent in parent_types.get(kind, ()):
                visit(parent)
            order.append(kind)

    visit(target)
    return order


def nodes_with_path_to(
    nodes: DataFrame, edges: DataFrame, anchors: DataFrame, target_type: str, parent_types: Mapping[str, Sequence[str]]
) -> DataFrame:
    """``(anchor, id, type, submitter_id)``: distinct nodes of ``target_type``
    that descend from each anchor. An anchor (column `anchor`) matches a node by
    id or by submitter id; the anchor node itself is not its own descendant.

    ``nodes``: (id, type, submitter_id); ``edges``: (parent_id, child_id, type),
    the type being the child's, best stored by type, as each step reads its own; ``parent_types``: the types that may stand right
    above each type.
    """
    known = nodes.select("id", "type", "submitter_id").distinct()
    by_id = anchors.join(known.withColumn("anchor", F.col("id")), "anchor")
    by_name = anchors.join(known.withColumn("anchor", F.col("submitter_id")), "anchor")
    start = by_id.unionByName(by_name).select("anchor", F.col("id").alias("node"), "type").distinct()
    links = edges.select(F.col("parent_id").alias("node"), F.col("child_id").alias("child"), "type")
    hot = frequent_keys(links, "node")
    # Types with the same parents are reached in one step.
    steps: dict[tuple[str, ...], list[str]] = {}
    for kind in types_above(target_type, parent_types):
        steps.setdefault(tuple(parent_types.get(kind, ())), []).append(kind)
    reached: dict[str, DataFrame] = {}
    for parents, kinds in steps.items():
        above = start.filter(F.col("type").isin(list(parents))).select("anchor", "node")
        for step in {id(reached[p]): reached[p] for p in parents}.values():
            above = above.unionByName(step)
        own = links.filter(F.col("type").isin(kinds)).select("node", "child")
        reached |= dict.fromkeys(kinds, join_facts(own, above, "node", hot=hot).select("anchor", F.col("child").alias("node")).distinct())
    details = known.filter(F.col("type") == target_type).withColumnRenamed("id", "node")
    return reached[target_type].join(details, "node").select("anchor", F.col("node").alias("id"), "type", "submitter_id")
