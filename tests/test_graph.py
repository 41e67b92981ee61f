"""The graph walk against a plain breadth-first search over the same edges."""

from __future__ import annotations

import os
from collections import defaultdict

from biocatalog.operators.graph import nodes_with_path_to
from biocatalog.plans import jobs
from biocatalog.sources import graph as SG
from biocatalog.sources.tables import read_table


def brute_force(nodes, edges, anchors, target_type):
    children = defaultdict(set)
    for parent, child in edges:
        children[parent].add(child)
    kind = {i: (t, s) for i, t, s in nodes}
    by_name = defaultdict(set)
    for i, _, s in nodes:
        if s is not None:
            by_name[s].add(i)
    out = set()
    for anchor in anchors:
        start = ({anchor} if anchor in kind else set()) | by_name.get(anchor, set())
        frontier, seen = start, set()
        while frontier:
            frontier = {c for n in frontier for c in children.get(n, ())}
            seen |= frontier
        for node in seen:
            if kind.get(node, (None,))[0] == target_type:
                out.add((anchor, node, target_type, kind[node][1]))
    return out


# The real order of types, a shortcut, and a chain of ten made-up types.
PARENTS = SG.PARENT_TYPES | {f"link{i}": [f"link{i - 1}"] if i else ["case"] for i in range(9)}
PARENTS["aligned_reads"] = [*PARENTS["aligned_reads"], "aliquot", "link8"]


def run(spark, nodes, edges, anchors, target_type):
    nodes_df = spark.createDataFrame(nodes, "id string, type string, submitter_id string")
    kind = {node: of for node, of, _ in nodes}
    edges_df = spark.createDataFrame([(a, b, kind[b]) for a, b in edges], "parent_id string, child_id string, type string")
    anchors_df = spark.createDataFrame([(a,) for a in anchors], "anchor string")
    result = nodes_with_path_to(nodes_df, edges_df, anchors_df, target_type, PARENTS)
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows)), "the walk returns each (anchor, node) once"
    return set(rows)


def test_walk_matches_breadth_first_search_on_a_small_graph(spark):
    # A made-up graph with the awkward shapes of real metadata: an aliquot
    # pooled from two samples (diamond), a file shared by two read groups, a
    # harmonized file reachable at two depths, repeated edges, a node without
    # submitter id, an anchor given by name, an unknown anchor, and a long chain.
    nodes = [
        ("c1", "case", "C-1"),
        ("s1", "sample", "S-1"),
        ("s2", "sample", "S-2"),
        ("p1", "portion", None),
        ("an1", "analyte", "AN-1"),
        ("al1", "aliquot", "AL-1"),
        ("al2", "aliquot", "AL-2"),
        ("rg1", "read_group", "RG-1"),
        ("rg2", "read_group", "RG-2"),
        ("f1", "submitted_aligned_reads", "f1.bam"),
        ("h1", "aligned_reads", "h1.bam"),
        ("h2", "aligned_reads", "h2.bam"),
        ("c2", "case", "C-2"),
    ] + [(f"x{i}", "aligned_reads" if i == 9 else f"link{i}", None) for i in range(10)]
    edges = [
        ("c1", "s1"),
        ("c1", "s2"),
        ("s1", "p1"),
        ("p1", "an1"),
        ("an1", "al1"),
        ("s2", "al1"),
        ("s2", "al2"),
        ("al1", "rg1"),
        ("al1", "rg2"),
        ("rg1", "f1"),
        ("rg2", "f1"),
        ("rg2", "f1"),
        ("f1", "h1"),
        ("al2", "h1"),
        ("al2", "h2"),
        ("c2", "x0"),
    ] + [(f"x{i}", f"x{i + 1}") for i in range(9)]
    anchors = ["c1", "S-2", "AL-2", "nobody", "c2", "x3"]
    for target in ["aligned_reads", "aliquot", "submitted_aligned_reads", "case"]:
        expected = brute_force(nodes, edges, anchors, target)
        assert run(spark, nodes, edges, anchors, target) == expected
    # c2 reaches x9 through ten edges, x3 through six.
    got = run(spark, nodes, edges, anchors, "aligned_reads")
    assert {("x3", "x9", "aligned_reads", None), ("c2", "x9", "aligned_reads", None)} <= got


def test_walk_over_saved_lookups_matches_breadth_first_search(spark, data_dir):
    for folder in ["sf0.001", "odd"]:
        root = os.path.join(data_dir, folder)
        nodes_df, edges_df = SG.graph_from_responses(read_table(spark, root, "api_responses"))
        nodes = [tuple(r) for r in nodes_df.select("id", "type", "submitter_id").distinct().collect()]
        edges = [tuple(r) for r in edges_df.select("parent_id", "child_id").collect()]
        cases = sorted({i for i, t, _ in nodes if t == "case"})
        assert cases, "the saved lookups hold cases"
        expected = brute_force(nodes, edges, cases, "aligned_reads")
        got = {tuple(r) for r in jobs.nodes_with_path_to(spark, root).collect()}
        assert got == expected
        assert expected, "some harmonized file is reachable"
        files = {tuple(r) for r in jobs.nodes_with_path_to(spark, root, "submitted_unaligned_reads").collect()}
        assert files == brute_force(nodes, edges, cases, "submitted_unaligned_reads")
        assert all(row[2] == "submitted_unaligned_reads" for row in files)


def test_walk_from_aliquots_matches_breadth_first_search(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    nodes_df, edges_df = SG.graph_from_responses(read_table(spark, root, "api_responses"))
    nodes = [tuple(r) for r in nodes_df.select("id", "type", "submitter_id").distinct().collect()]
    edges = [tuple(r) for r in edges_df.select("parent_id", "child_id").collect()]
    aliquots = sorted({i for i, t, _ in nodes if t == "aliquot"})
    expected = brute_force(nodes, edges, aliquots, "aligned_reads")
    got = {tuple(r) for r in jobs.nodes_with_path_to(spark, root, anchor_type="aliquot").collect()}
    assert got == expected
    assert expected, "some aliquot leads to a harmonized file"
