"""Reports and text inputs/outputs: availability summary, TSV export in list
order, per-case TSV folders read back. Rows are made up for the tests, after the
documented example of the summary."""

from __future__ import annotations

import glob
import os

from biocatalog.operators import reports as RP
from biocatalog.plans import jobs
from biocatalog.sources import responses as R
from tests.helpers import duck


def test_availability_summary_of_one_case(spark):
    rows = []
    for strategy in ("WGS", "WXS"):
        for alignment in ("submitted_aligned", "harmonized"):
            rows += [("C3L-00001", "LUAD", strategy, alignment, "reads", c) for c in "TNA"]
    rows += [("C3L-00001", "LUAD", "RNA-Seq", "submitted_unaligned", "reads", c) for c in "TTAA"]
    rows += [("C3L-00001", "LUAD", "Methylation Array", "NA", "methylation", c) for c in "TTAA"]
    rows += [("C3L-00001", "LUAD", "miRNA-Seq", al, "reads", c) for al in ("submitted_unaligned", "harmonized") for c in "TA"]
    rows += [("C3L-00001", "LUAD", "RNA-Seq", "harmonized", "reads", c) for c in "TTTAAA"]
    df = spark.createDataFrame(rows, "case string, disease string, experimental_strategy string, alignment string, source string, code string")
    got = RP.case_availability_summary(df).collect()[0].asDict()
    assert got["WGS.hg19"] == got["WXS.hg19"] == got["WGS.hg38"] == got["WXS.hg38"] == "T N A"
    assert got["RNA.fq"] == got["MethArray"] == "TT AA"
    assert got["miRNA.fq"] == got["miRNA.hg38"] == "T A"
    assert got["RNA.hg38"] == "TTT AAA"


def _lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_export_writes_header_then_list_order(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "catalog3")
    jobs.export_catalog_tsv(spark, root, out)
    lines = _lines(out)
    assert lines[0].split("\t")[0] == "dataset_name" and len(lines[0].split("\t")) == 15
    order = {r.case: r.case_order for r in jobs.scan_case_list(spark, root).collect()}
    keys = [(order[line.split("\t")[1]], line) for line in lines[1:]]
    assert keys == sorted(keys)
    assert len(lines) - 1 == jobs.catalog_v3(spark, root).count()


def test_legacy_export_header_starts_with_hash(spark, data_dir, scratch):
    out = os.path.join(scratch, "catalog2")
    jobs.export_catalog_tsv(spark, os.path.join(data_dir, "sf0.001"), out, version="v2")
    assert _lines(out)[0].startswith("# sample_name\tcase\t")


def test_availability_summary_counts_every_catalog_file(spark, data_dir):
    """The summary over a whole data folder equals a plain count of the legacy
    catalog's rows: per case, tumor (T), blood normal (N) and tissue normal
    (A) files of each data type, runs in that order joined by a space. Files
    without an alignment count for no data type of reads."""
    root = os.path.join(data_dir, "sf0.01")
    con = duck(root)
    aligned = dict(con.execute("SELECT uuid, alignment FROM submitted_files UNION SELECT uuid, alignment FROM harmonized_files").fetchall())
    assert None in aligned.values()
    catalog = jobs.catalog_v2(spark, root).collect()
    codes = {"tumor": "T", "blood_normal": "N", "tissue_normal": "A"}
    columns = ["WGS.hg19", "WXS.hg19", "RNA.fq", "miRNA.fq", "WGS.hg38", "WXS.hg38", "RNA.hg38", "miRNA.hg38", "MethArray"]
    short = {"WGS": "WGS", "WXS": "WXS", "RNA-Seq": "RNA", "miRNA-Seq": "miRNA"}
    counts: dict = {}
    for r in catalog:
        key = (r["case"], r["disease"])
        per_case = counts.setdefault(key, {})
        if r["data_format"] == "IDAT":
            column = "MethArray"
        elif r["experimental_strategy"] in short and aligned[r["UUID"]]:
            build = {"submitted_aligned": "hg19", "harmonized": "hg38", "submitted_unaligned": "fq"}[aligned[r["UUID"]]]
            column = f"{short[r['experimental_strategy']]}.{build}"
        else:
            continue
        code = codes.get(r["short_sample_type"])
        if column in columns and code:
            per_case.setdefault(column, {}).setdefault(code, 0)
            per_case[column][code] += 1
    expected = {
        key: {c: " ".join(code * cells.get(c, {}).get(code, 0) for code in "TNA" if cells.get(c, {}).get(code)) for c in columns}
        for key, cells in counts.items()
    }
    got = {(r["case"], r["disease"]): {c: r[c] for c in columns} for r in jobs.case_availability_summary(spark, root).collect()}
    assert got == expected
    assert any(v for cells in got.values() for v in cells.values())


def test_export_replaces_earlier_output_also_when_nothing_is_left(spark, data_dir, scratch, monkeypatch):
    root, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "again")
    assert jobs.export_catalog_tsv(spark, root, out).count() > 1
    whole = jobs.catalog_v3
    monkeypatch.setattr(jobs, "catalog_v3", lambda *a, **k: whole(*a, **k).limit(0))
    assert jobs.export_catalog_tsv(spark, root, out).count() == 0
    assert _lines(out) == []


def test_demographics_report_writes_its_rows_and_the_missing_cases(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    report = jobs.demographics_report(spark, root, scratch).collect()
    assert [r.case_order for r in report] == sorted(r.case_order for r in report)
    assert spark.read.parquet(f"{scratch}/report").count() == len(report)
    listed = {r.case for r in jobs.scan_case_list(spark, root).collect()}
    missing = {r.case for r in spark.read.parquet(f"{scratch}/missing_cases").collect()}
    assert missing and missing == listed - {r.case for r in report}


def test_one_odd_field_costs_no_other_value(spark):
    """A made-up response in which one file's size is text and another has an
    unexpected object."""
    body = '{"data":{"%s":[{"id":"u1","file_size":"7","file_name":"a"},{"id":"u2","file_size":8,"state":{"x":1}},{"id":"u3","file_size":"big"}]}}'
    for entity in ("submitted_aligned_reads", "submitted_unaligned_reads", "aligned_reads", "raw_methylation_array"):
        rows = spark.createDataFrame([("c", entity, "aliquot", "a", body % entity)], "case string, entity string, anchor_type string, anchor string, body string")
        rows = R.decode_elements(rows)
        found = R.methylation_elements(rows) if entity == "raw_methylation_array" else R.reads_elements(rows, entity)
        assert {r.uuid: r.file_size for r in found.collect()} == {"u1": 7, "u2": 8, "u3": None}
    people = '{"data":{"demographic":[{"gender":"female","days_to_birth":"-9000"},{"gender":"male","days_to_birth":-1}]}}'
    rows = spark.createDataFrame([("c", "demographic", "case", "c", people)], "case string, entity string, anchor_type string, anchor string, body string")
    assert {r.gender: r.days_to_birth for r in R.demographic_elements(R.decode_elements(rows)).collect()} == {"female": -9000, "male": -1}


def test_every_file_is_in_both_catalogs_or_listed_as_a_problem(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    listed = ",".join(f"'{r.case}'" for r in jobs.scan_case_list(spark, root).collect())
    query = """SELECT DISTINCT f.uuid, a.aliquot_submitter_id IS NOT NULL FROM (
        SELECT uuid, "case", aliquot_submitter_id FROM submitted_files UNION ALL
        SELECT uuid, "case", aliquot_submitter_id FROM harmonized_files UNION ALL
        SELECT uuid, "case", aliquot_submitter_id FROM methylation_files) f
        LEFT JOIN aliquot_rows a USING ("case", aliquot_submitter_id)
        WHERE f."case" IN (SELECT "case" FROM read_group_rows) AND f."case" IN """
    files = dict(duck(root).execute(f"{query} ({listed})").fetchall())
    problems: dict = {}
    for r in jobs.catalog_problem_files(spark, root).collect():
        problems.setdefault((r.version, r.uuid), set()).add(r.reason)
    for version, catalog, name in (("v3", jobs.catalog_v3, "dataset_name"), ("v2", jobs.catalog_v2, "sample_name")):
        named = {}
        for r in catalog(spark, root).collect():
            uuid = r["uuid" if version == "v3" else "UUID"]
            named[uuid] = named.get(uuid, True) and r[name] is not None
        assert set(named) == {u for u, known in files.items() if known}
        for uuid in files:
            assert named.get(uuid, False) == ((version, uuid) not in problems), (version, uuid)
