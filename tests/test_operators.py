"""Operators on small hand-made tables, including odd rows.

Most names are made up for the tests; some file names, annotation notes and tags
are the documented examples of the catalogs' formats and serve as golden values.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from biocatalog import schemas
from biocatalog.operators import files as FL
from biocatalog.operators import logs as LG
from biocatalog.operators import specimens as SP
from biocatalog.operators.analysis import realignment_inputs
from biocatalog.operators.changes import catalog_changes, name_crosswalk
from biocatalog.operators.joins import frequent_keys, join_facts
from biocatalog.plans import catalog as C
from biocatalog.operators.quality import DataQualityError, write_checked
from biocatalog.sources import case_list as CL
from biocatalog.sources import responses as R


def _aliquots(spark, rows):
    return spark.createDataFrame(rows, schemas.ALIQUOTS)


def test_filename_tokens_and_variety(spark):
    rows = [
        ("f1", "170830_UNC31-K00269_0078_AHLCVMBBXX_AGTCAA_S18_L006_R1_001.fastq.gz", "FASTQ", "submitted_unaligned"),
        ("f2", "DLBCL11282_4198_RNAseq_R1.fastq.gz", "FASTQ", "submitted_unaligned"),
        ("f3", "sample_R10_x.fastq.gz", "FASTQ", "submitted_unaligned"),
        ("f4", "a_I1_b_R2.fastq.gz", "FASTQ", "submitted_unaligned"),
        ("f5", "x_S1_L001_R1_.bam", "BAM", "submitted_aligned"),
    ]
    df = spark.createDataFrame(rows, "uuid string, file_name string, data_format string, alignment string")
    out = {
        r.uuid: r
        for r in df.select(
            "uuid",
            *FL.filename_token_columns(F.col("file_name"), F.col("data_format"), F.col("alignment")),
            FL.data_variety(F.lit("submitted"), F.lit(None), F.col("file_name"), F.col("data_format"), F.col("alignment"), F.lit("RNA-Seq")).alias("v"),
        ).collect()
    }
    assert out["f1"].v == "S18_L006_R1" and out["f1"]["index"] is None
    assert out["f2"].v == "R1"
    assert out["f3"].read == "R1"
    assert out["f4"]["index"] == "I1" and out["f4"].v == "R2_I1"
    assert (out["f5"].sample, out["f5"].v) == (None, "")


def test_rna_bam_labels_differ_between_versions(spark):
    names = ["x.chimeric.transcriptome.bam", "x.rna_seq.transcriptome.gdc_realn.bam", "plain.bam", "y.genomic.bam"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: (r.v3, r.v2) for r in df.select("n", FL.rna_bam_label(F.col("n"), "v3").alias("v3"), FL.rna_bam_label(F.col("n"), "v2").alias("v2")).collect()}
    assert got["x.chimeric.transcriptome.bam"] == ("chimeric", "transcriptome")
    assert got["x.rna_seq.transcriptome.gdc_realn.bam"] == ("transcriptome", "transcriptome")
    assert got["plain.bam"] == ("", None)
    assert got["y.genomic.bam"] == ("genomic", "genomic")


def test_annotation_classes_and_legacy_codes(spark):
    notes = [
        "Duplicate item: Additional DNA requested",
        "Duplicate item: CCRCC Tumor heterogeneity study aliquot",
        "  Original DNA Aliquot ",
        "Duplicate item: Additional DNA requested;Original DNA Aliquot",
        "Échantillon remplacé",
        None,
    ]
    df = spark.createDataFrame([(n,) for n in notes], "a string")
    got = [(r.c, r.k) for r in df.select(SP.annotation_class(F.col("a")).alias("c"), SP.annotation_code_v2(F.col("a")).alias("k")).collect()]
    assert got[0] == ("ADD", "ADNA")
    assert got[1] == ("DUP", "HET")
    assert got[2] == ("ANN", "ODNA")
    assert got[3] == ("ADD", "UNK")
    assert got[4][0] == "ANN"
    assert got[5][0] == "ALQ"


def test_collect_sample_ids_of_a_pooled_aliquot(spark):
    rows = [
        ("C1", "C3L-00016-04", "s4", "Primary Tumor", "Frozen", "CPT0000160003", "a1", "DNA", None),
        ("C1", "C3L-00016-01", "s1", "Primary Tumor", "Frozen", "CPT0000160003", "a1", "DNA", None),
        ("C1", "C3L-00016-01", "s1", "Primary Tumor", "Frozen", "CPT0000160003", "a1", "DNA", None),
        ("C1", "C3L-00016-31", "s3", "Blood Derived Normal", None, "CPT0000560002", "a2", "DNA", None),
    ]
    out = SP.collect_sample_ids(_aliquots(spark, rows)).collect()
    ids = {(r.sample_submitter_id, r.aliquot_submitter_id): r.sample_ids for r in out}
    assert len(out) == 3
    assert ids[("C3L-00016-04", "CPT0000160003")] == "C3L-00016-01,C3L-00016-04"
    assert ids[("C3L-00016-31", "CPT0000560002")] == "C3L-00016-31"


def test_case_list_parsing_keeps_first_listing(spark):
    lines = [(1, "# case\tdisease"), (2, "A\tLUAD"), (3, ""), (4, "B"), (5, "A\tGBM"), (6, "C\tX\textra"), (7, "# D\tX"), (8, "E\t")]
    df = spark.createDataFrame(lines, schemas.CASE_LIST)
    got = {r.case: (r.disease, r.case_order) for r in CL.scan_case_list(df).collect()}
    assert got == {"A": ("LUAD", 1), "B": ("unknown", 2), "C": ("X", 4), "E": ("unknown", 5)}


def test_suffix_rules_parse_two_word_strategies(spark):
    lines = [(1, "CPT0170510019\tWGS .high_cov"), (2, "CPT0170510019  *   .core"), (3, "ea59f382 .random"), (4, "# note"), (5, ""), (6, "ALQ-1 Targeted Sequencing .t"), (7, "lonely")]
    rules = CL.scan_suffix_rules(spark.createDataFrame(lines, schemas.SUFFIX_RULES)).orderBy("rule_order").collect()
    assert [(r.key, r.experimental_strategy, r.suffix) for r in rules] == [
        ("CPT0170510019", "WGS", ".high_cov"),
        ("CPT0170510019", "*", ".core"),
        ("ea59f382", None, ".random"),
        ("ALQ-1", "Targeted Sequencing", ".t"),
    ]


def test_suffix_matching_puts_uuid_rules_first(spark):
    lines = [(1, "CPT0170510019\tWGS .high_cov"), (2, "CPT0170510019 * .core"), (3, "ea59f382 .random"), (4, "CPT0170510019 WXS .no")]
    rules = CL.scan_suffix_rules(spark.createDataFrame(lines, schemas.SUFFIX_RULES))
    files = spark.createDataFrame([("ea59f382", "CPT0170510019", "WGS")], "uuid string, aliquot_submitter_id string, experimental_strategy string")
    got = FL.match_suffix_rules(files, rules).collect()
    assert [(r.uuid, r.suffix) for r in got] == [("ea59f382", ".random.high_cov.core")]


def test_response_triage(spark):
    # Bodies are made up for the test: a timeout, a throttle page, a refusal,
    # a cut-off body and two good answers.
    bodies = [
        '{"errors":["Query timed out after 20 seconds"]}',
        "<html><body>503 Service Temporarily Unavailable</body></html>",
        '{"errors":["Unauthorized query."]}',
        '{"data":{"sample":[{"submitter_id":"x"',
        '{"data":{"sample":[]}}',
        '{"data":{"sample":[{"submitter_id":"a"},{"submitter_id":"b"}]}}',
        '{"errors":null,"data":{"sample":[]}}',
        # An answer with a count beside the list, as the service gives on request.
        '{"data":{"sample":[{"id":"1"}],"_sample_count":5}}',
        '{"data":[]}',
        # Text after a complete value, another quoting, and values that are no object.
        '{"data":{"sample":[]}} <html>error</html>',
        '{"data":{"sample":[]}}{"errors":["x"]}',
        '{"data":{"sample":[]}},"end of body"',
        "{'data':{'sample':[]}}",
        "[1]",
        "null",
        '"{}"',
        "",
        # A member named twice, blanks around, and elements of any type.
        '{"data":{"sample":[{"id":"1"}]},"x":1,"x":2}',
        '{"errors":["Unauthorized query."],"x":1,"x":2}',
        ' {"data":{"sample":[{"id":"1"},null,7]}}\n',
        '{"data":{"sample":{"id":"1"}}}',
        '{"errors":["Unauthorized query.","x"]}',
        '{"errors":"Unauthorized query."}',
    ]
    ts = datetime.datetime(2026, 3, 1)
    df = spark.createDataFrame([("C", "sample", "case", "C", i, ts, b) for i, b in enumerate(bodies)], schemas.API_RESPONSES)
    got = {r.attempt: (r.status, r.n_elements) for r in R.triage_responses(df).collect()}
    assert got == {0: ("retry", None), 1: ("retry", None), 2: ("fatal", None), 3: ("retry", None), 4: ("ok", 0), 5: ("ok", 2), 6: ("retry", None)} | {
        7: ("ok", 1), 8: ("ok", None), **dict.fromkeys(range(9, 17), ("retry", None)), 17: ("ok", 1), 18: ("fatal", None), 19: ("ok", 3),
        20: ("ok", None), 21: ("retry", None), 22: ("retry", None),
    }


def test_a_very_large_body_is_decoded_whole(spark):
    """A body of 20 million characters, in plain form and with a member named twice."""
    item = ',{"id":"abcdefghijklmnopqrstuvwxyz","aliquots":[{"id":"1"}]}'
    sizes = spark.createDataFrame([(300_000, ""), (30_000, '"x":1,"x":2,')], "n int, extra string").repartition(2)
    body = F.concat(F.lit("{"), F.col("extra"), F.lit('"data":{"_sample_count":7,"sample":[{"id":"first"}'), F.repeat(F.lit(item), F.col("n")), F.lit("]}}"))
    rows = sizes.select(F.lit("C").alias("case"), F.lit("sample").alias("entity"), F.lit("case").alias("anchor_type"), F.lit("C").alias("anchor"), body.alias("body"))
    found = R.decode_elements(rows).groupBy("e.id").agg(F.count("e.aliquots").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert {(r.id, r.n, r.rows) for r in found} == {("first", 0, 2), ("abcdefghijklmnopqrstuvwxyz", 330_000, 330_000)}


def test_a_count_beside_the_list_costs_no_row(spark):
    """A made-up response that also holds a count gives its aliquot."""
    body = '{"data":{"_sample_count":1,"sample":[{"submitter_id":"S","id":"s","aliquots":[{"submitter_id":"A","id":"a"}]}]}}'
    df = spark.createDataFrame([("C", "sample", "case", "C", 1, None, body)], schemas.API_RESPONSES)
    assert [(r.case, r.sample_id, r.aliquot_id) for r in R.decode_aliquots(R.decode_elements(df)).collect()] == [("C", "s", "a")]


def test_triage_keeps_the_stored_wall_clock_time(spark):
    ts = datetime.datetime(2026, 3, 29, 2, 30)  # does not exist in Berlin
    df = spark.createDataFrame([("C", "sample", "case", "C", 1, ts, "{}")], schemas.API_RESPONSES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        triaged = R.triage_responses(df)
        assert dict(triaged.dtypes)["fetched_at"] == "timestamp_ntz"
        assert triaged.first().fetched_at == ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_portion_layout_with_three_samples(spark):
    # A sample lookup in the nested layout, made up for the test: three samples,
    # ten aliquots of which eight are DNA.
    def analyte(kind, names):
        return {"submitter_id": f"an-{kind}", "id": f"an-{kind}-{names[0]}", "analyte_type": kind,
                "aliquots": [{"submitter_id": n, "id": f"id-{n}", "annotations": []} for n in names]}

    import json

    samples = [
        {"submitter_id": "S-1", "id": "s1", "sample_type": "Primary Tumor", "preservation_method": None,
         "portions": [{"analytes": [analyte("DNA", ["A1", "A2", "A3"]), analyte("RNA", ["R1"])]}]},
        {"submitter_id": "S-2", "id": "s2", "sample_type": None, "preservation_method": None,
         "portions": [{"analytes": [analyte("DNA", ["A4", "A5", "A6"])]}, {"analytes": []}]},
        {"submitter_id": "S-3", "id": "s3", "sample_type": "Blood Derived Normal", "preservation_method": "Frozen",
         "portions": [{"analytes": [analyte("DNA", ["A7", "A8"]), analyte("RNA", ["R2"])]}]},
    ]
    body = json.dumps({"data": {"sample": samples}})
    empty = json.dumps({"data": {"sample": [dict(s, portions=None, aliquots=[]) for s in samples]}})
    ts = datetime.datetime(2026, 3, 1)
    df = spark.createDataFrame([("C", "sample", "case", "C", 1, ts, body), ("C", "sample", "case", "C", 2, ts, empty)], schemas.API_RESPONSES)
    df = R.decode_elements(df)
    rows = R.flatten_portion_aliquots(df).collect()
    assert len(rows) == 10
    assert sum(r.analyte_type == "DNA" for r in rows) == 8
    assert {r.sample_type for r in rows if r.sample_submitter_id == "S-2"} == {"unknown"}
    assert R.flatten_direct_aliquots(df).count() == 0


def test_problem_logs_ignore_case_and_routine_warnings(spark):
    logs = [
        ("b.log", 1, "ERROR: broke"),
        ("a.log", 1, "Warning: x exists. Deleting"),
        ("a.log", 2, "an error happened"),
        ("c.log", 1, "WARNING: odd"),
        ("c.log", 2, "WARNING: odd"),
    ]
    df = spark.createDataFrame(logs, schemas.RUN_LOGS)
    assert {r.level: r.n_files for r in LG.count_problem_logs(df).collect()} == {"error": 2, "warning": 2}
    assert [r.path for r in LG.top_problem_logs(df, "error").orderBy("rank").collect()] == ["a.log", "b.log"]
    msgs = {(r.line, r.n_files) for r in LG.distinct_log_messages(df, "warning").collect()}
    assert msgs == {("WARNING: odd", 1)}


def _catalog_inputs(spark):
    cases = spark.createDataFrame([("C3N-00858", "CCRCC")], "case string, disease string")
    aliquots = _aliquots(
        spark,
        [
            ("C3N-00858", "C3N-00858-01", "s1", "Blood Derived Normal", "Frozen", "CPT0000650008", "a1", "DNA", "Duplicate item: CCRCC Tumor heterogeneity study aliquot"),
            ("C3N-00858", "C3N-00858-02", "s2", "Primary Tumor", "Frozen", "CPT0000160003", "a2", "RNA", None),
            ("C3N-00858", "C3N-00858-03", "s3", "Metastatic", "Frozen", "CPT0000999999", "a3", "DNA", None),
        ],
    )
    read_groups = spark.createDataFrame([("C3N-00858", "CPT0000650008", "rg1", "WXS", "e", None)], schemas.READ_GROUPS)
    submitted = spark.createDataFrame(
        [
            ("C3N-00858", "CPT0000650008", "submitted_aligned", "WXS", "BAM", "n.bam", 3_000_000_000, "u1", "m1", "released"),
            ("C3N-00858", "CPT0000160003", "submitted_unaligned", "RNA-Seq", "FASTQ", "x_S1_L001_R1_001.fastq.gz", 5, "u2", "m2", "released"),
            ("C3N-00858", "CPT0000160003", "submitted_unaligned", "RNA-Seq", "FASTQ", "x_S1_L001_R1_001.fastq.gz", 5, "u2", "m2", "released"),
            ("C3N-00858", "CPT0000999999", "submitted_aligned", "WGS", "BAM", "m.bam", 7, "u3", "m3", "released"),
            ("C3N-00858", "NOT-AN-ALIQUOT", "submitted_aligned", "WGS", "BAM", "o.bam", 7, "u4", "m4", "released"),
        ],
        schemas.READS,
    )
    harmonized = spark.createDataFrame(
        [("C3N-00858", "CPT0000160003", "harmonized", "RNA-Seq", "BAM", "z.rna_seq.transcriptome.gdc_realn.bam", 9, "u5", "m5", "released")],
        schemas.READS,
    )
    methylation = spark.createDataFrame(
        [("C3N-00858", "CPT0000650008", "NA", "sub", "u6", "Red", "r_Red.idat", 1, "IDAT", "Methylation Array", "m6", "released")],
        schemas.METHYLATION,
    )
    return cases, aliquots, read_groups, FL.union_file_sources(submitted, harmonized, methylation)


def test_catalog_v3_names_and_metadata(spark):
    cases, aliquots, read_groups, files = _catalog_inputs(spark)
    rows = {r.uuid: r for r in C.catalog_v3(cases, SP.clean_aliquots(aliquots), read_groups, files, "P").collect()}
    assert set(rows) == {"u1", "u2", "u3", "u5", "u6"}
    assert rows["u1"].dataset_name == "C3N-00858.DUP_8a5bb92.WXS.N"
    assert rows["u2"].dataset_name == "C3N-00858.RNA-Seq.S1_L001_R1.T"
    assert rows["u3"].dataset_name == "C3N-00858.WGS.M"
    assert rows["u5"].dataset_name == "C3N-00858.RNA-Seq.transcriptome.T.hg38"
    assert rows["u6"].dataset_name == "C3N-00858.DUP_8a5bb92.MethArray.Red.N"
    assert rows["u6"].experimental_strategy == "Methylation_Array"
    assert rows["u1"].filesize == 3_000_000_000
    assert rows["u2"].metadata == (
        '{"aliquot_tag":"ALQ_c5d22872","sample":"S1","lane":"L001","read":"R1",'
        '"gdc_sample_type":"Primary Tumor","state":"released","preservation_method":"Frozen"}'
    )


def test_a_catalog_with_an_unknown_sample_type_is_not_published(spark, scratch):
    cases, aliquots, read_groups, files = _catalog_inputs(spark)
    odd = aliquots.withColumn("sample_type", F.when(F.col("aliquot_id") == "a3", "primary tumor").otherwise(F.col("sample_type")))
    checks = Observation()
    with pytest.raises(DataQualityError, match="unknown_sample_type: 1 rows, such as C3N-00858 CPT0000999999 primary tumor"):
        write_checked(C.catalog_v3(cases, SP.clean_aliquots(odd), read_groups, files, "P", checks), checks, f"{scratch}/v3")
    assert os.listdir(scratch) == []
    checks = Observation()
    rows = C.catalog_v3(cases, SP.clean_aliquots(aliquots), read_groups, files, "P", checks)
    assert write_checked(rows, checks, f"{scratch}/v3").count() == 5
    assert os.listdir(scratch) == ["v3"]
    with pytest.raises(FileExistsError):
        checks = Observation()
        write_checked(C.catalog_v3(cases, SP.clean_aliquots(aliquots), read_groups, files, "P", checks), checks, f"{scratch}/v3")
    assert os.listdir(scratch) == ["v3"]


def test_catalog_v2_names(spark):
    cases, aliquots, read_groups, files = _catalog_inputs(spark)
    rows = {r.UUID: r for r in C.catalog_v2(cases, SP.clean_aliquots(aliquots), read_groups, files, None).collect()}
    # The orphan file has no aliquot. Metastatic is not a legacy sample type, so its file has no name.
    assert set(rows) == {"u1", "u2", "u3", "u5", "u6"}
    assert [uuid for uuid, r in rows.items() if r.sample_name is None] == ["u3"]
    assert rows["u1"].sample_name == "C3N-00858.WXS.N.HET_qZq3G"
    assert rows["u1"].reference == "hg19"
    assert rows["u1"].sample_metadata == "sample_tag=HET_qZq3G"
    assert rows["u2"].sample_name == "C3N-00858.RNA-Seq.R1.T"
    assert rows["u5"].sample_name == "C3N-00858.RNA-Seq.transcriptome.T.hg38"
    assert rows["u6"].sample_name == "C3N-00858.MethArray.Red.N.HET_qZq3G"
    assert rows["u6"].result_type == "Red"


def test_a_legacy_catalog_with_errors_is_not_published(spark, scratch):
    cases, aliquots, read_groups, files = _catalog_inputs(spark)
    other = files.withColumn("case", F.lit("unlisted"))  # not counted
    checks = Observation()
    rows = C.catalog_v2(cases, SP.clean_aliquots(aliquots), read_groups, files.union(other), None, checks=checks)
    with pytest.raises(DataQualityError) as raised:
        write_checked(rows, checks, f"{scratch}/v2")
    assert str(raised.value) == "not published: missing_aliquot: 1 rows, such as C3N-00858 NOT-AN-ALIQUOT u4; unknown_sample_type: 1 rows, such as C3N-00858 CPT0000999999 u3"
    sound = files.filter("uuid not in ('u3', 'u4')")
    checks = Observation()
    rows = C.catalog_v2(cases, SP.clean_aliquots(aliquots), read_groups, sound, None, checks=checks)
    plain = C.catalog_v2(cases, SP.clean_aliquots(aliquots), read_groups, sound, None)
    assert sorted(write_checked(rows, checks, f"{scratch}/v2").collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_a_key_with_half_of_all_rows_has_no_part_above_a_normal_partition(spark):
    """Keys 0 and 1 hold a half and a tenth of 80,000 rows; others hold one each."""
    row = F.col("id")
    big = spark.range(0, 80_000, 1, 6).select(F.when(row % 2 == 0, F.lit(0)).when(row % 10 == 1, F.lit(1)).otherwise(row).alias("k"), row.alias("v"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        hot = frequent_keys(big, "k")
        joined = join_facts(big, spark.range(80_000).select(row.alias("k"), F.lit("f").alias("f")), "k", hot=hot)
        assert joined.count() == 80_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    hashes = {r.k: r.h for r in spark.range(2).select(row.alias("k"), F.xxhash64("id").alias("h")).collect()}
    assert set(hot) == set(hashes.values())
    parts = big.filter("k < 2").withColumn("part", F.when(F.col("k") == 0, F.pmod(F.xxhash64("k", "v"), F.lit(hot[hashes[0]]))).otherwise(F.pmod(F.xxhash64("k", "v"), F.lit(hot[hashes[1]]))))
    assert parts.groupBy("k", "part").count().agg(F.max("count")).first()[0] <= 80_000 / 20
    assert frequent_keys(big.limit(0), "k") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_facts_equals_plain_join_and_spreads_hot_keys(spark, how):
    # Key "a" holds most rows (copies included), "z" has no facts, one key is null.
    big_rows = [("a", i % 50) for i in range(400)] + [("b", 1), ("b", 2), ("z", 3), (None, 4), ("c", 5)]
    big = spark.createDataFrame(big_rows, "k string, v int")
    facts = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "w"), ("c", "w2"), (None, "n")], "k string, f string")
    plain = big.join(facts, ["k"], how)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        split = join_facts(big, facts, ["k"], how)
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
        assert split.columns == plain.columns
        assert split.filter("k = 'a'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_exome_capture_inputs(spark):
    files = spark.createDataFrame(
        [("submitted", "u1", "c1", "a1", "WXS"), ("submitted", "u1", "c1", "a1", "WXS"), ("harmonized", "u2", "c1", "a2", "WXS"), ("submitted", "u3", "c1", "a1", "WGS"), ("submitted", "u4", "c9", "a1", "WXS")],
        "source string, uuid string, case string, aliquot_submitter_id string, experimental_strategy string",
    )
    groups = spark.createDataFrame(
        [("c1", "a1", "g1", "WXS", "kit B"), ("c1", "a1", "g1", "WXS", "kit B"), ("c1", "a1", "g2", "WXS", "kit A"), ("c1", "a1", "g3", "WXS", "null"), ("c1", "a1", "g4", "WGS", "kit C"), ("c2", "a2", "g5", "WXS", "kit D")],
        "case string, aliquot_submitter_id string, read_group_submitter_id string, library_strategy string, target_capture_kit_target_region string",
    )
    got = {r.uuid: tuple(r)[5:] for r in FL.exome_capture_inputs(files, groups, spark.createDataFrame([("c1",)], "case string")).collect()}
    assert got == {"u1": (["kit A", "kit B"], 3, 1), "u2": ([], 0, 0)}


CATALOG = "uuid string, dataset_name string, filesize bigint, md5 string"


def test_catalog_changes(spark):
    earlier = spark.createDataFrame([("same", "n", 1, None), ("same", "n", 1, None), ("gone", "g", 1, "m"), ("new size", "s", None, "m"), ("renamed", None, 1, "m")], CATALOG)
    current = spark.createDataFrame([("same", "n", 1, None), ("added", "g", 1, "m"), ("new size", "s", 2, "m"), ("renamed", "r", 1, "m")], CATALOG)
    got = {r.uuid: tuple(r)[1:] for r in catalog_changes(earlier, current).collect()}
    assert got == {"gone": ("removed", [], ["g"]), "added": ("added", [], ["g"]), "new size": ("changed", ["filesize"], ["s"]), "renamed": ("changed", ["dataset_name"], ["r"])}


def test_catalog_changes_shuffle_each_row_once(spark):
    """What is shuffled are the catalogs' rows as they are, not sets of their values."""
    rows = spark.createDataFrame([("u", "n", 1, "m")], CATALOG)
    plan = catalog_changes(rows, rows)._jdf.queryExecution().executedPlan().toString()
    _, *below = plan.split("Exchange ")
    assert len(below) == 1 and "collect" not in below[0]


def test_catalog_changes_of_files_with_several_rows(spark):
    """Sets of values are compared, null among them, also where single rows differ."""
    earlier = spark.createDataFrame([("swapped", "a", 1, "m"), ("swapped", "b", 2, "m"), ("fewer", "a", 1, None), ("fewer", "a", 1, "m"), (None, "x", 1, "m")], CATALOG)
    current = spark.createDataFrame([("swapped", "a", 2, "m"), ("swapped", "b", 1, "m"), ("fewer", "a", 1, "m"), ("fewer", "a", 1, "m"), (None, "y", 1, "m")], CATALOG)
    got = {r.uuid: tuple(r)[1:] for r in catalog_changes(earlier, current).collect()}
    assert got == {"swapped": ("changed", [], ["a", "b"]), "fewer": ("changed", ["md5"], ["a"]), None: ("changed", ["dataset_name"], ["x", "y"])}


def test_vocabulary_by_hand(spark):
    """Some entries of the dictionaries, written out independently of them."""
    types = {"Primary Tumor": ("T", "T"), "Solid Tissue Normal": ("A", "A"), "Saliva": ("V", None), "Slides": ("S", None), "unknown": ("X", None), "primary tumor": (None, None)}
    rows = spark.createDataFrame([(t,) for t in types], "t string")
    codes = [SP.sample_code_columns(F.col("t"), v)[1] for v in ("v3", "v2")]
    assert {r[0]: (r[1], r[2]) for r in rows.select("t", *codes).collect()} == types
    notes = {" PDA BIOTEXT RNA ": "BIOTEXT", "Original DNA Aliquot": "ODNA", "original DNA aliquot": "UNK"}
    rows = spark.createDataFrame([(n,) for n in notes], "n string")
    assert {r[0]: r[1] for r in rows.select("n", SP.annotation_code_v2(F.col("n"))).collect()} == notes


def test_realignment_inputs_by_hand(spark):
    """Made-up read groups: paired, one read missing, BAM only, mixed, and without files."""
    groups = spark.createDataFrame([("C", "A", name, "RNA-Seq", None, None) for name in ("pair", "half", "both", "none")] + [("C", "A", "bam", "WGS", None, None)] * 2, schemas.READ_GROUPS)
    files = [
        ("pair", "submitted_unaligned", "FASTQ", "x_S1_L002_R1_001.fastq.gz", "u1"),
        ("pair", "submitted_unaligned", "FASTQ", "x_S1_L001_R1_001.fastq.gz", "u2"),
        ("pair", "submitted_unaligned", "FASTQ", "x_S1_L001_R2_001.fastq.gz", "u3"),
        ("pair", "submitted_unaligned", "FASTQ", "x_S1_L002_R2_001.fastq.gz", "u4"),
        ("pair", "submitted_unaligned", "FASTQ", "x_S1_L002_R2_001.fastq.gz", "u4"),
        ("half", "submitted_unaligned", "FASTQ", "x_S1_L001_R1_001.fastq.gz", "u2"),
        ("half", "submitted_unaligned", "FASTQ", "x_S1_L001_I1_001.fastq.gz", "u5"),
        ("both", "submitted_unaligned", "BAM", "a.bam", "u6"),
        ("both", "submitted_unaligned", "FASTQ", "x_S1_L001_R1_001.fastq.gz", "u7"),
        ("bam", "submitted_aligned", "BAM", "b.bam", "u9"),
        ("bam", "submitted_aligned", "BAM", "a.bam", "u8"),
        ("bam", "submitted_unaligned", "BAM", "other kind.bam", "u0"),
    ]
    submitted = spark.createDataFrame([("C", "A", *f) for f in files], "case string, aliquot_submitter_id string, anchor string, alignment string, data_format string, file_name string, uuid string")
    got = {r.read_group_submitter_id: tuple(r)[4:] for r in realignment_inputs(groups, submitted).collect()}
    assert got == {
        "pair": ("paired", [], ["u2", "u1"], ["u3", "u4"], []),
        "half": ("incomplete", [], ["u2"], [], ["u5"]),
        "both": ("incomplete", ["u6"], ["u7"], [], []),
        "bam": ("bam", ["u8", "u9"], [], [], []),
        "none": ("none", [], [], [], []),
    }


def test_name_crosswalk_of_odd_rows(spark):
    """Repeated rows, files without a uuid or a name, a file in two cases and a file
    of one catalog only: counts are of distinct uuids over a whole catalog."""
    legacy = [("f1", "a", "n1")] * 2 + [("f1", "b", "n1"), ("f2", "a", "n1"), (None, "a", "n1"), (None, "b", "n1"), ("f3", "a", None), ("f4", "a", "n2"), ("f5", None, "n3")]
    current = [("f1", "m1"), ("f1", "m2"), ("f2", "m1"), ("f2", "m1"), ("f3", "m3"), (None, "m3"), ("f5", None), ("f6", "m2")]
    got = name_crosswalk(
        spark.createDataFrame(legacy, "UUID string, case string, sample_name string"),
        spark.createDataFrame(current, "uuid string, dataset_name string"),
        lambda table, name: table,
    )
    assert got.columns == ["uuid", "case", "sample_name", "dataset_name", "n_files_v2", "n_files_v3"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [
            ("f1", "a", "n1", "m1", 3, 2),
            ("f1", "a", "n1", "m2", 3, 2),
            ("f1", "b", "n1", "m1", 3, 2),
            ("f1", "b", "n1", "m2", 3, 2),
            ("f2", "a", "n1", "m1", 3, 2),
            ("f3", "a", None, "m3", None, 2),
            ("f5", None, "n3", None, 1, None),
        ],
        key=repr,
    )


def test_orphan_files_of_odd_rows(spark):
    """Repeated files count once, an empty or missing key belongs to no case's aliquots
    unless it is listed so, and the least other case is told."""
    columns = "source string, uuid string, case string, aliquot_submitter_id string"
    known = [("submitted", "f1", "a", "x")] * 2
    orphans = [("submitted", "f2", "a", "y"), ("harmonized", "f2", "a", "y"), ("submitted", "f3", "a", "z"), (None, None, None, "x"), ("submitted", "f4", "a", None)]
    aliquots = [("a", "x"), ("a", "x"), ("c", "y"), ("b", "y"), ("a", None), ("", "")]
    got = FL.orphan_files(
        spark.createDataFrame(known + orphans * 3 + [("submitted", "f5", "", "")], columns), spark.createDataFrame(aliquots, "case string, aliquot_submitter_id string")
    )
    others = ["b", "b", None, "a", None]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(*row, other) for row, other in zip(orphans, others)], key=repr)


def test_name_crosswalk_gathers_no_cases_of_files_without_uuid(spark):
    saved = {}
    name_crosswalk(
        spark.createDataFrame([(None, "a", None), (None, "b", None), ("f1", "a", "n1")], "UUID string, case string, sample_name string"),
        spark.createDataFrame([("f1", "m1")], "uuid string, dataset_name string"),
        lambda table, name: saved.setdefault(name, table),
    )
    legacy = saved["names"].filter("version = 'v2'").collect()
    assert {r.uuid: len(r.cases) for r in legacy} == {None: 0, "f1": 1}
