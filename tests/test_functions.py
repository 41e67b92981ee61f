"""Column functions against documented examples and exact round trips."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from biocatalog import vocab
from biocatalog.functions import cpt_number, crc32_hex, crc32_hex_padded, hashids_decode, hashids_encode


def test_crc32_tags_of_known_aliquots(spark):
    names = ["CPT0000650008", "CPT0000160003", "CPT0170510019", "ALQ-31"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.c, r.p) for r in df.select("name", crc32_hex(F.col("name")).alias("c"), crc32_hex_padded(F.col("name")).alias("p")).collect()}
    assert got["CPT0000650008"] == ("8a5bb92", "08a5bb92")
    assert got["CPT0000160003"] == ("c5d22872", "c5d22872")
    assert got["CPT0170510019"] == ("8137371", "08137371")
    assert got["ALQ-31"] == ("e54155c", "0e54155c")


def test_hashids_of_documented_aliquots(spark):
    names = ["CPT0000650008", "CPT0000160003", "CPT0170510019", "CPT0088230009_1", "CPTabc", "CPT", "CPT12_x"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.n, r.h) for r in df.select("name", cpt_number(F.col("name")).alias("n"), hashids_encode(cpt_number(F.col("name"))).alias("h")).collect()}
    assert got["CPT0000650008"] == (650008, "qZq3G")
    assert got["CPT0000160003"] == (160003, "lYZoV")
    assert got["CPT0170510019"] == (170510019, "G66EqK0")
    assert got["CPT0088230009_1"] == (882300091, "lR60WNr")
    for bad in ("CPTabc", "CPT", "CPT12_x"):
        assert got[bad] == (None, None)


def test_hashids_round_trip_over_the_whole_long_range(spark):
    rng = random.Random(7)
    numbers = [0, 1, 43, 44, 45, 99, 100, 1935, 1936, 2**53 + 1, 2**63 - 1] + [rng.randrange(0, 2**63) for _ in range(3000)]
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint").select("n", hashids_encode(F.col("n")).alias("h"))
    rows = df.select("n", "h", hashids_decode(F.col("h")).alias("back")).collect()
    for r in rows:
        assert r.h == vocab.hashids_encode(r.n)
        assert r.back == r.n


def test_hashids_decode_rejects_text_that_is_not_a_code(spark):
    codes = ["qZq3Gx", "!!", "", None, "q"]
    df = spark.createDataFrame([(c,) for c in codes], "h string")
    got = [r.n for r in df.select(hashids_decode(F.col("h")).alias("n")).collect()]
    assert got == [None] * len(codes)
