"""Results do not depend on the number of partitions or on input row order."""

from __future__ import annotations

import os

from biocatalog.plans import catalog as C
from biocatalog.plans import jobs
from tests.helpers import rows


def test_catalogs_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few_v3, few_v2 = rows(jobs.catalog_v3(spark, root).collect()), rows(jobs.catalog_v2(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many_v3, many_v2 = rows(jobs.catalog_v3(spark, root).collect()), rows(jobs.catalog_v2(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few_v3 == many_v3 and few_v2 == many_v2


def test_catalog_does_not_depend_on_row_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    cases = jobs._cases(spark, root)
    aliquots = jobs._catalog_aliquots(spark, root)
    read_groups = jobs._table(spark, root, "read_group_rows")
    files = jobs._files(spark, root)
    shuffled = [df.repartition(7).orderBy(df.columns[-1]) for df in (cases, aliquots, read_groups, files)]
    a = rows(C.catalog_v3(cases, aliquots, read_groups, files).collect())
    b = rows(C.catalog_v3(*shuffled).collect())
    assert a == b


def test_catalog_from_saved_lookups(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    catalog = jobs.catalog_v3_from_responses(spark, root, os.path.join(scratch, "discovery"))
    discovered = spark.read.parquet(os.path.join(scratch, "discovery", "files"))
    names = catalog.select("uuid").distinct()
    assert catalog.count() > 0
    # Every catalogued file is a discovered file.
    assert names.join(discovered.select("uuid"), "uuid", "left_anti").count() == 0
    # Only files of an unknown sample type have no name.
    assert catalog.filter("(dataset_name IS NULL) != (sample_type IS NULL)").count() == 0


def test_catalog_splits_one_aliquot_holding_most_files(spark, data_dir):
    """One aliquot holds most file rows: with automatic broadcasts off (as for
    large tables), adaptive execution splits its join partition across tasks,
    and the catalog equals the one of the normal plan."""
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "sf0.001")
    cases = jobs._cases(spark, root)
    aliquots = jobs._catalog_aliquots(spark, root)
    read_groups = jobs._table(spark, root, "read_group_rows")
    files = jobs._files(spark, root)
    first = C.catalog_v3(cases, aliquots, read_groups, files).orderBy("uuid").select("case", "specimen_name").first()
    # Made-up files for the test, all on one existing aliquot, plus copies.
    hot = spark.range(0, 40000, 1, 8).select(
        F.lit("submitted").alias("source"),
        F.lit(first["case"]).alias("case"),
        F.lit(first["specimen_name"]).alias("aliquot_submitter_id"),
        F.lit("submitted_aligned").alias("alignment"),
        F.lit(None).cast("string").alias("submitter_id"),
        F.lit("WGS").alias("experimental_strategy"),
        F.lit("BAM").alias("data_format"),
        F.lit(None).cast("string").alias("channel"),
        F.concat(F.lit("hot_"), (F.col("id") % 20000).cast("string"), F.lit(".bam")).alias("file_name"),
        (F.col("id") % 20000).alias("file_size"),
        F.concat(F.lit("hot-"), (F.col("id") % 20000).cast("string")).alias("uuid"),
        F.lit("0" * 32).alias("md5sum"),
        F.lit("released").alias("state"),
    )
    skewed_files = files.unionByName(hot)
    expected = rows(C.catalog_v3(cases, aliquots, read_groups, skewed_files).collect())
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = C.catalog_v3(cases, aliquots, read_groups, skewed_files)
        got = rows(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(got) == len(expected) > 20000
    assert got == expected
    assert "SortMergeJoin(skew=true)" in plan
