"""Catalogs compared: what changed between two, and how names carry over."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog.operators.joins import hot_keys, join_facts


def catalog_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Files added, removed or changed between two catalogs of the current form.

    One row per uuid whose distinct rows differ: ``change``; for changed files
    the columns whose sets of values differ (null is a value), else none; and the
    file's names in either catalog. Repeated rows and their order do not matter.

    Each row is shuffled once, as it is. Equal rows then become one that knows its
    catalogs, and a file's rows are only collected where they are compared."""
    columns = current.columns
    old, new = 1, 2
    both = earlier.select(F.lit(old).alias("_in"), *columns).unionByName(current.select(F.lit(new).alias("_in"), *columns))
    rows = both.repartition("uuid").groupBy(*columns).agg(F.bit_or("_in").alias("_in"))
    others = [c for c in columns if c != "uuid"]
    files = rows.groupBy("uuid").agg(F.min("_in").alias("_least"), F.bit_or("_in").alias("_any"), F.collect_list(F.struct("_in", *others)).alias("_rows"))

    def values(side: int, column: str) -> Column:
        return F.filter("_rows", lambda row: row["_in"].bitwiseAND(side) != 0)[column]

    def differs(column: str) -> Column:
        a, b = values(old, column), values(new, column)
        return (F.size(F.array_except(a, b)) > 0) | (F.size(F.array_except(b, a)) > 0)

    change = F.when(F.col("_any") == new, "added").when(F.col("_any") == old, "removed").otherwise("changed")
    changed = F.array_sort(F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others])))
    return files.filter(F.col("_least") != old + new).select(
        "uuid",
        change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.array_sort(F.array_distinct(F.array_compact(F.col("_rows")["dataset_name"]))).alias("dataset_names"),
    )


def name_crosswalk(legacy: DataFrame, current: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each file's names in the legacy and the current catalog, and how many
    files have them there. A null name has no count; a count above 1 means that
    the name alone does not identify a file.

    ``save`` writes a table under a name and returns it as read back. One job works
    out both catalogs' names, a row for each file and name, so that later steps
    read only these and counting rows counts files."""
    key, file = ["version", "name"], F.col("UUID").alias("uuid")
    # Files without a uuid count, but are not listed: any number of them may share a row, so their cases are not gathered.
    cases = F.collect_set(F.when(file.isNotNull(), F.struct("case")))
    old = legacy.groupBy(file, F.col("sample_name").alias("name")).agg(cases.alias("cases"))
    new = current.select("uuid", F.col("dataset_name").alias("name")).distinct()
    both = old.withColumn("version", F.lit("v2")).unionByName(new.withColumn("version", F.lit("v3")), allowMissingColumns=True)
    names = save(both, "names")
    counts = save(names.groupBy(*key).agg(F.count(F.lit(1)).alias("n_files")), "counts")
    counted = join_facts(names, counts, key, "left", hot=hot_keys(counts, key, "n_files"), spread_by=["uuid"])
    old = counted.filter(F.col("version") == "v2").select("uuid", F.inline("cases"), F.col("name").alias("sample_name"), F.col("n_files").alias("n_files_v2"))
    new = counted.filter(F.col("version") == "v3").select("uuid", F.col("name").alias("dataset_name"), F.col("n_files").alias("n_files_v3"))
    return old.join(new, "uuid").select("uuid", "case", "sample_name", "dataset_name", "n_files_v2", "n_files_v3")
