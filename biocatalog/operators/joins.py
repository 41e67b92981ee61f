"""Joins in which one key may hold any share of the large table's rows.

One study case, and one sample, may hold a large part of all files. Rows of such
keys are spread over several tasks; all other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of counts gives its 1 / HOT_SHARE most frequent keys; each is split into HOT_PARTS.
HOT_SHARE = 1 / 256
HOT_PARTS = 64
# Parts of a key whose rows fill one normal partition. Small parts spread evenly.
PARTS_PER_PARTITION = 8
# Sketches that are merged before the last one.
SKETCH_GROUPS = 64


def hot_keys(counts: DataFrame, keys: Sequence[str], rows: str, share: float = HOT_SHARE) -> dict[int, int]:
    """Hashes of the ``1 / share`` keys with the most rows, from a table of row
    counts per key, with the number of parts for each. At most that many keys can
    hold more than ``share`` of all rows each, so every such key is among them, at
    any table size."""
    top = counts.select(F.xxhash64(*keys).alias("key"), F.col(rows).alias("n"))
    return {r.key: HOT_PARTS for r in top.orderBy(F.col("n").desc(), "key").limit(int(1 / share)).collect()}


def frequent_keys(table: DataFrame, keys: str | Sequence[str]) -> dict[int, int]:
    """Hashes of the keys that hold more rows than a normal shuffle partition, with
    a number of parts that follows their share, so that no part is larger than
    such a partition.

    Each task summarises its keys in a sketch of bounded size and only sketches
    are shuffled, never the keys. The sketch tracks 16 keys a partition, which
    finds every key above that share."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(16 * partitions, 1_000_000)
    hashed = table.select(F.xxhash64(*keys).alias("_key"))
    some = hashed.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("_group")).agg(
        F.expr(f"approx_top_k_accumulate(_key, {tracked})").alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    # Grouped, so that an empty table gives no row.
    whole = some.groupBy(F.lit("all").alias("_all")).agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"), F.sum("_n").alias("_n"))
    top = whole.select("_n", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {min(partitions, tracked)})")).alias("_top"))
    share = F.col("_top.count") * partitions / F.col("_n")
    found = top.filter(share > 1).select(F.col("_top.item").alias("key"), F.ceil(share * PARTS_PER_PARTITION).cast("int").alias("parts"))
    return {r.key: r.parts for r in found.collect()}


def join_facts(
    big: DataFrame,
    facts: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    hot: dict[int, int] | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join of a large table with a table of few rows per key, where one
    key may hold any share of the large table.

    The rows of a hot key are spread over its parts by a hash of ``spread_by``
    (default: all columns), so a recomputed task deals them the same way, and the
    key's facts are repeated once per part. ``hot`` takes the result of
    :func:`hot_keys` or :func:`frequent_keys` of a table with the same
    distribution; otherwise the large table is summarised here first."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if hot is None:
        hot = frequent_keys(big, keys)
    if not hot:
        return big.join(facts, keys, how)
    is_hot = F.xxhash64(*keys).isin(list(hot))
    parts = F.try_element_at(F.create_map(*[F.lit(v) for pair in hot.items() for v in pair]), F.xxhash64(*keys))
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in spread_by or big.columns]), parts).cast("int")
    copies = F.when(is_hot, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.lit(0)))
    dealt = big.withColumn("_part", F.when(is_hot, part).otherwise(F.lit(0)))
    return dealt.join(facts.withColumn("_part", F.explode(copies)), [*keys, "_part"], how).drop("_part")
