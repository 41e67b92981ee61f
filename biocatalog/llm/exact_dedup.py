"""Exact duplicates through an extendible-hash index on shared files.

A directory of ``2^depth`` slots, one for each value of a hash's leading bits,
points to buckets. It is made from the hashes alone: while a bucket has too many
documents the directory doubles and the bucket splits on one more bit. Then every
text goes to the bucket of its hash. The task that owns a bucket, which is one
range of hashes, compares its texts byte by byte and writes one entry per distinct
text. Different texts with the same hash are chained there as entries of their
own. A document finds its copies by looking itself up in its bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.storage import stored
from biocatalog.operators.joins import hot_keys, join_facts

# Documents a bucket may hold before it splits: a 2048th of all, within these bounds.
FEWEST_DOCUMENTS, MOST_DOCUMENTS = 100, 1_000_000
# Bits by which the directory grows at a time.
DEPTH_STEP = 12


def normalised(text: Column) -> Column:
    """A text with A-Z, and only those, in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: Column) -> Column:
    """SHA-256 of a normalised text."""
    return F.sha2(normalised(text), 256)


def leading_bits(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("bigint")


def directory(hashes: DataFrame, capacity: int) -> dict[int, list[int]]:
    """Buckets by depth: the leading bits of those that hold at most ``capacity``
    rows of ``hashes`` (column ``key``) there while their parent holds more. A
    bucket whose rows all share one hash cannot split and keeps them.

    Counts are aggregated for a few depths at once, and only overfull buckets
    are counted deeper, so the directory stays in proportion to rows / capacity."""
    buckets: dict[int, list[int]] = {}
    depth, full = 0, [0]
    while full:
        deepest = min(64, depth + DEPTH_STEP)
        inside = hashes.filter(leading_bits(F.col("key"), depth).isin(full))
        cells = inside.groupBy(leading_bits(F.col("key"), deepest).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
        counts = {r.cell & ((1 << deepest) - 1): r.n for r in cells.collect()}
        while full and depth <= deepest:
            sizes = dict.fromkeys(full, 0)
            for cell, n in counts.items():
                at = cell >> (deepest - depth)
                if at in sizes:
                    sizes[at] += n
            buckets.setdefault(depth, []).extend(b for b, n in sizes.items() if n <= capacity or depth == 64)
            over = [b for b, n in sizes.items() if n > capacity and depth < 64]
            if depth == deepest:
                full = over
                break
            full, depth = [2 * b + side for b in over for side in (0, 1)], depth + 1
    return {d: sorted(b) for d, b in buckets.items() if b}


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_of(key: Column, buckets: dict[int, list[int]]) -> Column:
    """The bucket that a hash belongs to, named by the first hash of its range."""
    found = F.lit(None).cast("bigint")
    for depth, names in sorted(buckets.items(), reverse=True):
        first = key.bitwiseAND(F.lit(_signed((1 << 64) - (1 << (64 - depth)))).cast("bigint"))
        found = F.when(first.isin([_signed(name << (64 - depth)) for name in names]), first).otherwise(found)
    return found


def build_index(docs: DataFrame, capacity: int | None = None, hashed: Callable[[Column], Column] = F.xxhash64) -> tuple[DataFrame, DataFrame]:
    """The index of all distinct texts, and the documents by their place in it.

    An entry has ``bucket, key, text_sha256, keep_id`` (largest ``doc_id`` with the
    text) and ``group_size``; a document ``doc_id, bucket, key, text_sha256``.
    ``hashed`` gives a text's 64-bit hash.

    Texts whose hash alone would overfill a bucket are merged within each task
    before they are sent to its owner, so a text may have any number of copies."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("key", hashed(F.col("text")))
    hashes = stored(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "dedup-hashes")
    capacity = capacity or min(MOST_DOCUMENTS, max(FEWEST_DOCUMENTS, hashes.count() // 2048))
    # At most rows / capacity hashes, like the buckets.
    crowded = [r.key for r in hashes.groupBy("key").count().filter(F.col("count") > capacity).select("key").collect()]
    is_crowded = F.col("key").isin(crowded) if crowded else F.lit(False)
    bucket = bucket_of(F.col("key"), directory(hashes.filter(~is_crowded), capacity)).alias("bucket")

    sent = texts.filter(~is_crowded).select("key", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    if crowded:
        merged = texts.filter(is_crowded).groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        sent = sent.unionByName(merged)
    # Grouped where they are: a bucket's texts are in one task already.
    owned = sent.select(bucket, "*").repartition("bucket").groupBy("bucket", "key", "text")
    entries = owned.agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    index = stored(entries.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "dedup-index")
    return index, hashes.select("doc_id", bucket, "key", "text_sha256")


def exact_duplicates(docs: DataFrame, capacity: int | None = None, hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest ``doc_id`` is kept (a null id only
    if there is no other); if that very row is repeated, each copy says so.
    Other columns are ignored."""
    index, own = build_index(docs, capacity, hashed)
    at = ["bucket", "key", "text_sha256"]
    found = join_facts(own, index, at, hot=hot_keys(index, at, "group_size"), spread_by=["doc_id"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
