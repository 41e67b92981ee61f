"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate: the source's target share of the mix over its
present share. The number comes from inverting the distribution at a hash of
the document, so a run can be repeated and a lost task draws the same numbers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Means above this are drawn as sums of independent smaller ones.
LARGEST_MEAN = 16.0
REST = "rest"


def cumulative(mean: float) -> list[float]:
    """Probabilities of at most 0, 1, 2, ... for a Poisson distribution, up to
    the last that differs from 1 in double precision."""
    term = total = math.exp(-mean)
    found = []
    while total < 1.0 and (term > 1e-18 or len(found) <= mean):
        found.append(total)
        term *= mean / (len(found))
        total += term
    return found


def poisson_count(mean: float, key: Column) -> Column:
    """A Poisson-distributed number for each hash ``key``."""
    draws = max(1, math.ceil(mean / LARGEST_MEAN))
    steps = F.array(*[F.lit(p) for p in cumulative(mean / draws)])
    count = F.lit(0)
    if draws == 1:
        uniform = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(steps, lambda p: p <= uniform))

    def add(total: Column, draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(key, draw), 11) / F.lit(float(1 << 53))
        return total + F.size(F.filter(steps, lambda p: p <= uniform))

    return F.aggregate(F.sequence(F.lit(1), F.lit(draws)), count, add)


def repetition_rates(docs: DataFrame, targets: Mapping[str, float], size: float = 1.0) -> dict[str, float]:
    """Mean number of copies per document of each source in ``targets``, so that
    the mix has the target shares of text and ``size`` times the corpus' text.
    What the targets leave of 1 goes to all other sources, null included, which
    keep their proportions to each other (key ``rest``)."""
    if min(targets.values(), default=0) < 0 or sum(targets.values()) > 1 + 1e-9 or REST in targets:
        raise ValueError("target shares must be positive and sum to 1 at most; 'rest' is what they leave")
    source = F.when(F.col("source").isin(list(targets)), F.col("source")).otherwise(F.lit(REST))
    found = docs.groupBy(source.alias("source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars")).collect()
    chars = {r.source: r.chars for r in found if r.chars}
    shares = {**targets, REST: max(0.0, 1 - sum(targets.values()))}
    present = sum(shares[s] for s in chars)
    if not present:
        return dict.fromkeys(shares, 0.0)
    return {s: size * shares[s] / present * sum(chars.values()) / chars[s] if s in chars else 0.0 for s in shares}


def mix_sources(docs: DataFrame, targets: Mapping[str, float], size: float = 1.0, seed: int = 42) -> DataFrame:
    """The mixed corpus: every document as often as drawn, in one global random
    order, with its columns and ``copy`` (from 1).

    Targets are shares of the text by source; those of sources that have no
    text are dealt to the others in proportion. Equal rows draw the same number.
    A column of the input named ``copy`` is replaced."""
    rates = repetition_rates(docs, targets, size)
    drawn = docs.drop("copy").select(F.struct("*").alias("doc"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    count = poisson_count(rates[REST], F.col("key"))
    for source in targets:
        count = F.when(F.col("doc.source") == source, poisson_count(rates[source], F.col("key"))).otherwise(count)
    copies = drawn.withColumn("n", count).filter("n > 0").select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    dealt = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy"))
    return dealt.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")
