"""Health of saved lookups: outcome per lookup, pending fetches, per-entity counts.

A lookup is ``(entity, anchor_type, anchor)``; it may have several saved
responses (attempts, copies). Its outcome is `ok` if any response is ok,
otherwise the status of its latest response (greatest attempt, then latest
fetch time). Everything is one grouped aggregation over triaged responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog.sources.responses import LOOKUP_KEY, reported_time


def _latest_status() -> Column:
    return F.max(F.struct("attempt", "fetched_at", "status"))["status"]


def lookup_outcomes(triaged: DataFrame) -> DataFrame:
    """Per lookup: outcome, attempts (distinct attempt numbers), first ok time,
    last fetch time, greatest attempt and number of distinct responses. A
    lookup has a handful of attempts, so they are counted as the size of a
    small set: one aggregation, one shuffle."""
    is_ok = F.col("status") == "ok"
    agg = triaged.groupBy(*LOOKUP_KEY).agg(
        F.max(is_ok.cast("int")).alias("_any_ok"),
        _latest_status().alias("_latest"),
        F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
        F.min(F.when(is_ok, F.col("fetched_at"))).alias("first_ok_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("attempt").alias("max_attempt"),
        F.count(F.lit(1)).alias("responses"),
    )
    outcome = F.when(F.col("_any_ok") == 1, F.lit("ok")).otherwise(F.col("_latest"))
    return agg.withColumns({"outcome": outcome, "first_ok_at": reported_time("first_ok_at")}).drop("_any_ok", "_latest")


def pending_lookups(triaged: DataFrame) -> DataFrame:
    """Lookups still to fetch: no ok response and the latest one says retry. The
    time of the last fetch is given as stored, whatever the session's time zone."""
    return (
        lookup_outcomes(triaged)
        .filter(F.col("outcome") == "retry")
        .select(*LOOKUP_KEY, "attempts", "last_fetched_at", (F.col("max_attempt") + 1).cast("int").alias("next_attempt"))
    )


def response_status_by_entity(triaged: DataFrame) -> DataFrame:
    """Per entity: lookups, how many ended ok, fatal or retry, and how many
    needed more than one attempt."""
    outcomes = lookup_outcomes(triaged)
    return outcomes.groupBy("entity").agg(
        F.count(F.lit(1)).alias("lookups"),
        *[F.count_if(F.col("outcome") == s).alias(s) for s in ("ok", "fatal", "retry")],
        F.count_if(F.col("attempts") > 1).alias("retried"),
    )
