"""Streaming: keep each lookup's outcome current while saved responses arrive.

Saved responses are read as a file stream. Copies are removed by a streaming
de-duplication on the response key plus a body digest (state keeps one
16-byte digest per distinct response, in the state store, not in memory on
the driver). A streaming aggregation per lookup then keeps: whether any
response was ok, the latest status (greatest attempt, then fetch time), the
first ok time and the number of distinct responses. Late rows are folded in
whenever they arrive: every quantity is an order-insensitive max/min/count,
so arrival order and batching do not change the final result.

The query runs in update mode: each micro-batch writes only the lookups
whose outcome changed in it, to a folder named by its batch id (a batch
replayed after a failure overwrites its own folder, so writes are
idempotent). The current table is the latest version of each lookup across
those folders, one grouped aggregation when read. Writes therefore grow with
the changes of a batch, not with the whole table, and nothing is gathered on
the driver.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biocatalog import schemas
from biocatalog.session import fresh_output_path
from biocatalog.sources.responses import LOOKUP_KEY, RESPONSE_KEY, judged, reported_time


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

OUTCOME_SCHEMA = (
    "entity string, anchor_type string, anchor string, outcome string, first_ok_at timestamp, responses bigint"
)


def response_stream(
    spark: SparkSession, folder: str, file_name: str = "api_responses.parquet", files_per_batch: int = 64
) -> DataFrame:
    """Saved responses of ``folder`` as a stream (new parquet files matching
    ``file_name`` are picked up as they appear)."""
    return (
        spark.readStream.schema(schemas.API_RESPONSES)
        .option("pathGlobFilter", file_name)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def lookup_outcome_updates(responses: DataFrame) -> DataFrame:
    """The streaming aggregation of outcomes per lookup."""
    rows = responses.select(*RESPONSE_KEY, "body", F.md5("body").alias("_digest"))
    rows = rows.dropDuplicates([*RESPONSE_KEY, "_digest"])
    rows = judged(rows).select(*RESPONSE_KEY, "judged.status")
    is_ok = F.col("status") == "ok"
    agg = rows.groupBy(*LOOKUP_KEY).agg(
        F.max(is_ok.cast("int")).alias("_any_ok"),
        F.max(F.struct("attempt", "fetched_at", "status")).alias("_latest"),
        F.min(F.when(is_ok, F.col("fetched_at"))).alias("first_ok_at"),
        F.count(F.lit(1)).alias("responses"),
    )
    return agg.select(
        *LOOKUP_KEY,
        F.when(F.col("_any_ok") == 1, F.lit("ok")).otherwise(F.col("_latest.status")).alias("outcome"),
        reported_time("first_ok_at"),
        "responses",
    )


def current_outcomes(versions: DataFrame) -> DataFrame:
    """The latest version of each lookup among the per-batch updates
    (``versions`` carries ``batch_id`` from the folder names)."""
    columns = ["outcome", "first_ok_at", "responses"]
    latest = versions.groupBy(*LOOKUP_KEY).agg(F.max_by(F.struct(*columns), "batch_id").alias("_v"))
    return latest.select(*LOOKUP_KEY, *[F.col(f"_v.{c}").alias(c) for c in columns])


def run_lookup_outcomes(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_name: str = "api_responses.parquet",
    files_per_batch: int = 64,
) -> DataFrame:
    """Process every response available in ``folder`` and return the current
    outcome table, read back from the updates written under ``out``."""
    out = out or fresh_output_path(spark, "lookup-outcomes")
    updates = os.path.join(out, "updates")
    # De-duplication keeps one entry per distinct response for good (late
    # copies must still be recognised), so unless the cluster picks a state
    # store itself, the state lives in RocksDB, on local disk of the
    # executors and checkpointed with the query.
    if not spark.sparkContext.getConf().contains(STATE_STORE_CONF):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch_id={batch_id}"))

    query = (
        lookup_outcome_updates(response_stream(spark, folder, file_name, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        versions = spark.read.option("basePath", updates).parquet(updates)
    except AnalysisException:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return current_outcomes(versions)
