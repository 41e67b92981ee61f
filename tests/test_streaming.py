"""The streaming outcome table equals the batch computation whatever the
arrival order and batching of saved responses, copies included."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from biocatalog.operators import lookups as LK
from biocatalog.sources import responses as R
from biocatalog.sources.tables import read_table
from biocatalog.streaming.lookup_outcomes import run_lookup_outcomes
from tests.helpers import rows


def test_stream_in_several_batches_matches_batch(spark, data_dir, scratch):
    responses = read_table(spark, os.path.join(data_dir, "odd"), "api_responses")
    incoming = os.path.join(scratch, "incoming")
    # Three arrival files in reverse time order; the last repeats some rows.
    ordered = responses.orderBy(F.col("fetched_at").desc())
    n = responses.count()
    parts = [ordered.limit(n // 3), ordered.offset(n // 3).limit(n // 3), ordered.offset(2 * (n // 3)), ordered.limit(25)]
    os.makedirs(incoming)
    for i, part in enumerate(parts):
        pq.write_table(part.toArrow(), os.path.join(incoming, f"responses-{i}.parquet"))
    streamed = run_lookup_outcomes(spark, incoming, os.path.join(scratch, "out"), file_name="responses-*.parquet", files_per_batch=1)
    batch = LK.lookup_outcomes(R.triage_responses(responses)).select(
        "entity", "anchor_type", "anchor", "outcome", "first_ok_at", "responses"
    )
    assert rows(streamed.collect()) == rows(batch.collect())


def test_restarted_stream_folds_in_new_files(spark, data_dir, scratch):
    responses = read_table(spark, os.path.join(data_dir, "odd"), "api_responses")
    incoming = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")
    os.makedirs(incoming)
    ordered = responses.orderBy("fetched_at", "entity", "anchor_type", "anchor", "attempt", "case", "body")
    n = responses.count()
    first, later = ordered.limit(n // 2), ordered.offset(n // 2)
    pq.write_table(first.toArrow(), os.path.join(incoming, "responses-0.parquet"))
    early = run_lookup_outcomes(spark, incoming, out, file_name="responses-*.parquet", files_per_batch=1)
    assert rows(early.collect()) == rows(
        LK.lookup_outcomes(R.triage_responses(first)).select("entity", "anchor_type", "anchor", "outcome", "first_ok_at", "responses").collect()
    )
    # The second run starts from the same checkpoint and sees only the new file.
    pq.write_table(later.toArrow(), os.path.join(incoming, "responses-1.parquet"))
    current = run_lookup_outcomes(spark, incoming, out, file_name="responses-*.parquet", files_per_batch=1)
    batch = LK.lookup_outcomes(R.triage_responses(responses)).select(
        "entity", "anchor_type", "anchor", "outcome", "first_ok_at", "responses"
    )
    assert rows(current.collect()) == rows(batch.collect())
