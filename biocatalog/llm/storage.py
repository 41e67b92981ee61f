"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from biocatalog.session import fresh_output_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back. Later
    steps start from the files, so a lost executor repeats none of the work
    before them."""
    path = fresh_output_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
