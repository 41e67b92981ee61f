"""Reading the input tables of a data folder.

Each table is one parquet dataset named ``<table>.parquet`` under a root
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the parquet scan of whatever query uses them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from biocatalog import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``, read with its declared
    schema when it has one (no footer has to be read to plan the query)."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table, or an empty table of its declared schema when it is absent."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
