"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = [
    "aliquot_rows",
    "read_group_rows",
    "submitted_files",
    "harmonized_files",
    "methylation_files",
    "demographic_rows",
    "case_list",
    "run_logs",
    "api_responses",
    "suffix_rules",
    "annotation_codes",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    """Rows as normalised tuples, sorted so that two multisets compare equal."""
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=repr)
