"""Run-log scanning: which logs hold errors or warnings, and which messages.

Logs arrive as ``(path, line_no, line)``; matching is a case-insensitive
substring test evaluated in the scan's code-generated stage, and the
per-path or per-message groupings aggregate map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ("error", "warning")
ROUTINE_WARNING = "exists. Deleting"


def _mentions(level: str):
    return F.lower(F.col("line")).contains(level)


def count_problem_logs(logs: DataFrame) -> DataFrame:
    """Numbers of log files with at least one error line and one warning line."""
    per_file = logs.groupBy("path").agg(*[F.max(_mentions(lv).cast("int")).alias(lv) for lv in LEVELS])
    totals = per_file.agg(*[F.coalesce(F.sum(lv), F.lit(0)).cast("bigint").alias(lv) for lv in LEVELS])
    stacked = ", ".join(f"'{lv}', `{lv}`" for lv in LEVELS)
    return totals.select(F.expr(f"stack({len(LEVELS)}, {stacked}) AS (level, n_files)"))


def top_problem_logs(logs: DataFrame, level: str, n: int = 10) -> DataFrame:
    """The first ``n`` paths in binary order holding a line with the level word.
    A top-k sort keeps only ``n`` rows per task; the final ranking window
    sees at most ``n`` rows."""
    first = logs.filter(_mentions(level)).select("path").distinct().orderBy("path").limit(n)
    return first.select(
        F.lit(level).alias("level"),
        F.row_number().over(Window.orderBy("path")).cast("int").alias("rank"),
        "path",
    )


def distinct_log_messages(logs: DataFrame, level: str) -> DataFrame:
    """Distinct lines holding the level word with the number of files that hold
    each; routine overwrite warnings are left out."""
    lines = logs.filter(_mentions(level))
    if level == "warning":
        lines = lines.filter(~F.col("line").contains(ROUTINE_WARNING))
    return lines.groupBy("line").agg(F.count_distinct("path").alias("n_files")).select(
        F.lit(level).alias("level"), "line", "n_files"
    )
