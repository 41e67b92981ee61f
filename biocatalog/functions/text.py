"""Text helpers: null spellings, literal lookup maps and note lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog.vocab import NULL_SPELLINGS


def nullify(col: Column | str, spellings: Iterable[str] = NULL_SPELLINGS) -> Column:
    """The value, or null when it is one of the text spellings of "missing"."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(spellings)), F.lit(None).cast("string")).otherwise(c)


def clean_nulls(df: DataFrame, columns: Iterable[str], spellings: Iterable[str] = NULL_SPELLINGS) -> DataFrame:
    """Replace null spellings by real nulls in the given columns, keeping column order."""
    cols = set(columns)
    spellings = list(spellings)
    return df.select([nullify(c, spellings).alias(c) if c in cols else F.col(c) for c in df.columns])


def literal_map(pairs: Iterable[tuple[str, str]]) -> Column:
    """A literal MAP<STRING, STRING> column; first occurrence of a key wins."""
    seen: dict[str, str] = {}
    for key, value in pairs:
        seen.setdefault(key, value)
    args: list[Column] = []
    for key, value in seen.items():
        args.extend([F.lit(key), F.lit(value)])
    return F.create_map(*args)


def split_notes(annotation: Column) -> Column:
    """The non-empty `;`-separated notes of an annotation text (null gives [])."""
    parts = F.split(F.coalesce(annotation, F.lit("")), ";")
    return F.filter(parts, lambda p: p != F.lit(""))
