"""Whole-table cleaning steps: column names, sentinels, missing values.

Each step is one projection or filter, so consecutive steps collapse into a single stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NameCollisionError(ValueError):
    """Two columns would get the same name after renaming."""


def _rename_all(df: DataFrame, names: list[str]) -> DataFrame:
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise NameCollisionError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def underscore_names(df: DataFrame) -> DataFrame:
    """Turn every space in every column name into ``_`` (``Last Updated`` to ``Last_Updated``)."""
    return _rename_all(df, [c.replace(" ", "_") for c in df.columns])


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return _rename_all(df, [c.lower() for c in df.columns])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the table lacks are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def sentinel_to_null(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ("nan",)) -> DataFrame:
    """Turn string cells exactly equal to a sentinel (whole cell, case-sensitive) into NULL.

    Non-string columns are left alone, as a sentinel is text.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    exprs = {}
    for c in cols:
        if c in string_cols:
            exprs[c] = F.when(~F.col(c).isin(*tokens), F.col(c))
    return df.withColumns(exprs) if exprs else df


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL.

    Written as ``IS NOT NULL`` predicates rather than ``dropna`` so the filter reaches the
    Parquet scan.
    """
    cond = None
    for c in cols:
        p = F.col(c).isNotNull()
        cond = p if cond is None else cond & p
    return df if cond is None else df.where(cond)


def keep_unless_missing_or_sentinel(df: DataFrame, cols: Sequence[str], token: str = "nan") -> DataFrame:
    """Keep rows whose listed columns are all present and none is exactly ``token``.

    Equivalent to :func:`sentinel_to_null` followed by :func:`drop_missing`, as one filter of
    simple predicates that Parquet can evaluate during the scan. Only string columns can hold
    the sentinel.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    cond = None
    for c in cols:
        p = F.col(c).isNotNull()
        if c in string_cols:
            p = p & (F.col(c) != F.lit(token))
        cond = p if cond is None else cond & p
    return df if cond is None else df.where(cond)
