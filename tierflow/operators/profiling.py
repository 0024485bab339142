"""Audits and previews of raw and cleaned tables: NULL and sentinel rows, value domains,
ordered previews. Each is a filter, a distinct or a bounded top-k; nothing is collected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (empty text and sentinels are not NULL)."""
    return df.where(F.col(col).isNull())


def any_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column is NULL."""
    cond = None
    for c in cols:
        p = F.col(c).isNull()
        cond = p if cond is None else cond | p
    return df.where(cond)


def sentinel_rows(df: DataFrame, cols: Sequence[str], token: str = "nan") -> DataFrame:
    """Rows where any listed column is exactly ``token`` (whole cell, case-sensitive)."""
    cond = None
    for c in cols:
        p = F.coalesce(F.col(c) == F.lit(token), F.lit(False))
        cond = p if cond is None else cond | p
    return df.where(cond)


def value_domains(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Distinct values of several derived columns at once, as ``(column_name, value_text)``.

    One scan turns every row into one entry per column and a single distinct removes the
    repeats, so the shuffle carries each distinct value once per task.
    """
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("value_text"))
        for name, expr in columns.items()
    ])
    return df.select(F.inline(entries)).distinct()


def preview_rows(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """``n`` rows; the first ``n`` in order when ``order_by`` is given (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def distinct_preview(df: DataFrame, col: str, n: int = 50) -> DataFrame:
    """The ``n`` smallest distinct values of ``col`` with their 1-based ``ordinal``.

    NaN sorts above every number and NULL last. The top-k keeps at most ``n`` values per task.
    """
    top = df.select(col).distinct().orderBy(F.asc_nulls_last(col)).limit(n)
    return top.withColumn("ordinal", F.row_number().over(Window.orderBy(F.asc_nulls_last(col))))
