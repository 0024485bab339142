"""Fingerprints of tables: do two tables hold the same rows, however they are ordered and stored?

Every row is hashed to two 64-bit numbers, which are summed up. Sums don't depend on order, files or
partitions, but on how often each row occurs. A fingerprint is one small row, so the table of an
earlier run can be compared after its rows are gone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT = ["columns", "rows", "sum_a", "sum_b"]


def exact_sum(c: str) -> Column:
    """The sum of 64-bit integers as a decimal, from sums of their upper, middle and lower bits.

    Each of the three fits a bigint for 2**39 rows; summing decimals row by row is much slower.
    """
    pieces = ((F.shiftright(c, 40), 40), (F.shiftright(c, 20).bitwiseAND(F.lit(0xFFFFF)), 20), (F.col(c).bitwiseAND(F.lit(0xFFFFF)), 0))
    high, middle, low = (F.coalesce(F.sum(piece), F.lit(0)).cast("decimal(19,0)") * F.lit(Decimal(1 << bits)) for piece, bits in pieces)
    return (high + middle + low).cast("decimal(38,0)")


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``columns`` (names and types), ``rows``, and the sums ``sum_a`` and ``sum_b``.

    NULL equals NULL and NaN equals NaN. Columns of map type aren't supported.
    """
    # A hash skips NULLs, so where they are is hashed too.
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    hashed = df.select(*[F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in ((1, "a"), (2, "b"))])
    return hashed.agg(F.count(F.lit(1)).alias("rows"), exact_sum("a").alias("sum_a"), exact_sum("b").alias("sum_b")).select(
        F.lit(", ".join(f"{name} {kind}" for name, kind in df.dtypes)).alias("columns"), "rows", "sum_a", "sum_b")
