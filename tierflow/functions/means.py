"""Means rounded to two decimals, half away from zero, computed exactly.

A floating-point mean of one-decimal values often lands a hair off a two-decimal tie such as
0.125, and floating-point error then decides the rounding. Here each value counts as the
decimal number it is written as. A group keeps the sum of its whole parts and that of its
fractions, each in a DECIMAL wide enough for 10**10 rows, and the mean is rounded with integer
arithmetic. All of it is ordinary partial/final aggregation, so a hot group costs one partial
row per task.

Groups holding NaN give NaN. Infinities and values of 10**28 or more have no exact sum; groups
holding one get the floating-point mean.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE_LIMIT = 1e28
WHOLE, FRACTION = DecimalType(28, 0), DecimalType(28, 27)


def decimal_parts(c: Column) -> tuple[Column, Column]:
    """The whole number below a double and the decimal fraction above it; NULL if there is none.

    A double is written with at most 17 digits, so one from 10**11 on has few decimals.
    """
    near = F.when(F.abs(c) < F.lit(1e11), c).cast(DecimalType(38, 27))
    far = F.when((F.abs(c) >= F.lit(1e11)) & (F.abs(c) < F.lit(WHOLE_LIMIT)), c).cast(DecimalType(38, 9))
    whole = F.coalesce(F.floor(near).cast(WHOLE), F.floor(far).cast(WHOLE))
    fraction = F.coalesce((near - F.floor(near)).cast(FRACTION), (far - F.floor(far)).cast(FRACTION))
    return whole, fraction


def short_parts(c: Column) -> tuple[Column, Column, Column]:
    """Whether a double below 10**9 is written with at most six decimals, and then its whole part and millionths.

    Both are integers, which are summed up much faster than decimals.
    """
    size = F.rint(c * F.lit(1e6))
    short = (F.abs(c) < F.lit(1e9)) & (size / F.lit(1e6) == c)
    whole = F.floor(c)
    return short, F.when(short, whole), F.when(short, size.cast("bigint") - whole * F.lit(1_000_000))


def exact_mean_parts(c: Column | str, prefix: str) -> list[Column]:
    """Aggregate expressions whose results :func:`exact_mean_result` combines.

    They are plain sums, counts and flags, so Spark computes them map-side (partial
    aggregation) before any shuffle.
    """
    c = F.col(c) if isinstance(c, str) else c
    short, whole, millionths = short_parts(c)
    long_whole, long_fraction = decimal_parts(F.when(~short, c))
    wholes = F.coalesce(F.sum(whole), F.lit(0)).cast(DecimalType(38, 0)) + F.coalesce(F.sum(long_whole), F.lit(0).cast(WHOLE))
    fractions = F.coalesce(F.sum(millionths), F.lit(0)).cast(DecimalType(17, 0)) * F.lit(Decimal("0.000001"))
    return [
        F.count(c).alias(f"{prefix}__n"),
        wholes.cast(DecimalType(38, 0)).alias(f"{prefix}__whole"),
        (fractions.cast(DecimalType(38, 27)) + F.coalesce(F.sum(long_fraction), F.lit(0).cast(FRACTION)))
        .cast(DecimalType(38, 27)).alias(f"{prefix}__part"),
        F.count_if((F.abs(c) >= F.lit(WHOLE_LIMIT)) & ~F.isnan(c)).alias(f"{prefix}__wide"),
        F.count_if(F.isnan(c)).alias(f"{prefix}__nan"),
        F.sum(c).alias(f"{prefix}__fsum"),
    ]


def exact_mean_result(prefix: str) -> Column:
    """The rounded mean from the columns made by :func:`exact_mean_parts`."""
    n = F.col(f"{prefix}__n")
    digits = DecimalType(38, 0)
    whole, part = F.col(f"{prefix}__whole"), F.col(f"{prefix}__part")
    carried = F.floor(part)
    whole, part = whole.cast(digits) + carried.cast(digits), (part - carried).cast(FRACTION)
    # The size of the sum, for rounding away from zero, as a whole number and a fraction again.
    below = whole < 0
    borrow = below & (part > 0)
    size = F.abs(whole) - F.when(borrow, F.lit(1)).otherwise(F.lit(0)).cast(digits)
    rest = F.when(borrow, F.lit(1).cast(FRACTION) - part).otherwise(part)
    # floor(100 * sum / n + 1/2) = floor((200 * sum + n) / 2n); what is left of rest cannot matter.
    top = (size * F.lit(200).cast(digits)).cast(digits) + F.floor(rest * F.lit(200)).cast(digits) + n.cast(digits)
    bottom = (n * F.lit(2)).cast(digits)
    cents = ((top - top % bottom).cast(digits) / bottom).cast(digits)
    hundredths = cents.cast("double") / F.lit(100.0)
    exact = F.when(below & (cents > 0), -hundredths).otherwise(hundredths)
    floating = F.round(F.col(f"{prefix}__fsum") / n.cast("double"), 2) + F.lit(0.0)
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(F.col(f"{prefix}__nan") > 0, F.lit(float("nan")))
        .when(F.col(f"{prefix}__wide") > 0, floating)
        .otherwise(exact)
    )


def combined_mean_parts(prefix: str) -> list[Column]:
    """Aggregate expressions that merge per-group parts (from :func:`exact_mean_parts`) into
    parts of a coarser group, so means can be rolled up without revisiting the rows."""
    return [
        F.sum(f"{prefix}__n").alias(f"{prefix}__n"),
        F.sum(f"{prefix}__whole").cast(DecimalType(38, 0)).alias(f"{prefix}__whole"),
        F.sum(f"{prefix}__part").alias(f"{prefix}__part"),
        F.sum(f"{prefix}__wide").alias(f"{prefix}__wide"),
        F.sum(f"{prefix}__nan").alias(f"{prefix}__nan"),
        F.sum(f"{prefix}__fsum").alias(f"{prefix}__fsum"),
    ]


def exact_rounded_mean(df, keys: list[str], measures: dict[str, str]):
    """Group ``df`` by ``keys`` and give, per output name, the exact rounded mean of a column.

    ``measures`` maps output column names to input column names. A NULL key is a group.
    """
    parts = [p for out, col in measures.items() for p in exact_mean_parts(col, out)]
    agg = df.groupBy(*keys).agg(*parts)
    return agg.select(*keys, *[exact_mean_result(out).alias(out) for out in measures])
