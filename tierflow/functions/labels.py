"""Score buckets: the first upper bound a score does not exceed names its label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (inclusive upper bound, label) pairs, checked in order; anything else is UNKNOWN.
POLARITY_BUCKETS = ((0.0, "bad"), (0.5, "neutral"), (1.0, "good"))
SUBJECTIVITY_BUCKETS = ((0.3, "low"), (0.7, "medium"), (1.0, "high"))
UNKNOWN = "unknown"


def bucket(c: Column | str, bounds: Sequence[tuple[float, str]], default: str = UNKNOWN) -> Column:
    """Label a score by the first bound it does not exceed.

    NULL, NaN (which Spark orders above every number) and values above the last bound get
    ``default``. There is no lower bound: -5 falls in the first bucket.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for upper, label in bounds:
        cond = c <= F.lit(upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def polarity_type(c: Column | str) -> Column:
    """``bad`` (<= 0), ``neutral`` (<= 0.5), ``good`` (<= 1), else ``unknown``."""
    return bucket(c, POLARITY_BUCKETS)


def subjectivity_level(c: Column | str) -> Column:
    """``low`` (<= 0.3), ``medium`` (<= 0.7), ``high`` (<= 1), else ``unknown``."""
    return bucket(c, SUBJECTIVITY_BUCKETS)
