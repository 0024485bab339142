"""A join with one row per key that stays even when some keys hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 2000


def join_summary(rows: DataFrame, summary: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined with ``summary``, which has one row per key; ``count`` is the number of its rows.

    A key with more than one in 2000 of the counted rows is hot, so there are fewer than 2000 of them.
    These are broadcast, and their rows stay where they are; all others are joined as usual.
    """
    limit = (summary.agg(F.sum(count)).first()[0] or 0) / HOT_KEYS
    hot = F.broadcast(summary.where(F.col(count) > limit))
    usual = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(summary.where(F.col(count) <= limit), key)
    return rows.join(hot, key).unionByName(usual)
