"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends all rows of a key to one task, so a key holding a third of a big table
makes one task do a third of the work. :func:`skew_aware_join` finds such keys with Spark's
frequent-items sketch, whose summary is bounded by ``1 / share`` values, and salts them:

* each big-side row of a hot key gets one of ``salts`` buckets from a hash of its content
  (deterministic, so a recomputed task routes every row to the same bucket);
* each small-side row of a hot key is copied into every bucket -- only hot rows are copied,
  and there are at most ``1 / share`` hot keys;
* all other rows take bucket 0, so the join is one ordinary equi-join on (key, bucket) that
  reads each side once.

Adaptive execution's skew handling remains on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01
DEFAULT_SALTS = 64
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def data_bytes(df: DataFrame) -> int:
    """Bytes of data in ``df``: text and binary by their length, other values at 8 bytes.

    One aggregate scan over the columns; used to prove a side small enough to broadcast.
    """
    sizes = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    total = df.agg(F.sum(row.cast("bigint"))).first()[0]
    return int(total or 0)


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Values of ``key`` that may hold at least ``share`` of the rows (a superset; no NULL).

    Uses the frequent-items sketch: each task keeps at most ``1 / share`` counters and the
    merged summary has the same bound, so what reaches the driver is bounded.
    """
    row = df.select(key).stat.freqItems([key], max(share, 1e-4)).first()
    return [v for v in (row[0] or []) if v is not None]


def skew_aware_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    share: float = DEFAULT_HOT_SHARE,
    salts: int = DEFAULT_SALTS,
    hot: list | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``key``; NULL keys match nothing.

    Same rows as ``big.join(small, key)``: every pair of rows with equal keys, repeats on
    either side each paired. ``hot`` may name the hot keys; by default they are sketched.
    ``broadcast_bytes=0`` always takes the salted shuffle join.
    """
    if broadcast_bytes > 0 and data_bytes(small) <= broadcast_bytes:
        return big.join(F.broadcast(small), key, "inner")
    hot = hot_keys(big, key, share) if hot is None else [v for v in hot if v is not None]
    if not hot:
        return big.join(small, key, "inner")
    salt = "__salt"
    is_hot = F.col(key).isin(hot)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    salted_big = big.withColumn(salt, F.when(is_hot, bucket).otherwise(F.lit(0)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    copied_small = small.withColumn(salt, F.explode(F.when(is_hot, every).otherwise(F.array(F.lit(0)))))
    return salted_big.join(copied_small, [key, salt], "inner").drop(salt)
