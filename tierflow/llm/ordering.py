"""Rows in a global order, and digests of long ordered lists, for groups of any size.

Grouping by a key puts a whole group into one task. Here the sort is shared out by ranges
instead, so that a conversation that holds a large part of a table is spread like any other rows.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.storage import stored


def in_order(df: DataFrame, order: list, columns: list) -> DataFrame:
    """``columns`` of ``df``, stored with ``at``: numbers that rise in the order given.

    The upper bits of ``at`` number the range a row lies in (see :func:`part`), the lower 33 bits
    its place there.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranges.select(*columns, F.monotonically_increasing_id().alias("at")), "ordered")


def part() -> Column:
    """Number of the range that a row of :func:`in_order` lies in."""
    return F.shiftrightunsigned("at", 33)


def joined_digest(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` of each key's texts, joined in order.

    Texts are joined range by range, in pieces of one batch at most. A digest can only be taken
    from start to end, so a key's pieces then pass through one task, but one at a time. Keys must
    not be null.
    """
    types = dict(rows.dtypes)
    ranges = rows.select(key, order, text).repartitionByRange(key, order).sortWithinPartitions(key, order)

    def join(frames):
        for frame in frames:
            runs = (frame[key] != frame[key].shift()).cumsum()
            yield frame.groupby(runs, sort=False).agg(**{
                key: (key, "first"), order: (order, "first"), text: (text, separator.join),
            })

    def digest(frames):
        current, state = None, None
        for frame in frames:
            done = []
            for name, piece in zip(frame[key], frame[text], strict=True):
                piece = piece.encode("utf-8", "surrogatepass")
                if state is None or name != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256(piece)
                else:
                    state.update(separator.encode() + piece)
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[key, "sha256"])

    pieces = ranges.mapInPandas(join, f"{key} {types[key]}, {order} {types[order]}, {text} string")
    return (
        pieces.repartition(key).sortWithinPartitions(key, order)
        .mapInPandas(digest, f"{key} {types[key]}, sha256 string")
    )
