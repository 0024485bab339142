"""Shards of near equal byte size, found by a histogram sort.

Documents are ordered by a 64-bit key. The borders between shards are searched without moving
any text: every round counts the exact bytes between candidate borders over all partitions and
narrows the candidates, until each border meets its share of the bytes. One exchange then
sends every document to its place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.storage import stored

KEY_MIN, KEY_MAX = -(2**63), 2**63 - 1
MIN_PARTS = 16  # of each shard, so that small tables are sorted by many tasks too


def order_key(text: Column, doc_id: Column) -> Column:
    """Equal texts lie side by side: the upper half comes from the text, the lower from the id."""
    upper = F.xxhash64(text).bitwiseAND(F.lit(-(2**32)))
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 32))


def _weigh(sizes: DataFrame, probes: list[int]) -> np.ndarray:
    """Exact bytes with a key in ``[probes[i], probes[i + 1])``, counted where the rows lie."""
    edges = np.array(probes, np.int64)

    def count(frames):
        total = np.zeros(len(edges), np.int64)
        for frame in frames:
            cell = np.searchsorted(edges, frame["key"].to_numpy(), side="right") - 1
            np.add.at(total, cell, frame["size"].to_numpy())
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "size": total[used]})

    rows = (
        sizes.select("key", "size").mapInPandas(count, "cell long, size long")
        .groupBy("cell").agg(F.sum("size").alias("size")).collect()
    )
    total = np.zeros(len(edges), np.int64)
    for row in rows:
        total[row["cell"]] = row["size"]
    return total


def find_splitters(
    sizes: DataFrame, shards: int, tolerance: float = 0.0005, probes: int = 2048
) -> list[int]:
    """The ``shards - 1`` keys at which the next shard begins, for a table of (key, size).

    Each border ends within ``tolerance`` of a shard's bytes from its target, or, where single
    documents are larger than that, at the document border nearest to it. Every round reads
    the table once and returns at most ``probes`` counts.
    """
    edges = [KEY_MIN + (i << 64) // probes for i in range(probes)]
    weight = _weigh(sizes, edges)
    total = int(weight.sum())
    targets = [total * i // shards for i in range(1, shards)]
    below = np.concatenate([[0], np.cumsum(weight)])
    bounds = [*edges, KEY_MAX + 1]
    # per target: keys lo < hi with the exact bytes below each
    spans = []
    for target in targets:
        i = int(np.searchsorted(below[1:], target, side="left"))
        i = min(i, probes - 1)
        spans.append([bounds[i], int(below[i]), bounds[i + 1], int(below[i + 1])])
    allowed = tolerance * total / shards

    def is_open(span, target):
        lo, at_lo, hi, at_hi = span
        return min(target - at_lo, at_hi - target) > allowed and hi - lo > 1

    while todo := [i for i, t in enumerate(targets) if is_open(spans[i], t)]:
        each = max(2, probes // len(todo))
        fine = sorted({
            lo + (hi - lo) * k // each for lo, _, hi, _ in (spans[i] for i in todo)
            for k in range(each + 1)
        } | {KEY_MIN})
        fine = [x for x in fine if x <= KEY_MAX]
        below = np.concatenate([[0], np.cumsum(_weigh(sizes, fine))])
        at = {key: int(b) for key, b in zip(fine, below, strict=False)} | {KEY_MAX + 1: total}
        for i in todo:
            lo, _, hi, _ = spans[i]
            for k in range(each):
                a, b = lo + (hi - lo) * k // each, lo + (hi - lo) * (k + 1) // each
                if at[b] >= targets[i]:
                    spans[i] = [a, at[a], b, at[b]]
                    break
    return [
        min(lo if t - at_lo <= at_hi - t else hi, KEY_MAX)
        for t, (lo, at_lo, hi, at_hi) in zip(targets, spans, strict=True)
    ]


def shard_documents(docs: DataFrame, shards: int = 16, part_bytes: int = 1 << 28) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot``.

    Shards hold near equal bytes; slots count from 0 in each shard without gaps. Equal texts
    share a shard unless a border falls between them, so a text that fills a third of the
    corpus is spread over as many shards as it needs. A null text has size 1. A null id is an
    ordinary value. Columns of these names that ``docs`` already has are replaced. An empty
    table gives an empty result. Documents are sorted in parts of about ``part_bytes``, however
    large the table is; only a single longer document makes a larger part.
    """
    keyed = docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "_key": order_key(F.col("text"), F.col("doc_id")),
    })
    sizes = stored(keyed.select(F.col("_key").alias("key"), "size"), "shard-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    borders = find_splitters(sizes, shards)
    # Cuts inside the shards, at near even bytes too, so that no task sorts a whole shard.
    parts = max(shards * MIN_PARTS, -(-total // part_bytes))
    cuts = find_splitters(sizes, parts, tolerance=0.25, probes=max(2048, 8 * parts))
    edges = np.array(sorted({KEY_MIN, *cuts, *borders}), np.int64)

    # Numbers of the shard and of the first slot of every part.
    shard = np.searchsorted(np.array(sorted(borders), np.int64), edges, side="right")
    before = np.concatenate([[0], np.cumsum(_count(sizes, edges))[:-1]])
    first = before - before[np.searchsorted(shard, shard)]

    @F.pandas_udf("part int, shard int, first long")
    def place(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(edges, key.to_numpy(), side="right") - 1
        return pd.DataFrame({"part": part, "shard": shard[part], "first": first[part]})

    in_part = Window.partitionBy("_at.part").orderBy("_key", "doc_id")
    return (
        keyed.withColumn("_at", place("_key"))
        .withColumns({"shard": F.col("_at.shard"), "slot": F.row_number().over(in_part) - 1 + F.col("_at.first")})
        .drop("_key", "_at")
    )


def _count(sizes: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Rows from each edge to the next."""
    return _weigh(sizes.withColumn("size", F.lit(1).cast("long")), edges.tolist())
