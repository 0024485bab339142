"""Groups of linked items: inside one block of rows with numpy, across a table with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.storage import stored


def merge_links(labels: np.ndarray, rows: np.ndarray, links: np.ndarray) -> None:
    """Give linked items one label, the smallest of theirs.

    ``links[i, j]`` says that item ``rows[i]`` is linked with item ``j``; ``labels`` is changed in
    place and must start as ``arange``.
    """
    for i, linked in zip(rows.tolist(), links, strict=True):
        found = labels[linked]
        if len(found) and (found != labels[i]).any():
            names = np.unique(np.append(found, labels[i]))
            table = np.arange(len(labels))
            table[names] = names[0]
            labels[:] = table[labels]


def block_pairs(df: DataFrame, size: Column, rows: int, row_id: Column) -> DataFrame:
    """Copies of the rows of each group so that every pair of rows meets in a block of bounded size.

    Groups of up to ``rows`` rows stay whole. Larger ones are dealt over blocks by ``row_id``, and
    each pair of blocks is a unit of work of its own. Adds ``block_a``, ``block_b`` and ``side``
    (0: the row is of block a, 1: of block b); pairs of rows are to be compared across sides
    only, or within the single side where a = b.
    """
    blocks = F.ceil(size / rows).cast("int")
    own = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    return (
        df.withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .withColumns({
            "block_a": F.least("_own", "_other"), "block_b": F.greatest("_own", "_other"),
            "side": (F.col("_own") > F.col("_other")).cast("int"),
        })
        .drop("_own", "_other")
    )


def dealt_blocks(df: DataFrame, size: Column, rows: int, row_id: Column, hubs: int = 16) -> DataFrame:
    """The rows of each group in blocks of bounded size, every row in one block but for a few hubs.

    About ``hubs`` rows of a group that is larger than ``rows`` are copied into all of its blocks, so
    that rows alike are mostly connected after one comparison inside the blocks. Pairs that this
    leaves out are the work of :func:`remaining_blocks`. Columns as in :func:`block_pairs`.
    """
    blocks = F.ceil(size / rows).cast("int")
    own = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    hub = F.pmod(F.xxhash64(row_id, F.lit("hub")), size) < hubs
    every = F.sequence(F.lit(0), blocks - 1)
    return (
        df.withColumn("block_a", F.explode(F.when((blocks > 1) & hub, every).otherwise(F.array(own))))
        .withColumns({"block_b": F.col("block_a"), "side": F.lit(0)})
    )


def remaining_blocks(df: DataFrame, keys: list[str], part: str, rows: int, row_id: Column) -> DataFrame:
    """Copies of rows so that every pair of a group meets that is not inside the group's largest part.

    ``part`` names what a row is already connected with. Groups that are one part give no rows. Of the
    others, only rows outside the largest part are sent to all blocks. Columns as in :func:`block_pairs`.
    """
    parts = df.groupBy(*keys, part).agg(F.count("*").alias("n"))
    split = (
        parts.groupBy(*keys).agg(F.max(F.struct("n", part)).alias("_top"), F.sum("n").alias("_all"))
        .where(F.col("_all") > F.col("_top.n"))
    )
    most, rest = F.ceil(F.col("_top.n") / rows), F.ceil((F.col("_all") - F.col("_top.n")) / rows)
    inside, place = F.col(part) == F.col(f"_top.{part}"), F.xxhash64(row_id)
    own = F.when(inside, rest + F.pmod(place, most)).otherwise(F.pmod(place, rest))
    last = F.when(inside, rest - 1).otherwise(rest + most - 1)
    return (
        df.join(split, keys).withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0).cast("long"), last))})
        .withColumns({
            "block_a": F.least("_own", "_other"), "block_b": F.greatest("_own", "_other"),
            "side": (F.col("_own") > F.col("_other")).cast("int"),
        })
        .drop("_own", "_other", "_top", "_all")
    )


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected with) of all ids in ``a``, ``b``.

    Every round joins each node to its smallest neighbour and contracts the groups that result, so
    long chains take a number of rounds that grows with the logarithm of their length, and a
    hub with any number of links takes one. Nodes and links stay distributed.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "to")
        lowest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("to"))
        # Two jumps along the smallest neighbours shorten chains fourfold.
        jumps = stored(lowest, "parents")
        for _ in range(2):
            onward = jumps.toDF("to", "next")
            jumps = jumps.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        jumps = stored(jumps, "parents")
        nodes = stored(
            nodes.join(jumps, F.col("component") == F.col("node"), "left")
            .select("id", F.coalesce("to", "component").alias("component")), "components",
        )
        ends = jumps.toDF("a", "to_a"), jumps.toDF("b", "to_b")
        moved = links.join(ends[0], "a").join(ends[1], "b").where("to_a != to_b")
        links = stored(moved.select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")
        ).distinct(), "links")
    return nodes
