"""Near copies among embedding vectors: an exact metric range join.

Pivots divide the vectors of each label into cells by the nearest pivot. By the triangle
inequality, only vectors close to the border of a cell can be within range of vectors inside;
these are copied into it. The cells are then joined independently, and every pair in range is
found whatever the pivots are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.clusters import block_pairs, connected, merge_links
from tierflow.llm.storage import stored

CELL_ROWS = 1024
MAX_PIVOTS = 1024


def link_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, cell_rows: int = CELL_ROWS, max_pivots: int = MAX_PIVOTS
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two rows are linked if their labels are equal and not null and the cosine of their vectors, in
    double precision, is at least ``least_cosine``. Vectors that are null, zero or empty, or hold
    null or non-finite components, are linked with nothing; neither are vectors of different
    lengths. ``component_id`` is the smallest vec_id reachable by links, ``kept`` says that it is
    the row's own. Rows without an id are returned unlinked, with a null component, and are kept;
    rows that repeat an id count as one.

    Rows with equal labels and vectors are compared as one vector with a number of copies, so a
    vector that fills a large part of the table costs no more than any other. About one distinct
    vector in ``cell_rows``, and never more than about ``max_pivots``, serves as a pivot; cells
    that are larger are compared in blocks.
    """
    usable = "embedding is not null and size(embedding) > 0 and label is not null and vec_id is not null"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(usable).where(finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")
    ).withColumns({"h": F.xxhash64("label", "embedding"), "h2": F.xxhash64(F.lit(1), "label", "embedding")})
    ids = stored(
        valid.groupBy("vec_id").agg(F.min(F.struct("h", "h2")).alias("v")).select("vec_id", "v.*"), "vector-ids"
    )
    copies = ids.groupBy("h", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    values = valid.groupBy("h", "h2").agg(F.first(F.struct("label", "embedding")).alias("v"))
    distinct = stored(
        copies.join(values, ["h", "h2"]).select("id", "copies", "v.label", "v.embedding"), "distinct-vectors"
    )
    share = min(1.0, max_pivots / max(distinct.count(), 1), 1 / cell_rows)
    pivots: dict[tuple[str, int], list] = {}
    for row in distinct.sample(fraction=share, seed=7).limit(2 * max_pivots).collect():
        pivots.setdefault((row["label"], len(row["embedding"])), []).append(row["embedding"])
    pivots = {key: _units(group) for key, group in pivots.items()}
    reach = math.sqrt(2 - 2 * least_cosine) + 1e-9  # distance on the unit sphere

    def assign(frames):
        # A floor only adds copies at the borders, and keeps rounding errors small.
        gaps = {key: np.maximum([np.linalg.norm(group - x, axis=1) for x in group], 1e-6) for key, group in pivots.items()}
        for frame in frames:
            for (label, size), at in frame.groupby(["label", frame["embedding"].str.len()]).indices.items():
                units = _units(frame["embedding"].iloc[at])
                key = (label, size)
                near = units @ pivots[key].T if key in pivots else np.zeros((len(units), 1))
                home = near.argmax(1)
                # Distance from each vector to the border between its own cell and the others.
                border = (near.max(1)[:, None] - near) / (gaps[key][home] if key in gaps else 1)
                row, cell = np.nonzero(border <= reach)
                yield pd.DataFrame({
                    "grp": f"{label}/{size}", "cell": cell, "own": cell == home[row],
                    "id": frame["id"].to_numpy()[at][row], "copies": frame["copies"].to_numpy()[at][row],
                    "unit": list(units[row]),
                })

    placed = stored(distinct.mapInPandas(
        assign, "grp string, cell int, own boolean, id long, copies long, unit array<double>"
    ), "cells")
    sizes = placed.groupBy("grp", "cell").agg(F.count("*").alias("rows"))
    blocks = block_pairs(
        placed.join(sizes, ["grp", "cell"]), F.col("rows"), 8 * cell_rows, F.col("id")
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        units, side = np.stack(frame["unit"].to_numpy()), frame["side"].to_numpy()
        ids, own, copies = (frame[name].to_numpy() for name in ("id", "own", "copies"))
        across = frame["block_a"].iat[0] != frame["block_b"].iat[0]
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), 512):
            rows = np.arange(at, min(at + 512, len(ids)))
            close = units[rows] @ units.T >= least_cosine
            close[np.arange(len(rows)), rows] = False
            if across:
                close &= side[rows][:, None] != side
            links[rows] = close @ copies
            merge_links(labels, rows, close)
        return pd.DataFrame({"id": ids, "to": ids[labels], "links": np.where(own, links, 0)})

    found = stored(
        blocks.groupBy("grp", "cell", "block_a", "block_b")
        .applyInPandas(compare, "id long, to long, links long").where("links > 0 or id != to"),
        "vector-links",
    )
    n_links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    by_vector = copies.join(n_links, "id", "left").join(components, "id", "left").select(
        "h", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    linked = ids.join(by_vector, ["h", "h2"]).withColumnRenamed("vec_id", "_id")
    component = F.coalesce("component", F.col("vec_id"))
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(linked, F.col("vec_id") == F.col("_id"), "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _units(vectors) -> np.ndarray:
    """The vectors, all of one length, scaled to length 1."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))
