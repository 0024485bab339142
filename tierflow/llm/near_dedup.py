"""Near-duplicate documents by MinHash signatures and an inverted index of their coordinates.

Every document is posted under the values of its signature. Values that no other document has
cannot collide and are skipped; of the others, only the rarest are needed to bring two documents
together that agree in enough coordinates. Documents that meet are compared in all coordinates.
The groups that result are then compared exactly, on their full sets of word shingles.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.clusters import connected, dealt_blocks, merge_links, remaining_blocks
from tierflow.llm.storage import stored
from tierflow.llm.words import scramble, window_hashes, word_hashes, word_list

SHINGLE = 5
COORDINATES = 32
LIST_ROWS = 512
SET_ROWS = 256
_FACTORS = scramble(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = scramble(np.arange(101, 101 + COORDINATES, dtype=np.uint64))


def least_matches(percent: int) -> int:
    """Coordinates in which a pair of that similarity agrees, but for one case in 15,000 or fewer."""
    p, missed, count = percent / 100, 0.0, 0
    while count < COORDINATES:
        missed += comb(COORDINATES, count) * p**count * (1 - p) ** (COORDINATES - count)
        if missed > 1 / 15_000:
            break
        count += 1
    return max(count, 1)


def shingles(text: str | None) -> np.ndarray:
    """The document's distinct five-word shingles as sorted hashes; a shorter text is one shingle."""
    hashes = word_hashes(word_list(text, lower=True))
    return np.unique(window_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def signature(found: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest value of its own hash function over the set."""
    lowest = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 4096):
        part = (found[at : at + 4096] ^ _MASKS[:, None]) * _FACTORS[:, None]
        lowest = np.minimum(lowest, part.min(1))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = shingles(text.as_py())
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found).tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            names = ("doc_id", "n_shingles", "set_hash", "signature")
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, signature binary"
    )


def _all_links(groups: DataFrame, contents: DataFrame, keys: list[str], size: str, rows: int, tasks: int, compare) -> DataFrame:
    """Links that connect whatever ``compare`` finds alike inside a group.

    ``groups`` has one row per group and member, with what is compared; ``contents`` has the same per id.

    Groups of up to ``rows`` rows are compared whole, many to a task. Larger ones are first compared in
    blocks that hold each row once. Only where that leaves a group in several parts do further pairs of
    blocks meet, so a group of near copies costs in proportion to its size.
    """
    place, found = F.xxhash64(*keys, "id"), "a long, b long"
    alone = F.xxhash64(*keys, "block_a", "block_b")
    unit = F.when(F.col(size) <= rows, F.pmod(F.xxhash64(*keys), F.lit(tasks))).otherwise(alone)
    first = dealt_blocks(groups, F.col(size), rows, place)
    links = first.withColumn("unit", unit).groupBy("unit").applyInPandas(compare, found)
    large = groups.select("id", size, *keys).where(F.col(size) > rows)
    if large.isEmpty():
        return links
    parts = stored(connected(links), "parts").toDF("id", "part")
    named = large.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    rest = stored(remaining_blocks(named, keys, "part", rows, place).withColumn("unit", alone), "remaining")
    return parts.toDF("a", "b").union(rest.join(contents, "id").groupBy("unit").applyInPandas(compare, found))


def _groups(frame: pd.DataFrame, keys: list[str]):
    """Row numbers of each group inside a unit."""
    return frame.groupby([*keys, "block_a", "block_b"], sort=False).indices.items()


def _links(ids: np.ndarray, side: np.ndarray, across: bool, alike) -> list[tuple[int, int]]:
    """Each item with the one that stands for all it is linked with; ``alike(rows)`` compares."""
    labels = np.arange(len(ids))
    for at in range(0, len(ids), 64):
        rows = np.arange(at, min(at + 64, len(ids)))
        close = alike(rows)
        if across:
            close &= side[rows][:, None] != side
        merge_links(labels, rows, close)
    moved = np.flatnonzero(labels != np.arange(len(ids)))
    return list(zip(ids[moved].tolist(), ids[labels[moved]].tolist(), strict=True))


def _candidates(sets: DataFrame, tasks: int, matches: int) -> DataFrame:
    """Links between sets that agree in ``matches`` coordinates or more."""
    words = F.transform(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda i: F.substring(
        F.hex("signature"), (i * 8 + 1).cast("int"), F.lit(8)
    ))
    posted = sets.select("id", F.posexplode(words).alias("coordinate", "value"))
    common = posted.groupBy("coordinate", "value").agg(F.count("*").alias("posts")).where("posts > 1")
    ordered = F.array_sort(F.collect_list(F.struct("posts", "coordinate", "value")))
    prefixes = stored(
        posted.join(common, ["coordinate", "value"]).groupBy("id").agg(ordered.alias("p"))
        .where(F.size("p") >= matches)
        .select("id", F.explode(F.slice("p", F.lit(1), F.size("p") - (matches - 1))).alias("p"))
        .select("id", "p.*"), "postings",
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(frame["signature"]), np.uint32).reshape(-1, COORDINATES)
        ids, side, found, seen = frame["id"].to_numpy(), frame["side"].to_numpy(), set(), set()
        for key, rows in _groups(frame, ["coordinate", "value"]):
            if len(rows) < 2 or (members := ids[rows].tobytes()) in seen:
                continue
            seen.add(members)
            own = signatures[rows]
            found.update(_links(ids[rows], side[rows], key[-1] != key[-2], lambda r, own=own: (
                (own[r][:, None] == own).sum(2) >= matches
            )))
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    signatures = sets.select("id", "signature")
    return _all_links(prefixes.join(signatures, "id"), signatures, ["coordinate", "value"], "posts", LIST_ROWS, tasks, compare)


def _common_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(place, kind="stable")
    order = order[times[place[order]] > 1]
    owner, column = owner[order], np.cumsum(np.diff(place[order], prepend=-1) > 0) - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has @ has.T
    return common


def _confirmed(members: DataFrame, tasks: int, percent: int) -> DataFrame:
    """Links between members of a group whose full sets are similar enough."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, side, found = frame["id"].to_numpy(), frame["side"].to_numpy(), []
        for key, rows in _groups(frame, ["component"]):
            if len(rows) < 2:
                continue
            sets = [shingles(text) for text in frame["text"].iloc[rows]]
            sizes, common = np.array([len(s) for s in sets]), _common_sizes(sets)
            found += _links(ids[rows], side[rows], key[-1] != key[-2], lambda r, s=sizes, c=common: (
                100 * c[r].astype(np.int64) >= percent * (s[r][:, None] + s - c[r].astype(np.int64))
            ))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return _all_links(members, members.select("id", "text"), ["component"], "members", SET_ROWS, tasks, compare)


def find_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if their sets of five-word shingles (A-Z lowered) have a Jaccard
    similarity of at least ``percent`` percent. ``component_id`` is the smallest doc_id reachable
    by links and ``kept`` says that it is the document's own. Documents without words are linked
    with nothing. Documents without an id keep a null component and are kept; rows that repeat
    an id count as one document.
    """
    signed = stored(_signatures(docs), "signatures")
    sets = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "sets",
    )
    tasks = max(1, sets.count() // 2000)
    loose = connected(_candidates(sets, tasks, least_matches(percent)))
    sizes = loose.groupBy("component").agg(F.count("*").alias("members"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    # The same plan at every size: beyond a broadcast's reach the texts have to move anyway. They do so
    # once; what follows reads the texts of group members only.
    members = stored(loose.join(sizes, "component").hint("merge").join(texts, "id"), "members")
    components = connected(_confirmed(members, tasks, percent)).withColumnRenamed("id", "_id")
    by_set = sets.select("set_hash", "id").join(components, F.col("id") == F.col("_id"), "left").select(
        "set_hash", F.coalesce("component", "id").alias("component")
    )
    usable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(usable, F.col("component")).otherwise(F.col("doc_id"))
    return signed.join(by_set, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
