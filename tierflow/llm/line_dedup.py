"""Removes lines that a document shares with earlier ones, by patience alignment.

A short line says little: documents that have nothing else in common share headings, or ``else:``. So
partners are found by rare lines: lines of 25 characters or more, or as many neighbouring lines as
that takes. Each leads to the earliest document that has it. What a document shares with such a
partner is then aligned, and the aligned blocks are deleted from the later document.

Only places of shared lines travel, never whole documents, so the work grows with the number of
lines, whether a line is in two documents or in millions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.skew import join_summary
from tierflow.llm.storage import stored


def longest_rise(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence."""
    tops, last, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1], last[pile : pile + 1] = [value], [i]
    out, at = [], last[-1] if last else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def numbered(items: list) -> list[tuple]:
    """Each item with the number of equal items before it, which tells repeats apart."""
    seen = Counter()
    out = []
    for x in items:
        out.append((x, seen[x]))
        seen[x] += 1
    return out


def patience(a: list, b: list) -> list[tuple[int, int]]:
    """Index pairs of equal items in an alignment of two sequences, in no order.

    Where all common items are repeated, the first copies anchor each other, then the second ones.
    """
    found, ranges = [], [(0, len(a), 0, len(b))]
    while ranges:
        a0, a1, b0, b1 = ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: i for i, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        once = [(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place]
        if not once:
            place = {x: i for i, x in enumerate(numbered(b[b0:b1]), b0)}
            once = [(i, place[x]) for i, x in enumerate(numbered(a[a0:a1]), a0) if x in place]
        anchors = [once[k] for k in longest_rise([j for _, j in once])]
        found += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            ranges += [
                (i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)
            ]
    return found


def rare_lines(text: str, least_chars: int) -> list[tuple[int, int, int]]:
    """Hash, first and last line of every shortest stretch of ``least_chars`` characters or more.

    A stretch starts or ends with each line that is not blank; blank ones are passed over. Together
    they cover every common passage of that length, and never reach beyond it. The number of equal
    stretches before it is part of a stretch's hash, so a second copy only meets a second copy.
    """
    lines = [(at, line) for at, x in enumerate(text.split("\n")) if (line := x.strip(" \t\r\x0b\x0c"))]
    ends = list(accumulate((len(line) for _, line in lines), initial=0))
    stretches = set()
    for i in range(len(lines)):
        to = bisect_left(ends, ends[i] + least_chars)
        if to < len(ends):
            stretches.add((i, to))
        start = bisect_right(ends, ends[i + 1] - least_chars) - 1
        if start >= 0:
            stretches.add((start, i + 1))
    seen, found = Counter(), []
    for i, to in sorted(stretches):
        data = "\n".join(line for _, line in lines[i:to]).encode("utf-8", "surrogatepass")
        name = xxhash.xxh3_64_intdigest(data)
        found.append((xxhash.xxh3_64_intdigest(data, seen[name] + 1) - 2**63, lines[i][0], lines[to - 1][0]))
        seen[name] += 1
    return found


def aligned_lines(shared: list) -> tuple[list[int], int]:
    """Lines to delete from the later of two documents, and how many of them stand in another order.

    ``shared`` has ``start`` and ``end`` of each common stretch in the later document, and ``first``, its
    start in the earlier one. The alignment says which blocks follow each other in both.
    """
    later = sorted(range(len(shared)), key=lambda i: (shared[i]["start"], shared[i]["end"]))
    earlier = sorted(range(len(shared)), key=lambda i: (shared[i]["first"], shared[i]["end"] - shared[i]["start"]))
    in_order = {later[i] for i, _ in patience(later, earlier)}
    gone, kept_order = set(), set()
    for i, x in enumerate(shared):
        lines = range(x["start"], x["end"] + 1)
        gone.update(lines)
        if i in in_order:
            kept_order.update(lines)
    return sorted(gone), len(gone - kept_order)


def delete_shared_lines(docs: DataFrame, least_chars: int = 25) -> DataFrame:
    """``docs`` with ``text`` cleared of shared lines, and ``n_lines``, ``n_deleted`` and ``n_moved``.

    Lines are what line feeds separate, compared without outer white space. A line goes if it belongs
    to neighbouring lines, blank ones aside, of ``least_chars`` characters or more in all that a
    document with a smaller doc_id has as neighbours too. If a document repeats them, only as many
    copies go as an earlier one has. Blank lines stay. ``n_moved`` counts deleted lines that stand in
    another order than in the earlier document. Null texts, and documents without an id, stay as
    they are; rows that repeat an id are never compared with each other.
    """
    version = F.xxhash64("text")

    def read(frames):
        for frame in frames:
            rows = [
                (doc_id, mark, *found) for doc_id, mark, text in frame.itertuples(index=False)
                for found in rare_lines(text, least_chars)
            ]
            yield pd.DataFrame(rows, columns=["id", "version", "key", "start", "end"])

    lines = stored(
        docs.where("doc_id is not null and text is not null")
        .select(F.col("doc_id").cast("long").alias("id"), version.alias("version"), "text")
        .mapInPandas(read, "id long, version long, key long, start int, end int"), "rare-lines",
    )
    shared = stored(
        lines.groupBy("key").agg(F.min(F.struct("id", "start")).alias("f"), F.max("id").alias("last"), F.count("*").alias("times"))
        .where("f.id < last").select("key", F.col("f.id").alias("partner"), F.col("f.start").alias("first"), "times"), "shared-lines",
    )
    matches = join_summary(lines, shared, "key", "times").where("id > partner")
    pairs = matches.groupBy("id", "version", "partner").agg(F.collect_set(F.struct("start", "end", "first")).alias("shared"))

    def align(frames):
        for frame in frames:
            rows = [aligned_lines(list(shared)) for shared in frame["shared"]]
            yield pd.DataFrame({
                "_id": frame["id"], "_version": frame["version"], "_deleted": [x for x, _ in rows], "_moved": [n for _, n in rows],
            })

    deleted = (
        pairs.select("id", "version", "shared").mapInPandas(align, "_id long, _version long, _deleted array<int>, _moved long")
        .groupBy("_id", "_version")
        .agg(F.array_distinct(F.flatten(F.collect_list("_deleted"))).alias("_deleted"), F.sum("_moved").alias("_moved"))
    )
    blank = r"^[ \t\r\x0b\x0c]*$"
    gone = F.filter("_deleted", lambda i: ~F.get("_lines", i).rlike(blank))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_deleted")
    return (
        docs.join(deleted, (F.col("doc_id") == F.col("_id")) & (version == F.col("_version")), "left")
        .withColumn("_lines", F.split("text", "\n")).withColumn("_deleted", gone)
        .withColumns({
            "n_lines": F.greatest(F.size("_lines"), F.lit(0)).cast("long"),
            "n_deleted": F.greatest(F.size("_deleted"), F.lit(0)).cast("long"),
            "n_moved": F.least(F.coalesce("_moved", F.lit(0)), F.greatest(F.size("_deleted"), F.lit(0))).cast("long"),
            "text": F.when(F.size("_deleted") > 0, F.array_join(
                F.transform(kept, lambda i: F.get("_lines", i)), "\n"
            )).otherwise(F.col("text")),
        })
        .drop("_id", "_version", "_deleted", "_lines", "_moved")
    )
