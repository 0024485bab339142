"""Fixed-length training sequences from documents, by hierarchical best-fit packing.

Documents become token pieces. Every task packs its pieces by best fit; nearly full sequences
are final. The underfull ones travel on as single items to fewer tasks, which pack them again,
until one task has seen all that is left or repacking no longer saves sequences.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.bpe import PIECES, byte_letters, encoder
from tierflow.llm.storage import stored

END_OF_DOCUMENT = 2
# The tokenizer library gives up on longer gaps; the encoder of ``bpe`` takes any, with the same ids.
LONG_GAP = re.compile(r"\s{10000}")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> tiktoken.Encoding:
    spec, letters = json.loads(vocabulary), byte_letters()
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in text): i
        for text, i in spec["model"]["vocab"].items() if text not in special
    }
    return tiktoken.Encoding(
        "vocabulary", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special
    )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """The tokens of every document, followed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut; all their pieces are full but the first. ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit numbers, ``start`` the number of ids before
    it. A null or empty text is the end id alone; a null doc_id stays null.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def cut(batches):
        coder = _tokenizer(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = (text.as_py() or "").encode("utf-8", "replace").decode()
                if LONG_GAP.search(text):
                    ids = encoder(vocabulary.value).encode(text)
                else:
                    ids = coder.encode_to_numpy(text, allowed_special="all")
                ids = np.append(ids, end_id)
                ids, first = ids.astype("<u4"), len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, ids[a:b].tobytes())
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
                ]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids"]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every item: longest first, each where least room is left."""
    place, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms is set while some sequence has room for r more
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, used = capacity, used, used + 1
        place[i], offset[i] = target, capacity - room
        room -= size
        if room:
            by_room[room].append(target)
            rooms |= 1 << room
    return place, offset


def pack(
    pieces: DataFrame, capacity: int = 1024, items_per_task: int = 150_000, nearly_full: float = 0.98
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of ``capacity``.

    Needs a column ``length`` of 0 to ``capacity``; other columns are carried along, so leave
    heavy ones out. Sequence ids are distinct but otherwise arbitrary. No task ever holds more
    than about ``items_per_task`` underfull sequences. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    schema += ", sequence_id long, offset long, _open boolean"
    left = stored(pieces, "pieces").withColumns({
        "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"),
    })
    items, level, done = left.count(), 0, []

    def packer(level: int):
        def place(key, table):
                table = table.drop_columns(["_task"])
                old, bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
                filled = np.bincount(bins, table["length"].to_numpy(), len(old)).astype(np.int64)
                target, shift = best_fit(filled, capacity)
                full = np.bincount(target, filled) >= nearly_full * capacity
                number = (level << 56) + (key[0].as_py() << 32) + target[bins]
                offset = table["offset"].to_numpy() + shift[bins]
                return (
                    table.drop_columns(["sequence_id", "offset"])
                    .append_column("sequence_id", pa.array(number, pa.int64()))
                    .append_column("offset", pa.array(offset, pa.int64()))
                    .append_column("_open", pa.array(~full[target[bins]]))
                )

        return place

    while True:
        tasks = max(1, -(-items // items_per_task))
        packed = stored(
            left.withColumn("_task", F.pmod(F.xxhash64(F.lit(level), "sequence_id"), F.lit(tasks)))
            .groupBy("_task").applyInArrow(packer(level), schema), "packed",
        )
        under = packed.where("_open")
        before, items = items, under.select("sequence_id").distinct().count()
        if tasks == 1 or items > 0.98 * before:
            done.append(packed)
            break
        done.append(packed.where("not _open"))
        left, level = under.drop("_open"), level + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("_open")
