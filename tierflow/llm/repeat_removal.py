"""Removes passages that an earlier document holds, found by recompression.

Recompression replaces runs of a symbol, and then chosen pairs of neighbours, by new symbols, in
several rounds. A new symbol's name is a hash of its parts, so all tasks name equal parts
alike, and which neighbours pair up depends on their names only. Equal passages therefore end
up with equal high-level symbols, except near their ends.

Two exchanges follow. The first finds the high-level symbols that more than one document has;
only windows around those can repeat. The second compares exactly those windows by the hash
of their words and finds the ones that an earlier document holds.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.words import scramble, window_hashes, word_hashes, word_list

WINDOW = 13
ROUNDS = 2
TEXT_PER_GROUP = 8 << 20
NONE = np.uint64(2**64 - 1)
POSTINGS = pa.schema([("part", pa.int32()), ("known", pa.bool_()), ("keys", pa.binary()),
                      ("docs", pa.binary()), ("tags", pa.binary())])
POSTINGS_SQL = "part int, known boolean, keys binary, docs binary, tags binary"


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """High-level symbols of a word sequence.

    Returns their names, spans ``start:end`` in words and contexts ``left:right``: the words that
    decide the symbol. A passage that covers the context has the symbol wherever it occurs.
    """
    start = np.arange(len(names))
    end, left, right = start + 1, start - 1, start + 2
    for level in range(rounds):
        if len(names) < 2:
            break
        # Runs of equal symbols become one; where a run ends depends on both neighbours.
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        last = np.append(first[1:], len(names)) - 1
        length = (last - first + 1).astype(np.uint64)
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(names) - 1)
        if level:
            left = np.minimum(left[first], left[before])
            right = np.maximum(right[last], right[after])
        else:
            left, right = left[first], right[last]
        start, end = start[first], end[last]
        names = np.where(length > 1, scramble(names[first] + length), names[first])
        # Half of all names open a pair and half close one, so pairs never overlap.
        closes = (scramble(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        paired = np.append(~closes[:-1] & closes[1:], False)
        i = np.flatnonzero(~np.append(False, paired[:-1]))
        j = i + paired[i]
        alone_left, alone_right = ~paired[i] & closes[i], ~paired[i] & ~closes[i]
        new_left = np.where(alone_left, np.minimum(left[i], left[np.maximum(i - 1, 0)]), np.minimum(left[i], left[j]))
        new_right = np.where(
            alone_right, np.maximum(right[i], right[np.minimum(i + 1, len(names) - 1)]), np.maximum(right[i], right[j])
        )
        start, end, left, right = start[i], end[j], new_left, new_right
        names = np.where(paired[i], scramble(names[i] * np.uint64(3) + names[j]), names[i])
    return {"names": names, "start": start, "end": end, "left": left, "right": right}


def symbol_runs(hashes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that are decided by one symbol: its name, first start, count.

    A window is decided by the longest symbol whose context it covers. Windows without one get
    the name ``NONE``: whether they repeat is open.
    """
    n = len(hashes) - window + 1
    if n <= 0:
        empty = np.empty(0, np.int64)
        return np.empty(0, np.uint64), empty, empty
    s = recompress(hashes)
    width, span = s["right"] - s["left"], np.minimum(s["end"] - s["start"], 15).astype(np.uint64)
    rank = ((np.uint64(15) - span) << np.uint64(60)) | (s["names"] >> np.uint64(4))
    best = np.full(n, NONE)
    for shift in range(window - 2):
        at = s["right"] - window + shift
        ok = (width <= window - shift) & (at >= 0) & (at < n)
        np.minimum.at(best, at[ok], rank[ok])
    first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
    first = np.union1d(first, np.arange(0, n, 4000))
    return best[first], first, np.diff(np.append(first, n))


def _tags(text_mark: int, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Start and length of runs of windows, marked with the text they belong to."""
    return (np.int64(text_mark & 0x7FFFF) << 44) | (first.astype(np.int64) << 16) | count


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane, so that compression removes the empty ones."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _numbers(column, kind) -> np.ndarray:
    """The inverse of ``_planes`` for a column of such blocks."""
    blocks = [
        np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(kind).ravel()
        for x in column.to_pylist()
    ]
    return np.concatenate(blocks) if blocks else np.empty(0, kind)


def _rows(part, known, keys, docs, tags, parts):
    """Rows of blocks, one for each part that is addressed."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows = [(p, known, *[_planes(x[order[a:b]] if len(x) else x) for x in (keys, docs, tags)])
            for p, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, POSTINGS, strict=True)], schema=POSTINGS)


def _joined(docs: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same windows in as few runs as possible, sorted by document and start."""
    order = np.lexsort((tags, docs))
    docs, tags = docs[order], tags[order]
    if not len(docs):
        return docs, tags
    place, count = tags >> 16, tags & 0xFFFF
    follows = (docs[1:] == docs[:-1]) & (place[1:] == place[:-1] + count[:-1])
    follows &= place[1:] >> 12 == place[:-1] >> 12  # bounds the length of a run
    first = np.flatnonzero(np.append(True, ~follows))
    return docs[first], (place[first] << 16) | np.add.reduceat(count, first)


def _known(docs: np.ndarray, tags: np.ndarray, parts: int) -> pa.Table:
    """Answers on their way to the documents' parts; they need no keys."""
    docs, tags = _joined(docs, tags)
    return _rows(_doc_part(docs, parts), True, docs[:0].view(np.uint64), docs, tags, parts)


def _same_as_before(*columns) -> np.ndarray:
    equal = np.ones(max(len(columns[0]) - 1, 0), bool)
    for x in columns:
        equal &= x[1:] == x[:-1]
    return np.append(False, equal) if len(columns[0]) else equal


def _settle(keys, docs, tags, later_only: bool):
    """Sort entries by key and document; mark those whose key another (earlier) document has."""
    order = np.lexsort((docs, keys))
    keys, docs, tags = keys[order], docs[order], tags[order]
    group = np.cumsum(~_same_as_before(keys)) - 1
    firsts = np.flatnonzero(~_same_as_before(keys))
    lowest = docs[firsts][group] if len(keys) else docs
    hit = docs > lowest
    if not later_only and len(keys):
        highest = docs[np.append(firsts[1:], len(keys)) - 1][group]
        hit = lowest < highest
    return keys, docs, tags, hit


def _doc_part(docs: np.ndarray, parts: int) -> np.ndarray:
    return (docs % parts).astype(np.int32)


def _post(keys, docs, tags, parts: int, later_only: bool):
    """Postings of one task. Of a key that many of its documents have, one entry leaves the task.

    All others are answered at once: the task itself has seen another document with the key.
    """
    keys, docs, tags, hit = _settle(keys, docs, tags, later_only)
    send = ~hit | ~_same_as_before(keys)
    part = ((keys[send] >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
    yield _rows(part, False, keys[send], docs[send], tags[send], parts)
    yield _known(docs[hit], tags[hit], parts)


def _answers(postings: DataFrame, parts: int, later_only: bool) -> DataFrame:
    """Documents' entries whose key another (earlier) document has, grouped by document part."""

    def answer(table: pa.Table) -> pa.Table:
        known = table.filter(table["known"])
        asked = table.filter(pc.invert(table["known"]))
        keys, docs, tags, hit = _settle(
            _numbers(asked["keys"], np.uint64), _numbers(asked["docs"], np.int64),
            _numbers(asked["tags"], np.int64), later_only,
        )
        found = _known(docs[hit], tags[hit], parts)
        return pa.concat_tables([known.cast(POSTINGS), found])

    return postings.groupBy("part").applyInArrow(answer, POSTINGS_SQL).drop("known", "keys")


def _runs_by_doc(answers: pa.Table) -> dict[int, np.ndarray]:
    docs, tags = _numbers(answers["docs"], np.int64), _numbers(answers["tags"], np.int64)
    order = np.argsort(docs, kind="stable")
    docs, tags = docs[order], tags[order]
    firsts = np.flatnonzero(~_same_as_before(docs))
    return dict(zip(docs[firsts].tolist(), np.split(tags, firsts[1:]), strict=False))


def _covered(tags: np.ndarray | None, text_mark: int, n: int) -> np.ndarray:
    """Mask of the ``n`` window starts that ``tags`` name, for the text with this mark."""
    edges = np.zeros(n + 1, np.int64)
    if tags is not None and n:
        tags = tags[(tags >> 44) == text_mark]
        first = np.minimum((tags >> 16) & 0xFFFFFFF, n)
        np.add.at(edges, first, 1)
        np.add.at(edges, np.minimum(first + (tags & 0xFFFF), n), -1)
    return np.cumsum(edges[:-1]) > 0


def _mark(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) & 0x7FFFF


def _text_numbers(texts: pa.Table) -> list[int]:
    """Numbers that tell different texts of one id apart, the same in every task that sees them all.

    Ids seldom repeat, so nearly all numbers are 0 and take no room in an exchange.
    """
    ids = texts["doc_id"].to_pylist()
    times, found = Counter(ids), defaultdict(set)
    marks = [
        _mark(text.as_py() or "") if times[i] > 1 and i is not None else 0
        for i, text in zip(ids, texts["text"], strict=True)
    ]
    for i, mark in zip(ids, marks, strict=True):
        found[i].add(mark)
    numbers = {i: {mark: k for k, mark in enumerate(sorted(own))} for i, own in found.items()}
    return [numbers[i][mark] for i, mark in zip(ids, marks, strict=True)]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if it lies in ``window`` consecutive words that also start in a document with a
    smaller doc_id, as the texts are given. Kept words are joined by one space. A null text has
    no words. Documents without an id are kept whole and do not count as earlier ones; rows
    that repeat an id are never compared with each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // TEXT_PER_GROUP))

    def post_symbols(batches):
        keys, ids, tags = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                if doc_id is None or not text:
                    continue
                names, first, count = symbol_runs(word_hashes(word_list(text)), window)
                keys.append(names)
                ids.append(np.full(len(names), doc_id, np.int64))
                tags.append(_tags(_mark(text), first, count))
            if keys:
                yield from _open_symbols(np.concatenate(keys), np.concatenate(ids), np.concatenate(tags))
                keys, ids, tags = [], [], []

    def _open_symbols(keys, ids, tags):
        undecided = keys == NONE
        named = ~undecided
        tables = [*_post(keys[named], ids[named], tags[named], parts, False),
                  _known(ids[undecided], tags[undecided], parts)]
        for table in tables:
            yield from table.to_batches()

    def post_windows(texts: pa.Table, answers: pa.Table) -> pa.Table:
        runs, keys, ids, tags = _runs_by_doc(answers), [], [], []
        for doc_id, text, number in zip(texts["doc_id"].to_pylist(), texts["text"], _text_numbers(texts), strict=True):
            if doc_id not in runs or not (text := text.as_py()):
                continue
            hashes = window_hashes(word_hashes(word_list(text)), window)
            first = np.flatnonzero(_covered(runs[doc_id], _mark(text), len(hashes)))
            keys.append(hashes[first])
            ids.append(np.full(len(first), doc_id, np.int64))
            tags.append(_tags(number, first, 1))
        if not keys:
            return POSTINGS.empty_table()
        return pa.concat_tables(_post(*map(np.concatenate, (keys, ids, tags)), parts, True))

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        runs, rows = _runs_by_doc(answers), []
        for doc_id, text, number in zip(texts["doc_id"].to_pylist(), texts["text"], _text_numbers(texts), strict=True):
            text = text.as_py() or ""
            words = word_list(text)
            gone = np.zeros(len(words) + 1, np.int64)
            starts = np.flatnonzero(_covered(runs.get(doc_id), number, max(len(words) - window + 1, 0)))
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + window, -1)
            gone = np.cumsum(gone[:-1]) > 0
            kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
            rows.append((doc_id, len(words), int(gone.sum()), kept.decode("utf-8", "replace")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        names = ("doc_id", "n_words", "n_removed", "kept_text")
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    number = F.coalesce("doc_id", F.xxhash64("text"))
    spread = docs.withColumn("part", F.pmod(number, F.lit(parts)).cast("int"))
    symbols = _answers(docs.mapInArrow(post_symbols, POSTINGS_SQL), parts, False)
    windows = _answers(
        spread.groupBy("part").cogroup(symbols.groupBy("part")).applyInArrow(
            post_windows, POSTINGS_SQL
        ), parts, True,
    )
    return spread.groupBy("part").cogroup(windows.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
