"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end its encoding. An automaton over
the vocabulary lists the tokens that end at each position; the right one is the token that is
compatible with the last token of the prefix before it, that is, the two would not have been
merged across their border. Following these last tokens backwards gives the ids that merging
pairs one by one gives, in time linear in the length of the piece.

Tokenizer files are the JSON files of byte-level BPE vocabularies. The file is read where the
job is started and sent along with it, so executors need no copy.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space with white space on both sides: only there can cutting before a space split a piece.
WIDE_GAP = re.compile(r"\s (?=\s|\Z)")
MEMORY_BYTES = 192 << 20  # for the words, and for the pieces, that a process has met lately
LONGEST_REMEMBERED = 40  # characters; longer words hardly come up again


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixEncoder:
    """Encodes and decodes texts with one vocabulary; remembers the words it has met."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for text, i in ids.items():
            if text not in self.special:
                self.bytes_of[i] = bytes(letters[c] for c in text)
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.merged, self.halves, self.rank = {}, {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merged[pair] = rank
            if whole not in self.halves:
                self.halves[whole], self.rank[whole] = pair, rank
        self.tokens = ahocorasick.Automaton()
        for text, i in ids.items():
            if text not in self.special and (len(self.bytes_of[i]) == 1 or i in self.halves):
                self.tokens.add_word(self.bytes_of[i].decode("latin-1"), (len(self.bytes_of[i]), i))
        self.tokens.make_automaton()
        self.specials = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.compatible = _Memory(lambda pair: self._fits(*pair), MEMORY_BYTES // 3)
        self.pieces = _Memory(self.piece)
        self.words = _Memory(self._word)

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging would leave ``left`` and ``right`` standing side by side.

        Undoes the merges of both tokens from the latest to the earliest. The border falls if,
        at some moment, the two tokens that touch there could be merged before the next merge
        on either side took place.
        """
        latest = len(self.merged)
        while True:
            if self.merged.get((left, right), latest) < latest:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            # Equal merges take place from left to right, so the right token's may tie and lose.
            if a > b:
                latest, left = a, self.halves[left][1]
            else:
                latest, right = b + 1, self.halves[right][0]

    def piece(self, text: str) -> bytes:
        """The ids of one piece, within which any bytes may be merged, as 32-bit numbers."""
        data = text.encode("utf-8", "surrogatepass")
        last = [-1] * (len(data) + 1)
        compatible = self.compatible
        for end, (length, token) in self.tokens.iter(data.decode("latin-1")):
            end += 1
            if last[end] < 0:
                start = end - length
                if not start or (last[start] >= 0 and compatible[last[start], token]):
                    last[end] = token
        out, at = [], len(data)
        while at:
            out.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return array("i", reversed(out)).tobytes()

    def _word(self, word: str) -> bytes:
        bare = word[1:]
        if bare.isalpha():  # a space and letters are one piece, a mark after them another
            return self.pieces[word] if word[0] == " " or word[0].isalpha() else self._cut(word)
        if word[:1] == " " and word[-1] in ",." and bare[:-1].isalpha():
            return self.pieces[word[:-1]] + self.pieces[word[-1]]
        return self._cut(word)

    def _cut(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word)))

    def _plain(self, text: str) -> bytes:
        if WIDE_GAP.search(text):
            return self._cut(text)
        first, *rest = text.split(" ")
        return self.words[first] + b"".join(map(self.words.__getitem__, map(" ".__add__, rest)))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; None gives none. Special tokens in the text keep their id."""
        if not text:
            return np.empty(0, np.int32)
        if not (self.specials and self.specials.search(text)):
            return np.frombuffer(self._plain(text), np.int32)
        ids, at = b"", 0
        for m in self.specials.finditer(text):
            ids += self._plain(text[at : m.start()]) + array("i", [self.special[m.group()]]).tobytes()
            at = m.end()
        return np.frombuffer(ids + self._plain(text[at:]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


class _Memory(dict):
    """Remembers the results of a function for the keys met lately, in two generations of bounded size."""

    def __init__(self, compute, most_bytes: int = MEMORY_BYTES):
        super().__init__()
        self.compute, self.most_bytes, self.older, self.used = compute, most_bytes, {}, 0

    def __missing__(self, key):
        if len(key) > LONGEST_REMEMBERED:
            return self.compute(key)
        if self.used > self.most_bytes // 2:
            self.older, self.used = dict(self), 0
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        self.used += 240 + 8 * len(key)  # about what the key, the value and their entry take
        return value


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> PrefixEncoder:
    """One encoder per process, so that later tasks find the words of earlier ones."""
    return PrefixEncoder(vocabulary)


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text, an array of int.

    ``decoded`` adds ``decoded_text``, the text that those ids stand for. A null or empty text
    has no ids and decodes to an empty text. All other columns stay as they are, except that
    columns of the new names are replaced.
    """
    added = [("token_ids", pa.list_(pa.int32()), "array<int>")]
    added += [("decoded_text", pa.string(), "string")] * decoded
    docs = docs.drop(*[name for name, *_ in added])
    schema = T.StructType([*docs.schema, *T._parse_datatype_string(
        ", ".join(f"{name} {kind}" for name, _, kind in added)
    )])
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def run(batches):
        coder = encoder(vocabulary.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for at in range(0, len(batch), 256):
                ids = [coder.encode(x.as_py()) for x in texts.slice(at, 256)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if decoded:
                    columns.append(pa.array([coder.decode(x) for x in ids], pa.string()))
                kept = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *columns], names=[*kept.schema.names, *[a[0] for a in added]]
                )

    return docs.mapInArrow(run, schema)
