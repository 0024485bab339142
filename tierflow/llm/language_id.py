"""Language of texts, by a bidirectional gated recurrent network over bytes.

The network reads a text from both sides and gives every byte a probability for each language. A
document's probabilities are the means over all of its bytes. Texts are cut into segments that are
read side by side, so that long documents cost no more steps than short ones. The network is
trained in numpy by backpropagation through time, on a sample of labelled texts of bounded size;
applying it is one pass over the table without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 64
SAMPLE_CHARS = 1500
BLANK = 32  # fills up the last segment of a text; such places are not counted


@dataclass
class Network:
    """``weights``: per direction ``bytes`` (3 x hidden, 256) and ``state`` (3 x hidden, hidden), and the output's."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _gates(seen: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a gated recurrent unit: new state, and what its gradient needs."""
    size = len(state)
    carried = recurrent @ state
    both = np.tanh(seen[: 2 * size] + carried[: 2 * size]) * np.float32(0.5) + np.float32(0.5)
    keep, reset = both[:size], both[size:]
    new = np.tanh(seen[2 * size :] + reset * carried[2 * size :])
    return new + keep * (state - new), keep, reset, new, carried[2 * size :]


def _probabilities(forward: np.ndarray, backward: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    scores = w["out_forward"] @ forward
    scores += w["out_backward"] @ backward
    scores += w["out_bias"]
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


def _read(codes: np.ndarray, state: np.ndarray, table: np.ndarray, recurrent: np.ndarray, room: np.ndarray, out: np.ndarray) -> None:
    """:func:`_gates` for reading only: the new state is written to ``out``, all else to ``room``."""
    size, (seen, carried) = len(state), room
    np.take(table, codes, 1, out=seen, mode="clip")
    np.matmul(recurrent, state, out=carried)
    both, new, reset = seen[: 2 * size], seen[2 * size :], carried[2 * size :]
    both += carried[: 2 * size]
    np.tanh(both, out=both)
    both *= np.float32(0.5)
    both += np.float32(0.5)
    reset *= both[size:]
    new += reset
    np.tanh(new, out=new)
    np.subtract(state, new, out=out)
    out *= both[:size]
    out += new


def segment_sums(segments: np.ndarray, lengths: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Sums of the probabilities of each segment's bytes (languages x segments).

    ``segments`` holds one segment per column; places from ``lengths`` on are not counted.
    """
    steps, count = segments.shape
    hidden, codes = w["state_forward"].shape[1], segments.astype(np.intp)
    room, states = np.empty((2, 3 * hidden, count), np.float32), np.zeros((steps + 1, hidden, count), np.float32)
    for t in range(steps):
        _read(codes[t], states[t], w["bytes_forward"], w["state_forward"], room, states[t + 1])
    state, after = np.zeros((2, hidden, count), np.float32)
    total = np.zeros((len(w["out_bias"]), count), np.float32)
    for t in range(steps - 1, -1, -1):
        _read(codes[t], state, w["bytes_backward"], w["state_backward"], room, after)
        state, after = after, state
        total += _probabilities(states[t + 1], state, w) * (t < lengths)
    return total


def _gradients(segments: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
    steps, count = segments.shape
    hidden, out = w["state_forward"].shape[1], {k: np.zeros_like(v) for k, v in w.items()}
    order = {"forward": range(steps), "backward": range(steps - 1, -1, -1)}
    states, saved = {}, {}
    for way, places in order.items():
        state = np.zeros((hidden, count), np.float32)
        states[way], saved[way] = np.empty((steps, hidden, count), np.float32), {}
        for t in places:
            before = state
            state, *inner = _gates(w[f"bytes_{way}"].take(segments[t], 1), state, w[f"state_{way}"])
            states[way][t], saved[way][t] = state, (before, *inner)
    errors = []
    for t in range(steps):
        error = _probabilities(states["forward"][t], states["backward"][t], w)
        error[labels, np.arange(count)] -= 1
        errors.append(error / np.float32(steps * count))
        out["out_bias"] += errors[t].sum(1, keepdims=True)
    for way, places in order.items():
        later, seen = np.zeros((hidden, count), np.float32), np.empty((steps, 3 * hidden, count), np.float32)
        for t in reversed(places):
            before, keep, reset, new, carried = saved[way][t]
            out[f"out_{way}"] += errors[t] @ states[way][t].T
            change = w[f"out_{way}"].T @ errors[t] + later
            to_new = change * (1 - keep) * (1 - new * new)
            to_keep = change * (before - new) * 2 * keep * (1 - keep)
            to_reset = to_new * carried * 2 * reset * (1 - reset)
            seen[t] = np.concatenate([to_keep, to_reset, to_new])
            to_carried = np.concatenate([to_keep, to_reset, to_new * reset])
            out[f"state_{way}"] += to_carried @ before.T
            later = change * keep + w[f"state_{way}"].T @ to_carried
        flat = seen.transpose(1, 0, 2).reshape(3 * hidden, -1)
        out[f"bytes_{way}"] += np.stack([np.bincount(segments.ravel(), row, 256) for row in flat]).astype(np.float32)
    return out


def train(texts: list[bytes], languages: list[str], hidden: int = 8, rounds: int = 400, batch: int = 128) -> Network:
    """A network for the given texts and their languages; equal input gives an equal network.

    Every eighth stretch is also learned in capitals, as headlines and shouting are written.
    """
    draw, names = np.random.default_rng(11), sorted(set(languages))
    place = {name: i for i, name in enumerate(names)}
    cut = [(text[at : at + SEGMENT], place[name]) for text, name in zip(texts, languages, strict=True)
           for at in range(0, max(len(text) - SEGMENT // 2, 1), SEGMENT // 2)]
    cut += [(text.decode("utf-8", "ignore").upper().encode()[:SEGMENT], label) for text, label in cut[::8]]
    segments = np.frombuffer(b"".join(text.ljust(SEGMENT) for text, _ in cut), np.uint8).reshape(-1, SEGMENT)
    labels = np.array([label for _, label in cut])
    by_language = [np.flatnonzero(labels == i) for i in range(len(names))]
    w = {"out_bias": np.zeros((len(names), 1), np.float32)}
    for way in ("forward", "backward"):
        for name, shape in (("bytes", (3 * hidden, 256)), ("state", (3 * hidden, hidden)), ("out", (len(names), hidden))):
            w[f"{name}_{way}"] = (draw.standard_normal(shape) * 0.3).astype(np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for i in range(1, rounds + 1):  # Adam, with a rate that falls to zero; languages take turns
        rows = np.array([draw.choice(by_language[k % len(names)]) for k in range(batch)])
        for k, g in _gradients(np.ascontiguousarray(segments[rows].T), labels[rows], w).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            rate = 0.03 * (1 - i / (rounds + 1))
            w[k] -= (rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)).astype(np.float32)
    return Network(names, w)


def fit(labelled: DataFrame, texts_per_language: int = 300) -> Network | None:
    """A network for the languages in ``lang``, from a sample of about ``texts_per_language`` texts each.

    The sample is chosen by a hash of the text, and a random stretch of 1500 characters stands for a
    longer one, so its size doesn't grow with the table. Rows without a language or without a letter
    are left out; if none remain, there is no network.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 40))
    limits = F.create_map(*[
        F.lit(x) for name, n in counts.items() for x in (name, int(min(1.0, texts_per_language / n) * (1 << 40)))
    ])
    start = F.pmod(draw, F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    rows = usable.where(draw < limits[F.col("lang")]).select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    # Copies of one text all have the same hash: count them once.
    sample = sorted({(row["lang"], row["text"]) for row in rows.distinct().limit(2 * texts_per_language * len(counts)).collect()})
    return train([text.encode("utf-8", "replace") for _, text in sample], [lang for lang, _ in sample])


def identify(docs: DataFrame, network: Network | None, segments_per_step: int = 1024) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language over the whole text.

    A text that is null or has no letter gets ``und`` and 0, and so do all texts if there is no network.
    Ties go to the language that comes first by name. Columns of the new names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    empty = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return docs.select("*", empty.alias("_found")).select(*docs.columns, "_found.*")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        names, w = shared.value.languages, shared.value.weights
        data = [text.encode("utf-8", "replace") for text in texts]
        sizes = np.array([len(x) for x in data])
        parts = -(-sizes // SEGMENT)
        sums = np.zeros((len(data), len(names)))
        owner = np.repeat(np.arange(len(data)), parts)
        left = np.repeat(sizes, parts) - SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        padded = np.frombuffer(b"".join(x.ljust(n * SEGMENT, bytes([BLANK])) for x, n in zip(data, parts, strict=True)), np.uint8)
        padded = padded.reshape(-1, SEGMENT)
        for at in range(0, len(owner), segments_per_step):
            now = slice(at, at + segments_per_step)
            np.add.at(sums, owner[now], segment_sums(np.ascontiguousarray(padded[now].T), left[now], w).T)
        best = sums.argmax(1)
        score = np.clip(sums[np.arange(len(data)), best] / np.maximum(sizes, 1), 0, 1)
        return pd.DataFrame({"lang_pred": [names[i] for i in best], "score": score})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = F.when(has_letter, label(F.when(has_letter, F.col("text")).otherwise(F.lit("")))).otherwise(empty)
    return docs.select("*", found.alias("_found")).select(*docs.columns, "_found.*")
