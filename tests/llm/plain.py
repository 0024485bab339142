"""Plain one-machine versions of the operators, to compare their results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def roots(ids, links):
    """Smallest id that each id reaches by links."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def near_copies(docs, percent=85):
    """{doc_id: (shingles, component)} by comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = SPACE.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    index = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            index[x].append(i)
    common = Counter((a, b) for ids in index.values() for a in ids for b in ids if a < b)
    links = [
        (a, b) for (a, b), n in common.items()
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    top = roots(sets, links)
    return {i: (len(sets[i]), top[i]) for i in sets}


def linked_vectors(rows, least=0.98):
    """{vec_id: (links, component)} by comparing all pairs of a label."""
    unit, links = {}, []
    for i, vector, label in rows:
        if vector is None or label is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        x = np.array(vector, float)
        if x.any():
            unit[i] = (label, x / np.sqrt(x @ x))
    for a, (la, x) in unit.items():
        links += [(a, b) for b, (lb, y) in unit.items() if a < b and la == lb and len(x) == len(y) and x @ y >= least]
    degree = Counter(i for pair in links for i in pair)
    top = roots([r[0] for r in rows], links)
    return {r[0]: (degree[r[0]], top[r[0]]) for r in rows}


def without_repeats(docs, window=13):
    """{doc_id: (words, removed, digest of the rest)}."""
    first = {}
    words = {i: SPACE.findall(text or "") for i, text in docs}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        rest = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        out[i] = (len(w), sum(gone), hashlib.sha256(rest.encode()).hexdigest())
    return out


def counts(text):
    """(words, their characters, symbols, repeated lines, words in repeated windows of eight)."""
    words = SPACE.findall(text or "")
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(k, k + 8))
    symbols = sum(text.count(c) for c in "#*$%&|<>") if text else 0
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def fixed_secrets(text):
    """[(start, order, kind, end)] of the fixed patterns."""
    text = text or ""
    assign = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]
        |[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [
        (m.start(), 0, "assign", m.end()) for m in re.finditer(re.sub(r"\s+", "", assign), text)
        if len(m.group(2)) >= 12
    ]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m.group()) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m.group()) >= 16]
    return sorted(found)


def without_shared_lines(docs, least_chars=25):
    """{doc_id: text} without the runs of neighbouring lines that an earlier document has as often."""
    blank = " \t\r\x0b\x0c"
    lines = {i: [(at, x.strip(blank)) for at, x in enumerate(text.split("\n")) if x.strip(blank)] for i, text in docs if text}
    most, out = Counter(), dict(docs)
    for i in sorted(lines):
        own, gone = Counter(), set()
        for a in range(len(lines[i])):
            for b in range(a + 1, len(lines[i]) + 1):
                run = tuple(x for _, x in lines[i][a:b])
                if sum(map(len, run)) < least_chars:
                    continue
                own[run] += 1
                if own[run] <= most[run]:
                    gone.update(at for at, _ in lines[i][a:b])
                if sum(map(len, run[1:])) >= least_chars and sum(map(len, run[:-1])) >= least_chars:
                    break  # longer runs are covered by shorter ones
        for run, n in own.items():
            most[run] = max(most[run], n)
        out[i] = "\n".join(x for at, x in enumerate(out[i].split("\n")) if at not in gone)
    return out
