"""Plain one-machine versions of the conversation operators, to compare their results with."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict

WELL_FORMED = re.compile(r"(s?(ua)+)?")
WELL_BEGUN = re.compile(r"s?(ua)*u?")


def sha256(texts, separator):
    return hashlib.sha256(separator.join(texts).encode()).hexdigest()


def in_turn(rows, null=""):
    """{conv_id: [(role, text)]} and {conv_id: turn numbers}."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, null if role is None else role, null if text is None else text))
    return (
        {c: [t[2:] for t in sorted(found)] for c, found in turns.items()},
        {c: {n for known, n, *_ in found if known} for c, found in turns.items()},
    )


def trie(conversations):
    """Rows of the trie report for {conv_id: [(role, text)]}, by collecting every prefix."""
    passing, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            passing[tuple(turns[:d])].append(c)
    for node in passing:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(passing, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(passing[node]) - 1) * words + sum(saved[k] for k in children[node])
        ends = sorted(c for c in passing[node] if len(conversations[c]) == len(node))
        rows.append((
            min(passing[node]), len(node), min(passing[node[:-1]]) if node else None, len(passing[node]),
            len(children[node]), leaves[node], saved[node], sha256(map(str, ends), ","),
        ))
    return sorted(rows, key=str)


def cheapest(turns):
    """Cost, edits and resulting roles for (initial, must go, truncated), by searching all edits in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if (at, roles[-1:], len(roles) == 1) in seen:
            continue
        seen.add((at, roles[-1:], len(roles) == 1))
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, edits, roles
        steps = [("I", r, 3, 0) for r in "ua"]
        if at < len(turns):
            initial, must_go, truncated = turns[at]
            steps.append(("D", "", 4, 1))
            if not must_go:
                steps += [("K", initial, 3 * truncated, 1), *[("R", r, 3 + 3 * truncated, 1) for r in "ua"]]
        for edit, role, price, used in steps:
            if WELL_BEGUN.fullmatch(roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, at + used, roles + role))


def repair(turns, numbers):
    """A row of the repair report without its conv_id, for [(role, text)] and the turn numbers."""
    items, seen, faults = [], set(), [0, 0, 0]
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = 1 if not bare else 2 if (role, text) in seen else 3 if bare[-1] not in ".!?" else 0
        seen.add((role, text))
        if fault:
            faults[fault - 1] += 1
        items.append((role[:1] or "?", fault in (1, 2), fault == 3))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(items, items[1:], strict=False))
    cost, edits, roles = cheapest(items)
    lines, left, roles = [], iter(turns), iter({"u": "user", "a": "assistant"}.get(r) for r in roles)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            given = next(roles)
            lines.append(f"{role if edit == 'K' else given}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *faults, illegal, cost, edits, sha256(lines, "\n"))
