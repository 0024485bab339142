"""Repairs the structure of conversations with as few changes as possible.

A well-formed conversation is empty, or has user and assistant taking turns, user first, perhaps
after one system turn. Keeping a turn is free; giving it another role costs 3, deleting it 4 and
inserting an empty one 3. Blank and repeated turns must go, and a truncated one costs 3 if it stays.

The cheapest edits are found by dynamic programming over the turns. Its cost vectors are stored only
at checkpoints, about as many as the square root of the number of turns; walking forward, the vectors
between two checkpoints are computed again. Only one letter per turn takes part in this, so even a very
long conversation fits into one task; texts stay distributed.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.ordering import in_order, joined_digest
from tierflow.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = "sua"  # initials of system, user and assistant; anything else fits nowhere
FAULTS = ("", "blank", "duplicate", "truncated")
# States: nothing yet, after the system turn, after a user's, after an assistant's.
AFTER_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
AFTER_CHOSEN = (2, 2, 3, 2)  # where a turn goes whose role may be chosen
AT_END = (0, 2 * INSERT, INSERT, 0)
SPACE = " \t\n\x0b\x0c\r"


def code(initial: str, fault: int) -> str:
    """The letter that stands for a turn."""
    return chr(65 + 4 * fault + (ROLES + "?").index(initial if initial in ROLES else "?"))


def read_code(letter: str) -> tuple[str, int]:
    n = ord(letter) - 65
    return (ROLES + "?")[n % 4], n // 4


def _options(letter: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state, in alphabetical order: edit, cost, next state."""
    initial, fault = read_code(letter)
    found = [("D", DELETE, state)]
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = TRUNCATED * (FAULTS[fault] == "truncated")
        if initial in AFTER_KEPT[state]:
            found.append(("K", extra, AFTER_KEPT[state][initial]))
        found.append(("R", extra + REROLE, AFTER_CHOSEN[state]))
    return found


@lru_cache(maxsize=1 << 14)
def _before(letter: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs, per state, of all that follows, this turn included. Turns may be inserted first."""
    own = [min(cost + costs[after] for _, cost, after in _options(letter, state)) for state in range(4)]
    for state in (3, 2, 0, 1):
        own[state] = min(own[state], INSERT + own[AFTER_CHOSEN[state]])
    return tuple(own)


def _back(letter: str, costs: tuple[int, ...], total: int) -> tuple[tuple[int, ...], int]:
    """:func:`_before` with the least cost set apart, so that the same few vectors come up again."""
    found = _before(letter, costs)
    least = min(found)
    return tuple(c - least for c in found), total + least


def cheapest_edits(letters: str) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest repair; among equal ones the edits that come first in ASCII.

    Edits are D(elete), I(nsert), K(eep) and R(erole); a role is the initial given to an inserted or
    reroled turn, and ``-`` for other edits.
    """
    size = isqrt(len(letters)) + 1
    checkpoints = {len(letters): (AT_END, 0)}
    vector = checkpoints[len(letters)]
    for i in range(len(letters) - 1, -1, -1):
        vector = _back(letters[i], *vector)
        if i % size == 0:
            checkpoints[i] = vector
    cost, state, edits, roles = vector[0][0] + vector[1], 0, [], []

    def insert():
        edits.append("I")
        roles.append(ROLES[AFTER_CHOSEN[state] - 1])
        return AFTER_CHOSEN[state]

    for start in range(0, len(letters), size):
        end = min(start + size, len(letters))
        vectors = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            vectors.append(_back(letters[i], *vectors[-1]))
        for i in range(start, end):
            (now, least), (costs, rest) = vectors[end - i], vectors[end - i - 1]
            while True:
                left = now[state] + least - rest
                tight = [(e, after) for e, c, after in _options(letters[i], state) if c + costs[after] == left]
                if now[state] == INSERT + now[AFTER_CHOSEN[state]] and not (tight and tight[0][0] == "D"):
                    state = insert()
                    continue
                edit, after = tight[0]
                edits.append(edit)
                roles.append(ROLES[after - 1] if edit == "R" else "-")
                state = after
                break
    while AT_END[state]:
        state = insert()
    return cost, "".join(edits), "".join(roles)


def _plan(frames):
    """Faults and cheapest edits of conversations given as pieces of letters."""
    for frame in frames:
        rows = []
        for conv_id, pieces in zip(frame["conv_id"], frame["pieces"], strict=True):
            letters = "".join(p["letters"] for p in pieces)
            places = iter([p["at"] + i for p in pieces for i in range(len(p["letters"]))])
            initials, faults = zip(*map(read_code, letters), strict=True)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
            cost, edits, roles = cheapest_edits(letters)
            rows.append((
                conv_id, *[faults.count(i) for i in (1, 2, 3)], illegal, cost, edits,
                [(e, r, None if e == "I" else next(places)) for e, r in zip(edits, roles, strict=True)],
            ))
        yield pd.DataFrame(rows, columns=["conv_id", *FAULTS[1:], "illegal", "cost", "audit", "steps"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    ``turns`` has conv_id, turn, role and text. Turns are taken by turn, null first, equal ones by role
    and text; a null role or text counts as empty, and rows without a conv_id are left out. A turn's
    first fault counts: ``blank`` (no character but white space), ``duplicate`` (an earlier turn has its
    role and text), ``truncated`` (its last character is none of ``.!?``).

    The first result has, per conversation with turns: ``gaps`` (missing turn numbers), the three
    faults, ``illegal`` (neighbours whose roles may not follow each other), ``cost``, and ``audit``,
    the initials of all edits. The second has ``conv_id``, ``place``, ``role`` and ``text`` of each turn
    that is left or was inserted.
    """
    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = in_order(texts, ["conv_id", F.asc_nulls_first("turn"), "role", "text"], texts.columns)
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(trimmed == "", 1).when(F.col("first").isNull(), 2)
        .when(~F.right(trimmed, F.lit(1)).isin(*".!?"), 3).otherwise(0)
    )
    first = rows.groupBy("conv_id", F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role")).agg(F.min("at").alias("first"))
    marked = rows.join(first.select("first"), F.col("at") == F.col("first"), "left").select(
        "conv_id", "at", _letter(F.substring("role", 1, 1), fault).alias("letter")
    )
    # A conversation's turns lie side by side within a range, so a piece needs its first number only.
    pieces = marked.groupBy("conv_id", F.shiftright("at", 12).alias("piece")).agg(
        F.min("at").alias("at"), F.sort_array(F.collect_list(F.struct("at", "letter"))).alias("l")
    ).select("conv_id", "at", F.array_join(F.col("l.letter"), "").alias("letters"))
    plans = stored(
        pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "letters"))).alias("pieces"))
        .mapInPandas(_plan, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
                            "audit string, steps array<struct<edit: string, role: string, at: long>>"), "plans",
    )
    by_turn = rows.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")
    )
    found = plans.drop("steps").join(by_turn, "conv_id", "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *FAULTS[1:], "illegal", "cost", "audit"
    )
    steps = plans.select("conv_id", F.posexplode("steps").alias("place", "step")).select("conv_id", "place", "step.*")
    given = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant")
    repaired = (
        steps.where("edit != 'D'").withColumnRenamed("role", "given").join(rows.drop("conv_id", "turn"), "at", "left")
        .select("conv_id", "place", F.coalesce(given, "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    )
    return found, repaired


def _letter(initial: Column, fault: Column) -> Column:
    """:func:`code` as a column."""
    at = F.instr(F.lit(ROLES), initial)
    return F.char(65 + 4 * fault + F.when((initial == "") | (at == 0), 3).otherwise(at - 1))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation in ``conversations``, with a digest of the repaired turns.

    The digest is SHA-256 of ``role:text`` of the turns, joined by line feeds. Conversations without
    turns have no faults, no edits and the digest of nothing.
    """
    found, repaired = repair(turns)
    lines = repaired.withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = joined_digest(lines, "conv_id", "place", "line", "\n")
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    numbers = ("gaps", *FAULTS[1:], "illegal", "cost")
    return ids.join(found, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
