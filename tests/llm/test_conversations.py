"""Prefix trie and structure repair of conversations, against plain versions. All turns are made up here."""

from __future__ import annotations

import random
import time

import pytest

from tests.llm import plain_conversations as plain
from tierflow.llm import conversation_repair, conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def made_up(n, seed, longest=9):
    """Conversations that often begin alike, with nulls, gaps, repeated turn numbers and odd roles."""
    draw, rows = random.Random(seed), []
    texts = ["Hi.", "Why?", "one two  three.", "", None, " \n", "no end", "¡Olé!", "x" * 5000 + "."]
    for c in range(n):
        for t in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant"]) if draw.random() < 0.1 else ("user", "assistant")[t % 2]
            role = draw.choice(["system", "tool", "", None]) if draw.random() < 0.06 else role
            turn = None if draw.random() < 0.03 else t * draw.choice([1, 1, 1, 2])
            rows.append((c, turn, role, texts[0] if t < 2 and draw.random() < 0.7 else draw.choice(texts)))
    return rows


@pytest.mark.parametrize("band", [2, 16])
def test_trie_equals_all_prefixes(spark, monkeypatch, band):
    monkeypatch.setattr(conversation_trie, "BAND", band)
    rows = made_up(60, band)
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    everyone = spark.createDataFrame([(c,) for c in range(63)], "conv_id long")  # the last three have no turns
    found = conversation_trie.trie_report(turns, everyone)
    told = plain.in_turn(rows)[0] | {c: [] for c in (60, 61, 62)}
    assert sorted(map(tuple, found.collect()), key=str) == plain.trie(told)


def test_trie_of_one_long_conversation_and_of_many_copies(spark):
    rows = [(0, t, "user", f"turn {t}") for t in range(700)] + [(c, 0, "user", "turn 0") for c in range(1, 400)]
    turns = spark.createDataFrame(rows, TURNS).withColumnRenamed("conv_id", "CONV_ID").selectExpr("*", "1 as node", "2 as at")
    found = conversation_trie.trie_report(turns.withColumnRenamed("CONV_ID", "conv_id"))
    assert sorted(map(tuple, found.collect()), key=str) == plain.trie(plain.in_turn(rows)[0])


def test_empty_conversation_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.trie_report(none).count() == 0
    assert conversation_repair.repair_report(none, none).count() == 0
    assert conversation_trie.trie_report(none, spark.createDataFrame([(5,), (None,)], "conv_id long")).select(
        "conv_id", "depth", "n_convs", "n_leaves").collect() == [(5, 0, 1, 1)]


def test_cheapest_edits_equal_a_search_of_all_edits():
    draw = random.Random(4)
    for _ in range(1500):
        turns = [(draw.choice("suaua?"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(0, 9))]
        cost, edits, _ = conversation_repair.cheapest_edits("".join(conversation_repair.code(*t) for t in turns))
        assert (cost, edits) == plain.cheapest([(i, f in (1, 2), f == 3) for i, f in turns])[:2]


def test_edits_of_a_long_conversation_take_linear_time():
    letters = "".join(conversation_repair.code("ua"[i % 2], i % 5 == 0) for i in range(100_000))
    began = time.process_time()
    conversation_repair.cheapest_edits(letters)
    assert time.process_time() - began < 20


def test_repair_equals_plain_version(spark):
    rows = made_up(80, 9)
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' as letter", "3 as first").repartition(5)
    everyone = spark.createDataFrame([(c,) for c in range(81)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(turns, everyone).collect()}
    told, numbers = plain.in_turn(rows)
    assert found == {c: plain.repair(told.get(c, []), numbers.get(c)) for c in range(81)}
