"""The language network: gradients, accuracy on texts it has not seen, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tierflow.llm import language_id

# Made-up texts: words drawn from the usual short words of three languages.
WORDS = {
    "en": "the and of to in that is was for with this have from they were".split(),
    "de": "der und die von zu das ist nicht mit für ein auf wird sich über".split(),
    "fr": "le et les des à que est pour dans qui une avec sont être été".split(),
}


def texts(n, seed, longest=80):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang], k=draw.randint(6, longest))), lang)
            for i, lang in enumerate(draw.choices(list(WORDS), k=n))]


@pytest.fixture(scope="module")
def network():
    rows = texts(300, 1)
    return language_id.train([t.encode() for _, t, _ in rows], [lang for *_, lang in rows], rounds=200)


def test_gradients_equal_small_differences():
    draw = np.random.default_rng(0)
    segments, labels = draw.integers(97, 100, (5, 6)).astype(np.uint8), draw.integers(0, 3, 6)
    shapes = {"out_bias": (3, 1)} | {
        f"{name}_{way}": shape for way in ("forward", "backward")
        for name, shape in (("bytes", (6, 256)), ("state", (6, 2)), ("out", (3, 2)))
    }
    w = {k: draw.standard_normal(shape) for k, shape in shapes.items()}

    def loss():
        return sum(-np.log(language_id._probabilities(f, b, w)[labels, np.arange(6)]).mean() for f, b in states()) / 5

    def states():
        both = {}
        for way, places in (("forward", range(5)), ("backward", range(4, -1, -1))):
            state, both[way] = np.zeros((2, 6)), {}
            for t in places:
                state = language_id._gates(w[f"bytes_{way}"].take(segments[t], 1), state, w[f"state_{way}"])[0]
                both[way][t] = state
        return [(both["forward"][t], both["backward"][t]) for t in range(5)]

    found = language_id._gradients(segments, labels, w)
    for name, values in w.items():
        at = (0, 98) if name.startswith("bytes") else (1, 0)
        values[at] += 1e-5
        above = loss()
        values[at] -= 2e-5
        slope = (above - loss()) / 2e-5
        values[at] += 1e-5
        assert found[name][at] == pytest.approx(slope, abs=1e-4)


def test_reads_unseen_texts_right(spark, network):
    rows = texts(400, 2) + [(400, " ".join(WORDS["fr"] * 20_000), "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, network).where("lang = lang_pred and score between 0.34 and 1")
    assert found.count() >= 0.98 * len(rows)
    assert found.where("doc_id = 400").count() == 1


def test_segments_do_not_depend_on_their_neighbours(spark, network):
    rows = texts(50, 3, 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    some, all_ = (language_id.identify(docs, network, n).orderBy("doc_id").select("score").toPandas()["score"] for n in (7, 1024))
    np.testing.assert_allclose(some, all_, atol=1e-4)


def test_odd_rows(spark, network):
    docs = spark.createDataFrame(
        [(1, None, 0.5), (2, "", 0.5), (3, "12 34 !?", 0.5), (None, "der und die das nicht über", 0.5)], "doc_id long, text string, score double")
    found = language_id.identify(docs, network)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [tuple(r) for r in found.selectExpr("lang_pred", "score = 0").collect()] == [("und", True)] * 3 + [("de", False)]
    assert language_id.identify(docs.limit(0), network).count() == 0


def test_fit_leaves_out_rows_without_language_or_letters(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "123", "de"), (3, "some words", None)], "doc_id long, text string, lang string")
    assert language_id.fit(docs) is None
    assert [r["lang_pred"] for r in language_id.identify(docs, None).collect()] == ["und"] * 3
    one = language_id.fit(spark.createDataFrame([(4, "the same text", "en")] * 50, docs.schema))
    assert one.languages == ["en"]
