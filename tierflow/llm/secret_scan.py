"""Secrets in texts: fixed patterns, and strings that look random rather than like words.

Two Markov models of characters, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A long token is reported if its characters follow each other
far more likely in a random string. All steps are built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.quality_rules import bind

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind, pattern, group whose length counts, and least length, in the order of reports.
KINDS = (
    ("assign", ASSIGN, 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SPANS = "array<struct<start: bigint, ord: int, kind: string, end: bigint, value: string>>"
LETTERS = 95  # printable ASCII, from the space on
# Short names usual in paths and programs, whose letters follow each other unlike those of prose.
NAMES = (
    "src main java org com net www http https html css img js json xml yaml txt csv pdf png jpg usr bin lib tmp var etc "
    "home opt dev api app cfg config ctx str ptr num idx len max min msg btn url uri db sql id key val fn args test "
    "utils http2 utf8 sha256 x86 v1 v2 py cpp gcc npm git docs index static assets user get set is has new old"
).split()
RULERS = ("=" * 24, "-" * 24, "_" * 24, "+" * 8, "/" * 4, "=-" * 8, "-=" * 4, "+-----" * 4 + "+", "x" * 8, "X" * 8)


def running(values: Column, merge, step: int = 64) -> Column:
    """Totals of a column of bigint arrays up to each of their elements, from zero on.

    Every step of an aggregate copies the list it builds, so lists are built in short parts.
    """
    none, zero = F.array().cast("array<bigint>"), F.lit(0).cast("bigint")

    def run(items: Column, start: Column) -> Column:
        state = F.struct(start.alias("at"), none.alias("done"))
        grow = lambda s, x: bind(merge(s["at"], x), lambda v: F.struct(v.alias("at"), F.concat(s["done"], F.array(v)).alias("done")))
        return F.aggregate(items, state, grow, lambda s: s["done"])

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda p: F.aggregate(p, zero, merge))
        return F.flatten(F.zip_with(parts, F.concat(F.array(zero), F.slice(run(totals, zero), F.lit(1), F.size(parts) - 1)), run))

    def cut(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_), F.lit(step))
        return F.when(F.size(all_) > 0, bind(F.transform(starts, lambda i: F.slice(all_, i, step)), joined)).otherwise(none)

    return bind(values, cut)


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches from left to right as structs, positions in code points, end exclusive.

    Every extracted string runs from the end of one match to the end of the next, so their lengths add
    up to the positions, and the last match in each is the one that ends it.
    """
    if kind == "hex":  # shorter runs are dropped anyway, and skipping them saves most matches
        pattern = rf"(?<![0-9a-f])[0-9a-f]{{{least},}}"
    stretches = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))

    def place(found: Column) -> Column:
        ends = running(F.transform(found, lambda x: F.length(x).cast("bigint")), lambda s, n: s + n)

        def span(stretch: Column, end: Column) -> Column:
            match, value = F.regexp_extract(stretch, pattern, 0), F.regexp_extract(stretch, pattern, group)
            return F.struct(
                (end - F.length(match)).alias("start"), F.lit(order).alias("ord"),
                F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"),
            )

        return F.filter(F.zip_with(found, ends, span), lambda x: F.length(x["value"]) >= least)

    return bind(stretches, lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(SPANS)))


def base_spans(text: Column) -> Column:
    """All matches of the fixed patterns, kind by kind."""
    return F.concat(*[_spans(text, i, *kind) for i, kind in enumerate(KINDS)])


def _identifiers(words: Column) -> Column:
    """An identifier made of each word, the one after it, short names and a number, in one of the usual forms."""

    def write(word: Column, i: Column) -> Column:
        draw = F.xxhash64(word, i)
        names = F.split(F.lit(" ".join(NAMES)), " ")
        name, other = (F.get(names, F.pmod(x, F.lit(len(NAMES))).cast("int")) for x in (draw, F.xxhash64(draw)))
        one, two = F.lower(word), F.lower(F.coalesce(F.get(words, i + 1), word))
        day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(draw, F.lit(15_000)).cast("int")).cast("string")
        number = F.pmod(draw, F.lit(10_007)).cast("string")
        forms = (
            F.concat_ws("/", name, other, one, two),
            F.concat(name, F.initcap(one), F.initcap(two), F.initcap(name), F.initcap(other)),
            F.concat_ws("_", one, name, two, number),
            F.concat_ws("-", one, two, name, number),
            F.upper(F.concat_ws("_", name, one, two)),
            F.concat(F.lit("/"), name, F.lit("/"), F.translate(day, "-", "/"), F.lit("/"), one, F.lit("-"), two),
            F.concat(F.initcap(one), F.initcap(name), number, F.initcap(two), F.lit("/"), F.initcap(name)),
            F.concat(F.lit("--"), name, F.lit("-"), one, F.lit("="), two, F.lit("_"), day),
        )
        written = F.lit(None).cast("string")
        for k, form in enumerate(forms):
            written = F.when(F.pmod(draw, F.lit(len(forms))) == k, form).otherwise(written)
        return written

    return F.transform(words, write)


def corpus_samples(docs: DataFrame) -> DataFrame:
    """Labelled strings (``value``, ``random``) for training, from all documents.

    Ordinary are words of ten letters or more, the paths, names and options that can be made of
    them, and rulers. Random are digests of the document ids, written in hexadecimal and in
    base 64, the two forms in which keys are mostly written. Every document adds its share of each
    kind, so their proportions do not depend on the number of documents.
    """
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Z]?[a-z]{9,}\b"), F.lit(0))
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
    named = docs.select("doc_id", F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    ordinary = F.concat("words", _identifiers(F.concat("words", F.array(F.lit("identifier")))), F.array(*map(F.lit, RULERS)))
    random = F.array(F.substring(digest, 1, 32), F.base64(F.unhex(digest)))
    labelled = lambda values, kind: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(kind).alias("random")))
    return named.select(F.explode(F.concat(labelled(ordinary, False), labelled(random, True))).alias("s")).select("s.*")


def _pairs(text: Column) -> Column:
    """Numbers of all pairs of neighbouring characters."""
    codes = F.transform(F.split(text, ""), lambda x: F.ascii(x) - 32)
    last = lambda c: F.size(c) - 1
    return bind(codes, lambda c: F.zip_with(
        F.slice(c, F.lit(1), last(c)), F.slice(c, F.lit(2), last(c)), lambda a, b: a * LETTERS + b
    ))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of printable ASCII characters.

    Entry ``95 * a + b`` compares how likely ``b`` follows ``a``. Where a model has seen ``a`` rarely,
    it falls back on how common ``b`` is in all its strings. What counts as rare is a share of all
    pairs, so more samples of the same kinds do not change the ratios. Only the counts of pairs,
    at most 18,050 rows, reach the driver.
    """
    usable = samples.where(F.col("value").rlike(r"^[\x20-\x7e]{2,}$"))
    rows = usable.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    seen = {(r["random"], r["pair"]): r["count"] for r in rows}
    logs = {}
    for kind in (True, False):
        table = [[seen.get((kind, a * LETTERS + b), 0) for b in range(LETTERS)] for a in range(LETTERS)]
        prior = max(sum(map(sum, table)), 1) / 3000
        common = [sum(column) + prior / LETTERS for column in zip(*table, strict=True)]
        common = [x / sum(common) for x in common]
        for a, row in enumerate(table):
            logs[kind, a] = [
                math.log((n + prior * share) / (sum(row) + prior)) for n, share in zip(row, common, strict=True)
            ]
    return [r - o for a in range(LETTERS) for r, o in zip(logs[True, a], logs[False, a], strict=True)]


def scan(docs: DataFrame, ratios: list[float], least_ratio: float = 15.0) -> DataFrame:
    """``docs`` with ``secret_spans``: array of struct(start, ord, kind, end, value), in order.

    Besides the kinds of fixed patterns, ``random`` marks tokens of 20 characters or more, outside
    of other spans, whose log-likelihood ratio reaches ``least_ratio``. A null or empty text has no
    spans. A column ``secret_spans`` in ``docs`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(" ".join(f"{x:.5g}" for x in ratios)), " ").cast("array<double>")

    def ratio(value):
        return F.aggregate(_pairs(value), F.lit(0.0), lambda s, pair: s + F.get(table, pair))

    tokens = _spans(text, len(KINDS), "random", TOKEN, 0, 20)
    found = docs.withColumns({"secret_spans": base_spans(text), "_tokens": tokens})
    random = F.filter("_tokens", lambda t: ratio(t["value"]) >= least_ratio)
    both = F.when(F.size("secret_spans") == 0, random).when(F.size("_tokens") == 0, F.array_sort("secret_spans")).otherwise(
        bind(F.array_sort(F.concat("secret_spans", random)), _without_covered)
    )
    return found.withColumn("secret_spans", both).drop("_tokens")


def _without_covered(spans: Column) -> Column:
    """Sorted spans without the random ones that overlap one of a fixed pattern."""
    fixed = lambda s: s["ord"] < len(KINDS)
    far = F.lit(1 << 40)
    ends = running(F.transform(spans, lambda s: F.when(fixed(s), s["end"]).otherwise(F.lit(0))), _larger)
    # From the right, so that the nearest start counts; larger is nearer.
    starts = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(fixed(s), far - s["start"]).otherwise(F.lit(0)))), _larger))
    return bind(F.struct(ends.alias("ends"), starts.alias("starts")), lambda near: F.filter(spans, lambda s, i: (
        fixed(s) | ((F.get(near["ends"], i) <= s["start"]) & (far - F.get(near["starts"], i) >= s["end"]))
    )))


def mask(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The scanned documents with every span, or overlapping spans together, replaced by ``mark``."""
    spans, text = F.col("secret_spans"), F.col("text")

    def write(cut) -> Column:
        """The text with ``cut(start, end)`` for its parts outside of spans."""
        def parts(ends: Column) -> Column:
            before = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(F.lit(0).cast("bigint"))
            kept = F.transform(spans, lambda s, i: F.when(
                (i == 0) | (s["start"] >= before(i)), F.concat(cut(before(i), s["start"]), F.lit(mark))
            ).otherwise(F.lit("")))
            return F.concat(F.array_join(kept, ""), cut(F.get(ends, F.size(ends) - 1), F.length(text).cast("bigint")))

        return bind(running(F.transform(spans, lambda s: s["end"]), _larger), parts)

    few = write(lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    # Finding a place in a text takes time in proportion to the text, in a list of its characters none.
    many = bind(F.split(text, ""), lambda c: write(lambda a, b: F.array_join(F.slice(c, (a + 1).cast("int"), (b - a).cast("int")), "")))
    return scanned.withColumn("text", F.when(F.size(spans) > 50, many).when(F.size(spans) > 0, few).otherwise(text))
