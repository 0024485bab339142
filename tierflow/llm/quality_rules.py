"""Quality rules for documents: plain counts, and distance from the language's usual profile.

A document's histograms of character classes and of its language's most common words are
compared with those of the whole language by Jensen-Shannon distance. Text made of symbols,
shouting, tables or word salad lies far from its language; short texts are noisy, so they are
only judged by the plain counts. All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.storage import stored

GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8
CLASSES = (r"\p{Lu}", r"\p{N}", r"[#*$%&|<>]", r"[\p{P}\p{S}&&[^#*$%&|<>]]", r"[\x20\x09-\x0D]")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.trim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def short_words(words: Column) -> Column:
    return F.filter(words, lambda w: F.length(w) <= 4)


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more, each counted once."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))

    def covered(repeats: Column) -> Column:
        return F.aggregate(
            F.transform(repeats, lambda at, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(repeats, k + 1) - at, F.lit(WINDOW))
            )), F.lit(0).cast("long"), lambda total, n: total + n,
        )

    def repeats(windows: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(windows, k - 1)["hash"] == x["hash"])
            return F.coalesce(before, F.lit(False)) | F.coalesce(
                F.get(windows, k + 1)["hash"] == x["hash"], F.lit(False)
            )
        return F.sort_array(F.transform(F.filter(windows, same), lambda x: x["at"]))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")
        ).otherwise(bind(bind(placed, repeats), covered))

    windows = bind(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) >= WINDOW, bind(windows, count)).otherwise(F.lit(0).cast("long"))


def class_counts(text: Column) -> Column:
    """Characters per class: capitals, digits, symbols, other marks, white space, all others."""
    marked = F.regexp_replace(text, r"\p{Ll}+", "")  # most characters; the others are few
    counts = bind(marked, lambda m: F.array(*[F.regexp_count(m, F.lit(c)).cast("double") for c in CLASSES]))
    return bind(counts, lambda c: F.concat(c, F.array(
        F.length(text) - F.aggregate(c, F.lit(0.0), lambda s, v: s + v)
    )))


def divergence(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of counts; null if one of them is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)

    def compare(sums: Column) -> Column:
        def term(x: Column, y: Column) -> Column:
            return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

        parts = F.zip_with(a, b, lambda x, y: bind(
            F.struct((x / sums["a"]).alias("p"), (y / sums["b"]).alias("q")),
            lambda s: term(s["p"], s["q"]) + term(s["q"], s["p"]),
        ))
        distance = F.sqrt(F.greatest(total(parts) / 2, F.lit(0.0)))
        return F.when((sums["a"] > 0) & (sums["b"] > 0), distance)

    return bind(F.struct(total(a).alias("a"), total(b).alias("b")), compare)


def language_profiles(docs: DataFrame, common_words: int = 24, least_words: int = 2000) -> DataFrame:
    """Per language: ``common`` words, and reference counts of words and character classes.

    Counts cover all documents. Common words are sought among words of one to four letters, as
    the function words of a language are short. Languages with fewer than ``least_words`` such
    words in all have no profile, nor have documents without a language. For these there is a row
    without a language, with the character classes of all documents and no words.
    """
    known = docs.where("lang is not null and text is not null")
    counts = (
        known.select("lang", F.explode(short_words(words_of(F.col("text")))).alias("word"))
        .groupBy("lang", F.lower("word").alias("word")).count().where(F.col("word").rlike(r"^\p{L}+$"))
    )
    rank = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = (
        counts.withColumns({
            "rank": F.row_number().over(rank),
            "all": F.sum("count").over(Window.partitionBy("lang")),
        })
        .where((F.col("rank") <= common_words) & (F.col("all") >= least_words))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    )
    n = len(CLASSES) + 1
    sums = stored(docs.where("text is not null").select("lang", F.size(F.split("text", GAP)).alias("words"),
                        class_counts(F.col("text")).alias("c")).groupBy("lang").agg(
        F.sum("words").cast("double").alias("words"),
        F.array(*[F.sum(F.get("c", F.lit(i))) for i in range(n)]).alias("class_reference"),
    ), "class-counts")
    per_word = F.transform("top", lambda t: t["count"].cast("double"))
    rest = sums.agg(F.array(*[F.sum(F.get("class_reference", F.lit(i))) for i in range(n)]).alias("class_reference"))
    return top.join(sums, "lang").select(
        "lang", F.transform("top", lambda t: t["word"]).alias("common"), "class_reference",
        F.concat(per_word, F.array(
            F.col("words") - F.aggregate(per_word, F.lit(0.0), lambda s, v: s + v)
        )).alias("word_reference"),
    ).unionByName(rest.withColumn("lang", F.lit(None).cast("string")), allowMissingColumns=True)


def common_counts(short: Column, n_words: Column, common: Column) -> Column:
    """How often each common word occurs, and the number of all other words.

    ``short`` holds the document's short words, lower-case, with two spaces between them.
    """

    def count(line: Column) -> Column:
        return F.transform(common, lambda w: (
            (F.length(line) - F.length(F.replace(line, F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))))
            / (F.length(w) + 2)
        ))

    counts = bind(F.concat(F.lit(" "), short, F.lit(" ")), count)
    return bind(counts, lambda c: F.concat(c, F.array(
        n_words - F.aggregate(c, F.lit(0.0), lambda s, v: s + v)
    )))


def judge(
    docs: DataFrame, word_limit: float = 0.34, class_limit: float = 0.25, least_words: int = 50
) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, the two distances and ``kept``.

    ``base_failed``: under 20 words, or over 30 percent of them in repeated windows of eight.
    ``kept`` is false if that holds, or if the document has ``least_words`` words or more and
    lies further than a limit from its language's profile. A null text has no words. Where a
    language has no profile, the character classes are compared with those of all documents and
    the word distance is null. Columns of the new names that ``docs`` already has are replaced.
    """
    profiles = stored(language_profiles(docs), "language-profiles").withColumnRenamed("lang", "_lang")
    everywhere = F.array(*[F.lit(x).cast("double") for x in profiles.where("_lang is null").first()["class_reference"]])
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({"_words": words_of(text), "_classes": class_counts(text)}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length(text) - F.get("_classes", F.lit(4))).cast("long"),
        "n_symbols": F.get("_classes", F.lit(2)).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "_short": F.lower(F.array_join(short_words(F.col("_words")), "  ")),
    }).drop("_words")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    long_enough = F.col("n_words") >= least_words
    measured = counted.withColumn("base_failed", failed).join(
        profiles, F.col("lang") == F.col("_lang"), "left"
    ).withColumns({
        "word_distance": F.when(long_enough, divergence(
            common_counts(F.col("_short"), F.col("n_words"), F.col("common")), F.col("word_reference")
        )),
        "class_distance": F.when(long_enough, divergence(
            F.col("_classes"), F.coalesce("class_reference", everywhere)
        )),
    })
    far = (F.col("word_distance") > word_limit) | (F.col("class_distance") > class_limit)
    return measured.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))
    ).drop("_lang", "_short", "_classes", "common", "word_reference", "class_reference")
