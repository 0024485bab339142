"""Pairs of texts that differ by one typing slip, found without comparing all with all.

One slip is a character added, missing or replaced, or two neighbours swapped. Two such texts become
equal if at most one character is taken out of each, so they meet in a join on those shorter forms.
Which characters were taken out, and where, tells whether it was one slip. A text has as many forms as
characters, and only their hashes are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _forms(texts: DataFrame, name: str) -> DataFrame:
    """The text itself (``_at`` -1) and each form that lacks the character ``_out`` at ``_at``, as hashes."""
    whole = F.col(name)
    places = F.sequence(F.lit(0), F.char_length(whole))

    def without(i):
        # Place 0 stands for the whole text; characters are counted from 1.
        rest = F.when(i == 0, whole).otherwise(F.concat(
            F.substring(whole, F.lit(1), i - 1), F.substring(whole, i + 1, F.char_length(whole))))
        return F.struct(F.xxhash64(rest).alias("_form1"), F.xxhash64(F.lit(1), rest).alias("_form2"), (i - 1).alias("_at"),
                        F.when(i > 0, F.substring(whole, i, F.lit(1))).alias("_out"))

    return texts.select(name, F.explode(F.transform(places, without)).alias("f")).select(name, "f.*")


def one_slip_pairs(texts: DataFrame, others: DataFrame, text: str, other: str) -> DataFrame:
    """Distinct pairs of ``text`` and ``other`` that are exactly one slip apart; NULLs pair with nothing."""
    left = _forms(texts.select(text).where(F.col(text).isNotNull()).distinct(), text)
    right = _forms(others.select(other).where(F.col(other).isNotNull()).distinct(), other).withColumnsRenamed({"_at": "_at2", "_out": "_out2"})
    longer = (F.col("_at") < 0) != (F.col("_at2") < 0)
    replaced = (F.col("_at") >= 0) & (F.col("_at") == F.col("_at2"))
    swapped = (F.col("_at") >= 0) & (F.col("_at2") >= 0) & (F.abs(F.col("_at") - F.col("_at2")) == 1) & (F.col("_out") == F.col("_out2"))
    # Texts have many forms, which Spark doesn't foresee: it would send all of them to every executor.
    pairs = left.hint("merge").join(right, ["_form1", "_form2"]).where((longer | replaced | swapped) & (F.col(text) != F.col(other)))
    return pairs.select(text, other).distinct()
