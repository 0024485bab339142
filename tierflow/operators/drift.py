"""What has changed from one export to the next, told from small stored profiles.

A profile has one row per column: exact counts, and two sketches that keep a bounded summary of all
values. Profiles of several files or days can be merged, and an export that was profiled once is never
read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_PRECISION = 14  # about 0.8 percent standard error
QUANTILE_PRECISION = 1600  # well below one percent of rank error
QUARTILES = (0.25, 0.5, 0.75)


def profile(df: DataFrame, columns: list[str], numbers: dict[str, Column]) -> DataFrame:
    """Per column: ``rows``, ``nulls``, and sketches of its distinct texts and of its ``numbers``.

    ``numbers`` maps columns to their values as finite doubles, NULL where there is none.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.hll_sketch_agg(F.col(c).cast("string"), F.lit(DISTINCT_PRECISION)).alias(f"d{i}")]
        if c in numbers:
            aggs += [F.kll_sketch_agg_double(numbers[c], F.lit(QUANTILE_PRECISION)).alias(f"q{i}"), F.count(numbers[c]).alias(f"v{i}")]
    none = F.lit(None).cast("binary")
    rows = F.array(*[F.struct(
        F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.col("rows"), F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").alias("texts"),
        (F.when(F.col(f"v{i}") > 0, F.col(f"q{i}")) if c in numbers else none).alias("quantiles"),
    ) for i, c in enumerate(columns)])
    return df.agg(*aggs).select(F.inline(rows))


def _figures(profiled: DataFrame, side: str) -> DataFrame:
    quartiles = F.array(*[F.kll_sketch_get_quantile_double("quantiles", F.lit(q)) for q in QUARTILES])
    return profiled.select(
        "column_name", F.coalesce(F.try_divide(F.col("nulls"), F.col("rows")), F.lit(0.0)).alias(f"nulls_{side}"),
        F.hll_sketch_estimate("texts").alias(f"distinct_{side}"),
        F.when(F.col("quantiles").isNotNull(), quartiles).alias(f"quartiles_{side}"),
    )


def drift(before: DataFrame, after: DataFrame, null_share: float = 0.05, factor: float = 1.5) -> DataFrame:
    """Columns of two profiles side by side, and whether they ``drifted``.

    That is so if the shares of NULLs differ by more than ``null_share``, or if the larger of both numbers
    of distinct texts, or of two matching quartiles, exceeds ``factor`` times the smaller.
    """
    both = _figures(before, "before").join(_figures(after, "after"), "column_name")

    def apart(a: Column, b: Column) -> Column:
        return F.coalesce(F.greatest(a, b) > factor * F.least(a, b), F.lit(False))

    moved = F.exists(F.zip_with("quartiles_before", "quartiles_after", apart), lambda x: x)
    drifted = (
        (F.abs(F.col("nulls_before") - F.col("nulls_after")) > null_share)
        | apart(F.col("distinct_before"), F.col("distinct_after")) | F.coalesce(moved, F.lit(False))
    )
    return both.select("column_name", *[f"{f}_{s}" for f in ("nulls", "distinct", "quartiles") for s in ("before", "after")],
                       drifted.alias("drifted"))
