"""Data-quality checks and the rule-driven gate between layers.

Single checks return a one-row-per-subject report with columns
``(check_name, column_name, observed, passed)``. The gate evaluates a rule set -- rows of
``(rule_id, layer, table_name, check_name, column_name, expected_type, threshold, severity)``
-- against a layer's tables. Checks that only need a scan (row counts, NULL counts,
normalisation, castability) share one aggregate job per table; duplicate checks need one
grouped pass each. Only the report, one row per rule, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tierflow.functions.numbers import is_finite_number_text, text_to_int
from tierflow.functions.dates import long_date_to_date

CHECK_SCHEMA = StructType([
    StructField("check_name", StringType()),
    StructField("column_name", StringType()),
    StructField("observed", LongType()),
    StructField("passed", BooleanType()),
])
GATE_SCHEMA = StructType([
    StructField("rule_id", LongType()),
    StructField("observed", LongType()),
    StructField("passed", BooleanType()),
])
STOP = "stop"


class QualityGateError(RuntimeError):
    """A stop rule failed; ``report`` holds the full gate report as rows."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


# ---------------------------------------------------------------------------------------------
# Cell-level predicates


def _is_string(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() == "string"


def not_finite(df: DataFrame, c: str, expected_type: str = "double") -> Column:
    """True for a non-NULL cell that does not convert to a finite value of ``expected_type``."""
    col = F.col(c)
    if expected_type in ("int", "integer"):
        ok = text_to_int(col).isNotNull() if _is_string(df, c) else col.cast("int").isNotNull()
    elif expected_type == "date":
        ok = long_date_to_date(col).isNotNull() if _is_string(df, c) else col.isNotNull()
    elif _is_string(df, c):
        ok = is_finite_number_text(col)
    else:
        ok = ~F.isnan(col) & (F.abs(col.cast("double")) < F.lit(float("inf")))
    return col.isNotNull() & ~F.coalesce(ok, F.lit(False))


def changed_by_lowercase(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lower(F.col(c)))


# ---------------------------------------------------------------------------------------------
# Single checks (lazy DataFrames)


def _report(df_one_row: DataFrame) -> DataFrame:
    return df_one_row.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CHECK_SCHEMA.fields])


def check_duplicate_rows(df: DataFrame) -> DataFrame:
    """Surplus copies of identical rows (rows minus distinct rows); NULL equals NULL.

    Rows are compared by 128-bit hashes, so their texts needn't be moved.
    """
    # A hash skips NULLs, so where they are is hashed too.
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    groups = df.groupBy(*[F.xxhash64(F.lit(seed), *values).alias(f"__h{seed}") for seed in (1, 2)]).agg(F.count(F.lit(1)).alias("__n"))
    return _report(groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("observed")).select(
        F.lit("duplicate_rows").alias("check_name"), F.lit(None).alias("column_name"), "observed",
        (F.col("observed") == 0).alias("passed")))


def duplicate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (all parts non-NULL) occurring in two or more rows, with their row counts."""
    present = None
    for k in keys:
        p = F.col(k).isNotNull()
        present = p if present is None else present & p
    grouped = df.select(*keys).where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.col("rows") >= 2)


def check_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values occurring more than once; passes when 0."""
    dup = duplicate_key_counts(df, keys)
    return _report(dup.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("duplicate_keys").alias("check_name"), F.lit(",".join(keys)).alias("column_name"),
        "observed", (F.col("observed") == 0).alias("passed")))


def check_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per required column its NULL cells (all rows when the column is absent), plus one row
    with NULL column_name counting rows lacking any required value. Passes when 0."""
    present = [c for c in cols if c in df.columns]
    missing_any = None
    for c in present:
        p = F.col(c).isNull()
        missing_any = p if missing_any is None else missing_any | p
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols) if c in df.columns]
    aggs.append(F.count_if(missing_any).alias("__any") if missing_any is not None else F.lit(0).alias("__any"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        obs = F.col(f"__null_{i}") if c in df.columns else F.col("__rows")
        rows.append(F.struct(F.lit(c).alias("column_name"), obs.cast("bigint").alias("missing")))
    anyrow = F.col("__rows") if len(present) < len(cols) else F.col("__any")
    rows.append(F.struct(F.lit(None).cast("string").alias("column_name"), anyrow.cast("bigint").alias("missing")))
    return one.select(F.inline(F.array(*rows))).withColumn("passed", F.col("missing") == 0)


def check_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL cells per column (NaN is not NULL) and their fraction of the rows, in one scan."""
    cols = list(cols) if cols is not None else df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("nulls"))
            for i, c in enumerate(cols)]
    return one.select("__rows", F.inline(F.array(*rows))).select(
        "column_name", "nulls",
        F.when(F.col("__rows") > 0, F.col("nulls") / F.col("__rows")).alias("null_fraction"))


def name_changes(names: Sequence[str]) -> int:
    """Column names that lower-casing or turning spaces into ``_`` would change."""
    return sum(1 for n in names if n.lower().replace(" ", "_") != n)


def check_normalized(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, non-NULL values that lower-casing changes; plus a ``column_names`` row
    counting names that lower-casing or underscoring would change. Passes when 0."""
    one = df.agg(*[F.count_if(changed_by_lowercase(c)).alias(f"__n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit("values").alias("check_name"),
                     F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("observed"))
            for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("column_names").alias("check_name"), F.lit(None).cast("string").alias("column_name"),
                         F.lit(name_changes(df.columns)).cast("bigint").alias("observed")))
    return one.select(F.inline(F.array(*rows))).withColumn("passed", F.col("observed") == 0)


def check_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Per column, non-NULL cells that do not convert to a finite value of the given type."""
    one = df.agg(*[F.count_if(not_finite(df, c, t)).alias(f"__n{i}") for i, (c, t) in enumerate(types.items())])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("expected_type"),
                     F.col(f"__n{i}").cast("bigint").alias("observed"))
            for i, (c, t) in enumerate(types.items())]
    return one.select(F.inline(F.array(*rows))).withColumn("passed", F.col("observed") == 0)


# ---------------------------------------------------------------------------------------------
# Rule-driven gate


@dataclass(frozen=True)
class Rule:
    rule_id: int
    layer: str
    table_name: str
    check_name: str
    column_name: str | None
    expected_type: str | None
    threshold: float | None
    severity: str


def load_rules(rules: DataFrame, layer: str) -> list[Rule]:
    """The rules of one layer. A rule set is configuration (tens of rows), read to the driver."""
    rows = rules.where(F.col("layer") == layer).orderBy("rule_id").collect()
    return [Rule(int(r["rule_id"]), r["layer"], r["table_name"], r["check_name"], r["column_name"],
                 r["expected_type"], r["threshold"], r["severity"]) for r in rows]


_SCAN_CHECKS = {"required", "null_fraction", "normalized", "castable"}


def _scan_expression(df: DataFrame, rule: Rule) -> Column:
    c = rule.column_name
    if rule.check_name in ("required", "null_fraction"):
        return F.count_if(F.col(c).isNull())
    if rule.check_name == "normalized":
        return F.count_if(changed_by_lowercase(c))
    return F.count_if(not_finite(df, c, rule.expected_type or "double"))


def _observe_table(df: DataFrame, rules: list[Rule], previous: DataFrame | None) -> dict[int, tuple]:
    """Observed value and pass flag per rule, for rules on one table."""
    out: dict[int, tuple] = {}
    scan = [r for r in rules if r.check_name in _SCAN_CHECKS and r.column_name in df.columns]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [_scan_expression(df, r).alias(f"__r{r.rule_id}") for r in scan]
    stats = df.agg(*aggs).first().asDict()
    rows = stats["__rows"]
    wants_previous = any(r.check_name == "same_row_count" for r in rules)
    prev_rows = previous.count() if previous is not None and wants_previous else None
    for r in rules:
        t = r.threshold
        needs_col = r.check_name in _SCAN_CHECKS or r.check_name == "duplicate_keys"
        if needs_col and r.column_name not in df.columns:
            out[r.rule_id] = (None, False)
            continue
        if r.check_name == "row_count_min":
            obs, ok = rows, rows >= (t if t is not None else 1)
        elif r.check_name == "column_present":
            obs = 1 if r.column_name in df.columns else 0
            ok = obs == 1
        elif r.check_name == "same_row_count":
            obs, ok = rows, prev_rows is not None and rows == prev_rows
        elif r.check_name == "null_fraction":
            obs = stats[f"__r{r.rule_id}"]
            ok = obs <= (t or 0.0) * rows
        elif r.check_name in _SCAN_CHECKS:
            obs = stats[f"__r{r.rule_id}"]
            ok = obs <= (t or 0.0)
        elif r.check_name == "duplicate_keys":
            obs = duplicate_key_counts(df, [r.column_name]).count()
            ok = obs <= (t or 0.0)
        elif r.check_name == "duplicate_rows":
            obs = check_duplicate_rows(df).first()["observed"]
            ok = obs <= (t or 0.0)
        else:
            raise ValueError(f"unknown check {r.check_name!r} in rule {r.rule_id}")
        out[r.rule_id] = (None if obs is None else int(obs), bool(ok))
    return out


def evaluate_rules(
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    previous: Mapping[str, DataFrame] | None = None,
) -> list[tuple[int, int | None, bool]]:
    """Evaluate rules against named tables: ``(rule_id, observed, passed)`` per rule.

    ``previous`` holds the tables of the layer before, for ``same_row_count``. A rule naming a
    table that is not given fails with observed NULL.
    """
    results: dict[int, tuple] = {}
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table_name, []).append(r)
    for name, rs in by_table.items():
        if name not in tables:
            results.update({r.rule_id: (None, False) for r in rs})
            continue
        prev = (previous or {}).get(name)
        results.update(_observe_table(tables[name], rs, prev))
    return [(r.rule_id, *results[r.rule_id]) for r in rules]


def quality_gate(
    spark: SparkSession,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    previous: Mapping[str, DataFrame] | None = None,
    on_fail: str = "raise",
) -> DataFrame:
    """Evaluate a layer's rules into one report ``(rule_id, observed, passed)``.

    With ``on_fail="raise"`` a failed stop rule raises :class:`QualityGateError` so that the
    caller writes nothing further; failed report rules are only recorded.
    """
    results = evaluate_rules(rules, tables, previous)
    stops = {r.rule_id for r in rules if r.severity == STOP}
    failed = [rid for rid, _, ok in results if not ok and rid in stops]
    if failed and on_fail == "raise":
        raise QualityGateError(f"stop rule(s) failed: {failed}", results)
    return spark.createDataFrame(results, GATE_SCHEMA)
