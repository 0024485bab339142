"""One run from the landing exports through bronze, silver and gold, gated after each layer.

Layers exchange data only through stored tables: silver reads bronze back from storage and
gold reads silver back. Every table is replaced whole, so a rerun -- also after a gate
stopped the run at any point -- gives identical tables and never duplicated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.quality import STOP, QualityGateError, load_rules, quality_gate
from tierflow.plans import jobs
from tierflow.plans.bronze import ingest_apps, ingest_reviews
from tierflow.operators.fingerprint import fingerprint
from tierflow.sources import versions
from tierflow.sources.tables import overwrite_strict, stored_schema, table_scan


@dataclass(frozen=True)
class LayerPaths:
    """Where each layer table is stored: ``<root>/<layer>/<table>``."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"


TABLES = (
    ("bronze", "apps"), ("bronze", "user_reviews"),
    ("silver", "apps"), ("silver", "user_reviews"),
    ("gold", "category_rating"), ("gold", "app_polarity_subjectivity"),
)


GATE_REPORTS = "rule_id bigint, layer string, table_name string, check_name string, column_name string, " \
               "severity string, observed bigint, passed boolean, stopped_run boolean"


class GateReports:
    """The stored report of one run's gates: one row per rule evaluated so far.

    The table has as many rows as the rule set, so each gate replaces it whole. It is stored
    before a failed stop rule raises, which leaves the reason of a stopped run on disk.
    """

    def __init__(self, spark: SparkSession, rules: DataFrame, path: str):
        self.spark, self.rules, self.path, self.rows = spark, rules, path, []
        self._store()  # an earlier run's report must not pass for this one's

    def _store(self) -> None:
        overwrite_strict(self.spark.createDataFrame(self.rows, GATE_REPORTS), self.path, single_file=True)

    def gate(self, layer: str, tables: dict[str, DataFrame], previous: dict[str, DataFrame] | None = None) -> DataFrame:
        """Evaluate and store the rules of ``layer``; raise if a stop rule failed."""
        rules = load_rules(self.rules, layer)
        stop = None
        try:
            report = quality_gate(self.spark, rules, tables, previous)
            results = report.collect()
        except QualityGateError as error:
            stop, results = error, error.report
        found = {rule_id: (observed, passed) for rule_id, observed, passed in results}
        for r in rules:
            observed, passed = found[r.rule_id]
            self.rows.append((r.rule_id, layer, r.table_name, r.check_name, r.column_name, r.severity,
                              observed, passed, r.severity == STOP and not passed))
        self._store()
        if stop:
            raise stop
        return report


RUNS = "run bigint, layer string, table_name string, version bigint, columns string, rows bigint, " \
       "sum_a decimal(38,0), sum_b decimal(38,0)"


def record_run(spark: SparkSession, root: str) -> int:
    """Note the present version and fingerprint of every layer table; returns the number of the run.

    The notes are the table ``reports/runs``, six small rows per run.
    """
    at = LayerPaths(root)
    path = at.path("reports", "runs")
    past = [] if stored_schema(spark, path) is None else [tuple(r) for r in table_scan(spark, path).collect()]
    run = max((r[0] for r in past), default=0) + 1
    for layer, table in TABLES:
        state = versions.version(spark, at.path(layer, table))
        if state:
            mark = fingerprint(versions.read(spark, at.path(layer, table), state)).first()
            past.append((run, layer, table, state.number, *mark))
    overwrite_strict(spark.createDataFrame(past, RUNS), path, single_file=True)
    return run


def table_as_of_run(spark: SparkSession, root: str, run: int, layer: str, table: str) -> DataFrame:
    """A layer table as the run of that number left it, as long as its version's folders are kept."""
    at = LayerPaths(root)
    noted = table_scan(spark, at.path("reports", "runs")).where(
        (F.col("run") == run) & (F.col("layer") == layer) & (F.col("table_name") == table)).first()
    return table_scan(spark, at.path(layer, table), number=noted["version"])


def roll_back(spark: SparkSession, root: str, run: int) -> None:
    """Return every layer table to the state in which the run of that number left it.

    Nothing is loaded or computed again, and the later state stays readable as an earlier version.
    """
    at = LayerPaths(root)
    for r in table_scan(spark, at.path("reports", "runs")).where(F.col("run") == run).collect():
        versions.restore(spark, at.path(r["layer"], r["table_name"]), r["version"])


def compare_runs(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """Per layer table the rows of two runs, and whether both stored the same rows.

    Goes by the noted fingerprints alone, so the rows themselves may be gone.
    """
    runs = table_scan(spark, LayerPaths(root).path("reports", "runs"))
    mark = F.struct("columns", "rows", "sum_a", "sum_b")
    a, b = (runs.where(F.col("run") == n).select("layer", "table_name", F.col("rows").alias(f"rows_{side}"), mark.alias(side))
            for n, side in ((before, "before"), (after, "after")))
    return a.join(b, ["layer", "table_name"]).select(
        "layer", "table_name", "rows_before", "rows_after", F.col("before").eqNullSafe(F.col("after")).alias("unchanged"))


def publish_checked(spark: SparkSession, rows: DataFrame, path: str, rules: list, table: str,
                    previous: DataFrame | None = None) -> bool:
    """Replace a table with ``rows`` if no stop rule fails on them; says whether it was replaced.

    The rows are stored first and checked as stored, while readers still have the old ones. ``rules``
    are those for ``table``, and ``previous`` is the table of the layer before.
    """
    parts = versions.save(rows, path)
    stored = versions.read(spark, path, versions.Version(0, rows.schema, parts))
    try:
        quality_gate(spark, rules, {table: stored}, {table: previous} if previous is not None else None)
    except QualityGateError:
        versions.discard(spark, path, parts)
        return False
    versions.commit(spark, path, rows.schema, parts)
    return True


def refresh_layers(
    spark: SparkSession,
    landing_apps: str,
    landing_reviews: str,
    rules: DataFrame,
    root: str,
) -> dict[str, DataFrame]:
    """Run bronze, bronze gate, silver, silver gate, gold, gold gate; return the gate reports.

    A failed stop rule raises :class:`~tierflow.operators.quality.QualityGateError` before
    the next layer is written. ``rules`` is the quality rule set. The reports are also stored as
    ``<root>/reports/gates``, including that of the gate that stopped the run.
    """
    at = LayerPaths(root)
    gates = GateReports(spark, rules, at.path("reports", "gates"))
    reports: dict[str, DataFrame] = {}

    bronze = {
        "apps": ingest_apps(spark, landing_apps, at.path("bronze", "apps")),
        "user_reviews": ingest_reviews(spark, landing_reviews, at.path("bronze", "user_reviews")),
    }
    reports["bronze"] = gates.gate("bronze", bronze)

    bronze = {t: table_scan(spark, at.path("bronze", t)) for t in ("apps", "user_reviews")}
    silver = {
        "apps": jobs.store_silver_apps(spark, bronze["apps"], at.path("silver", "apps")),
        "user_reviews": jobs.store_silver_reviews(spark, bronze["user_reviews"], at.path("silver", "user_reviews")),
    }
    reports["silver"] = gates.gate("silver", silver, previous=bronze)

    silver = {t: table_scan(spark, at.path("silver", t)) for t in ("apps", "user_reviews")}
    gold = {
        "category_rating": jobs.store_category_rating(spark, silver["apps"], at.path("gold", "category_rating")),
        "app_polarity_subjectivity": jobs.store_app_sentiment(
            spark, silver["apps"], silver["user_reviews"], at.path("gold", "app_polarity_subjectivity")),
    }
    reports["gold"] = gates.gate("gold", gold, previous=silver)
    return reports


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(layer, table_name, row_count)`` for every stored layer table below ``root``.

    Tables a stopped run never wrote are absent.
    """
    at = LayerPaths(root)
    out = spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    for layer, table in TABLES:
        if stored_schema(spark, at.path(layer, table)) is None:
            continue
        one = table_scan(spark, at.path(layer, table)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.col("row_count").cast("bigint"))
        out = out.unionByName(one)
    return out
