"""Command line: run the layered refresh, or one report, on the active Spark session.

    spark-submit --py-files tierflow.zip tierflow/__main__.py refresh --apps /landing/apps \\
        --reviews /landing/user_reviews --rules /data/quality_rules.parquet --root /lake/app_store
    python -m tierflow report gold_category_rating --data /data/exports --out /reports/category_rating
    python -m tierflow list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tierflow.operators.quality import QualityGateError
from tierflow.plans import reports
from tierflow.plans.refresh import refresh_layers, stored_row_counts


def report_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(reports) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="landing exports to bronze, silver and gold, gated")
    r.add_argument("--apps", required=True, help="landing folder of listings CSV files")
    r.add_argument("--reviews", required=True, help="landing folder of review CSV files")
    r.add_argument("--rules", required=True, help="quality rules table (Parquet)")
    r.add_argument("--root", required=True, help="folder holding <layer>/<table>")
    q = sub.add_parser("report", help="run one report over a folder of export tables")
    q.add_argument("name", choices=report_names())
    q.add_argument("--data", required=True, help="folder holding app_listings, app_reviews, quality_rules")
    q.add_argument("--out", help="write the result here as Parquet; print it otherwise")
    sub.add_parser("list", help="list the reports")
    for p in (r, q):
        p.add_argument("--spark-ui", action="store_true", help="serve Spark's web UI (off for batch runs)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    spark = (SparkSession.builder.appName(f"tierflow-{args.command}")
             .config("spark.ui.enabled", "true" if args.spark_ui else "false").getOrCreate())
    if args.command == "refresh":
        try:
            gates = refresh_layers(spark, args.apps, args.reviews, spark.read.parquet(args.rules), args.root)
        except QualityGateError as err:
            print(f"stopped: {err}; report: {err.report}", file=sys.stderr)
            return 2
        for layer, report in gates.items():
            print(f"{layer} gate:")
            report.show(100, truncate=False)
        stored_row_counts(spark, args.root).show(truncate=False)
        return 0
    df = getattr(reports, f"run_{args.name}")(spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
