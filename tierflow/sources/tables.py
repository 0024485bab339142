"""Stored layer tables: scanning, binding names, and overwriting whole tables.

Tables hold Parquet files and are fully replaced on every write. Two overwrite policies exist:

* :func:`overwrite_evolving` merges schemas: stored columns missing from the new rows are
  kept as typed NULLs, new columns are appended, and a column that changes type is refused.
* :func:`overwrite_strict` accepts only rows with exactly the stored column names, order and
  types, and refuses anything else.

A refused write raises before anything is written. Each write makes a new version of the table (see
:mod:`tierflow.sources.versions`), so readers keep the old rows until all new ones are stored, also if
the write fails, and rows may be read from the very table that they replace. Folders that something
else wrote, such as a plain Spark job or a file stream, can be read too.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.sources import versions


class SchemaMismatchError(ValueError):
    """New rows do not fit the schema of the stored table."""


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", number: int | None = None) -> DataFrame:
    """Load a stored layer table, or an earlier version of it by its ``number``."""
    found = versions.version(spark, path, number)
    return versions.read(spark, path, found, fmt) if found else spark.read.format(fmt).load(path)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table stored at ``path``, or None when nothing is there."""
    found = versions.version(spark, path)
    if found:
        return found.schema
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def layer_views(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Bind each name to the table stored at its path, as a session view, and return the views."""
    out = {}
    for name, path in paths.items():
        table_scan(spark, path, fmt).createOrReplaceTempView(name)
        out[name] = spark.table(name)
    return out


def _write(df: DataFrame, path: str, fmt: str, single_file: bool) -> None:
    """Store all rows, then switch the table over to them. Streams know which batches it has had."""
    spark = df.sparkSession
    before = versions.version(spark, path)
    parts = versions.save(df.coalesce(1) if single_file else df, path, fmt)
    versions.commit(spark, path, df.schema, parts, before.batches if before else None)


def merged_frame(df: DataFrame, stored: StructType) -> DataFrame:
    """``df`` laid out on the merge of the stored schema and its own columns.

    Stored columns come first in their order (missing ones as typed NULLs), then the new
    columns in their order. A column present on both sides with different types is refused.
    """
    new_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in stored.fields:
        if f.name in new_types:
            if new_types[f.name] != f.dataType:
                raise SchemaMismatchError(
                    f"column {f.name!r} is stored as {f.dataType.simpleString()}, "
                    f"new rows have {new_types[f.name].simpleString()}"
                )
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    stored_names = {f.name for f in stored.fields}
    cols += [F.col(c) for c in df.columns if c not in stored_names]
    return df.select(*cols)


def overwrite_evolving(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Replace all rows of the table at ``path``, merging the schemas (see :func:`merged_frame`)."""
    spark = df.sparkSession
    stored = stored_schema(spark, path, fmt)
    out = df if stored is None else merged_frame(df, stored)
    _write(out, path, fmt, single_file)


def schema_drift(new: StructType, stored: StructType) -> list[str]:
    """Human-readable differences between two schemas by name, order and type."""
    a = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    b = [(f.name, f.dataType.simpleString()) for f in new.fields]
    if a == b:
        return []
    diffs = []
    sa, sb = dict(a), dict(b)
    diffs += [f"missing column {n!r}" for n, _ in a if n not in sb]
    diffs += [f"added column {n!r}" for n, _ in b if n not in sa]
    diffs += [f"column {n!r} retyped {sa[n]} to {t}" for n, t in b if n in sa and sa[n] != t]
    if not diffs:
        diffs.append("columns reordered")
    return diffs


def overwrite_strict(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Replace all rows of the table at ``path`` only if ``df`` has exactly its schema."""
    spark = df.sparkSession
    stored = stored_schema(spark, path, fmt)
    if stored is not None:
        drift = schema_drift(df.schema, stored)
        if drift:
            raise SchemaMismatchError(f"refused overwrite of {path}: " + "; ".join(drift))
    _write(df, path, fmt, single_file)


def publish_table(df: DataFrame, name: str, database: str, location: str | None = None) -> str:
    """Overwrite the catalog table ``database.name`` with ``df``; create the database if absent.

    ``location`` places a newly created database; an existing one keeps its own. Returns the
    qualified name.
    """
    spark = df.sparkSession
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    qualified = f"spark_catalog.`{database}`.`{name}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
    return qualified
