"""Versions of stored tables: which folders of rows make up a table, now and before.

Every write puts its rows into a new folder below the table's own. Then one small file is added to
the table's log, which names all folders that belong to the table from now on. Readers go by the
newest file of the log, so they see either all of a write or nothing of it, and a write that fails
at any moment leaves the table as it was. Earlier versions stay readable, and going back to one is
another small file.

A table's rows may lie in several parts, each with a name. Tables that are derived part by part use
the names of their source's parts, so it is known which parts still have to be derived.

Only one job at a time may write to a table; a second one that gets in between is refused.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_versions"
KEPT = 3  # newest versions whose folders are never removed
_made: dict[str, set[str]] = defaultdict(set)  # folders that this process wrote, per table


class TableBusyError(RuntimeError):
    """Another job added a version in the meantime."""


@dataclass(frozen=True)
class Version:
    """One state of a table. ``parts`` maps names to folders (empty for a part without rows), and
    ``batches`` each stream that extends the table to the last micro-batch in it."""

    number: int
    schema: StructType
    parts: dict[str, str]
    batches: dict[str, int] = field(default_factory=dict)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and a function that makes its path objects."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions in the log, ascending."""
    fs, make = file_system(spark, path)
    log = make(f"{path}/{LOG}")
    names = [s.getPath().getName() for s in fs.listStatus(log)] if fs.exists(log) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The version of that number, or the newest one; None if the table has no log."""
    for n in reversed(numbers(spark, path)) if number is None else [number]:
        fs, make = file_system(spark, path)
        stream = fs.open(make(f"{path}/{LOG}/{n:08d}.json"))
        try:
            text = bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
        finally:
            stream.close()
        if text.endswith("}"):  # else its writer was stopped before the end
            found = json.loads(text)
            return Version(n, StructType.fromJson(found["schema"]), found["parts"], found["batches"])
    return None


def save(df: DataFrame, path: str, fmt: str = "parquet", by: str | None = None, rows_per_file: int = 0) -> dict[str, str]:
    """Write rows into a new folder; returns its parts, which belong to the table only once committed.

    ``by`` names a column whose values become the names of parts; it isn't stored itself. A file holds at
    most ``rows_per_file`` rows, if that is given.
    """
    folder = f"rows-{uuid.uuid4().hex[:16]}"
    _made[path].add(folder)
    if by is None:
        writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write
        writer.format(fmt).save(f"{path}/{folder}")
        return {folder: folder}
    df.withColumnRenamed(by, "part").write.partitionBy("part").format(fmt).save(f"{path}/{folder}")
    fs, make = file_system(df.sparkSession, path)
    found = [s.getPath().getName() for s in fs.listStatus(make(f"{path}/{folder}")) if s.isDirectory()]
    return {name.removeprefix("part="): f"{folder}/{name}" for name in found if name.startswith("part=")}


def commit(spark: SparkSession, path: str, schema: StructType, parts: dict[str, str],
           batches: dict[str, int] | None = None) -> int:
    """Make ``parts`` the table's rows, all at once; returns the number of the new version."""
    number = max(numbers(spark, path), default=0) + 1
    text = json.dumps({"batches": batches or {}, "parts": parts, "schema": json.loads(schema.json())})
    fs, make = file_system(spark, path)
    try:
        stream = fs.create(make(f"{path}/{LOG}/{number:08d}.json"), False)
    except Py4JJavaError as error:
        raise TableBusyError(f"another job wrote version {number} of {path}") from error
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    _remove_replaced(spark, path)
    return number


def _remove_replaced(spark: SparkSession, path: str) -> None:
    """Delete folders that this process wrote and none of the newest versions uses.

    Those of earlier runs are left to whoever looks after the storage.
    """
    if len(_made[path]) <= KEPT:
        return
    newest = [v for n in numbers(spark, path)[-KEPT:] if (v := version(spark, path, n))]
    used = {folder.split("/")[0] for v in newest for folder in v.parts.values()}
    fs, make = file_system(spark, path)
    for folder in _made[path] - used:
        fs.delete(make(f"{path}/{folder}"), True)
        _made[path].discard(folder)


def discard(spark: SparkSession, path: str, parts: dict[str, str]) -> None:
    """Delete parts that :func:`save` wrote in this process and that were never committed."""
    fs, make = file_system(spark, path)
    for folder in {f.split("/")[0] for f in parts.values()} & _made[path]:
        fs.delete(make(f"{path}/{folder}"), True)
        _made[path].discard(folder)


def restore(spark: SparkSession, path: str, number: int) -> int:
    """Return a table to an earlier version; what came after stays readable by its number."""
    old = version(spark, path, number)
    return commit(spark, path, old.schema, old.parts, old.batches)


def read(spark: SparkSession, path: str, state: Version, fmt: str = "parquet", names: list[str] | None = None) -> DataFrame:
    """The rows of a version, or of some of its parts."""
    chosen = state.parts if names is None else {n: state.parts[n] for n in names}
    folders = [f"{path}/{folder}" for folder in chosen.values() if folder]
    if not folders:
        return spark.createDataFrame([], state.schema)
    return spark.read.schema(state.schema).format(fmt).load(folders)


def extend(df: DataFrame, path: str, stream: str, batch: int, fmt: str = "parquet") -> None:
    """Add a stream's micro-batch to a table, once: a batch that is already in it is left out."""
    spark = df.sparkSession
    before = version(spark, path)
    if before and before.batches.get(stream, -1) >= batch:
        return
    fields = list(before.schema) if before else []
    fields += [f for f in df.schema if f.name not in {x.name for x in fields}]
    parts = save(df, path, fmt)
    commit(spark, path, StructType(fields), {**(before.parts if before else {}), **parts},
           {**(before.batches if before else {}), stream: batch})


def derive(spark: SparkSession, source: str, target: str, make_rows) -> None:
    """Bring ``target`` up to date with ``source``, reading only parts that it doesn't cover yet.

    ``make_rows`` takes the source's rows with a column ``_part`` and returns the target's rows with it.
    Parts that left the source leave the target too.
    """
    now, before = version(spark, source), version(spark, target)
    done = {name: folder for name, folder in (before.parts if before else {}).items() if name in now.parts}
    missing = [name for name in now.parts if name not in done]
    if before and not missing and len(done) == len(before.parts):
        return
    # A part's folder ends with its name, whether it was written alone or with others.
    name = F.regexp_extract(F.col("_metadata.file_path"), r"(?:/|/part=)([0-9a-z-]+)/[^/]*$", 1)
    rows = read(spark, source, now, names=missing)
    readable = any(now.parts[n] for n in missing)
    made = make_rows(rows.withColumn("_part", name if readable else F.lit("")))
    schema = made.drop("_part").schema
    if before:
        fields = list(before.schema)
        schema = StructType(fields + [f for f in schema if f.name not in {x.name for x in fields}])
    found = save(made, target, by="_part") if readable else {}
    commit(spark, target, schema, {**done, **{n: found.get(n, "") for n in missing}}, now.batches)
