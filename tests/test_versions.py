"""Versions of tables, parts derived from parts, streams that extend tables, and even files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierflow.session import fresh_dir
from tierflow.sources import compaction, versions
from tierflow.sources.tables import overwrite_evolving, overwrite_strict, stored_schema, table_scan


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_and_unfinished_writes_leave_the_table(spark):
    path = fresh_dir(spark, "v-fail")
    overwrite_strict(spark.createDataFrame([(1,), (2,)], "id int"), path)
    failing = spark.range(0, 1000, 1, 8).select(
        F.when(F.col("id") < 900, F.col("id").cast("int")).otherwise(F.raise_error(F.lit("stop")).cast("int")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        overwrite_strict(failing, path)
    versions.save(spark.createDataFrame([(9,)], "id int"), path)  # stopped before its commit
    fs, make = versions.file_system(spark, path)
    fs.create(make(f"{path}/{versions.LOG}/00000002.json"), False).close()  # stopped while writing its commit
    assert rows(table_scan(spark, path)) == [(1,), (2,)]
    overwrite_strict(table_scan(spark, path).where("id = 2"), path)
    assert rows(table_scan(spark, path)) == [(2,)]


def test_earlier_versions_are_readable_and_can_be_restored(spark):
    path = fresh_dir(spark, "v-old")
    overwrite_evolving(spark.createDataFrame([(1,)], "id int"), path)
    overwrite_evolving(spark.createDataFrame([(2, "x")], "id int, s string"), path)
    assert rows(table_scan(spark, path, number=1)) == [(1,)]
    versions.restore(spark, path, 1)
    assert table_scan(spark, path).columns == ["id"] and rows(table_scan(spark, path)) == [(1,)]
    assert rows(table_scan(spark, path, number=2)) == [(2, "x")]


def test_replaced_folders_of_this_process_are_removed(spark):
    path = fresh_dir(spark, "v-clean")
    for i in range(8):
        overwrite_strict(spark.createDataFrame([(i,)], "id int"), path)
    fs, make = versions.file_system(spark, path)
    assert sum(s.getPath().getName().startswith("rows-") for s in fs.listStatus(make(path))) <= versions.KEPT + 1
    assert rows(table_scan(spark, path)) == [(7,)]


def test_second_writer_is_refused(spark, monkeypatch):
    path = fresh_dir(spark, "v-busy")
    overwrite_strict(spark.createDataFrame([(1,)], "id int"), path)
    schema = stored_schema(spark, path)
    monkeypatch.setattr(versions, "numbers", lambda *_: [])  # looked before the other job was done
    with pytest.raises(versions.TableBusyError):
        versions.commit(spark, path, schema, {})


def test_a_repeated_batch_counts_once(spark):
    path = fresh_dir(spark, "v-extend")
    batch = spark.createDataFrame([(1, "a")], "id int, s string")
    for number in (0, 0, 1, 1, 0):
        versions.extend(batch, path, "stream", number)
    versions.extend(batch.withColumn("n", F.lit(5)), path, "another stream", 0)
    assert rows(table_scan(spark, path)) == [(1, "a", 5), (1, "a", None), (1, "a", None)]


def test_only_missing_parts_are_derived(spark):
    source, target, seen = fresh_dir(spark, "v-source"), fresh_dir(spark, "v-target"), []

    def make(df):
        seen.append(df.count())
        return df.where("id % 2 = 0").withColumn("twice", F.col("id") * 2)

    for number in range(3):
        versions.extend(spark.range(number * 10, number * 10 + 10), source, "s", number)
        versions.derive(spark, source, target, make)
    versions.derive(spark, source, target, make)
    assert seen == [10, 10, 10] and rows(table_scan(spark, target)) == sorted([(i, 2 * i) for i in range(0, 30, 2)], key=str)
    overwrite_strict(spark.createDataFrame([(1,)], "id bigint"), source)  # leaves nothing to the target
    versions.derive(spark, source, target, make)
    assert table_scan(spark, target).count() == 0 and table_scan(spark, target).columns == ["id", "twice"]


@pytest.mark.parametrize("per_file", [100, 5000])
def test_compaction_makes_even_files_in_order(spark, per_file):
    path = fresh_dir(spark, "v-compact")
    draw = F.pmod(F.xxhash64("id"), F.lit(40))
    # A third of all rows has one value, some have none, and rows repeat.
    data = spark.range(3000).select(F.when(draw < 14, "hot").when(draw > 15, F.concat(F.lit("k"), draw)).alias("app"), (F.col("id") % 7).alias("n"))
    for number in range(3):
        versions.extend(data.where(f"n % 3 = {number}"), path, "s", number)
    files = compaction.compact(spark, path, "app", per_file)
    assert rows(table_scan(spark, path)) == rows(data)
    found = compaction.file_ranges(spark, path, "app").collect()
    assert len(found) == files == -(-3000 // per_file) and max(r["rows"] for r in found) <= per_file
    ranges = sorted((r["first_app"], r["last_app"]) for r in found if r["first_app"])
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:], strict=False))


def test_compaction_writes_several_small_files_per_task(spark):
    path = fresh_dir(spark, "v-compact-many")
    data = spark.range(5003).select(F.concat(F.lit("k"), F.col("id") % 900).alias("app"), "id")
    overwrite_strict(data, path)
    files = compaction.compact(spark, path, "app", 10)
    found = compaction.file_ranges(spark, path, "app").collect()
    assert len(found) == files == 501 and max(r["rows"] for r in found) == 10
    assert len({r["file_name"].split("-")[1] for r in found}) < files / 2
    assert rows(table_scan(spark, path)) == rows(data)
    ranges = sorted((r["first_app"], r["last_app"]) for r in found)
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:], strict=False))
