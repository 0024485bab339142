"""Reading landing CSV exports.

Two readers are offered. :func:`read_csv_records` parses quoted fields that hold commas,
doubled quotes and line breaks, keeping every cell's exact text; a NULL is an empty unquoted
field and ``""`` is empty text. Files are read whole (a quoted line break can sit anywhere),
so one file is one task: large exports should arrive as many files. :func:`read_csv_lines`
is the one-record-per-line reader with backslash escapes and type inference; it splits files
freely but breaks records whose text holds line breaks or doubled quotes.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark reads an empty unquoted field as the null marker and a quoted "" as the empty value.
# With the NUL character as the null marker the two stay apart: "" is empty text.
NULL_MARKER = "\u0000"
RECORD_OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST",
}


def read_csv_records(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    bigint_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Read CSV files with a header row, keeping every cell as its exact text.

    Without a ``schema`` every column is a string named as in the header, and no inference
    pass over the data is made; ``bigint_columns`` are then cast to bigint (such as the
    exporter's row index). A malformed record (such as an unclosed quote) fails the read
    instead of being stored altered.
    """
    reader = spark.read.options(**RECORD_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    casts = {c: F.col(c).cast("bigint") for c in bigint_columns if c in df.columns}
    return df.withColumns(casts) if casts else df


def header_layouts(spark: SparkSession, path: str | list[str]) -> list[list[str]]:
    """The files of a folder grouped by their header line, the longest header first.

    Takes one pass over the first block of each file. A header must stand on one line.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    heads = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    layouts = heads.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    # File names only, which the reader's own listing holds on the driver as well.
    rows = layouts.orderBy(F.length("header").desc(), "header").collect()
    return [[unquote(file) for file in r["files"]] for r in rows]


def read_csv_layouts(spark: SparkSession, path: str | list[str]) -> list[DataFrame]:
    """One DataFrame per header found in a folder, as :func:`read_csv_records` reads it.

    Spark matches CSV columns by position, with the names of whichever file comes first. Files
    whose columns differ in order or number therefore have to be read apart.
    """
    layouts = header_layouts(spark, path)
    return [read_csv_records(spark, files) for files in (layouts if len(layouts) > 1 else [path])]


def read_csv_lines(spark: SparkSession, path: str | list[str], infer: bool = True,
                   schema: StructType | str | None = None) -> DataFrame:
    """Read CSV one record per line with header, type inference and backslash escapes.

    A field whose text holds a doubled quote followed by a comma splits there, shifting later
    fields one place right; a line break inside a field starts a new record. Inference costs
    an extra pass over the files; an explicit ``schema`` avoids it.
    """
    if schema is not None:
        return spark.read.csv(path, header=True, schema=schema)
    return spark.read.csv(path, header=True, inferSchema=infer)
