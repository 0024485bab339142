"""Validating a table against a column contract and typing its cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.functions.numbers import text_to_double, text_to_int


class MissingColumnError(ValueError):
    """The table lacks a column its contract requires."""


def _convert(c, type_name: str):
    if type_name == "double":
        return text_to_double(c)
    if type_name in ("int", "integer"):
        return text_to_int(c)
    return c.cast(type_name)


def conform_schema(df: DataFrame, contract: StructType, violations: str = "violations") -> DataFrame:
    """Type ``df`` by ``contract`` and name, per row, the cells that did not fit.

    Raises :class:`MissingColumnError` naming every contract column the table lacks.
    Otherwise returns one row per input row: contract columns first, in contract order,
    string columns unchanged and numeric ones converted from their text (NULL when the text
    does not convert), then the other input columns, then ``violations``: the names of the
    columns whose non-NULL text did not convert, in contract order, joined by ``,`` (empty
    text when none).
    """
    missing = [f.name for f in contract.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnError("missing contract column(s): " + ", ".join(missing))
    typed, flags = [], []
    for f in contract.fields:
        t = f.dataType.simpleString()
        src = F.col(f.name)
        if t == "string":
            typed.append(src.cast("string").alias(f.name))
            continue
        text = src if df.schema[f.name].dataType.typeName() == "string" else src.cast("string")
        value = _convert(text, t)
        typed.append(value.alias(f.name))
        flags.append(F.when(src.isNotNull() & value.isNull(), F.lit(f.name)))
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in contract.fields}]
    names = F.concat_ws(",", *flags) if flags else F.lit("")
    return df.select(*typed, *extra, names.alias(violations))
