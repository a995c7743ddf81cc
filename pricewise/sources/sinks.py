"""Writing and reading catalog tables as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

FORMATS = ("csv", "parquet")
# doubled quotes escape quotes; blanks and line breaks belong to the text
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

HISTORY_TYPE = "array<struct<date:date,price:double>>"


def pack_json_list(values: Column) -> Column:
    """A list as JSON text; an empty or missing list is null."""
    return F.when(F.size(values) > 0, F.to_json(values))


def unpack_price_history(text: Column, history_type: str = HISTORY_TYPE) -> Column:
    """A price history written as JSON text back to its list of entries (null stays null)."""
    return F.from_json(text, history_type)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Lists become comma-joined text and nested values JSON text, as CSV needs."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType) and not isinstance(f.dataType.elementType, StructType):
            cols.append(F.array_join(F.col(f.name), ",").alias(f.name))
        elif isinstance(f.dataType, ArrayType):
            cols.append(pack_json_list(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, StructType):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, output_format: str = "parquet") -> str:
    """Write ``df`` to a new folder ``path`` in ``csv`` or ``parquet`` (case-insensitive)."""
    fmt = output_format.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {output_format!r}; use csv or parquet")
    if fmt == "csv":
        _csv_ready(df).write.options(**CSV).csv(path)
    else:
        df.write.parquet(path)
    return path


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV table with a declared schema.

    A header other than the schema's names raises, and so does a value that
    does not fit its type; neither is guessed nor turned into null.  Quoted text
    may hold line breaks, so a file is read by one task: write large tables in
    many files, as Spark does.
    """
    return spark.read.schema(schema).options(**CSV, mode="FAILFAST", enforceSchema=False, multiLine=True).csv(path)


def restore_lists(df: DataFrame, schema: StructType) -> DataFrame:
    """The list columns of ``schema`` as lists again, from comma-joined or JSON text (null stays null)."""
    lists = {}
    for f in schema.fields:
        if isinstance(f.dataType, ArrayType):
            nested = isinstance(f.dataType.elementType, StructType)
            lists[f.name] = (unpack_price_history(F.col(f.name), f.dataType.simpleString()) if nested
                             else F.split(f.name, ","))
    return df.withColumns(lists)
