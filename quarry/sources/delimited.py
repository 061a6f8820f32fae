"""Delimited text (CSV / TSV) with a header, read with declared or inferred types.

Quotes inside quoted fields are doubled (RFC 4180) both when reading and writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", null_mark: str = "", multi_line: bool = False
) -> DataFrame:
    """Declared types applied by position (the header names are ignored); no inference pass.

    Fields equal to ``null_mark`` are null; with a mark other than the default, empty text stays
    empty. ``multi_line`` allows line breaks inside quotes, at the price of one task per file.
    """
    reader = spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"')
    return reader.option("nullValue", null_mark).option("multiLine", multi_line).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Types inferred from the values: costs one extra distributed pass over the files."""
    return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).option("escape", '"').csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A folder of tab-separated files with headers, declared or inferred."""
    if schema is None:
        return read_csv_inferred(spark, path, sep="\t")
    return read_csv_typed(spark, path, schema, sep="\t")


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", partition_by: list[str] | None = None, null_mark: str = ""
) -> None:
    """Write with a header to a new folder; one file per task (and per partition value).

    Text is written as it is, spaces at its ends included; nulls are written as ``null_mark``.
    """
    writer = df.write.mode("errorifexists").option("header", True).option("sep", sep).option("escape", '"')
    writer = writer.option("nullValue", null_mark)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
