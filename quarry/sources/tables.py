"""Named Parquet tables kept one per file in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the scan.

    With ``schema`` the columns are read as declared (and the read fails on a type that
    does not fit) instead of taking whatever the files say.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
