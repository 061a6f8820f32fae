"""Whole files as binary rows, for checksumming datasets kept as plain files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: ``path`` relative to ``root``, ``modified_at``
    and ``content``.

    Spark's binary file source skips names starting with ``_`` or ``.`` and cannot hold a
    single file over 2 GB in one value; datasets with such files need another reader.
    """
    base = root.rstrip("/")
    marker = (base.split(":", 1)[-1] if base.startswith("file:") else base) + "/"
    df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
    start = F.instr(F.col("path"), marker) + len(marker)
    return df.select(
        F.col("path").substr(start, F.lit(1 << 30)).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content"),
    )
