"""Plain text files as rows of lines, and small in-memory inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, paths: str | Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per line (column ``line``) of the given files or folders.

    The path's scheme picks the file system. Several paths (or a folder of files) feed one
    DataFrame, as several inputs feed one job. ``partitions`` only ever raises the
    parallelism of small inputs; large files are already split by the reader.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.text(paths).withColumnRenamed("value", "line")
    if partitions and partitions > df.rdd.getNumPartitions():
        df = df.repartition(partitions)
    return df


def from_values(
    spark: SparkSession, values: Sequence, schema: StructType | str, partitions: int | None = None
) -> DataFrame:
    """A small DataFrame from local values (for parameters and lookup rows, not data)."""
    df = spark.createDataFrame(list(values), schema)
    return df.repartition(partitions) if partitions else df


def integer_range(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Integers ``start`` .. ``end - 1`` generated on the executors (column ``id``)."""
    return spark.range(start, end, numPartitions=partitions)
