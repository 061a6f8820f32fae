"""Named views, schemas and shared caching."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names.

    The views stay registered while the returned DataFrame is used; the result plan is
    resolved against them at once, so later replacement does not change it.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def table_schema(df: DataFrame) -> DataFrame:
    """Position, name, SQL type and nullability of each column."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, data_type string, nullable boolean")


@contextmanager
def materialize(df: DataFrame, partitions: int | None = None, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Cache a table that several reports share for the duration of a ``with`` block.

    The cache may spill to disk; a lost executor's blocks are recomputed from lineage.
    """
    frame = df.repartition(partitions) if partitions else df
    frame = frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()
