"""An idempotent sink for per-batch sums of a stream, on plain Parquet files.

``foreachBatch`` writes what a micro-batch adds to ``<path>/epoch=<id>``, replacing that folder, so a
batch replayed after a failure overwrites its own output instead of adding to it. Readers add
the epochs up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def epoch_writer(path: str, summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``summarise(batch)`` to ``<path>/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all epochs."""
    return spark.read.schema(f"{schema}, epoch bigint").parquet(path).drop("epoch")
