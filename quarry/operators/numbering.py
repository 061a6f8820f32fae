"""Gap-free row numbering over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task. Instead the
rows are range-partitioned on the order, pinned to reliable storage so every later step
sees the same partition boundaries, counted per partition, and numbered as
``offset of the partition + position within it``. Only one count per partition (a
table whose size is the partition count, chosen here) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import pin

_POSITION_BITS = 33  # monotonically_increasing_id packs (partition << 33) + position


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... following ``order_by`` (which must be a total order).

    ``partitions`` sets how many range partitions carry the rows; by default the
    session's shuffle partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = pin(ranged)
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    pos = F.col("_rid") - F.shiftleft(part, _POSITION_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # At most `n` rows: a running sum over them is cheap even on one task.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + pos)
        .drop("_rid", "_part", "_offset")
    )
