"""Comparing all members of a group with each other, a bounded block of them at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(members: DataFrame, size: int) -> DataFrame:
    """Deal the members of every ``key`` with two or more of them to cells of two blocks each.

    A block has about ``size`` members, picked by ``id``. Adds ``block, left, right``; a cell compares
    block ``left`` with block ``right``, so any two members meet in one cell, and no cell grows with its
    group. Rows arrive in order of ``key, left, right``, all rows of a cell in one partition.
    """
    counts = members.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    return (
        members.join(counts, "key")
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"left": F.least("block", "_with"), "right": F.greatest("block", "_with")})
        .drop("_n", "_blocks", "_with")
        .repartition("key", "left", "right")
        .sortWithinPartitions("key", "left", "right")
    )


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows that arrive sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    previous = None
    for batch in batches:
        if not batch.num_rows:
            continue
        value = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((value[:, 1:] != value[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            current = tuple(value[:, a])
            if held and current != previous:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
            previous = current
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def labels(links: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the first member of each one's component."""
    label = np.arange(len(links))
    while True:
        low = np.minimum(label, np.where(links, label, len(links)).min(axis=1))
        low = low[low]
        if (low == label).all():
            return label
        label = low
