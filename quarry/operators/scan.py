"""Running state over all rows in one order: totals so far, the latest of something, a state machine.

A window without a partition key would pull every row into one task, and one with a key every row of its
largest group. Here the rows are range-partitioned on the order. Each partition is folded to its final state,
the few states are carried forward from partition to partition, and each partition then runs from the state
that it really begins with. So neither a long sequence nor one very common key is held up in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.udfs import map_partitions, map_partitions_indexed
from quarry.session import pin


def scan_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    advance: Callable[[Any, pd.DataFrame], tuple[Any, pd.DataFrame]],
    combine: Callable[[Any, Any], Any],
    schema: str,
) -> DataFrame:
    """``advance(state, rows)`` over all rows in ``order``, a total order; returns the rows that it gives.

    ``advance`` takes the state before a batch of rows and returns the state after it with the batch's
    output. It is called with ``None`` both at the very beginning and to fold a partition by itself;
    ``combine(before, own)`` then is the state after both, and must be associative. A state is small: one per
    partition goes through the driver.
    """
    columns = df.columns
    ordered = pin(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()))

    def fold(part: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for rows in batches:
            if len(rows):
                state = advance(state, rows[columns])[0]
        if state is not None:
            yield pd.DataFrame({"part": [part], "state": [pickle.dumps(state)]})

    begins: dict[int, Any] = {}
    before = None
    for row in sorted(map_partitions_indexed(ordered, fold, "part int, state binary").collect()):
        begins[row.part] = before
        own = pickle.loads(row.state)
        before = own if before is None else combine(before, own)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            # A later step can give several partitions to one task, so each row knows its own.
            for part, rows in batch.groupby("_part", sort=False):
                if part != last:
                    last, state = part, begins[part]
                state, out = advance(state, rows[columns].reset_index(drop=True))
                yield out

    return map_partitions(ordered, run, schema)


def running_totals(df: DataFrame, order: Sequence[str], sums: Sequence[str], position: str = "position") -> DataFrame:
    """Each row with its ``position`` in the order, from 1, and the ``sums`` columns added up to and including it.

    The columns to add up must be whole numbers without nulls.
    """

    def advance(state, rows):
        count, *totals = state or [0] * (len(sums) + 1)
        out = rows.assign(**{c: rows[c].cumsum() + t for c, t in zip(sums, totals, strict=True)})
        out[position] = range(count + 1, count + len(rows) + 1)
        return [count + len(rows), *(int(out[c].iloc[-1]) for c in sums)], out

    def combine(before, own):
        return [a + b for a, b in zip(before, own, strict=True)]

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), f"`{position}` long"])
    return scan_rows(df, order, advance, combine, schema)
