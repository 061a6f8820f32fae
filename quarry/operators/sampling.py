"""Repeatable sampling and splitting that does not depend on partitioning.

Every decision comes from a seeded 64-bit hash of the row's own values, so the same seed
and input give the same rows however the input is split into files or partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.udfs import map_partitions

_TWO_TO_53 = float(2**53)
#: Cells that draws with replacement are dealt to.
CELL_BITS = 16


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) determined by ``seed`` and the given values."""
    h = F.xxhash64(F.lit(seed), *_cols(cols))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_TO_53)


def sample_exact(df: DataFrame, n: int, key: Sequence[str], seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` different rows, each row equally likely.

    Rows are ordered by a seeded hash of their key (ties by the key) and the first ``n``
    are kept: a per-partition top-n merged on one task, so only ``n`` rows per partition move.
    """
    order = [F.xxhash64(F.lit(seed), *_cols(key))] + _cols(key)
    return df.orderBy(*order).limit(n)


def sample_with_replacement(
    df: DataFrame, n: int, key: Sequence[str], seed: int, draw: str = "draw"
) -> DataFrame:
    """Exactly ``n`` independent uniform draws of rows; a row may be drawn more than once, and an empty table gives none.

    ``key`` must identify rows. A seeded hash of it deals the rows to ``2 ** CELL_BITS`` cells and orders each cell.
    Each draw picks a place in that order, which the cells' sizes turn into a cell and a place within it. Only
    cells with draws are put in order, each by itself. Rows and draws meet in an ordinary join, so ``n`` can be
    of any size.
    """
    spark = df.sparkSession
    spread = F.xxhash64(F.lit(seed ^ 0x5DEECE66D), *key)
    cell = F.shiftrightunsigned(spread, 64 - CELL_BITS)
    sizes = sorted(df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect())
    cells = np.array([row["cell"] for row in sizes])
    ends = np.cumsum([row["n"] for row in sizes], dtype=np.int64)
    begins = np.concatenate([[0], ends[:-1]])

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for picks in batches:
            at = np.searchsorted(ends, picks["place"], "right")
            yield pd.DataFrame({draw: picks["draw"], "_cell": cells[at], "_place": picks["place"] - begins[at]})

    kind = "int" if n < 1 << 31 else "long"
    place = F.floor(uniform(seed, "id") * (int(ends[-1]) if sizes else 0))
    picks = spark.range(n if sizes else 0).select(F.col("id").alias("draw"), place.alias("place"))
    picks = map_partitions(picks, locate, f"`{draw}` {kind}, _cell long, _place long")
    used = F.broadcast(picks.select("_cell").distinct())  # never more than all cells
    order = Window.partitionBy("_cell").orderBy("_hash", *key)
    rows = df.withColumns({"_hash": spread, "_cell": cell}).join(used, "_cell", "left_semi")
    rows = rows.withColumn("_place", F.row_number().over(order).cast("long") - 1)
    return rows.join(picks, ["_cell", "_place"]).select(draw, *df.columns)


def arrival(seed: int, key: Sequence[Column | str], weight: Column) -> Column:
    """A random waiting time whose rate is ``weight``: of several rows, the chance to come first is in proportion."""
    return -F.log1p(-uniform(seed, *key)) / weight


def sample_weighted(df: DataFrame, k: int, key: Sequence[str], weight: str, seed: int) -> DataFrame:
    """``k`` different rows, drawn one after another in proportion to ``weight`` from those that are left.

    Rows without a positive weight are never drawn; if fewer than ``k`` have one, all of those come back. Rows
    with the same ``key`` are copies and count once. It takes one pass and moves ``k`` rows per task: each keeps
    the ``k`` first arrivals it has seen, and the first of those are the sample.
    """
    times = df.where(F.col(weight) > 0).withColumn("_at", arrival(seed, key, F.col(weight)))

    def reservoir(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for rows in batches:
            if kept is not None:
                rows = rows[rows["_at"] <= kept["_at"].max()] if len(kept) == k else rows
                rows = pd.concat([kept, rows]) if len(rows) else kept
            kept = rows.drop_duplicates(key).sort_values(["_at", *key]).head(k)
        if kept is not None:
            yield kept

    first = map_partitions(times, reservoir, times.schema)
    return first.dropDuplicates(list(key)).orderBy("_at", *key).limit(k).drop("_at")


def split_labels(weights: Sequence[float], u: Column) -> Column:
    """Index of the weighted part that ``u`` in [0, 1) falls into."""
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr


def random_split(
    df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str] | None = None
) -> list[DataFrame]:
    """Disjoint weighted parts that together hold every row.

    With ``key`` the parts come from a seeded hash of those columns (repeatable under any
    partitioning); without it, Spark's ``randomSplit`` is used.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    label = split_labels(weights, uniform(seed, *key))
    tagged = df.withColumn("_part", label)
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(len(weights))]
