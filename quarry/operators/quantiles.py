"""Exact quantiles with linear interpolation, without holding a group in one task.

Quantile ``q`` of ``n`` sorted values is the value at position ``q * (n - 1)``,
interpolating between the two neighbouring ranks. Values are sorted globally by
``(group, value)`` with range partitioning (a tie-breaking salt lets equal values spread
over several partitions), numbered gap-free, and only the rows at the needed ranks are
joined back. No task ever holds more than one range partition.

The salt is a hash of the row's content, not its position, so a task rerun after a lost
executor sends every row to the same range partition as before.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows

#: Parts that a range of values is cut into with each pass of a selection.
CELLS = 1024


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    salt: Column | None = None,
) -> DataFrame:
    """One row per group with a column per named quantile (null values are ignored).

    ``salt`` breaks ties between equal values; by default it hashes every column of
    ``df``, so include an identifying column when many rows share a value.
    """
    salt = F.xxhash64(*[F.col(c) for c in df.columns]) if salt is None else salt
    vals = (
        df.select(*groups, F.col(value).cast("double").alias("_v"), salt.alias("_salt"))
        .where(F.col("_v").isNotNull())
    )
    numbered = number_rows(vals, [*groups, "_v", "_salt"], name="_idx")
    bounds = numbered.groupBy(*groups).agg(
        F.min("_idx").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    targets = []
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        targets.append(
            bounds.select(
                *groups,
                F.lit(name).alias("_q"),
                (F.col("_start") + F.floor(pos)).alias("_lo"),
                (F.col("_start") + F.ceil(pos)).alias("_hi"),
                (pos - F.floor(pos)).alias("_frac"),
            )
        )
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    points = numbered.select("_idx", "_v")
    lo = points.withColumnsRenamed({"_idx": "_lo", "_v": "_vlo"})
    hi = points.withColumnsRenamed({"_idx": "_hi", "_v": "_vhi"})
    picked = wanted.join(lo, "_lo").join(hi, "_hi").select(
        *groups, "_q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_x")
    )
    return picked.groupBy(*groups).pivot("_q", list(quantiles)).agg(F.first("_x"))


def counted_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """As :func:`exact_quantiles`, with the row count ``n``, for values that repeat a lot.

    Rows are first reduced to one per group and different value, as whole seconds or prices
    allow; running counts over those then give the ranks. A null group is a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*groups)
    ranked = counts.select(
        *groups,
        value,
        "_n",
        F.sum("_n").over(group.orderBy(value)).alias("_upto"),
        F.sum("_n").over(group).alias("_all"),
    )
    out = []
    for name, q in quantiles.items():
        place = F.lit(q) * (F.col("_all") - 1)
        low = F.min(F.when(F.col("_upto") > F.floor(place), F.col(value)))
        high = F.min(F.when(F.col("_upto") > F.ceil(place), F.col(value)))
        out.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
    return ranked.groupBy(*groups).agg(F.sum("_n").alias("n"), *out)


def selected_quantiles(
    df: DataFrame, group: str, value: str, quantiles: Mapping[str, float], spans: Mapping[str, tuple[int, float, float]]
) -> dict[str, dict[str, float]]:
    """As :func:`exact_quantiles` for a few known groups, by counting alone: no row is sorted, moved or stored.

    ``spans`` holds each group's count, smallest and largest value (nulls and NaN left out, both here and
    there). A pass counts the values in equal parts of each range that holds a wanted rank; the part with the
    rank, shrunk to its own smallest and largest value, is the next range, until it has a single value. Whole
    numbers take two or three passes, whatever the number of rows.
    """
    spark = df.sparkSession
    places = {(g, name): q * (spans[g][0] - 1) for g in spans if spans[g][0] for name, q in quantiles.items()}
    # By group and rank: the range that holds it, and how many values of the range come before it.
    ranges = {(g, rank): (*spans[g][1:], rank) for (g, _), at in places.items() for rank in (math.floor(at), math.ceil(at))}
    while wide := {(g, low, high) for (g, _), (low, high, _) in ranges.items() if low < high}:
        table = spark.createDataFrame(sorted(wide), f"_group {df.schema[group].dataType.simpleString()}, _low double, _high double")
        v, low, high = F.col(value), F.col("_low"), F.col("_high")
        # Halves never overflow, and each step of this keeps the order of the values.
        cell = F.floor((v / 2 - low / 2) / (high / 2 - low / 2) * CELLS)
        inside = df.join(F.broadcast(table), (F.col(group) == F.col("_group")) & v.between(low, high))
        counts = inside.groupBy("_group", "_low", F.least(cell, F.lit(CELLS - 1)).alias("cell")).agg(
            F.count(F.lit(1)).alias("n"), F.min(v).alias("first"), F.max(v).alias("last")
        )
        cells = defaultdict(list)
        for row in sorted(counts.collect()):
            cells[row["_group"], row["_low"]].append(row)
        for key, (start, end, rank) in ranges.items():
            if start < end:
                for row in cells[key[0], start]:
                    if rank < row.n:
                        ranges[key] = (row["first"], row["last"], rank)
                        break
                    rank -= row.n
    out = defaultdict(dict)
    for (g, name), at in places.items():
        low, high = (ranges[g, rank][0] for rank in (math.floor(at), math.ceil(at)))
        out[g][name] = low + (at - math.floor(at)) * (high - low)
    return out
