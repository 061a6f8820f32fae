"""Hooks for user-supplied Python functions.

These keep the ability to pass a Python callable where a built-in expression cannot say
what is wanted. Values cross to Python in Arrow batches, and a function that takes single
values gets plain Python objects: an integer stays one beside nulls, and a null is ``None``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

#: Groups a task folds at once before it hands on what it has.
FOLDED_GROUPS = 100_000


def map_udf(df: DataFrame, col: str, fn: Callable[[Any], Any], dtype: DataType | str, name: str | None = None) -> DataFrame:
    """Replace (or add, with ``name``) a column with ``fn`` applied to each value."""
    return df.withColumn(name or col, F.udf(fn, dtype, useArrow=True)(F.col(col)))


def filter_udf(df: DataFrame, col: str, fn: Callable[[Any], bool]) -> DataFrame:
    """Keep rows whose value satisfies ``fn``; an error in ``fn`` surfaces when the job runs."""
    return df.where(F.udf(lambda v: bool(fn(v)), BooleanType(), useArrow=True)(F.col(col)))


def checked_filter(df: DataFrame, rule: Callable[[Row], bool], key: str, strict: bool = False) -> DataFrame:
    """Every row with the ``outcome`` of a rule that may fail: ``kept``, ``dropped``, or ``failed`` with its ``error``.

    ``rule`` gets the whole row. An error concerns its own row alone; with ``strict`` the first one stops the
    job, and its message names the row's ``key``. Write the result once and read the parts from there, as the
    rule runs again with each use.
    """

    def check(row: Row) -> tuple[str, str | None]:
        try:
            return "kept" if rule(row) else "dropped", None
        except Exception as error:
            message = str(error) or type(error).__name__
            if strict:
                raise ValueError(f"the rule failed on {key} {row[key]!r}: {message}") from error
            return "failed", message

    checked = F.udf(check, "outcome string, error string", useArrow=True)(F.struct(*df.columns))
    return df.withColumn("_checked", checked).select(*df.columns, "_checked.outcome", "_checked.error")


def table_function(
    df: DataFrame, handler: type, schema: str, partition_by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Rows from a user's table function over ``df``: any number for each input row, from state that it keeps.

    A new ``handler()`` takes each partition: ``eval(row)`` gets its rows in order and yields tuples of
    ``schema``, and so does ``terminate()`` at the end. Rows stream through, so a long partition takes time
    but no memory of its own.
    """
    table = df.asTable()
    table = table.partitionBy(*partition_by) if partition_by else table.withSinglePartition()
    return F.udtf(handler, returnType=schema)(table.orderBy(*order_by) if order_by else table)


def flat_map_udtf(
    df: DataFrame, col: str, fn: Callable[[Any], Sequence[Any]], schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Zero or more output rows per input value: ``fn`` returns a list of tuples matching
    ``schema``; the lists are exploded on the JVM side."""

    def expand(value):
        return [dict(zip(schema.names, row, strict=True)) for row in fn(value)]

    return df.select(*keep, F.inline(F.udf(expand, ArrayType(schema), useArrow=True)(F.col(col))))


def reduce_udaf(
    df: DataFrame, keys: Sequence[str], col: str, fn: Callable[[Any, Any], Any], dtype: str
) -> DataFrame:
    """Fold each group's values with ``fn``, which must be associative and commutative.

    Each task first folds its own rows per key, so a hot key reaches the shuffle as a few
    values per task, and only those are gathered for the final fold.
    """
    schema = ", ".join([f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] + [f"`{col}` {dtype}"])
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def rows(folded: dict) -> pa.RecordBatch:
        columns = zip(*((*key, value) for key, value in folded.items()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types, strict=True)], arrow.names)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded: dict = {}
        for batch in batches:
            for *key, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                group = tuple(key)
                folded[group] = fn(folded[group], value) if group in folded else value
            if len(folded) > FOLDED_GROUPS:
                yield rows(folded)
                folded = {}
        if folded:
            yield rows(folded)

    final = F.udf(lambda parts: reduce(fn, (p["value"] for p in parts)), dtype, useArrow=True)
    parts = F.collect_list(F.struct(F.col(col).alias("value")))  # a list of bare values would lose nulls
    return df.select(*keys, col).mapInArrow(partial, schema).groupBy(*keys).agg(parts.alias(col)).withColumn(col, final(col))


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable, schema: str | StructType) -> DataFrame:
    """Call ``fn(pandas.DataFrame) -> pandas.DataFrame`` once per group.

    One group is held in one task's memory: use it only where groups are known to be
    bounded, or pre-aggregate first.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def map_partitions(df: DataFrame, fn: Callable[[Iterator], Iterator], schema: str | StructType) -> DataFrame:
    """Iterator of pandas batches in, iterator of pandas batches out, per partition."""
    return df.mapInPandas(fn, schema)


def map_partitions_indexed(
    df: DataFrame, fn: Callable[[int, Iterator], Iterator], schema: str | StructType
) -> DataFrame:
    """Like :func:`map_partitions`, with the partition index passed first."""

    def run(batches):
        from pyspark import TaskContext

        yield from fn(TaskContext.get().partitionId(), batches)

    return df.mapInPandas(run, schema)
