"""Thin, composable relational operators.

Each takes and returns a DataFrame so jobs can chain them with ``df.transform``. They are
declarative: Catalyst sees one plan and pushes filters and column pruning to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Iterable[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


# -- projections and filters -------------------------------------------------------------

def derive_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are evaluated once per row, even under later filters.

    Catalyst pushes a filter on a derived column below the projection that computes it,
    re-evaluating the expression in the filter and again in the projection. Emitting the
    columns through a one-element generator keeps filters above it; unused input columns
    are still pruned.
    """
    named = [e.alias(k) for k, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*named))))


def tidy_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    strip_spaces: bool = False,
) -> DataFrame:
    """Drop and rename columns; optionally remove spaces from every column name."""
    out = df.drop(*drop) if drop else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if strip_spaces:
        out = out.withColumnsRenamed({c: c.replace(" ", "") for c in out.columns if " " in c})
    return out


def filter_rows(df: DataFrame, *predicates: ColumnLike) -> DataFrame:
    """Keep rows meeting every predicate; SQL strings are allowed."""
    out = df
    for p in predicates:
        out = out.where(F.expr(p) if isinstance(p, str) else p)
    return out


def expand_ranges(df: DataFrame, upper: str, name: str = "value") -> DataFrame:
    """For each row, the integers 1 .. upper-1; an empty range gives no rows.

    ``sequence(1, 0)`` would count down, so rows with ``upper < 2`` are dropped first.
    """
    return (
        df.where(F.col(upper) >= 2)
        .select(F.explode(F.sequence(F.lit(1), F.col(upper) - 1)).alias(name))
    )


# -- joins ------------------------------------------------------------------------------

def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], prefix: str = "right_") -> DataFrame:
    """Equi-join by column name, keeping one copy of the key columns.

    Unmatched and null keys drop out; duplicate keys multiply. Any other column present
    on both sides is renamed on the right with ``prefix``. The strategy (sort-merge,
    shuffled hash, or broadcast within the configured threshold) is Catalyst's choice,
    and adaptive execution splits skewed keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    clash = [c for c in right.columns if c in left.columns and c not in keys]
    if clash:
        right = right.withColumnsRenamed({c: prefix + c for c in clash})
    return left.join(right, on=keys, how="inner")


# -- aggregation ------------------------------------------------------------------------

def row_count(df: DataFrame) -> DataFrame:
    """One row: n = number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def global_stats(df: DataFrame, col: str) -> DataFrame:
    """Sum, minimum, maximum and mean of one column, in one aggregate."""
    c = F.col(col)
    return df.agg(F.sum(c).alias("sum"), F.min(c).alias("min"), F.max(c).alias("max"), F.avg(c).alias("mean"))


def count_by(df: DataFrame, keys: Sequence[str], col: str | None = None, name: str = "n") -> DataFrame:
    """Rows per group, or with ``col`` the non-null values of ``col`` per group."""
    measure = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(measure.alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "total") -> DataFrame:
    """Per-group sum; Spark combines partial sums map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def collect_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "values") -> DataFrame:
    """All values of each group as a sorted list, duplicates kept.

    One group's list is held in memory by one task, so use it on grouped data whose
    groups are known to be bounded (for example after an aggregation).
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(name))


def distinct_count(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Exact number of distinct non-null values, overall or per group."""
    if by:
        return df.groupBy(*by).agg(F.count_distinct(col).alias(name))
    return df.agg(F.count_distinct(col).alias(name))


def frequent_keys(df: DataFrame, keys: Sequence[str], more_than: int, name: str = "n") -> DataFrame:
    """Groups with strictly more than ``more_than`` rows (``HAVING count(*) > k``)."""
    return count_by(df, keys, name=name).where(F.col(name) > more_than)


def merge_count_maps(df: DataFrame, keys: Sequence[str], map_col: str, name: str | None = None) -> DataFrame:
    """Element-wise sum of sparse count maps per key.

    The maps are exploded and summed as ordinary rows (with map-side partial sums), so a
    hot key is spread over many tasks until the final, already-reduced map is built.
    """
    name = name or map_col
    entries = df.select(*keys, F.explode(map_col).alias("_k", "_v"))
    summed = entries.groupBy(*keys, "_k").agg(F.sum("_v").alias("_v"))
    return summed.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias(name)
    )


# -- windows ----------------------------------------------------------------------------

def share_of_total(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each value divided by its group's total, or by the grand total when ``by`` is empty.

    Group totals are a grouped sum joined back on ``by``; unlike a window, the join lets
    adaptive execution split a very large group over several tasks. The grand total is a
    scalar subquery (one partial sum per task, one value back), never an unpartitioned
    window, which would pull every row into one task.
    """
    if by:
        keys = {c: f"_key{i}" for i, c in enumerate(by)}
        totals = df.groupBy(*[F.col(c).alias(k) for c, k in keys.items()]).agg(F.sum(col).alias("_total"))
        # Null-safe equality keeps rows whose group key is null in their own group.
        cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
        return (
            df.join(totals, cond)
            .withColumn(name, F.col(col).cast("double") / F.col("_total"))
            .select(*df.columns, name)
        )
    grand = df.agg(F.sum(col)).scalar()
    return df.withColumn(name, F.col(col).cast("double") / grand)


# -- ordering ---------------------------------------------------------------------------

def head_rows(df: DataFrame, n: int, order: Sequence[ColumnLike] | None = None) -> DataFrame:
    """First ``n`` rows; with an order this is a top-k, otherwise any ``n`` rows."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with ranks 1..k.

    Runs as a per-partition top-k merged on one task (``TakeOrderedAndProject``), so only
    ``k`` rows per partition move. The rank is numbered on those ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    if rank is None:
        return limited
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def bottom_k(df: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """The ``k`` smallest rows (``takeOrdered``)."""
    return df.orderBy(*by).limit(k)


def cluster_sorted(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str], n: int) -> DataFrame:
    """Secondary sort: rows sharing ``partition_by`` land in one of ``n`` partitions,
    each partition sorted by ``sort_by``."""
    return df.repartition(n, *partition_by).sortWithinPartitions(*sort_by)


# -- sets -------------------------------------------------------------------------------

def union_inputs(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
