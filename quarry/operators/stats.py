"""Column profiles: count, mean, sample deviation, extremes and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import selected_quantiles


def describe_columns(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] | None = None
) -> DataFrame:
    """One row per column: non-null count, mean, sample standard deviation (null below two
    values), minimum, optional exact quantiles, and maximum, all as doubles.

    Columns are unpivoted to ``(column, value)`` rows, so one grouped aggregate computes the moments of
    every column. Quantiles are then selected by counting (:func:`selected_quantiles`), which reads the rows
    a few times more but neither sorts nor stores them; they leave NaN out.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    long = df.select(F.inline(values))
    number = F.when(~F.isnan("value"), F.col("value"))
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *([F.count(number).alias("_n"), F.min(number).alias("_min"), F.max(number).alias("_max")] if quantiles else []),
    )
    spark = df.sparkSession
    if quantiles:
        found = moments.collect()  # one row per column
        moments = spark.createDataFrame(found, moments.schema)
        spans = {r["column"]: (r["_n"], r["_min"], r["_max"]) for r in found}
        picked = selected_quantiles(long.where(number.isNotNull()), "column", "value", quantiles, spans)
        rows = [(c, *(picked[c][name] for name in quantiles)) for c in picked]
        points = spark.createDataFrame(rows, ", ".join(["column string", *(f"`{name}` double" for name in quantiles)]))
        moments = moments.join(points, "column", "left")
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    return names.join(moments, "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(~F.isnan("std"), F.col("std")).alias("std"),
        "min",
        *(quantiles or ()),
        "max",
    )
