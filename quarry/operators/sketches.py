"""Approximate aggregates with stated error bounds.

``frequent_items`` uses Spark's ``approx_top_k`` aggregate, a mergeable frequent-items
sketch (the Misra-Gries family, as in Apache DataSketches): each task keeps a map of at
most ``tracked`` counters, the maps are merged, and each reported count is the sketch's
upper bound, so ``c <= n <= c + (3.5 / map size) * total`` for the exact count ``c``. The
map size is at least ``tracked``, and ``tracked`` is chosen from the requested error, so
``n`` exceeds ``c`` by at most ``error * total``. One pass, bounded memory per task, all in
the JVM; only the merged sketch's candidates come out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BOUND_FACTOR = 3.5  # worst-case error of the sketch is 3.5 / (map size) of the total


def frequent_items(df: DataFrame, column: str, error: float) -> DataFrame:
    """Candidate heavy hitters of a string column with overestimated counts ``n``.

    Every value whose exact count exceeds ``error`` x (number of non-null values) is
    present; reported counts exceed exact ones by at most that much.
    """
    # The map size is a power of two no smaller than ``tracked``; doubling the minimum
    # keeps the bound whichever way the size is rounded.
    tracked = 2 * math.ceil(_BOUND_FACTOR / error)
    sketch = df.agg(F.expr(f"approx_top_k(`{column}`, {tracked}, {tracked})").alias("_top"))
    return sketch.select(F.inline("_top")).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("n")
    )
