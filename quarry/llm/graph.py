"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that stands in ``edges(a, b)``.

    Returns ``id, component_id``, without the ids that are their component's smallest; join
    it from the left and fall back to the id itself. Works by alternating stars: every id is
    linked to the smallest id around it until all links point at the component's smallest
    id. Each turn moves only pairs of ids, counts minima before the shuffle, and is written
    to the checkpoint folder, so neither the plan nor one hub's links grow without bound.
    """
    links = pin(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    state = _summary(links)
    while state[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (
            both.join(near, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        links = pin(
            larger.join(least, "u")
            .where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
        before, state = state, _summary(links)
        if state == before:
            break
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id"))


def _summary(links: DataFrame) -> tuple:
    """Size and content digest of a link set; equal only if nothing changed."""
    digest = F.xxhash64("u", "v")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftright(digest, 20))).first())
