"""Mixing sources to target weights by hierarchical budgets.

Weights belong to the branches of a tree, such as domain, language, source. A token budget is
divided from the root down. A branch that has less text than its share gives what it lacks to its
siblings by their weights; only what the siblings cannot hold either goes to the branches of the
ancestor. Each leaf then takes as many whole passes (epochs) over its documents as its budget
holds, and the start of one more, in an order seeded anew for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE_BITS = 10
MAX_LEAVES = 1_000_000


def share_out(amount: float, weights: Sequence[float], room: Sequence[float]) -> list[float]:
    """Divide ``amount`` by weight; what does not fit one part goes to those with room left."""
    given = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    while open_ and amount > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if amount * weights[i] / total >= room[i]]
        if not full:
            for i in open_:
                given[i] = amount * weights[i] / total
            break
        for i in full:
            given[i] = room[i]
        amount -= sum(room[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return given


def leaf_budgets(
    sizes: Mapping[tuple, float], weights: Mapping[tuple, float], total: float, epochs: int
) -> dict[tuple, float]:
    """Tokens for each leaf. ``weights`` has branch paths of any length; others weigh 1."""
    children: dict[tuple, list[tuple]] = {}
    room: dict[tuple, float] = {}
    for leaf, size in sizes.items():
        if any(weights.get(leaf[:depth]) == 0 for depth in range(1, len(leaf) + 1)):
            size = 0.0  # what a branch without weight holds is no room for its parents' budgets
        for depth in range(len(leaf) + 1):
            path = leaf[:depth]
            if depth and path not in room:
                children.setdefault(path[:-1], []).append(path)
            room[path] = room.get(path, 0.0) + size * epochs
    budget = {(): min(total, room.get((), 0.0))}
    for path in sorted(children, key=len):
        below = sorted(children[path])
        parts = share_out(budget[path], [weights.get(p, 1.0) for p in below], [room[p] for p in below])
        budget.update(zip(below, parts, strict=True))
    return {leaf: budget[leaf] for leaf in sizes}


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple, float],
    share: float = 0.5,
    epochs: int = 4,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Choose documents so that the branches of a tree have their weights in tokens.

    ``levels`` are the tree's columns from the root down, ``share`` the tokens wanted as a part of
    all tokens (words between spaces), ``epochs`` how often a document may be used. Returns the
    columns of ``docs`` and ``epoch`` (from 0; a column of that name is replaced). A null level is a
    branch of its own, named "". A text that is null or empty has no tokens and follows its place
    in the order. Documents are not cut: a leaf's last one is taken if its middle is in the budget.
    Rows that repeat an id are taken or left together.

    Only sums per leaf reach the driver (at most ``MAX_LEAVES``, else an error). The place where a
    leaf's budget ends is found from sums per slice of its order and then within one slice,
    so a leaf with a third of all rows needs no task of its own, and texts are never shuffled.
    """
    spark = docs.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.drop("epoch")
    tagged = kept.withColumns(
        {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels, strict=True)}
        | {"_key": F.coalesce(F.xxhash64(id_col), F.lit(0))}
    )
    sized = tagged.select(*names, "_key", F.when(text == "", 0).otherwise(F.size(F.split(text, " "))).alias("_tokens"))
    leaves = sized.groupBy(*names).agg(F.sum("_tokens").alias("size")).limit(MAX_LEAVES + 1).collect()
    if len(leaves) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves; use coarser levels")
    sizes = {tuple(r[n] for n in names): float(r["size"]) for r in leaves}
    budgets = leaf_budgets(sizes, weights, share * sum(sizes.values()), epochs)
    plan = []
    for leaf, budget in budgets.items():
        whole = min(int(budget // sizes[leaf]), epochs) if sizes[leaf] else 0
        plan.append((*leaf, whole, budget - whole * sizes[leaf]))
    schema = ", ".join(f"{n} string" for n in names) + ", _whole int, _rest double"
    planned = spark.createDataFrame(plan, schema)

    def order(epoch: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "_key"), 1)

    keyed = sized.join(planned, names).where("_rest >= 1").withColumn("_order", order(F.col("_whole")))
    keyed = keyed.withColumn("_slice", F.shiftright("_order", 63 - _SLICE_BITS))
    slices = keyed.groupBy(*names, "_slice").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    running = Window.partitionBy(*names).orderBy("_slice")  # at most 2 ** _SLICE_BITS rows a leaf
    ends = slices.withColumn("_upto", F.sum("_sum").over(running)).where("_upto >= _rest and _upto - _sum < _rest")
    ends = ends.select(*names, "_slice", (F.col("_rest") - F.col("_upto") + F.col("_sum")).alias("_left"))
    within = Window.partitionBy(*names, "_slice").orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        keyed.drop("_rest").join(ends, [*names, "_slice"])
        .withColumn("_upto", F.sum("_tokens").over(within))
        .groupBy(*names, "_slice")
        .agg(F.max(F.when(F.expr("_upto - _tokens / 2 <= _left"), F.col("_order"))).alias("_last"))
        .select(*names, F.coalesce("_last", F.shiftleft("_slice", 63 - _SLICE_BITS) - 1).alias("_last"))
    )
    limits = planned.join(cut, names, "left").select(*names, "_whole", F.coalesce("_last", F.lit(-1)).alias("_last"))
    return (
        tagged.join(limits, names)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole"))))
        .where((F.col("epoch") < F.col("_whole")) | (order(F.col("epoch")) <= F.col("_last")))
        .select(*kept.columns, "epoch")
    )
