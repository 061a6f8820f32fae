"""Near-duplicate and nearest vectors.

``near_vectors`` describes a vector by the set of its nearest reference points. Vectors that have two
of these points in common, in whatever order, meet in the inverted list of that pair and are compared
there.

``nearest`` projects vectors on random lines and keeps each line's values sorted. Around a query, a
window on every line grows step by step; vectors inside the windows of enough lines are verified. Vectors
of like length are searched together, and short ones left out where they cannot be among the nearest.

Both work on blocks of at most a fixed number of vectors, so no list, however common its points,
has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.cells import groups, labels, pair_cells
from quarry.llm.graph import connected_components
from quarry.operators.relational import derive_once
from quarry.session import pin

PIVOTS = 256
NEAREST_PIVOTS = 8
APART = 0.6
LIST_BLOCK = 1024

LINES = 64
COLLISIONS = 0.6
CANDIDATES = 0.3
QUERY_BLOCK = 1024
POINT_BLOCK = 16384
#: Vectors are searched together if the shortest has this share of the longest one's length, or if they are few.
LIKE_LENGTH = 0.75
FEW = 256
_SEED = 7


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` of the rows whose vector is not null or zero and has finite components only."""
    v = F.col("v")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per vector, shorter ones filled with zeros."""
    ends = column.offsets.to_numpy()
    sizes, data = np.diff(ends), column.values.to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(ends[:-1] - ends[0], sizes)] = data[ends[0] : ends[-1]]
    return out


def _apart(candidates: list[np.ndarray]) -> np.ndarray:
    points = np.zeros((0, max(map(len, candidates))))
    for v in candidates:
        v = np.pad(v / np.linalg.norm(v), (0, points.shape[1] - len(v)))
        if len(points) < PIVOTS and (points @ v < APART).all():
            points = np.vstack([points, v])
    return points


def _post(points: np.ndarray, nearest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("v"))
            width = min(x.shape[1], points.shape[1])
            p = min(nearest, len(points))
            near = np.argpartition(-(x[:, :width] @ points[:, :width].T), p - 1, axis=1)[:, :p]
            near = np.sort(near, axis=1)
            i, j = np.triu_indices(p, 1) if p > 1 else (np.zeros(1, int), np.zeros(1, int))
            keys = near[:, i].astype(np.int64) * len(points) + near[:, j]
            size = np.diff(batch.column("v").offsets.to_numpy()).astype(np.int64)
            keys += (size * len(points) ** 2)[:, None]
            row = np.repeat(np.arange(len(x)), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), *(batch.column(c).take(pa.array(row)) for c in ("id", "n", "v")),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1) * p, pa.int32()), pa.array(near[row].ravel().astype(np.int32)))],
                ["key", "id", "n", "v", "near"],
            )

    return run


def _compare(cosine: float, points: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["key", "left", "right"]):
            if group.num_rows < 2:
                continue
            columns = {c: pa.concat_arrays(group.column(c).chunks) for c in ("key", "id", "n", "block", "left", "right", "v", "near")}
            ids, n, block = (columns[c].to_numpy() for c in ("id", "n", "block"))
            x = _matrix(columns["v"])
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            links = x @ x.T >= cosine
            np.fill_diagonal(links, False)
            across = columns["left"][0].as_py() != columns["right"][0].as_py()
            if across:  # pairs within a block are compared in the block's own cell
                links &= block[:, None] != block[None, :]
            a, b = np.nonzero(np.triu(links))
            if not len(a):
                continue
            # A pair that meets in several lists counts in that of its two lowest common points.
            near = columns["near"].values.to_numpy().reshape(len(ids), -1)
            high = columns["key"][0].as_py() % points
            count = np.zeros(len(ids), np.int64)
            for at in range(0, len(a), 1 << 17):
                i, j = a[at : at + (1 << 17)], b[at : at + (1 << 17)]
                common = (near[i][:, :, None] == near[j][:, None, :]).any(axis=2)
                own = (common & (near[i] < high)).sum(axis=1) <= 1
                count += np.bincount(i[own], n[j[own]], len(ids)).astype(np.int64)
                count += np.bincount(j[own], n[i[own]], len(ids)).astype(np.int64)
            linked = links.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(count[linked]), pa.array(ids[labels(links)][linked])], ["id", "links", "other"]
            )

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id, n_links`` (others linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (it is that id). Null or zero vectors, vectors with null or
    non-finite components and rows without an id link with nothing; vectors of different length are
    not compared. Equal vectors are compared once and counted as often as they occur; rows that
    repeat an id count as vectors of their own, and each such row gets their sum.

    At most ``PIVOTS`` reference points are picked from the vectors by a hash of their id and sent to the
    tasks. No two have a cosine of ``APART`` or more: which points inside one dense group are nearest would be
    chance for its members.
    """
    rows = usable(vectors, id_col, vector_col)
    equal = pin(rows.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))
    picked = equal.orderBy(F.xxhash64("id")).limit(4 * PIVOTS).select("v").collect()
    everyone = vectors.select(F.col(id_col).cast("long").alias("vec_id"))
    if not picked:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    points = _apart([np.array(r["v"]) for r in picked])
    posts = equal.mapInArrow(_post(points, NEAREST_PIVOTS), "key long, id long, n long, v array<double>, near array<int>")
    cells = pair_cells(posts, LIST_BLOCK)
    found = pin(cells.mapInArrow(_compare(cosine, len(points)), "id long, links long, other long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = rows.join(equal.withColumnRenamed("id", "first"), "v").select("id", "first", "n")
    edges = found.select(F.col("id").alias("a"), F.col("other").alias("b")).union(members.select("id", "first"))
    own = (
        members.join(links.withColumnRenamed("id", "first"), "first", "left")
        .groupBy("id")
        .agg(F.sum(F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        .join(connected_components(edges), "id", "left")
    )
    component = F.coalesce("component_id", "vec_id")
    return everyone.join(own, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def search_block(points: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, rows of ``points`` that hold most of its ``k`` largest inner products.

    Points are searched in groups of like length, the longest first. A group is left out for queries to which
    even its longest vector could not bring a better product than the ``k`` they have.
    """
    size = np.abs(points).max()
    points = points / size
    queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    lengths = np.linalg.norm(points, axis=1)
    found = [np.zeros(0, np.int64)] * len(queries)
    least = np.full(len(queries), -np.inf)
    falling = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(points):
        longest = lengths[falling[at]]
        alike = np.count_nonzero(lengths >= LIKE_LENGTH * longest)
        group = falling[at : max(alike, at + FEW)]
        at += len(group)
        asked = np.flatnonzero(least <= longest * (1 + 1e-9))
        if not len(asked):
            break
        for q, rows in zip(asked, _collide(points[group], queries[asked], longest, k), strict=True):
            found[q] = np.concatenate([found[q], group[rows]])
            if len(found[q]) >= k:
                least[q] = np.partition((points @ queries[q])[found[q]], -k)[-k]
    return found


def _collide(points: np.ndarray, queries: np.ndarray, longest: float, k: int) -> list[np.ndarray]:
    """For each query, the rows of ``points`` that collide with it on enough lines.

    Vectors get one more component that makes them equally long, ``longest``; the largest inner
    product is then the smallest distance. Windows widen until at least ``CANDIDATES`` of the
    group and ``4 * k`` vectors have collided on ``COLLISIONS`` of the lines.
    """
    n = len(points)
    if n <= FEW or not longest:
        return [np.arange(n)] * len(queries)
    wanted = min(n, max(4 * k, int(CANDIDATES * n)))
    lines = np.random.default_rng(_SEED).standard_normal((points.shape[1] + 1, LINES))
    rest = np.sqrt(np.maximum(1 - np.square(points / longest).sum(axis=1), 0))
    shadow = np.column_stack([points / longest, rest]) @ lines
    order = np.argsort(shadow, axis=0, kind="stable")
    place = np.empty((LINES, n), np.min_scalar_type(n))  # of each vector on each line
    np.put_along_axis(place, order.T, np.arange(n, dtype=place.dtype)[None, :], axis=1)
    shadow = np.take_along_axis(shadow, order, axis=0)
    centre = queries @ lines[:-1]
    enough = int(np.ceil(COLLISIONS * LINES))
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    waiting = np.arange(len(queries))
    half = 1.0
    while len(waiting):
        low, high = (
            np.stack([np.searchsorted(shadow[:, i], centre[waiting, i] + edge, side) for i in range(LINES)], axis=1)
            for edge, side in ((-half, "left"), (half, "right"))
        )
        # Places below a window wrap around to large numbers, so one comparison tests both ends.
        low, width = low.astype(place.dtype), (high - low).astype(place.dtype)
        open_ = []
        for at, q in enumerate(waiting):
            inside = (place - low[at][:, None]) < width[at][:, None]
            hit = inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= enough
            if np.count_nonzero(hit) >= wanted:
                out[q] = np.flatnonzero(hit)
            else:
                open_.append(q)
        waiting = np.array(open_, np.int64)
        half *= 1.2
    return out


def _power_of_two(size: float | np.ndarray) -> np.ndarray:
    return np.ldexp(1.0, np.frexp(size)[1])


def _search(longest: float, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["query_block", "point_block"]):
            asks = pa.concat_arrays(group.column("asks").chunks).to_numpy(zero_copy_only=False)
            ids = pa.concat_arrays(group.column("id").chunks).to_numpy()
            x = _matrix(pa.concat_arrays(group.column("v").chunks))
            points, queries, own, asked = x[~asks], x[asks], ids[~asks], ids[asks]
            if not len(points) or not len(queries):
                continue
            # Whole powers of two keep every digit, so these rank like the vectors themselves, however long they are.
            near, asking = points / _power_of_two(longest), queries / _power_of_two(np.abs(queries).max(axis=1, keepdims=True))
            slack = 1e-12 * np.linalg.norm(asking, axis=1)
            found: list[tuple] = []
            for at, rows in enumerate(search_block(points, queries, k + 1)):
                rows = rows[own[rows] != asked[at]]
                if len(rows) > k:  # a quick product leaves the few for which the exact one decides
                    rough = (near @ asking[at])[rows]
                    rows = rows[rough >= np.partition(rough, -k)[-k] - slack[at]]
                order = (near[rows] * asking[at]).sum(axis=1)
                with np.errstate(over="ignore"):
                    score = (points[rows] * queries[at]).sum(axis=1)
                best = np.lexsort((own[rows], -order))[:k]
                found += [(asked[at], own[rows[i]], score[i], order[i]) for i in best]
            if found:
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)], ["query_id", "vec_id", "score", "near"]
                )

    return run


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, except the query's own id.

    ``queries`` has the same columns as ``vectors``. Returns ``query_id, rank`` (from 1), ``vec_id,
    score`` (the inner product in double precision), ties by smaller id. All candidates are returned
    if there are fewer. Null or zero vectors and vectors with null or non-finite components take no
    part; shorter vectors count as filled with zeros; rows that repeat an id and vector count once.
    """
    points = usable(vectors, id_col, vector_col).distinct()
    asks = usable(queries, id_col, vector_col).distinct()
    sized = derive_once(points, most=F.array_max(F.transform("v", F.abs)))
    norm = F.col("most") * F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + (x / F.col("most")) * (x / F.col("most"))))
    size = sized.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest")).first()
    n_asks = asks.count()
    point_blocks, query_blocks = -(-size["n"] // POINT_BLOCK) or 1, -(-n_asks // QUERY_BLOCK) or 1

    def spread(rows: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return (
            rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
            .select("query_block", "point_block", F.lit(asks).alias("asks"), "id", "v")
        )

    cells = spread(points, "point_block", point_blocks, "query_block", query_blocks, False).union(
        spread(asks, "query_block", query_blocks, "point_block", point_blocks, True)
    )
    found = (
        cells.repartition("query_block", "point_block")
        .sortWithinPartitions("query_block", "point_block")
        .mapInArrow(_search(size["longest"] or 1.0, k), "query_id long, vec_id long, score double, near double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
