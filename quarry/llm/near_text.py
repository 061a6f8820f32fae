"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct word shingles. Two permutations generate the whole
signature: the first scatters shingles over a circle of ``UNIVERSE`` places, the second ranks
the places, and coordinate ``k`` is the smallest rank found ``k`` places after any shingle. One
shingle's contributions to all coordinates therefore lie side by side in memory, and a
signature is a running minimum over contiguous rows.

Coordinates are cut into bands; documents that agree on a band share a bucket. Buckets only
propose pairs: a link exists when the full shingle sets reach the threshold.

Buckets can hold a large part of all documents, so pairs within one are never all listed. First a few
members of each bucket are compared with all others, which connects most groups of copies. Buckets
that still span several components are then compared in full, in cells of bounded size that count
common shingles by matrix products and return only enough links to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import textblocks
from quarry.llm.cells import groups, labels, pair_cells
from quarry.llm.graph import connected_components
from quarry.session import pin

UNIVERSE = 1 << 20
SEED = 20240229
BANDS = 24
ROWS = 5
PIVOTS = 4
CELL_BLOCK = 512

_WORD = textblocks.byte_table(outside=b" \t\n\v\f\r")
_windows: dict[int, np.ndarray] = {}


def _ranks(coordinates: int) -> np.ndarray:
    """Row ``p`` holds the ranks of places ``p, p + 1, ...``: a view, not a copy."""
    if coordinates not in _windows:
        ranks = np.random.default_rng(SEED).permutation(UNIVERSE).astype(np.int32)
        circle = np.concatenate([ranks, ranks[:coordinates]])
        _windows[coordinates] = np.lib.stride_tricks.sliding_window_view(circle, coordinates)[:UNIVERSE]
    return _windows[coordinates]


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a non-empty array of 64-bit shingles."""
    ranks = _ranks(coordinates)
    places = (textblocks.mix(shingles ^ np.uint64(SEED)) >> np.uint64(44)).astype(np.int64)
    low = np.full(coordinates, UNIVERSE, np.int32)
    for at in range(0, len(places), 4096):
        np.minimum(low, ranks[places[at : at + 4096]].min(axis=0), out=low)
    return low


def shingle_sets(batch: pa.RecordBatch, text: str, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every text of a batch."""
    done = 0
    for part in textblocks.slices(batch, text):
        data, offsets = textblocks.utf8(part.column(text))
        data = textblocks.ascii_lower(data)
        starts, ends, row = textblocks.words(data, offsets, _WORD)
        hashes = textblocks.hash_runs(data, starts, ends)
        bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
        for i in range(part.num_rows):
            own = hashes[bounds[i] : bounds[i + 1]]
            yield done + i, np.unique(textblocks.roll(own, min(size, len(own)))) if len(own) else own
        done += part.num_rows


def _sketch(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = textblocks.mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows)
        for batch in batches:
            counts, digests, keys = [], [], []
            for _, own in shingle_sets(batch, "text", size):
                counts.append(len(own))
                if len(own):
                    twice = textblocks.mix(own * np.uint64(3))
                    digests.append(own.sum(dtype=np.uint64).tobytes() + twice.sum(dtype=np.uint64).tobytes())
                    low = signature(own, bands * rows).reshape(bands, rows).astype(np.uint64)
                    keys.append(textblocks.mix(((low + np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64)))
                else:
                    digests.append(None)
            lengths = np.array([bands if n else 0 for n in counts])
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(flat)),
                ],
                ["id", "n_shingles", "digest", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                own = [s.view(np.int64) for _, s in shingle_sets(part, "text", size)]
                ends = pa.array(np.cumsum([0, *map(len, own)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(own)))],
                    ["id", "shingles"],
                )

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 2,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` of Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (it is that id). Words are
    runs without ASCII white space, A-Z lower-cased. A text with fewer words than a shingle is
    one shingle; a null or blank text has none and links with nothing. Rows that repeat an id
    count as one document with several texts; a row without an id links with nothing and is
    kept. With the default 24 bands of 5, a pair right at 80 % escapes all buckets once in
    about 14,000 times, one at 90 % practically never.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = pin(
        source.mapInArrow(
            textblocks.lean(_sketch(shingle_words, bands, rows)), "id long, n_shingles long, digest binary, bands array<long>"
        )
    )
    usable = sketches.where("id is not null and digest is not null")
    # Equal sets need no comparison: one document stands for each.
    equal = usable.groupBy("digest", "n_shingles").agg(
        F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"), F.count(F.lit(1)).alias("n")
    )
    copies = (
        usable.join(equal.where("n > 1").select("digest", "first"), "digest")
        .where(F.col("id") != F.col("first"))
        .select(F.col("first").alias("a"), F.col("id").alias("b"))
    )
    slots = equal.select(F.col("first").alias("id"), F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "key"))
    slots = slots.select("id", "size", F.xxhash64("band", "key").alias("key"))
    shared = slots.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = pin(slots.join(shared, "key"))
    sets = pin(
        source.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(
            textblocks.lean(_sets(shingle_words)), "id long, shingles array<long>"
        )
    )
    links = pin(copies.union(_link_buckets(members, sets, percent)))
    found = connected_components(links)
    component = F.coalesce("component_id", "id")
    return (
        sketches.select("id", "n_shingles")
        .join(found, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def _link_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that connect all bucket members which the full set of links connects."""
    order = Window.partitionBy("key").orderBy("id")
    pivots = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS)
    pivots = pin(pivots.select("key", F.col("id").alias("pivot"), F.col("size").alias("pivot_size")))
    small, large = F.least("size", "pivot_size"), F.greatest("size", "pivot_size")
    pairs = (
        members.join(pivots, "key")
        .where((F.col("id") != F.col("pivot")) & (small * 100 >= large * percent))
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        .distinct()
    )
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    links = pin(both.where(common * 100 >= union * percent).select("a", "b"))

    # What was a pivot has met its whole bucket; the rest matters while it spans components.
    rest = members.join(pivots.select("key", F.col("pivot").alias("id")), ["key", "id"], "left_anti")
    rest = rest.join(connected_components(links), "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    open_keys = (
        rest.groupBy("key")
        .agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        .where("low != high")
        .select("key")
    )
    waiting = pin(rest.join(open_keys, "key").select("key", "id"))
    cells = pair_cells(waiting.join(sets, "id"), CELL_BLOCK)
    return links.union(cells.mapInArrow(textblocks.lean(_compare(percent)), "a long, b long"))


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["key", "left", "right"]):
            if group.num_rows < 2:
                continue
            ids = pa.concat_arrays(group.column("id").chunks).to_numpy()
            own = pa.concat_arrays(group.column("shingles").chunks)
            sizes = np.diff(own.offsets.to_numpy())
            row = np.repeat(np.arange(len(ids)), sizes)
            _, column, times = np.unique(own.flatten().to_numpy(), return_inverse=True, return_counts=True)
            shared = times > 1  # others cannot be common
            place = np.cumsum(shared) - 1
            keep = shared[column]
            row, column = row[keep], place[column[keep]]
            by_column = np.argsort(column, kind="stable")
            row, column = row[by_column], column[by_column]
            common = np.zeros((len(ids), len(ids)), np.float32)
            for at in range(0, int(shared.sum()), 4096):
                a, b = np.searchsorted(column, [at, at + 4096])
                part = np.zeros((len(ids), 4096), np.float32)
                part[row[a:b], column[a:b] - at] = 1
                common += part @ part.T
            links = common * 100 >= percent * (sizes[:, None] + sizes[None, :] - common)
            found = labels(links)
            linked = found != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[found[linked]])], ["a", "b"])

    return run
