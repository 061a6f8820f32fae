"""Removal of repeated passages, exact to the byte, with suffix arrays over the places in doubt.

Every window of ``length`` bytes is owned by the ``CORE`` bytes in it whose hash is smallest, so equal
windows have equal owners, wherever they lie. The windows one owner holds in a row form a block of
text. Comparing blocks instead of windows divides the rows that move by about 35:

1. An owner that occurs once in the corpus holds no repeated window.
2. A block equal to an earlier one is repeated as a whole.
3. What is left are owners with several different blocks, as at the ends of shared passages and
   around edits. One of each of these blocks goes into a suffix array (``suffixes``), where a stretch on
   which no blocks of the owner part is one symbol. Starts that follow each other there and agree on
   ``length`` bytes are repeats, and all but the first go.

Owners with very many different blocks would make one suffix array too large. Their windows are
counted one by one instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm import textblocks
from quarry.llm.suffixes import suffix_order
from quarry.session import pin

CORE = 33
BATCH_BYTES = 1 << 18
CROWDED = 2000
_FILL = 255  # no byte of UTF-8
_BASE = 0x5851F42D4C957F2D
_LAST_ID = (1 << 63) - 1
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, textblocks.SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


class _Hashes:
    """Hashes of any stretch of a text from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _power(len(data) + 1)
        value = textblocks.mix(np.arange(1, 257, dtype=np.uint64))[data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * up[:-1], dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return textblocks.mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _owners(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _blocks(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                data, offsets = textblocks.utf8(part.column("text"))
                if len(data) < length:
                    continue
                hashes = _Hashes(data)
                at = np.arange(len(data) - CORE + 1)
                bits = max(24, len(data).bit_length())
                mask = np.uint64((1 << bits) - 1)
                owner = _owners((hashes.of(at, at + CORE) & ~mask) | at.astype(np.uint64), length - CORE + 1) & mask
                row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                inside = np.flatnonzero(row[: len(owner)] == row[length - 1 :])
                if not len(inside):
                    continue
                owner, row = owner[inside].astype(np.int64), row[inside]
                new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (row[1:] != row[:-1])]))
                low, high = inside[new], inside[np.append(new[1:], len(inside)) - 1]
                core, row = owner[new], row[new]
                shape = ((core - low) * length + high - core).astype(np.uint64)
                block = textblocks.mix(hashes.of(low, high + length) + shape)
                start = offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(row)),
                        part.column("version").take(pa.array(row)),
                        pa.array(hashes.of(core, core + CORE).view(np.int64)),
                        pa.array(block.view(np.int64)),
                        pa.array((low - start).astype(np.int32)),
                        pa.array((high - start).astype(np.int32)),
                    ],
                    ["id", "version", "core", "block", "low", "high"],
                )

    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut to a bounded amount of text."""
    for batch in batches:
        yield from textblocks.slices(batch, "text")


def _cut(length: int):
    """The text of each block in doubt, from documents with lists of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "version", "core", "low", "crowded", "piece"]
        for batch in _parts(batches):
            out: list[tuple] = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                data, head = text.encode(), (batch.column("id")[row].as_py(), batch.column("version")[row].as_py())
                for b in batch.column("blocks")[row].as_py():
                    out.append((*head, b["core"], b["low"], b["crowded"], data[b["low"] : b["high"] + length]))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def _stretches(outward: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts of an owner part, read from the core outwards (a row each, filled up with ``_FILL``).

    Returns by text and distance whether to cut there, and a number that texts share until they part.
    Cuts end where a text has parted from all others; these distances come last.
    """
    count, width = outward.shape
    order = np.lexsort((np.ascontiguousarray(outward).view(f"S{width}")[:, 0], owner))
    near, far = outward[order[:-1]], outward[order[1:]]
    apart = np.ones((count - 1, width + 1), bool)
    apart[:, :-1] = (near != far) | (far == _FILL)
    common = np.where(owner[order[1:]] == owner[order[:-1]], apart.argmax(axis=1), 0)
    longest = np.zeros(count, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    distance = np.arange(width + 1)
    cuts = np.zeros((owner[-1] + 1, width + 1), bool)
    cuts[owner[order[1:]], common] = True
    cuts[:, 0] = True
    names = np.zeros((count, width + 1), np.int32)
    names[order[1:]] = np.cumsum(common[:, None] < distance, axis=0, dtype=np.int32)
    return cuts[owner] & (distance <= longest[:, None]), names, longest


def repeated_starts(pieces: list[bytes], cores: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start in an earlier piece of the same owner: (piece, offset).

    Pieces are in order of owner (the hash of its core), then of the corpus. Equal windows hold the
    core at the same place, so pieces are laid out around it. A stretch on which no two of them part
    is one symbol of the suffix array, and what a piece shares with no other is left out.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(pieces) < 2:
        return none
    data, offsets = textblocks.utf8(pa.array(pieces, pa.binary()))
    sizes, at, ahead = np.diff(offsets), np.arange(len(data) - CORE + 1), length - CORE
    row = np.repeat(np.arange(len(pieces)), sizes)
    found = np.flatnonzero(_Hashes(data).of(at, at + CORE).view(np.int64) == cores[row[: len(at)]])
    shift = ahead - (found[np.searchsorted(found, offsets[:-1])] - offsets[:-1])
    laid = np.full((len(pieces), ahead + length), _FILL, np.uint8)
    laid[row, np.arange(len(data)) + (shift - offsets[:-1])[row]] = data
    owner = np.cumsum(np.concatenate([[False], cores[1:] != cores[:-1]]))

    before, names_before, reach_before = _stretches(laid[:, :ahead][:, ::-1], owner)
    after, names_after, reach_after = _stretches(laid[:, ahead:], owner)
    cut = np.concatenate([before[:, :0:-1], after], axis=1) & (reach_before + reach_after >= length)[:, None]
    names = np.concatenate([names_before[:, :0:-1], names_after], axis=1)
    piece, start = np.nonzero(cut)
    if not len(piece):
        return none
    ends = np.append(piece[1:] != piece[:-1], True)
    stop = np.append(start[1:], 0)
    outer = np.where(start < ahead, start, stop)  # the end away from the core
    symbol = np.where(ends, 1, names[piece, outer].astype(np.int64) * names.shape[1] + outer + 2)

    order = np.array(suffix_order([*symbol.tolist(), 0]))[1:]
    order = order[(start[order] <= ahead) & ~ends[order]]
    left, right = order[:-1], order[1:]
    reach = np.zeros(len(order), np.int64)  # up to where each agrees with the one before it in the array
    live, step = np.arange(len(left)), 0
    while len(live):
        a, b = left[live] + step, right[live] + step
        same = (symbol[a] == symbol[b]) & ~ends[a]
        live = live[same]
        reach[live + 1] = stop[a[same]]
        step += 1
    piece, start, stop = piece[order], start[order], stop[order]
    found_pieces, found_starts = [], []
    for window in range(ahead + 1):
        held = np.flatnonzero((start <= window) & (window < stop))
        own, new = piece[held], reach[held] < window + length
        first = np.minimum.reduceat(own, np.flatnonzero(new))[np.cumsum(new) - 1]
        later = own[own != first]
        found_pieces.append(later)
        found_starts.append(window - shift[later])
    piece, offset = np.concatenate(found_pieces), np.concatenate(found_starts)
    by_place = np.lexsort((offset, piece))
    return piece[by_place], offset[by_place]


def _sort(length: int):
    """Suffix arrays over batches of whole owners; rows arrive in order of owner."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(dict.fromkeys(rows), key=lambda r: r[:4])  # a repeated row is no repeat of itself
        piece, offset = repeated_starts([r[4] for r in rows], np.array([r[0] for r in rows]), length)
        new = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)])) if len(piece) else piece
        last = np.append(new[1:], len(piece)) - 1 if len(piece) else piece
        own = piece[new]
        low = np.array([rows[i][3] for i in own], np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][1] for i in own], pa.int64()),
                pa.array([rows[i][2] for i in own], pa.int32()),
                pa.array(low + offset[new], pa.int64()),
                pa.array(low + offset[last] + length, pa.int64()),
            ],
            ["id", "version", "start", "stop"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("core", "id", "version", "low", "piece")), strict=True):
                if size > BATCH_BYTES and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield solve(rows)

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textblocks.utf8(batch.column("piece"))
            hashes = _Hashes(data)
            count = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(batch.num_rows), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[row] + within
            low = batch.column("low").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row)),
                    batch.column("version").take(pa.array(row)),
                    pa.array((low + within).astype(np.int64)),
                    pa.array(hashes.of(at, at + length).view(np.int64)),
                ],
                ["id", "version", "start", "window"],
            )

    return run


def _whole(data: bytes, start: int, stop: int) -> tuple[int, int]:
    """The span widened to the borders of UTF-8 characters."""
    while 0 < start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def _remove(characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, out, at, runs = (text or "").encode(), [], 0, 0
                stop = -1
                for span in sorted((s["start"], s["stop"]) for s in found or ()):
                    if characters:
                        span = _whole(data, *span)
                    if span[0] > stop:
                        runs += 1
                        out.append(data[at : span[0]])
                    stop = max(stop, span[1])
                    at = stop
                out.append(data[at:])
                rest = b"".join(out)
                sizes.append(len(data))
                removed.append(len(data) - len(rest))
                spans.append(runs)
                kept.append(rest)
            counts = (pa.array(x, pa.int64()) for x in (sizes, removed, spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(kept, pa.binary()), batch.column("carried")],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "carried"],
            )

    return run


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    carry: Column | str | None = None,
    characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one; overlaps
    count, and strings are judged on the input. Returns one row per input row: ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes; a cut can split a
    character). Null and empty texts have no bytes. Rows without an id come last. Rows that repeat
    an id with another text are documents of their own; exact repeats of a row count once and
    get the same result. ``length`` has to exceed ``CORE``. Blocks are told apart by 64-bit hashes.
    ``carry`` comes along as ``carried`` (null by default), which saves joining the texts again.
    With ``characters``, what a cut leaves of a character is removed too, so ``kept`` is valid UTF-8.
    """
    carried = F.lit(None).cast("boolean") if carry is None else F.col(carry) if isinstance(carry, str) else carry
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        carried.alias("carried"),
    )
    once = source.groupBy("id").count().where("count > 1").isEmpty()
    source = source.select("id", (F.lit(0) if once else F.hash("text")).alias("version"), "text", "carried")
    texts = source.where(F.octet_length("text") >= length).drop("carried")
    blocks = texts.mapInArrow(
        textblocks.lean(_blocks(length)), "id long, version int, core long, block long, low int, high int"
    )
    place = F.struct("id", "version", "low")
    owners = blocks.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    shared = pin(blocks.join(owners, "core"), free_disk=True)
    kinds = pin(shared.groupBy("core", "block").agg(F.min(place).alias("first"), F.min_by("high", place).alias("high")), free_disk=True)
    whole = (
        shared.join(kinds.drop("high"), ["core", "block"])
        .where(place != F.col("first"))
        .select("id", "version", F.col("low").cast("long").alias("start"), (F.col("high") + length).cast("long").alias("stop"))
    )
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    mixed = mixed.select("core", (F.col("n") > CROWDED).alias("crowded"))
    wanted = (
        kinds.join(mixed, "core")
        .select("first.id", "first.version", F.struct("core", "first.low", "high", "crowded").alias("b"))
        .groupBy("id", "version")
        .agg(F.collect_list("b").alias("blocks"))
    )
    # The same shuffle of the texts serves here and at the end.
    pieces = source.join(wanted, ["id", "version"]).mapInArrow(
        textblocks.lean(_cut(length)), "id long, version int, core long, low int, crowded boolean, piece binary"
    )
    spans = "id long, version int, start long, stop long"
    sorted_ = pieces.where("not crowded").repartition("core").sortWithinPartitions("core").mapInArrow(textblocks.lean(_sort(length)), spans)
    windows = pieces.where("crowded").mapInArrow(textblocks.lean(_windows(length)), "id long, version int, start long, window long")
    at = F.struct("id", "version", "start")
    firsts = windows.groupBy("window").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = (
        windows.join(firsts, "window").where(at != F.col("first"))
        .select("id", "version", "start", (F.col("start") + length).alias("stop"))
    )
    found = whole.union(sorted_).union(counted).groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    doc_id = F.nullif("id", F.lit(_LAST_ID)).alias("doc_id")
    result = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return source.join(found, ["id", "version"], "left").select(doc_id, "text", "spans", "carried").mapInArrow(
        textblocks.lean(_remove(characters)), result.add(source.schema["carried"])
    )
