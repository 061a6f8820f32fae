"""Chat formatting: one training text per conversation, with the spans that carry loss.

Each turn is written as ``<s>role[INST] text [/INST]</s>``. A control string inside a role or a
text gets a backslash after its first character, one more than it had, so formatting can be
undone exactly and no text can fake a turn.

Texts are assembled by column: lengths of all segments give offsets, offsets give scatter
indices, and headers and contents are copied into one preallocated buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import textblocks

OPEN, MIDDLE, CLOSE = "<s>", "[INST] ", " [/INST]</s>"
_CONTROL = r"(/?s>|/?INST\])"
_ESCAPE = rf"([<\[])(\\*){_CONTROL}"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(r"<s>(.*?)\[INST\] (.*?) \[/INST\]</s>", re.DOTALL)

SCHEMA = "conv_id long, text string, n_turns long, loss_starts array<long>, loss_ends array<long>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns back to back: the buffer, each turn's offset, and each content's start."""
    fixed = [np.frombuffer(s.encode(), np.uint8) for s in (OPEN, MIDDLE, CLOSE)]
    role, role_at = textblocks.utf8(escape(roles))
    body, body_at = textblocks.utf8(escape(texts))
    n = len(texts)
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0::2] = [len(s) for s in fixed]
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(body_at)
    offsets = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1].reshape(n, 5)
    for column, piece in zip((0, 2, 4), fixed, strict=True):
        out[starts[:, column, None] + np.arange(len(piece))] = piece
    for column, data, at in ((1, role, role_at), (3, body, body_at)):
        out[np.arange(len(data)) + np.repeat(starts[:, column] - at[:-1], np.diff(at))] = data
    return out, np.append(starts[:, 0], offsets[-1]), starts[:, 3]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order of conversation and turn; the last conversation waits for its rest."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids = batch.column("conv_id")
        last = int(pc.sum(pc.fill_null(pc.equal(ids, ids[-1]), ids[-1].as_py() is None and False)).as_py() or 0)
        if ids[-1].as_py() is None:
            last = ids.null_count
        if last < batch.num_rows or (held and not held[-1].column("conv_id")[-1].equals(ids[0])):
            if held and not held[-1].column("conv_id")[-1].equals(ids[0]):
                yield _conversations(held)
                held = []
            if last < batch.num_rows:
                yield _conversations([*held, batch.slice(0, batch.num_rows - last)])
                held = []
        held.append(batch.slice(batch.num_rows - last))
    if held:
        yield _conversations(held)


def _conversations(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    turns = pa.Table.from_batches(parts).combine_chunks()
    roles, texts, ids = (pa.concat_arrays(turns.column(c).chunks) for c in ("role", "text", "conv_id"))
    buffer, at, content = assemble(roles, texts)
    keys = ids.fill_null(0).to_numpy() * 2 + ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    bounds = np.append(first, len(ids))
    out = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(at[bounds].astype(np.int64)), pa.py_buffer(buffer)]
    )
    graded = pc.fill_null(pc.equal(roles, "assistant"), False).to_numpy(zero_copy_only=False)
    base = np.repeat(at[first], np.diff(bounds))
    start = (content - base)[graded]
    end = (at[1:] - len(CLOSE.encode()) - base)[graded]
    ends = pa.array(np.concatenate([[0], np.cumsum(np.add.reduceat(graded.astype(np.int32), first))]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(first)),
            out.cast(pa.large_string()).cast(pa.string()),
            pa.array(np.diff(bounds), pa.int64()),
            pa.ListArray.from_arrays(ends, pa.array(start, pa.int64())),
            pa.ListArray.from_arrays(ends, pa.array(end, pa.int64())),
        ],
        ["conv_id", "text", "n_turns", "loss_starts", "loss_ends"],
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` into one row per conversation.

    Returns ``conv_id, text, n_turns`` and the UTF-8 byte spans ``loss_starts, loss_ends`` of the
    assistant's texts. Turns follow ``turn``, ties ``role`` then ``text``; a null turn comes first,
    a null role or text is empty, rows without ``conv_id`` form one conversation. An empty
    table gives no rows; other columns are ignored. A conversation is one text and so must
    fit a task; conversations are spread over tasks by id.
    """
    order = ["conv_id", "turn", "role", "text"]
    return (
        turns.select(
            F.col("conv_id").cast("long"), F.col("turn"), F.col("role").cast("string"), F.col("text").cast("string")
        )
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text")
        .mapInArrow(_format, SCHEMA)
    )


def read_back(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]
