"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Encoding composes three machines with a text: the normaliser (white space to ``▁``, one put in
front), the lexicon (a path per piece, and a path through byte pieces for characters that have
none), and a chain of states that remembers the piece before. In the last one a step costs 0 if the
merge order of the vocabulary would leave the two pieces side by side and is impossible (infinite
weight) otherwise. The tropical shortest path is then the one segmentation that merging pairs by
rank would give, so results equal the reference encoder's without simulating merges on texts.

No piece has ``▁`` after another character, so the best path passes through a free state before
every run of ``▁``, and where a letter meets a punctuation mark if no piece joins them. A text's path is
the paths of its words in a row, each found once and kept.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import textblocks

SPACE = "▁"
_UNIT = f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
_LETTER, _MARK = "A-Za-zÀ-ÖØ-öø-ɏ", r"\n\t\r!-@\[-`{-~"
_FINE_UNIT = (
    f"{SPACE}*[{_LETTER}]+(?=[{_MARK}{SPACE}]|\\Z)|{SPACE}*[{_MARK}]+(?=[{_LETTER}{SPACE}]|\\Z)|{_UNIT}"
)
_MIXED = re.compile(f"[{_LETTER}][{_MARK}]|[{_MARK}][{_LETTER}]")
_KEPT_WORDS = 400_000
_KEPT_PAIRS = 1_000_000
_LONGEST_KEPT = 64


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a serialised protocol-buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            size, at = number(at) if key & 7 == 2 else ({5: 4, 1: 8}[key & 7], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


class PieceTransducer:
    """Compiled from the bytes of a byte-pair SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [-1] * 256
        rules: dict[int, int | bytes] = {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                text, kind = piece[1].decode(), piece.get(3, 1)
                out = b""
                if kind == 6:
                    code = int(text[3:5], 16)
                    self.byte_ids[code], out = len(self.bytes_of), bytes([code])
                elif kind in (1, 4):
                    self.ids[text] = len(self.bytes_of)
                    self.rank[text] = -float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0])
                    out = text.replace(SPACE, " ").encode()
                self.bytes_of.append(out)
            elif field == 3:
                rules = dict(_fields(value))
        if rules.get(2) or rules.get(4, 1):
            raise ValueError("models that rewrite characters or drop white space are not supported")
        if -1 in self.byte_ids or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model needs byte pieces, and white space only at the start of a piece")
        self.unit = re.compile(_UNIT if any(map(_MIXED.search, self.ids)) else _FINE_UNIT)
        self.prefix = bool(rules.get(3, 1))
        self.longest = max(map(len, self.ids), default=1)
        self.built: dict[str, list[tuple[float, str, str]] | None] = {}
        self.beside: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def growth(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece: rank, and the first and last part after each.

        None if merging the piece's characters does not lead back to it.
        """
        if piece not in self.built:
            parts, steps = list(piece), []
            while len(parts) > 1:
                rank, at = min((self.rank.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts)))
                if rank == math.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                steps.append((rank, parts[0], parts[-1]))
            self.built[piece] = steps if len(parts) == 1 else None
        return self.built[piece]

    def weight_free(self, left: str, right: str) -> bool:
        """Whether the chain may step from one piece to the next.

        Both are built side by side in order of rank; the step is impossible if a merge across their
        border comes up before both are complete, or after.
        """
        known = self.beside.get((left, right))
        if known is None:
            if len(self.beside) > _KEPT_PAIRS:
                self.beside.clear()
            known = self.beside[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        ours, theirs = self.growth(left), self.growth(right)
        if ours is None or theirs is None:
            return False
        last, first = left[-1], right[0]
        i = j = 0
        while True:
            across = self.rank.get(last + first, math.inf)
            mine = ours[i][0] if i < len(ours) else math.inf
            other = theirs[j][0] if j < len(theirs) else math.inf
            if mine < math.inf and mine <= across and mine <= other:
                last = ours[i][2]
                i += 1
            elif other < across:
                first = theirs[j][1]
                j += 1
            else:
                return across == math.inf

    def path(self, word: str) -> tuple[int, ...]:
        """Ids on the shortest path through one word.

        Only one path of free steps leads to any place, so a place that leads nowhere is left for good.
        """
        n, ids, longest, free = len(word), self.ids, self.longest, self.weight_free
        pieces: list[str] = []
        closed: set[int] = set()
        start, end = 0, min(n, longest)
        while start < n:
            piece = word[start:end]
            if end == start:  # no step leads on: shorten the piece before
                closed.add(start)
                end = start - 1
                start -= len(pieces.pop())
            elif (piece in ids or end - start == 1) and end not in closed and (not pieces or free(pieces[-1], piece)):
                pieces.append(piece)
                start, end = end, min(n, end + longest)
            else:
                end -= 1
        out: list[int] = []
        for piece in pieces:
            known = ids.get(piece)
            out.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode()])
        return tuple(out)

    def word(self, word: str) -> tuple[int, ...]:
        found = self.words.get(word)
        if found is None:
            found = self.path(word)
            if len(word) <= _LONGEST_KEPT:
                if len(self.words) >= _KEPT_WORDS:
                    self.words.clear()
                self.words[word] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        out: list[int] = []
        for ids in map(self.word, self.unit.findall(SPACE * self.prefix + text.replace(" ", SPACE))):
            out += ids
        return out

    def decode(self, ids: list[int] | np.ndarray) -> str:
        data = b"".join(map(self.bytes_of.__getitem__, ids))
        return data[self.prefix and data[:1] == b" " :].decode("utf-8", "replace")


_compiled: dict[int, PieceTransducer] = {}


def transducer(model: bytes) -> PieceTransducer:
    """One compiled machine per process."""
    key = hash(model)
    if key not in _compiled:
        _compiled[key] = PieceTransducer(model)
    return _compiled[key]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again from its ids.

    Returns one row per input row: ``doc_id, token_ids, n_tokens, decoded``. A null or empty text has
    no ids and decodes to an empty text. ``▁`` in a text decodes to a space, as the vocabulary does
    not tell them apart; all else is read back exactly. The model file (a fixed vocabulary) is read
    where the job starts and sent to the tasks.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model.value)
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                ids = [np.array(machine.encode(t), np.int32) for t in part.column("text").to_pylist()]
                lengths = [len(x) for x in ids]
                ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
                        pa.array(lengths, pa.int64()),
                        pa.array(map(machine.decode, map(np.ndarray.tolist, ids)), pa.string()),
                    ],
                    ["doc_id", "token_ids", "n_tokens", "decoded"],
                )
        for kept in (machine.words, machine.beside):  # the process lives on, and later stages need the memory
            kept.clear()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        textblocks.lean(run), "doc_id long, token_ids array<int>, n_tokens long, decoded string"
    )
