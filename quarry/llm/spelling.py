"""Spelling variants: words of a corpus that differ by one letter from a much more frequent word.

Two words one edit apart share their first or their second half, letter by letter. So words are dealt by
their halves, and in each task an index of the words dealt there finds the partners of each one (see
``word_index``). A half that very many words share is cut into blocks of words, each an index of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.word_index import WordIndex, neighbours
from quarry.session import pin

#: Words are runs of A-Z, a-z and the characters from U+00C0 to U+00FF.
BETWEEN_WORDS = "[^A-Za-zÀ-ÿ]+"
#: Plain characters that part words. Java finds these ten times faster, so most texts are cut by them first.
PLAIN_BETWEEN_WORDS = r"[^\p{Alpha}\x80-\x{10ffff}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most words of one half in one index, and about as many as an index takes from several halves.
BLOCK_WORDS = 30_000


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, word`` for each word of each text, with A-Z in lower case. A null or empty text has none."""
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.split(text_col, PLAIN_BETWEEN_WORDS)).alias("word"))
    word = F.col("word")
    other = F.split(F.translate(word, _UPPER, _LOWER), BETWEEN_WORDS)
    words = F.when(F.length(word) == F.octet_length(word), F.array(F.lower(word))).otherwise(other)
    return runs.where(word != "").select("id", F.explode(words).alias("word")).where(word != "")


def count_words(words: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough; counted in each task before they move."""
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, near_n``: each two words of ``counts(word, n)`` that are one edit apart, once each way.

    An edit inserts, deletes or replaces one code point. Words must not repeat; empty ones have no partner.
    """
    size = F.length("word")

    def part(side: str, length: Column, searches: bool) -> Column:
        half = F.right(F.col("word"), length) if side == "right" else F.left(F.col("word"), length)
        return F.struct(F.lit(side).alias("side"), half.alias("half"), F.lit(searches).alias("searches"))

    # A word searches by its own half, and is listed by that and by the half of a word longer by one.
    entries = []
    for side, share in (("right", F.ceil), ("left", F.floor)):
        own, longer = share(size / 2), share((size + 1) / 2)
        entries += [F.array(part(side, own, True)), F.array_distinct(F.array(part(side, own, False), part(side, longer, False)))]
    rows = counts.where(size > 0).select("word", "n", F.inline(F.concat(*entries)))

    # A half is cut only if more than a block of words have it, so this list has at most one row per block. Its
    # words then meet in cells: each block of listed words with each block of searches.
    crowded = rows.where("not searches").groupBy("side", "half").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("blocks"))
    rows = rows.join(F.broadcast(crowded.where("blocks > 1")), ["side", "half"], "left")
    blocks = F.coalesce("blocks", F.lit(1)).cast("int")
    mine, each = F.pmod(F.xxhash64("word"), blocks).cast("int"), F.sequence(F.lit(0), blocks - 1)
    cells = F.transform(each, lambda other: F.when(F.col("searches"), F.array(other, mine)).otherwise(F.array(mine, other)))
    dealt = rows.select("side", "half", F.explode(cells).alias("cell"), "searches", "word", "n")
    ordered = dealt.repartition("side", "half", "cell").sortWithinPartitions("side", "half", "cell")
    grouped = ordered.select("side", F.xxhash64("half", "cell").alias("group"), "searches", "word", "n")
    return grouped.mapInArrow(_search, "word string, near string, near_n long")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole groups of rows, which arrive one after the other, about ``BLOCK_WORDS`` words at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_WORDS:
            table = pa.Table.from_batches(held)
            last = int(_borders(table)[-1])
            if last:
                yield from _pairs(table.slice(0, last))
            held, size = table.slice(last).to_batches(), table.num_rows - last
    if size:
        yield from _pairs(pa.Table.from_batches(held))


def _borders(table: pa.Table) -> np.ndarray:
    """Where groups begin."""
    group = table["group"].to_numpy()
    return np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1]


def _letters(words: pa.Array, forward: bool) -> tuple[np.ndarray, np.ndarray]:
    texts = words.to_pylist()
    ends = np.cumsum([0, *map(len, texts)])
    joined = "".join(texts if forward else [t[::-1] for t in texts])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), ends


def _pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    group = np.zeros(len(table), int)
    group[_borders(table)[1:]] = 1
    group = np.cumsum(group)
    forwards = np.array(table["side"].combine_chunks().dictionary_encode().indices) == 0
    if not forwards.all():  # rows come sorted by side
        yield from _pairs(table.slice(0, int(forwards.sum())))
        table, group = table.slice(int(forwards.sum())), group[~forwards]
    forward = table["side"][0].as_py() == "right"
    searches = table["searches"].to_numpy()
    listed, asked = table.filter(pa.array(~searches)), table.filter(pa.array(searches))
    if not len(listed) or not len(asked):
        return
    letters, ends = _letters(listed["word"], forward)
    own, own_ends = _letters(asked["word"], forward)
    alphabet = np.unique(np.concatenate([letters, own]))
    index = WordIndex(np.searchsorted(alphabet, letters) + 1, ends)
    borders = np.searchsorted(group[~searches], [group[searches], group[searches] + 1])
    size = np.diff(own_ends)
    exact = size - size // 2 if forward else size // 2
    a, b = neighbours(index, np.searchsorted(alphabet, own) + 1, own_ends, *borders, exact, forward)
    one, other = asked.take(pa.array(a)), listed.take(pa.array(b))
    for x, y in ((one, other), (other, one)):
        yield from pa.table({"word": x["word"], "near": y["word"], "near_n": y["n"]}).to_batches()


def spelling_variants(counts: DataFrame, ratio: float = 2) -> DataFrame:
    """For each word of ``counts(word, n)``: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent of the ``n_near`` words one edit away (of equals the first in code-point
    order), if it occurs at least ``ratio`` times as often, else null. ``root`` follows the forms to the last
    one; a word without a form is its own. As counts grow with each step, forms never run in a circle
    (``ratio`` must be above 1). An empty table gives an empty one.
    """
    counts = pin(counts.select("word", F.col("n").cast("long").alias("n")))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left")
    strong = F.col("best.near_n") >= ratio * F.col("n")
    forms = pin(
        found.select(
            "word", F.when(strong, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, F.col("best.near_n")).alias("form_n"),
        )
    )
    links = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    return forms.join(_last(links), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last(links: DataFrame) -> DataFrame:
    """Links to the end of each chain: every turn joins each link with the one it leads to, doubling its reach."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = pin(links.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"))
        if links.where(F.col("beyond").isNotNull()).isEmpty():
            return links.drop("beyond")
        links = links.drop("beyond")
