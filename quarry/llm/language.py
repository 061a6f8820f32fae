"""Language identification by words first, character n-grams second.

A word seen in training scores each language by its log frequency there. A word not seen falls
back to its 4-character n-grams, then 3, 2 and 1, stopping at the first length of which
training knows any. A text's language is the one with the highest sum over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import textblocks

UNKNOWN = "und"
NGRAMS = (4, 3, 2, 1)
_letters: list[np.ndarray] = []


@dataclass
class Model:
    """Sorted hashes with one row of log frequencies per language, for words (0) and each n."""

    languages: list[str]
    hashes: dict[int, np.ndarray]
    scores: dict[int, np.ndarray]


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, and start, end, row and hash of each word."""
    low = [(t or "").lower() for t in texts]
    data = np.frombuffer("".join(low).encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in low])]).astype(np.int64)
    starts, ends, row = textblocks.words(data, offsets, _is_letter())
    return data, starts, ends, row, textblocks.hash_runs(data, starts, ends)


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each word, and the word each belongs to."""
    count = np.maximum(ends - starts - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + starts[word]
    out = np.full(len(at), n, np.uint64)
    for i in range(n):
        out = textblocks.mix(out + data[at + i].astype(np.uint64) + np.uint64(1))
    return out, word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in textblocks.slices(batch, "text"):
            data, starts, ends, row, hashes = _words(part.column("text").to_pylist())
            names, lang = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            for i, name in enumerate(names):
                own = lang[row] == i
                words, first, times = np.unique(hashes[own], return_index=True, return_counts=True)
                found = [(0, words, times)]
                for n in NGRAMS:
                    grams, word = _grams(data, starts[own][first], ends[own][first], n)
                    distinct, back = np.unique(grams, return_inverse=True)
                    found.append((n, distinct, np.bincount(back, times[word], len(distinct)).astype(np.int64)))
                for n, keys, counts in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(keys), pa.string()), pa.array(np.full(len(keys), n, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
                        ["lang", "n", "hash", "times"],
                    )


def fit(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 4000, entries: int = 30_000,
) -> Model:
    """Learn a model from documents with a known language.

    Bounds: about ``docs_per_language`` documents of each language are used, picked by a hash of
    their id, and the ``entries`` most frequent words and n-grams of each length and language are
    kept, which also bounds what is sent to the tasks. Rows without text or language are not used.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], {}, {})
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, min(1.0, docs_per_language / v))])
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    counts = rows.where(picked).select("text", "lang").mapInArrow(textblocks.lean(_count), "lang string, n int, hash long, times long")
    counts = counts.groupBy("lang", "n", "hash").agg(F.sum("times").alias("times"))
    order = Window.partitionBy("lang", "n").orderBy(F.desc("times"), "hash")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= entries).toPandas()
    languages = sorted(sizes)
    model = Model(languages, {}, {})
    for n in (0, *NGRAMS):
        own = top[top.n == n]
        keys, back = np.unique(own.hash.to_numpy(np.int64).view(np.uint64), return_inverse=True)
        table = np.full((len(languages), len(keys)), 0.5)
        table[np.searchsorted(languages, own.lang.to_numpy(str)), back] = own.times
        model.hashes[n] = keys
        model.scores[n] = np.log(table / table.sum(axis=1, keepdims=True)).T.copy() if len(keys) else table.T
    return model


def _lookup(model: Model, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = model.hashes[n]
    if not len(keys):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return at, keys[at] == hashes


def score_texts(model: Model, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and confidence of each text."""
    data, starts, ends, row, hashes = _words(texts)
    if not len(starts) or not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
    at, known = _lookup(model, 0, distinct)
    scores = np.zeros((len(distinct), len(model.languages)))
    scores[known] = model.scores[0][at[known]]
    open_ = np.flatnonzero(~known)
    for n in NGRAMS:
        if not len(open_):
            break
        grams, word = _grams(data, starts[first[open_]], ends[first[open_]], n)
        at, hit = _lookup(model, n, grams)
        times = np.bincount(word[hit], minlength=len(open_))
        found = times > 0
        for i in range(len(model.languages)):
            total = np.bincount(word[hit], model.scores[n][at[hit], i], len(open_))
            scores[open_[found], i] = total[found] / times[found]
        open_ = open_[~found]
    totals = np.stack([np.bincount(row, scores[back, i], len(texts)) for i in range(scores.shape[1])], axis=1)
    best = totals.argmax(axis=1)
    weight = np.exp(totals - totals.max(axis=1, keepdims=True))
    spoken = np.bincount(row, minlength=len(texts)) > 0
    names = [model.languages[b] if s else UNKNOWN for b, s in zip(best, spoken, strict=True)]
    return names, np.where(spoken, 1 / weight.sum(axis=1), 0.0)


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judged on its whole text.

    A text that is null or has no letter is ``und`` with score 0; so is every text if nothing
    was learned. Columns of those names are replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")
    schema = kept.limit(0).withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textblocks.slices(batch, text_col):
                names, score = score_texts(shared.value, part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                    [*part.schema.names, "lang_pred", "score"],
                )

    return kept.mapInArrow(textblocks.lean(run), schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))
