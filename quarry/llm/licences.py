"""Licence statements in documents, found by voting on diagonals.

Every rolling pair of words of every document is hashed and joined to the word pairs of known
statements. A match says "the statement would start at word ``document place - statement place``":
its diagonal. Matches of one statement in one document vote for their diagonal; for long statements
neighbouring diagonals are merged, so an inserted or missing word does not split the vote. A span is
accepted when its votes cover the whole phrase, or most of a longer statement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import textblocks

#: Short names of licences; every place where the words stand together counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of public licence texts; most of the words have to stand there in order.
STATEMENTS = {
    "licensed under cc by nc 4 0": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
}
COVER = 0.8
DRIFT = 2

_WORD = textblocks.byte_table(inside=bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; row, place and hash of every two words that stand together."""
    data, offsets = textblocks.utf8(texts)
    data = textblocks.ascii_lower(data)
    starts, ends, row = textblocks.words(data, offsets, _WORD)
    counts = np.bincount(row, minlength=len(texts))
    grams = textblocks.roll(textblocks.hash_runs(data, starts, ends), 2)
    place = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = np.flatnonzero(row[:-1] == row[1:])
    return counts, row[inside], place[inside], grams[inside]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document (place -1) and a row per word pair, numbered within the partition."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in textblocks.slices(batch, "text"):
            counts, row, place, grams = _pairs(part.column("text"))
            n, m = part.num_rows, len(row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.arange(n), row]) + number, pa.int64()),
                    pa.concat_arrays([part.column("doc_id"), pa.nulls(m, pa.int64())]),
                    pa.array(np.concatenate([counts, np.zeros(m, np.int64)]), pa.int64()),
                    pa.array(np.concatenate([np.full(n, -1), place]), pa.int64()),
                    pa.array(np.concatenate([np.zeros(n, np.int64), grams.view(np.int64)]), pa.int64()),
                ],
                ["row", "doc_id", "n_words", "place", "gram"],
            )
            number += n


def _templates() -> list[tuple]:
    known = [(p, label, True) for p, label in PHRASES.items()] + [(p, label, False) for p, label in STATEMENTS.items()]
    out = []
    for number, (phrase, label, exact) in enumerate(known):
        _, _, place, grams = _pairs(pa.array([phrase]))
        out += [(number, label, exact, len(grams), int(p), int(g)) for p, g in zip(place, grams.view(np.int64), strict=True)]
    return out


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence statements in whole texts; one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the short names), ``first_word`` and
    ``last_word`` (smallest and largest of their starts, else null), ``base_labels`` and ``labels``
    (short names only, and all statements; distinct, sorted, comma-joined, empty if none) and
    ``score`` (largest share of a statement that stands in the text). A null or empty text has no
    words. Repeated rows and rows without an id are judged each for itself. The statement table
    has a fixed size and is broadcast; only its matches are shuffled.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(_templates(), "statement int, label string, exact boolean, size int, at long, gram long")
    grams = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _grams, "row long, doc_id long, n_words long, place long, gram long"
    )
    hits = grams.join(F.broadcast(known), "gram", "left").where("place < 0 or statement is not null")
    votes = hits.withColumn("diagonal", F.when(F.col("place") >= 0, F.col("place") - F.col("at")))
    votes = votes.groupBy("row", "statement", "diagonal").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("exact").alias("exact"), F.first("size").alias("size"), F.collect_set("at").alias("found"),
    )
    order = Window.partitionBy("row", "statement").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT)
    spans = votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
    spans = spans.groupBy("row", "statement", "span").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("exact").alias("exact"), F.min("diagonal").alias("start"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.first("size")).alias("cover"),
    )
    base = F.col("exact") & (F.col("cover") >= 1)
    labels = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(base | (~F.col("exact") & (F.col("cover") >= COVER))).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
    ).drop("row")
