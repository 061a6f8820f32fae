"""Removal of lines that many documents share, against brute force on rows made up for the tests."""

import os
import random

import pytest

from quarry.llm import jobs, line_dedup
from tests.oracle import assert_same, duck

WHITE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, lines string, keep int, _id string"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _key(line):
    return _lower(line.strip(WHITE))


def _expected(rows, min_docs, min_chars, keep_first):
    places = {}
    for doc, (name, text) in enumerate(rows):
        for at, line in enumerate((text or "").split("\n")):
            if len(_key(line)) >= min_chars:
                places.setdefault(_key(line), []).append((name, doc, at))
    gone = {
        place[1:]
        for found in places.values()
        if len({doc for _, doc, _ in found}) >= min_docs
        for place in sorted(found)[1 if keep_first else 0 :]
    }
    for doc, (_, text) in enumerate(rows):
        lines = (text or "").split("\n")
        kept = [line for at, line in enumerate(lines) if (doc, at) not in gone]
        yield "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("rule", [(10, 1, False), (3, 4, False), (2, 1, True)])
def test_matches_brute_force(spark, rule):
    rng = random.Random(5)
    common = ["Menu", "menu ", "\tMENU\r", "É", "é", "All rights reserved", "x", "", "  ", "ẞ "]
    texts = ["\n".join(rng.choices([*common, str(rng.random())], k=rng.randint(1, 12))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n", "Menu\n" * 500, "Menu", "\n".join(map(str, range(5000))) + "\nMenu\n"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "a", i, None) for i, t in rows], SCHEMA)
    out = line_dedup.drop_shared_lines(docs, min_docs=rule[0], min_chars=rule[1], keep_first=rule[2])
    assert out.columns == ["doc_id", "text", "keep", "_id", "kept_text", "lines", "lines_dropped"]
    got = {r.doc_id: (r.kept_text, r["lines"], r.lines_dropped) for r in out.collect()}
    assert got == dict(enumerate(_expected(rows, *rule)))
    assert {r.doc_id: r.text for r in out.collect()} == dict(rows)


def test_repeated_rows_and_missing_ids(spark):
    # Two equal rows are one document; rows that share only an id, or have none, are several.
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "a\nc"), (None, "a\nd"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    two = line_dedup.drop_shared_lines(docs, min_docs=2).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in two) == [(0, ""), (0, "d"), (1, ""), (1, ""), (1, "c")]
    assert all(not r.lines_dropped for r in line_dedup.drop_shared_lines(docs, min_docs=4).collect())


def test_empty_table(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same(jobs.shared_lines_job(spark, folder), duck(folder), line_dedup.SHARED_LINES_SQL)
