"""Spelling variants against brute force, on words and texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import spelling


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected(counts, ratio=2):
    near = {w: sorted((v for v in counts if _near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] for w in counts if near[w] and counts[near[w][0]] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 5])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(block)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(250)}
    words |= {"a" * 3000, "a" * 2999, "b" + "a" * 2999, "日本語", "日本", "😀b", "😀"}
    counts = {w: rng.choice([1, 2, 3, 3, 9, 40, 41]) for w in words}
    table = spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n int, word string, near string")
    got = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(got) == len(counts) and set(got) == _expected(counts)


def test_long_chains_lead_to_their_end(spark):
    words = ["z" * i for i in range(1, 12)]  # each twice as frequent as the next
    table = spark.createDataFrame([(w, 2 ** (20 - len(w))) for w in words], "word string, n long")
    assert {r.root for r in spelling.spelling_variants(table).collect()} == {"z"}


def test_words_of_texts(spark):
    texts = [None, "", "  ", "Don't STOP", "Élan—élan ÀÉ", "x×y 12a3b", "naïve’s İi Ωabc", "word " * 20000, "Don't STOP"]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, word string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = Counter((i, w) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    assert Counter(tuple(r) for r in spelling.text_words(docs).collect()) == want
    counted = spelling.count_words(spelling.text_words(docs), min_chars=4, min_count=2).collect()
    assert {tuple(r) for r in counted} == {("word", 20000), ("stop", 2)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.count_words(spelling.text_words(docs))).collect() == []
    blank = spark.createDataFrame([("", 5), ("a", 1)], "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(blank).collect()} == {("", None, "", 5, 0, None), ("a", None, "a", 1, 0, None)}
