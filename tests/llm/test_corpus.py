"""Operators over documents, against brute force on small rows made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import jobs, language, licences, mixing, near_text, pieces, repeats
from quarry.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, id string, spans int"


def _docs(spark, texts, lang="en", source="a"):
    rows = [(i, t, lang, source, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, copies with edits, shared passages, blanks, nulls, one long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(25)]
    edited = []
    for text in base[:12]:
        own = text.split()
        for at in rng.sample(range(len(own)), 2):
            own[at] = "zz"
        edited.append(" ".join(own))
    passage = " ".join(rng.choices(words, k=40))
    shared = [f"{rng.random()} {passage} {rng.random()}" for _ in range(8)]
    odd = [None, "", " \n\t", "one", "one", "ONE", "a b", "A  b", "x" * 350, " ".join(base) * 2]
    return base + base[:5] + edited + shared + odd


def _sets(texts):
    for text in texts:
        own = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield set(zip(own, own[1:], strict=False)) if len(own) > 1 else {tuple(own)} if own else set()


@pytest.mark.parametrize("pivots", [near_text.PIVOTS, 1])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, pivots):
    monkeypatch.setattr(near_text, "PIVOTS", pivots)
    monkeypatch.setattr(near_text, "CELL_BLOCK", 4)
    sets = list(_sets(texts))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_text.near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())


def test_suffix_order_matches_sorting():
    rng = random.Random(5)
    for letters in (1, 2, 3, 8):
        for _ in range(200):
            text = [rng.randint(1, letters) for _ in range(rng.randint(0, 40))] + [0]
            assert suffix_order(text) == sorted(range(len(text)), key=lambda i, t=text: t[i:])
    assert suffix_order([]) == []


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 1])
def test_repeats_match_a_scan_of_all_windows(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    got = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                cut[at : at + 100] = b"\1" * 100
            seen.add(window)
        assert got[i].kept == bytes(c for c, gone in zip(data, cut, strict=True) if not gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), sum(cut))
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(cut)))


def test_shared_stretches_are_one_symbol_when_sorting_suffixes(monkeypatch):
    # Made-up texts around one core: they part on both sides of it, at places drawn at random.
    rng = random.Random(7)
    core = bytes(rng.choices(b"abcdefgh", k=repeats.CORE))
    left, right = (bytes(rng.choices(b"abcdefgh", k=67)) for _ in range(2))
    pieces_ = []
    for _ in range(40):
        a, b = rng.choice([0, 20, 45, 67]), rng.choice([10, 40, 60, 67])
        own = bytes(rng.choices(b"xyz", k=134))
        pieces_.append((own[: 67 - a] + left[67 - a :] + core + right[:b] + own[67 + b :])[rng.randint(0, 30) :])
    name = repeats._Hashes(np.frombuffer(core, np.uint8)).of(np.array([0]), np.array([len(core)])).view(np.int64)
    sizes = []
    monkeypatch.setattr(repeats, "suffix_order", lambda symbols: sizes.append(len(symbols)) or suffix_order(symbols))
    piece, offset = repeats.repeated_starts(pieces_, np.repeat(name, len(pieces_)), 100)
    seen, want = set(), []
    for i, text in enumerate(pieces_):
        windows = [text[at : at + 100] for at in range(len(text) - 99)]
        want += [(i, at) for at, window in enumerate(windows) if window in seen]
        seen.update(windows)
    assert want and list(zip(piece.tolist(), offset.tolist(), strict=True)) == want
    assert sum(sizes) < sum(map(len, pieces_)) / 10


def test_repeated_rows_are_no_repeats_of_themselves(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=400))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in repeats.remove_repeats(rows).collect())
    assert got == [(1, 0), (1, 0), (2, 400), (99, 400)]


def test_licences_match_word_lists(spark):
    # Made-up sentences around licence names.
    rows = ["Under the MIT License. mit-license, MIT  LICENSE", "cc by cc by nc 4.0", "apache licenses", None, "", "é CC BY",
            "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software"]
    got = {r.doc_id: r for r in licences.scan_licences(_docs(spark, rows)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 2, 6, "mit")
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (2, 0, 2)
    assert (got[2].n_base, got[2].first_word, got[2].base_labels) == (0, None, "")
    assert (got[3].n_words, got[4].n_words, got[4].labels, got[5].first_word) == (0, 0, "", 1)
    assert (got[6].n_base, got[6].labels) == (0, "mit")


def test_language_on_held_out_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    got = jobs.language_job(spark, tiny).where("held_out").join(docs, "doc_id")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    model = language.fit(docs)
    odd = {r.doc_id: r for r in language.predict(_docs(spark, [None, "", "12 !?", "the and of with"]), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    nothing = language.fit(docs.limit(0))
    assert language.predict(docs, nothing).where("lang_pred != 'und'").isEmpty()


def test_budgets_pass_shortages_to_siblings_first():
    sizes = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "z"): 1000.0}
    got = mixing.leaf_budgets(sizes, {("a",): 1, ("b",): 3}, 400, 1)
    assert got == {("a", "x"): 10.0, ("a", "y"): 90.0, ("b", "z"): 300.0}
    got = mixing.leaf_budgets(sizes | {("a", "y"): 20.0}, {("a",): 1, ("b",): 3}, 400, 1)
    assert got == {("a", "x"): 10.0, ("a", "y"): 20.0, ("b", "z"): 370.0}


def test_mix_meets_weights_and_repeats_epochs(spark):
    rows = [(i, "w " * 9 + "w", "en", "a" if i < 1000 else "b") for i in range(1100)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(docs, [F.col("source")], {("a",): 0.5, ("b",): 0.5, ("",): 0.0}, share=0.5, epochs=4)
    got = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.max("epoch").alias("e")).collect()}
    assert abs(got["a"].n - 275) <= 1 and abs(got["b"].n - 275) <= 1
    assert (got["a"].e, got["b"].e) == (0, 2)
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()


def test_budgets_leave_no_tokens_to_branches_without_weight():
    sizes = {("x", "a"): 1000.0, ("x", "b"): 10.0, ("y", "c"): 1500.0, ("z", "d"): 50.0}
    budgets = mixing.leaf_budgets(sizes, {("x", "a"): 0.0, ("z",): 0.0}, 1000.0, 1)
    assert budgets == {("x", "a"): 0, ("x", "b"): 10, ("y", "c"): 990, ("z", "d"): 0}
    assert sum(mixing.leaf_budgets(sizes, {}, 1000.0, 1).values()) == 1000


def test_pieces_equal_the_library_and_read_back(spark, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*texts, "  two  spaces ", "tab\tline\nend", "漢字 😀 naïve", "x=1;\n    y(2)"]
    for r in pieces.encode_documents(_docs(spark, rows), path).collect():
        text = rows[r.doc_id] or ""
        assert r.token_ids == known.encode(text) and r.decoded == text and r.n_tokens == len(r.token_ids)


def test_paths_through_words_need_few_lookups():
    import sentencepiece

    class Counted(dict):
        lookups = 0

        def __contains__(self, piece):
            self.lookups += 1
            return super().__contains__(piece)

    known = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    with open(jobs.piece_model(), "rb") as f:
        machine = pieces.PieceTransducer(f.read())
    machine.ids = Counted(machine.ids)
    # Words made up for the test.
    words = ["internationalisation", "thonreathinouea", "andthewhenofthere", "ofhaorreeronwhheinheth"]
    assert [list(machine.path(pieces.SPACE + w)) for w in words] == [known.encode(w) for w in words]
    assert machine.ids.lookups < 4 * sum(map(len, words))


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).limit(0)
    assert near_text.near_duplicates(none).isEmpty() and repeats.remove_repeats(none).isEmpty()
    assert licences.scan_licences(none).isEmpty()
    assert mixing.mix_sources(none, [F.col("lang")], {}).isEmpty()
