"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline


def test_cut_keeps_other_columns_and_untouched_texts(spark):
    passage = " ".join(f"é{i}" for i in range(60))
    rows = [
        (1, f"start {passage} end", "en", "a", 7, "x"),
        (2, f"other {passage} rest", "en", "b", 7, None),
        (3, passage, "en", "b", 7, "x"),
        (4, None, None, None, None, "y"),
        (5, "odd � sign", "fr", "c", 10, "y"),
        (6, "", "fr", "c", 0, "y"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    out = corpus_pipeline.cut_repeats(spark, docs, "")
    assert out.columns == docs.columns
    got = {r.doc_id: tuple(r) for r in out.collect()}
    assert set(got) == {1, 2, 4, 5, 6}  # nothing of 3 is left
    for kept in (0, 3, 4, 5):
        assert got[rows[kept][0]] == rows[kept]
    assert got[2][1].startswith("other") and got[2][1].endswith("rest") and len(got[2][1]) < 20
    assert got[2][2:] == ("en", "b", len(got[2][1]), None)


def test_cut_drops_broken_characters_only(spark):
    # Made-up texts: the shared bytes begin and end inside a letter, and one text has a replacement sign of its own.
    passage = " ".join(str(i) for i in range(100, 160))
    rows = [(1, f"é{passage}é end", "en", "a", 0), (2, f"odd \ufffd ĩ{passage}è rest", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {1: (rows[0][1], 0), 2: ("odd \ufffd  rest", 11)}


def test_near_duplicates_share_runs_of_five_words(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [w if i % 25 else "new" for i, w in enumerate(words)]  # 0.86 alike on two words, 0.69 on five
    once = ["new", *words[1:]]
    rows = [(i, " ".join(text), "en", "a", 0) for i, text in enumerate([words, edited, once])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 1}
