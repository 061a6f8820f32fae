import pytest
from pyspark.sql import functions as F

from quarry.plans import text, text_sql
from tests.oracle import assert_same, duck

CHECKED = [
    (text.word_count_job, text_sql.WORD_COUNT_SQL),
    (text.word_count_normalized_job, text_sql.WORD_COUNT_NORMALIZED_SQL),
    (text.book_word_counts_job, text_sql.BOOK_WORD_COUNTS_SQL),
    (text.book_summary_job, text_sql.BOOK_SUMMARY_SQL),
    (text.top_words_job, text_sql.TOP_WORDS_SQL),
    (text.normalized_top_words_job, text_sql.NORMALIZED_TOP_WORDS_SQL),
    (text.word_summary_job, text_sql.WORD_SUMMARY_SQL),
    (text.word_forms_job, text_sql.WORD_FORMS_SQL),
    (text.inverted_index_job, text_sql.INVERTED_INDEX_SQL),
    (text.inverted_index_blocks_job, text_sql.INVERTED_INDEX_BLOCKS_SQL),
    (text.line_numbering_job, text_sql.LINE_NUMBERING_SQL),
    (text.bigram_count_job, text_sql.BIGRAM_COUNT_SQL),
    (text.bigram_stripes_job, text_sql.BIGRAM_STRIPES_SQL),
    (text.bigram_frequency_job, text_sql.BIGRAM_FREQUENCY_SQL),
    (text.bigram_frequency_stripes_job, text_sql.BIGRAM_FREQUENCY_STRIPES_SQL),
    (text.bigram_summary_job, text_sql.BIGRAM_SUMMARY_SQL),
    (text.top_bigrams_job, text_sql.TOP_BIGRAMS_SQL),
    (text.top_successors_job, text_sql.TOP_SUCCESSORS_SQL),
    (text.bigram_collocations_job, text_sql.BIGRAM_COLLOCATIONS_SQL),
    (text.book_readability_job, text_sql.BOOK_READABILITY_SQL),
    (text.corpus_search_job, text_sql.CORPUS_SEARCH_SQL),
    (text.book_sentences_job, text_sql.BOOK_SENTENCES_SQL),
    (text.word_count_files_job, text_sql.WORD_COUNT_SQL),
    (text.bigram_count_files_job, text_sql.BIGRAM_COUNT_SQL),
    (text.bigram_stripes_files_job, text_sql.BIGRAM_STRIPES_SQL),
    (text.bigram_frequency_files_job, text_sql.BIGRAM_FREQUENCY_FILES_SQL),
    (text.bigram_frequency_stripes_files_job, text_sql.BIGRAM_FREQUENCY_STRIPES_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_text_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, "b.txt", i + 1, r) for i, r in enumerate(rows)], "line_id long, book string, line_no int, line string"
    )


def test_next_word_shares_of_a_cycle(spark):
    # Word i is followed by i + 1; every third line adds one jump from "w0" to "w9".
    lines = _lines(spark, [" ".join(f"w{i}" for i in range(5)) + (" w0 w9" if k % 3 == 0 else "") for k in range(6)])
    counts = {(r.w1, r.w2): r.n for r in text.bigram_count(lines).collect()}
    assert counts == {(f"w{i}", f"w{i + 1}"): 6 for i in range(4)} | {("w4", "w0"): 2, ("w0", "w9"): 2}
    shares = {(r.w1, r.w2): r.p for r in text.bigram_frequency(text.bigram_count(lines)).collect()}
    assert shares[("w0", "w1")] == 0.75 and shares[("w0", "w9")] == 0.25 and shares[("w4", "w0")] == 1.0


def test_tokenizer_and_normalizer_edge_cases(spark):
    # Invented lines covering tabs, vertical tab, CR, punctuation and accents.
    lines = _lines(spark, [" The Elephant's 4 cats. ", " No under_score!", "a\tb\x0bc\rd", "", "   ", "* * *", "Ünï cödé"])
    words = sorted((r.word, r.n) for r in text.word_count(lines).collect())
    assert ("a", 1) in words and ("b", 1) in words and ("c", 1) in words and ("d", 1) in words
    assert ("Elephant's", 1) in words and ("cats.", 1) in words
    norm = {r.line_id: r.text for r in text.line_numbering(lines).collect()}
    assert norm[0] == "the elephants 4 cats"
    assert norm[1] == "no underscore"
    assert norm[5] == "  "
    assert norm[6] == "n cd"
    idx = sorted(r.idx for r in text.line_numbering(lines).collect())
    assert idx == list(range(7))


def test_stripes_flatten_to_pairs(spark, sf001):
    lines = text.corpus(spark, sf001)
    counts = text.bigram_count(lines)
    flat = text.flatten_stripes(text.bigram_stripes(counts))
    assert flat.exceptAll(counts.select("w1", "w2", "n")).count() == 0
    assert counts.exceptAll(flat.select("w1", "w2", "n")).count() == 0


def test_stripe_blocks_stay_small_and_flatten_to_pairs(spark, tiny):
    counts = text.bigram_count(text.corpus(spark, tiny))
    blocks = text.bigram_stripe_blocks(counts, size=20)
    flat = text.flatten_stripes(blocks).select("w1", "w2", "n")
    assert flat.exceptAll(counts).isEmpty() and counts.exceptAll(flat).isEmpty()
    widest = blocks.agg(F.max(F.size("successors"))).first()[0]
    assert widest < 60 < text.bigram_stripes(counts).agg(F.max(F.size("successors"))).first()[0]


def test_readability_takes_functions_of_the_user(spark):
    lines = _lines(spark, ["The cat sat.", "", "Why? A banana!"])
    row = text.book_readability(lines).first()
    assert (row.sentences, row.words, row.syllables) == (3, 6, 8)
    assert abs(row.score - (206.835 - 1.015 * 2 - 84.6 * 8 / 6)) < 1e-9
    longest = text.book_readability(lines, lambda p: [1, len(p["words"]), 0], lambda a, b: max(a, b)).first()
    assert longest.words == 3
    assert text.book_readability(_lines(spark, ["...", " "])).first().score is None


def test_bigram_total_law(spark, sf001):
    lines = text.corpus(spark, sf001)
    tokens = text.word_summary(text.word_count(lines)).first().total
    non_empty = lines.where(F.size(F.regexp_extract_all("line", F.lit(r"[^ \t\n\x0B\f\r]+"), 0)) > 0).count()
    assert text.bigram_summary(text.bigram_count(lines)).first().total == tokens - non_empty


def test_frequencies_sum_to_one(spark, sf001):
    freq = text.bigram_frequency(text.bigram_count(text.corpus(spark, sf001)))
    bad = freq.groupBy("w1").agg(F.sum("p").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9).count()
    assert bad == 0


def test_upper_uses_full_case_mapping(spark):
    row = text.word_forms(spark.createDataFrame([("straße", 1)], "word string, n long")).first()
    assert row.upper == "STRASSE" and row.length == 6 and row.plural == "straßes"


def test_numbering_survives_repartitioning(spark, sf001):
    lines = text.corpus(spark, sf001)
    a = text.line_numbering(lines.repartition(3)).orderBy("line_id").collect()
    b = text.line_numbering(lines.repartition(11)).orderBy("line_id").collect()
    assert a == b


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_samples_are_source_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    source = {tuple(r) for r in text.corpus(spark, folder).select("line_id", "book", "line_no", "line").collect()}
    exact = text.sample_lines_exact_job(spark, folder).collect()
    assert len(exact) == min(100, len(source))
    assert len({r.line_id for r in exact}) == len(exact)
    assert all(tuple(r) in source for r in exact)
    draws = text.sample_lines_with_replacement_job(spark, folder).collect()
    assert sorted(r.draw for r in draws) == list(range(100))
    assert all(tuple(r)[1:] in source for r in draws)
    again = text.sample_lines_with_replacement_job(spark, folder).collect()
    assert sorted(map(tuple, draws)) == sorted(map(tuple, again))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_top_words_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r.word: r.n for r in text.word_count_job(spark, folder).collect()}
    total = sum(exact.values())
    slack = 0.001 * total
    got = text.top_words_approx_job(spark, folder).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) == min(10, len(exact))
    for r in got:
        assert exact[r.word] <= r.n <= exact[r.word] + slack
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    must = {w for w, c in exact.items() if c > tenth + slack}
    assert must <= {r.word for r in got}


def test_reports_over_written_files_match_sql(spark, sf001):
    from quarry.session import scratch_dir

    con = duck(sf001)
    lines = text.corpus(spark, sf001)
    words = scratch_dir(spark, "words")
    text.write_word_counts(lines, words, files=3)
    assert_same(text.word_count_report(spark, words), con, text_sql.WORD_COUNT_REPORT_SQL)
    pairs = scratch_dir(spark, "pairs")
    text.write_bigram_counts(lines, pairs, files=3)
    assert_same(text.bigram_count_report(spark, pairs), con, text_sql.BIGRAM_COUNT_REPORT_SQL)
    freqs = scratch_dir(spark, "freqs")
    text.write_bigram_frequencies(lines, freqs, files=3)
    assert_same(text.successor_report(spark, freqs, "the"), con, text_sql.SUCCESSOR_REPORT_SQL)


def test_rewriting_count_files_needs_replace(spark, tiny):
    from quarry.session import scratch_dir

    lines = text.corpus(spark, tiny)
    path = scratch_dir(spark, "words")
    text.write_word_counts(lines, path)
    with pytest.raises(Exception):
        text.write_word_counts(lines, path)
    assert text.write_word_counts(lines, path, replace=True).count() == text.word_count(lines).count()


def test_index_blocks_concatenate_to_the_index(spark, sf001):
    lines = text.corpus(spark, sf001)
    whole = {r.word: list(r.line_ids) for r in text.inverted_index(lines).collect()}
    parts = {}
    for r in sorted(text.inverted_index_blocks(lines, block_lines=37).collect(), key=lambda r: (r.word, r.block)):
        parts.setdefault(r.word, []).extend(r.line_ids)
    assert parts == whole


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"Rain, rain\r\nsnow\rrain\n\n")
    (tmp_path / "Two words.txt").write_bytes("Snow! été".encode())
    got = {r.word: (r.n, r.files) for r in text.count_text_files(spark, str(tmp_path)).collect()}
    assert got == {"rain": (3, 1), "snow": (2, 2), "t": (1, 1)}


def test_sentences_run_over_lines(spark):
    # Invented lines: one sentence over three lines, two on one line, an open one before a blank line and at the end.
    lines = _lines(spark, ["It was", "a long", 'day." (Really?)  No', " \t", "... Mr. X", "ends"])
    got = [tuple(r)[1:] for r in text.sentences(lines).orderBy("sentence_no").collect()]
    assert got == [
        (1, 0, 2, 5, 'It was a long day."'), (2, 2, 2, 1, "(Really?)"), (3, 2, 2, 1, "No"),
        (4, 4, 4, 1, "..."), (5, 4, 4, 1, "Mr."), (6, 4, 5, 2, "X ends"),
    ]
    assert text.sentences(lines.limit(0)).collect() == []


def test_sentences_by_a_function_of_the_user(spark):
    lines = _lines(spark, ["a;b;", "c", "d;"])

    def by_semicolon(line):
        *closed, rest = line.split(";")
        return [([part], True) for part in closed] + ([([rest], False)] if rest else [])

    assert sorted(r.text for r in text.sentences(lines, by_semicolon).collect()) == ["a", "b", "c d"]


def test_search_ranks_rare_words_and_short_lines_first(spark):
    lines = _lines(spark, ["the cat", "the the dog", "THE CAT!", "a very long line about the cat and the dog", "", "bird"])
    got = [(r.phrase, r.rank, r.line_id) for r in text.search(lines, ["cat the", "the, cat", "?!", "fish", "cat the"], k=3).collect()]
    assert sorted(got) == [(p, i + 1, line) for p in ("cat the", "the, cat") for i, line in enumerate([0, 2, 3])]
    assert text.search(lines, ["..."]).collect() == [] and text.search(lines.limit(0), ["cat"]).collect() == []
