"""Text statistics over a corpus of lines: word and bigram counts, next-word
probabilities, vocabulary summaries, and the count-file jobs that write and read them.

Input is a DataFrame of lines (column ``line``; ``line_id`` and ``book`` where a job needs
them). Every count is a two-phase aggregate: partial counts per task, one shuffle of the
partial results, final counts. Common words therefore never concentrate raw rows in one
task; only already-reduced counts move.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructField, StructType

from quarry.functions.text import adjacent_pairs, normalize, normalized_words, tokens
from quarry.operators.numbering import number_rows
from quarry.operators.relational import derive_once, top_k
from quarry.operators.sampling import sample_exact, sample_with_replacement
from quarry.operators.sketches import frequent_items
from quarry.operators.udfs import map_udf, reduce_udaf, table_function
from quarry.session import output_dir, pin
from quarry.sources import countfiles
from quarry.sources.tables import read_table
from quarry.sources.text import from_values

CORPUS = "corpus_lines"


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table: one row per line of each book."""
    return read_table(spark, folder, CORPUS)


# -- search ---------------------------------------------------------------------------------

PHRASES = ["Then what would there have been?", "no more", "CHAPTER 12"]


def search(lines: DataFrame, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """For each phrase its ``k`` best lines by BM25 (k1 = 1.2, b = 0.75), compared by normalised words.

    One pass counts lines, their words and the lines that hold each word of a phrase; the next scores every
    line where it is read. A task hands on no more than its ``k`` best lines of a phrase.
    """
    spark = lines.sparkSession
    given = from_values(spark, [(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = {r.phrase: r.words for r in given.select("phrase", F.array_sort(F.array_distinct(normalized_words("phrase"))).alias("words")).collect()}
    known = sorted({w for words in asked.values() for w in words})

    rows = derive_once(lines.select("line_id", "book", "line"), words=normalized_words("line")).where(F.size("words") > 0)
    holding = [F.count_if(F.array_contains("words", w)).alias(f"w{i}") for i, w in enumerate(known)]
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean"), *holding).first()

    def part(word: str) -> Column:
        found = totals[f"w{known.index(word)}"]
        times = F.size(F.filter("words", lambda w: w == word))
        weight = math.log(1 + (totals.n - found + 0.5) / (found + 0.5))
        return weight * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * F.size("words") / (totals["mean"] or 1.0)))

    scores = [
        F.struct(F.lit(p).alias("phrase"), F.round(reduce(Column.__add__, map(part, words)), 6).alias("score"), F.arrays_overlap("words", F.lit(words)).alias("hit"))
        for p, words in asked.items() if words
    ]
    if not scores:
        return spark.createDataFrame([], "phrase string, rank int, line_id bigint, book string, line string, score double")
    found = rows.select("line_id", "book", "line", F.inline(F.array(*scores))).where("hit")
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "line_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("phrase", "rank", "line_id", "book", "line", "score")


# -- sentences ------------------------------------------------------------------------------

def sentence_parts(line: str) -> list[tuple[list[str], bool]]:
    """The tokens of a line, cut after each that ends a sentence, and whether each part ends one."""
    parts: list[tuple[list[str], bool]] = []
    open_part: list[str] = []
    for token in re.findall("[^ \t\n\v\f\r]+", line):
        open_part.append(token)
        if token.rstrip("\"'”’)]").endswith((".", "!", "?")):
            parts.append((open_part, True))
            open_part = []
    return [*parts, (open_part, False)] if open_part else parts


def sentences(lines: DataFrame, parts: Callable[[str], list[tuple[list[str], bool]]] = sentence_parts) -> DataFrame:
    """Each book's sentences: number, first and last line, token count and text.

    ``parts`` is the user's: it cuts a line into lists of tokens and says which of them end a sentence. What
    is left open goes on in the next line; a line without parts ends it. Each book is read in order by one
    task, which holds a single sentence at a time.
    """

    class Sentences:
        def __init__(self):
            self.number, self.tokens, self.lines = 0, [], []

        def close(self):
            if self.tokens:
                self.number += 1
                yield self.book, self.number, self.lines[0], self.lines[-1], len(self.tokens), " ".join(self.tokens)
            self.tokens, self.lines = [], []

        def eval(self, row):
            self.book = row["book"]
            found = parts(row["line"])
            if not found:
                yield from self.close()
            for tokens, ends in found:
                self.tokens += tokens
                self.lines = [*self.lines[:1], row["line_id"]]
                if ends:
                    yield from self.close()

        def terminate(self):
            yield from self.close()

    schema = "book string, sentence_no bigint, first_line bigint, last_line bigint, words bigint, text string"
    return table_function(lines.select("book", "line_no", "line_id", "line"), Sentences, schema, ["book"], ["line_no", "line_id"])


# -- token streams ------------------------------------------------------------------------

def token_rows(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw token (column ``word``)."""
    return lines.select(*keep, F.explode(tokens(col)).alias("word"))


def normalized_rows(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of the normalised line (column ``word``)."""
    return lines.select(*keep, F.explode(normalized_words(col)).alias("word"))


def bigram_rows(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per pair of adjacent raw tokens within a line (``w1``, ``w2``)."""
    # No filter on the token count: pushed below the projection it would tokenise each
    # line twice. Short lines simply yield no pairs.
    return lines.select(tokens(col).alias("_t")).select(F.inline(adjacent_pairs(F.col("_t"))))


# -- word counts --------------------------------------------------------------------------

def count_words(words: DataFrame) -> DataFrame:
    """Occurrences of each value of ``word``."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each raw token; case and punctuation are kept."""
    return count_words(token_rows(lines, col))


def word_count_normalized(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each word after lower-casing and removing punctuation per line."""
    return count_words(normalized_rows(lines, col))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest counts, ties broken by word descending; ranks 1..k."""
    return top_k(counts, k, [F.desc("n"), F.desc("word")]).select(
        F.col("rank").cast("int"), "word", "n"
    )


def word_summary(counts: DataFrame) -> DataFrame:
    """Distinct words, total tokens, words seen once and mean count per word."""
    return counts.agg(
        F.count(F.lit(1)).alias("unique_n"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("n") == 1).alias("singletons"),
        F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1)).cast("double")).alias("mean"),
    )


def book_summary(lines: DataFrame) -> DataFrame:
    """Per book: lines, distinct normalised words, word total and words seen once there."""
    counts = book_word_counts(lines)
    per_book = counts.groupBy("book").agg(
        F.count(F.lit(1)).alias("unique_n"),
        F.sum("n").cast("bigint").alias("total"),
        F.count_if(F.col("n") == 1).alias("singletons"),
    )
    line_counts = lines.groupBy("book").agg(F.count(F.lit(1)).alias("lines"))
    return line_counts.join(per_book, "book", "left").select(
        "book",
        "lines",
        F.coalesce("unique_n", F.lit(0)).alias("unique_n"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("singletons", F.lit(0)).alias("singletons"),
    )


def book_word_counts(lines: DataFrame) -> DataFrame:
    """Normalised word counts per book."""
    return (
        normalized_rows(lines, keep=("book",))
        .groupBy("book", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_forms(counts: DataFrame) -> DataFrame:
    """Plural, upper-case form and length (in code points) of each distinct token."""
    return counts.select(
        "word",
        F.concat(F.col("word"), F.lit("s")).alias("plural"),
        F.upper("word").alias("upper"),
        F.char_length("word").cast("int").alias("length"),
    )


def _occurrences(lines: DataFrame, col: str) -> DataFrame:
    """``(word, line_id, times)``: map-side partial counts make a token repeated within a
    line cost one row, not one per occurrence."""
    return token_rows(lines, col, keep=("line_id",)).groupBy("word", "line_id").agg(F.count(F.lit(1)).alias("times"))


def _expand_ids(entries):
    return F.flatten(
        F.transform(F.sort_array(entries), lambda e: F.array_repeat(e["line_id"], e["times"].cast("int")))
    )


def inverted_index(lines: DataFrame, col: str = "line") -> DataFrame:
    """For each raw token, the ascending line ids of all its occurrences.

    Each word's list is one row, so a token on most lines carries a list as long as the
    corpus; :func:`inverted_index_blocks` bounds the list per row.
    """
    per_line = _occurrences(lines, col)
    return per_line.groupBy("word").agg(_expand_ids(F.collect_list(F.struct("line_id", "times"))).alias("line_ids"))


def inverted_index_blocks(lines: DataFrame, block_lines: int = 100_000, col: str = "line") -> DataFrame:
    """The inverted index cut into blocks of ``line_id``: one row per word and block
    (``block = line_id div block_lines``) with that block's ascending line ids.

    Concatenating a word's rows in block order gives its :func:`inverted_index` list. No
    row, and no task building one, holds more than one block of a common word.
    """
    # Floor division in integers: exact for any id, and negative ids round down too.
    block = F.expr(f"(line_id - pmod(line_id, {int(block_lines)})) div {int(block_lines)}")
    per_line = _occurrences(lines, col).withColumn("block", block.cast("bigint"))
    return per_line.groupBy("word", "block").agg(
        _expand_ids(F.collect_list(F.struct("line_id", "times"))).alias("line_ids")
    )


def line_numbering(lines: DataFrame) -> DataFrame:
    """Normalised lines numbered 0, 1, 2, ... in ``line_id`` order, without gaps."""
    normalized = lines.select("line_id", normalize("line").alias("text"))
    return number_rows(normalized, ["line_id"]).select("line_id", "idx", "text")


def top_words_approx(lines: DataFrame, k: int = 10, error: float = 0.001, col: str = "line") -> DataFrame:
    """The ``k`` most frequent tokens with counts overestimated by at most ``error`` x tokens.

    One pass with a bounded summary per task (see :func:`frequent_items`); exact counts are
    never materialised.
    """
    approx = frequent_items(token_rows(lines, col), "word", error)
    return top_k(approx, k, [F.desc("n"), F.desc("word")]).select(F.col("rank").cast("int"), "word", "n")


# -- bigrams ------------------------------------------------------------------------------

def bigram_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens within a line."""
    return bigram_rows(lines, col).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def bigram_stripes(counts: DataFrame) -> DataFrame:
    """One successor-count map per left token, built from already-reduced pair counts."""
    return counts.groupBy("w1").agg(
        F.map_from_entries(F.collect_list(F.struct("w2", "n"))).alias("successors")
    )


def flatten_stripes(stripes: DataFrame, map_col: str = "successors", value: str = "n") -> DataFrame:
    """Back to one row per pair."""
    return stripes.select("w1", F.explode(map_col).alias("w2", value))


def bigram_frequency(counts: DataFrame) -> DataFrame:
    """``p = n / total`` where ``total`` is the number of bigrams starting with ``w1``.

    Totals are a grouped sum of the reduced pair counts, joined back on ``w1``. A join
    (unlike a window) lets adaptive execution split the partition of a very common left
    word across several tasks.
    """
    totals = counts.groupBy("w1").agg(F.sum("n").cast("bigint").alias("total"))
    return counts.join(totals, "w1").select(
        "w1", "w2", "n", "total", (F.col("n").cast("double") / F.col("total").cast("double")).alias("p")
    )


def bigram_frequency_stripes(counts: DataFrame) -> DataFrame:
    """Per left token: its bigram total and a map of successor probabilities."""
    return (
        counts.groupBy("w1")
        .agg(
            F.sum("n").cast("bigint").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("w2", "n"))).alias("_c"),
        )
        .select(
            "w1",
            "total",
            F.transform_values("_c", lambda _, v: v.cast("double") / F.col("total").cast("double")).alias(
                "probs"
            ),
        )
    )


def frequency_rows(counts: DataFrame) -> DataFrame:
    """The file layout of frequencies: ``(w1, w2, p)`` rows plus one ``(w1, '', total)`` row
    per left token, values as 32-bit floats."""
    pairs = bigram_frequency(counts).select("w1", "w2", F.col("p").cast("float").alias("value"))
    totals = counts.groupBy("w1").agg(F.sum("n").cast("float").alias("value")).select(
        "w1", F.lit("").alias("w2"), "value"
    )
    return pairs.unionByName(totals)


def bigram_stripe_blocks(counts: DataFrame, size: int = 10_000) -> DataFrame:
    """The stripes cut into blocks of about ``size`` successors, dealt by a hash of the successor.

    A left token that many words follow takes several rows, so no row or task holds its whole
    map. All rows flattened (:func:`flatten_stripes`) are the pair counts.
    """
    blocks = counts.groupBy("w1").agg(F.ceil(F.count(F.lit(1)) / size).alias("_blocks"))
    dealt = counts.join(blocks, "w1").withColumn("block", F.pmod(F.xxhash64("w2"), F.col("_blocks")))
    return dealt.groupBy("w1", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("w2", "n"))).alias("successors")
    )


def line_parts(line: Mapping) -> list[int]:
    """Sentence ends, words and syllables of one line, given as ``line`` and its normalised ``words``."""
    words = line["words"] or []
    syllables = sum(max(1, len(re.findall("[aeiouy]+", w))) for w in words)
    return [len(re.findall("[.!?]+", line["line"] or "")), len(words), syllables]


def add_parts(a: list[int], b: list[int]) -> list[int]:
    """The parts of two stretches of a book taken together."""
    return [x + y for x, y in zip(a, b, strict=True)]


def book_readability(
    lines: DataFrame,
    line_fn: Callable[[Mapping], list[int]] = line_parts,
    book_fn: Callable[[list[int], list[int]], list[int]] = add_parts,
) -> DataFrame:
    """Reading ease of each book on the Flesch scale, from two functions that the user can replace.

    ``line_fn`` gives sentence ends, words and syllables of a line. ``book_fn`` puts those of
    two stretches of a book together; the order of the stretches must not matter, so that a long
    book is added up in many tasks. A book without words has no score.
    """
    parts = lines.select("book", F.struct("line", normalized_words("line").alias("words")).alias("parts"))
    per_book = reduce_udaf(map_udf(parts, "parts", line_fn, "array<bigint>"), ["book"], "parts", book_fn, "array<bigint>")
    counted = per_book.select(
        "book",
        F.greatest(F.col("parts")[0], F.lit(1)).alias("sentences"),
        F.col("parts")[1].alias("words"),
        F.col("parts")[2].alias("syllables"),
    )
    score = F.lit(206.835) - 1.015 * F.col("words") / F.col("sentences") - F.try_divide(84.6 * F.col("syllables"), F.col("words"))
    return counted.withColumn("score", score)


def collocations(counts: DataFrame, least: int = 2, least_score: float = 10.83) -> DataFrame:
    """Pairs seen at least ``least`` times and more often than chance, with their log-likelihood score.

    The default score is the 0.1% level of significance.
    """
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    firsts = counts.groupBy("w1").agg(F.sum("n").cast("double").alias("a"))
    seconds = counts.groupBy("w2").agg(F.sum("n").cast("double").alias("b"))
    pairs = counts.where(F.col("n") >= least).join(firsts, "w1").join(seconds, "w2")
    n, a, b = F.col("n").cast("double"), F.col("a"), F.col("b")
    cells = [
        (n, a * b / total),
        (a - n, a * (total - b) / total),
        (b - n, (total - a) * b / total),
        (total - a - b + n, (total - a) * (total - b) / total),
    ]
    score = sum((F.when(seen > 0, seen * F.ln(seen / chance)).otherwise(0.0) for seen, chance in cells), F.lit(0.0))
    scored = pairs.select("w1", "w2", "n", (a * b / total).alias("expected"), (2 * score).alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= least_score))


def count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Normalised words of all text files below ``path``: occurrences, and files that hold the word."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    per_file = normalized_rows(lines, "value", keep=("file",)).groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))


def bigram_summary(counts: DataFrame) -> DataFrame:
    """Distinct bigrams, total bigrams and bigrams seen once."""
    return counts.agg(
        F.count(F.lit(1)).alias("unique_n"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("n") == 1).alias("singletons"),
    )


def top_bigrams(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent bigrams, ties by ``w1`` then ``w2`` descending."""
    return top_k(counts, k, [F.desc("n"), F.desc("w1"), F.desc("w2")]).select(
        F.col("rank").cast("int"), "w1", "w2", "n"
    )


def top_successors(freq: DataFrame, word: str = "the", k: int = 10) -> DataFrame:
    """The ``k`` likeliest tokens to follow ``word`` (exact match), ties by ``w2`` descending."""
    return top_k(freq.where(F.col("w1") == word), k, [F.desc("p"), F.desc("w2")]).select(
        F.col("rank").cast("int"), "w2", "n", "total", "p"
    )


# -- count-file jobs ----------------------------------------------------------------------

STRIPE_PROBS = StructType(
    [
        StructField("w1", StringType()),
        StructField("total", LongType()),
        StructField("probs", MapType(StringType(), DoubleType())),
    ]
)


def write_word_counts(lines: DataFrame, path: str, files: int | None = None, replace: bool = False) -> DataFrame:
    """Count raw tokens, write ``word<TAB>n`` part files sorted by word, read them back."""
    countfiles.write_counts(word_count(lines), path, ["word"], files, replace=replace)
    return countfiles.read_counts(lines.sparkSession, path, "word")


def write_bigram_counts(lines: DataFrame, path: str, files: int | None = None, replace: bool = False) -> DataFrame:
    """Count bigrams, write ``w1<TAB>w2<TAB>n`` files (one ``w1`` per file), read them back."""
    countfiles.write_counts(bigram_count(lines), path, ["w1", "w2"], files, replace=replace)
    return countfiles.read_counts(lines.sparkSession, path, "bigram")


def write_bigram_stripes(lines: DataFrame, path: str, files: int | None = None, replace: bool = False) -> DataFrame:
    """Write the maps flattened, as :func:`write_bigram_counts` does, and read them back as maps."""
    return bigram_stripes(write_bigram_counts(lines, path, files, replace))


def write_bigram_frequencies(lines: DataFrame, path: str, files: int | None = None, replace: bool = False) -> DataFrame:
    """Write ``w1<TAB>w2<TAB>value`` files with the total row first per ``w1``; read back.

    The pair counts are stored once, as shares and totals both come from them.
    """
    rows = frequency_rows(pin(bigram_count(lines)))
    countfiles.write_counts(rows, path, ["w1", "w2"], files, replace=replace)
    return countfiles.read_counts(lines.sparkSession, path, "frequency")


def write_bigram_frequency_stripes(lines: DataFrame, path: str, files: int | None = None, replace: bool = False) -> DataFrame:
    """Write ``w1<TAB>total<TAB>{successor: p}`` lines sorted by ``w1``; read back."""
    stripes = bigram_frequency_stripes(bigram_count(lines))
    countfiles.write_map_lines(stripes, path, "w1", "probs", files, replace)
    return countfiles.read_map_lines(lines.sparkSession, path, STRIPE_PROBS)


def word_count_report(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Validate word-count files and report: rank 0 is the summary, ranks 1..k the top words."""
    counts = countfiles.read_counts(spark, path, "word")
    summary = word_summary(counts).select(
        F.lit(0).alias("rank"),
        F.lit(None).cast("string").alias("word"),
        F.col("unique_n").alias("n"),
        "total",
        "singletons",
        "mean",
    )
    top = top_words(counts, k).select(
        "rank",
        "word",
        "n",
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("singletons"),
        F.lit(None).cast("double").alias("mean"),
    )
    return summary.unionByName(top)


def bigram_count_report(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Validate bigram-count files and report: rank 0 the summary, ranks 1..k the top bigrams."""
    counts = countfiles.read_counts(spark, path, "bigram")
    summary = bigram_summary(counts).select(
        F.lit(0).alias("rank"),
        F.lit(None).cast("string").alias("w1"),
        F.lit(None).cast("string").alias("w2"),
        F.col("unique_n").alias("n"),
        "total",
        "singletons",
    )
    top = top_bigrams(counts, k).select(
        "rank", "w1", "w2", "n",
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("singletons"),
    )
    return summary.unionByName(top)


def successor_report(spark: SparkSession, path: str, word: str = "the", k: int = 10) -> DataFrame:
    """From frequency files: the word's total (rank 0) and its ``k`` likeliest successors."""
    rows = countfiles.read_counts(spark, path, "frequency").where(F.col("w1") == word)
    total = rows.where(F.col("w2") == "").select(F.lit(0).alias("rank"), "w2", "value")
    succ = top_k(rows.where(F.col("w2") != ""), k, [F.desc("value"), F.desc("w2")]).select(
        "rank", "w2", "value"
    )
    return total.unionByName(succ).select(F.col("rank").cast("int"), "w2", "value")


# -- jobs over the corpus table -------------------------------------------------------------

def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(corpus(spark, folder))


def word_count_normalized_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_normalized(corpus(spark, folder))


def top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(word_count(corpus(spark, folder)))


def normalized_top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(word_count_normalized(corpus(spark, folder)))


def word_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_summary(word_count(corpus(spark, folder)))


def bigram_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return bigram_count(corpus(spark, folder))


def bigram_stripes_job(spark: SparkSession, folder: str) -> DataFrame:
    return bigram_stripes(bigram_count(corpus(spark, folder)))


def bigram_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return bigram_frequency(bigram_count(corpus(spark, folder)))


def bigram_frequency_stripes_job(spark: SparkSession, folder: str) -> DataFrame:
    return bigram_frequency_stripes(bigram_count(corpus(spark, folder)))


def bigram_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return bigram_summary(bigram_count(corpus(spark, folder)))


def top_bigrams_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_bigrams(bigram_count(corpus(spark, folder)))


def top_successors_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_successors(bigram_frequency(bigram_count(corpus(spark, folder))), "the")


def book_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return book_word_counts(corpus(spark, folder))


def book_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return book_summary(corpus(spark, folder))


def word_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_forms(word_count(corpus(spark, folder)))


def inverted_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return inverted_index(corpus(spark, folder))


def inverted_index_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return inverted_index_blocks(corpus(spark, folder))


def line_numbering_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_numbering(corpus(spark, folder))


SAMPLE_SEED = 1900009193


def sample_lines_exact_job(spark: SparkSession, folder: str, n: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    return sample_exact(corpus(spark, folder), n, ["line_id"], seed).select("line_id", "book", "line_no", "line")


def sample_lines_with_replacement_job(
    spark: SparkSession, folder: str, n: int = 100, seed: int = SAMPLE_SEED
) -> DataFrame:
    lines = corpus(spark, folder).select("line_id", "book", "line_no", "line")
    return sample_with_replacement(lines, n, ["line_id"], seed)


def corpus_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return search(corpus(spark, folder), PHRASES)


def book_sentences_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentences(corpus(spark, folder))


def top_words_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words_approx(corpus(spark, folder))


def word_count_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_word_counts(corpus(spark, folder), output_dir(spark, "word_count_files"), replace=True)


def bigram_count_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_bigram_counts(corpus(spark, folder), output_dir(spark, "bigram_count_files"), replace=True)


def bigram_stripes_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_bigram_stripes(corpus(spark, folder), output_dir(spark, "bigram_stripes_files"), replace=True)


def bigram_frequency_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_bigram_frequencies(corpus(spark, folder), output_dir(spark, "bigram_frequency_files"), replace=True)


def bigram_frequency_stripes_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_bigram_frequency_stripes(
        corpus(spark, folder), output_dir(spark, "bigram_frequency_stripes_files"), replace=True
    )


def bigram_stripe_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return bigram_stripe_blocks(bigram_count(corpus(spark, folder)))


def book_readability_job(spark: SparkSession, folder: str) -> DataFrame:
    return book_readability(corpus(spark, folder))


def bigram_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(bigram_count(corpus(spark, folder)))
