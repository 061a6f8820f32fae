r"""DuckDB statements of the text jobs, used to check them over the same tables.

Tokens are runs of characters other than space, \t, \n, \x0B, \f and \r; the class is
spelt out because DuckDB's \s omits the vertical tab.
"""

_TOKENS = r"""
toks AS (
  SELECT line_id, book, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS t FROM corpus_lines
)"""

_NORMALIZED = r"""
norm AS (
  SELECT line_id, book,
         regexp_replace(
           regexp_replace(lower(line), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z', '', 'g'),
           '[^a-z0-9 ]', '', 'g') AS text
  FROM corpus_lines
),
nwords AS (SELECT book, unnest(regexp_extract_all(text, '[a-z0-9]+')) AS word FROM norm)"""

_WORDS = _TOKENS + r""",
words AS (SELECT unnest(t) AS word FROM toks),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)"""

_PAIRS = _TOKENS + r""",
pairs AS (SELECT unnest(t[1:len(t) - 1]) AS w1, unnest(t[2:len(t)]) AS w2 FROM toks WHERE len(t) > 1),
bigrams AS (SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2),
freq AS (
  SELECT w1, w2, n, (sum(n) OVER (PARTITION BY w1))::BIGINT AS total,
         n::DOUBLE / (sum(n) OVER (PARTITION BY w1))::DOUBLE AS p
  FROM bigrams
)"""

WORD_COUNT_SQL = "WITH" + _WORDS + "\nSELECT word, n FROM counts"

WORD_COUNT_NORMALIZED_SQL = (
    "WITH" + _NORMALIZED + "\nSELECT word, count(*)::BIGINT AS n FROM nwords GROUP BY word"
)

BOOK_WORD_COUNTS_SQL = (
    "WITH" + _NORMALIZED + "\nSELECT book, word, count(*)::BIGINT AS n FROM nwords GROUP BY book, word"
)

TOP_WORDS_SQL = "WITH" + _WORDS + """
SELECT (row_number() OVER (ORDER BY n DESC, word DESC))::INT AS rank, word, n
FROM counts ORDER BY n DESC, word DESC LIMIT 10"""

NORMALIZED_TOP_WORDS_SQL = "WITH" + _NORMALIZED + """,
counts AS (SELECT word, count(*)::BIGINT AS n FROM nwords GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word DESC))::INT AS rank, word, n
FROM counts ORDER BY n DESC, word DESC LIMIT 10"""

WORD_SUMMARY_SQL = "WITH" + _WORDS + """
SELECT count(*)::BIGINT AS unique_n, coalesce(sum(n), 0)::BIGINT AS total,
       count(*) FILTER (WHERE n = 1)::BIGINT AS singletons,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(n)::DOUBLE / count(*) END AS mean
FROM counts"""

# Upper-case forms from Unicode's special casing that DuckDB's upper() does not apply:
# sharp s and the Latin ligatures, each becoming several capital letters.
_SPECIAL_UPPER = [
    ("\u00df", "SS"),
    ("\ufb00", "FF"),
    ("\ufb01", "FI"),
    ("\ufb02", "FL"),
    ("\ufb03", "FFI"),
    ("\ufb04", "FFL"),
    ("\ufb05", "ST"),
    ("\ufb06", "ST"),
]


def _full_upper(expr: str) -> str:
    for char, capitals in _SPECIAL_UPPER:
        expr = f"replace({expr}, '{char}', '{capitals}')"
    return f"upper({expr})"


WORD_FORMS_SQL = "WITH" + _WORDS + f"""
SELECT word, word || 's' AS plural, {_full_upper("word")} AS upper, length(word)::INT AS length FROM counts"""

INVERTED_INDEX_SQL = "WITH" + _TOKENS + """,
occ AS (SELECT line_id, unnest(t) AS word FROM toks)
SELECT word, list(line_id ORDER BY line_id) AS line_ids FROM occ GROUP BY word"""

LINE_NUMBERING_SQL = "WITH" + _NORMALIZED + """
SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS idx, text FROM norm"""

BIGRAM_COUNT_SQL = "WITH" + _PAIRS + "\nSELECT w1, w2, n FROM bigrams"

BIGRAM_STRIPES_SQL = "WITH" + _PAIRS + """
SELECT w1, map_from_entries(list(struct_pack(k := w2, v := n))) AS successors FROM bigrams GROUP BY w1"""

BIGRAM_FREQUENCY_SQL = "WITH" + _PAIRS + "\nSELECT w1, w2, n, total, p FROM freq"

BIGRAM_FREQUENCY_STRIPES_SQL = "WITH" + _PAIRS + """
SELECT w1, any_value(total) AS total, map_from_entries(list(struct_pack(k := w2, v := p))) AS probs
FROM freq GROUP BY w1"""

BIGRAM_FREQUENCY_FILES_SQL = "WITH" + _PAIRS + """
SELECT w1, w2, p::FLOAT AS value FROM freq
UNION ALL
SELECT w1, '' AS w2, any_value(total)::FLOAT AS value FROM freq GROUP BY w1"""

BIGRAM_SUMMARY_SQL = "WITH" + _PAIRS + """
SELECT count(*)::BIGINT AS unique_n, coalesce(sum(n), 0)::BIGINT AS total,
       count(*) FILTER (WHERE n = 1)::BIGINT AS singletons
FROM bigrams"""

TOP_BIGRAMS_SQL = "WITH" + _PAIRS + """
SELECT (row_number() OVER (ORDER BY n DESC, w1 DESC, w2 DESC))::INT AS rank, w1, w2, n
FROM bigrams ORDER BY n DESC, w1 DESC, w2 DESC LIMIT 10"""

TOP_SUCCESSORS_SQL = "WITH" + _PAIRS + """
SELECT (row_number() OVER (ORDER BY p DESC, w2 DESC))::INT AS rank, w2, n, total, p
FROM freq WHERE w1 = 'the' ORDER BY p DESC, w2 DESC LIMIT 10"""

WORD_COUNT_REPORT_SQL = "WITH" + _WORDS + """
SELECT 0 AS rank, NULL::VARCHAR AS word, count(*)::BIGINT AS n, sum(n)::BIGINT AS total,
       count(*) FILTER (WHERE n = 1)::BIGINT AS singletons, sum(n)::DOUBLE / count(*) AS mean
FROM counts
UNION ALL
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY n DESC, word DESC))::INT AS rank, word, n,
         NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE
  FROM counts ORDER BY n DESC, word DESC LIMIT 10)"""

BIGRAM_COUNT_REPORT_SQL = "WITH" + _PAIRS + """
SELECT 0 AS rank, NULL::VARCHAR AS w1, NULL::VARCHAR AS w2, count(*)::BIGINT AS n,
       sum(n)::BIGINT AS total, count(*) FILTER (WHERE n = 1)::BIGINT AS singletons
FROM bigrams
UNION ALL
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY n DESC, w1 DESC, w2 DESC))::INT AS rank, w1, w2, n,
         NULL::BIGINT, NULL::BIGINT
  FROM bigrams ORDER BY n DESC, w1 DESC, w2 DESC LIMIT 10)"""

SUCCESSOR_REPORT_SQL = "WITH" + _PAIRS + """,
rows AS (SELECT w2, p::FLOAT AS value FROM freq WHERE w1 = 'the')
SELECT 0 AS rank, '' AS w2, any_value(total)::FLOAT AS value FROM freq WHERE w1 = 'the' HAVING count(*) > 0
UNION ALL
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY value DESC, w2 DESC))::INT AS rank, w2, value
  FROM rows ORDER BY value DESC, w2 DESC LIMIT 10)"""

BOOK_SUMMARY_SQL = "WITH" + _NORMALIZED + """,
c AS (SELECT book, word, count(*) AS n FROM nwords GROUP BY book, word),
b AS (SELECT book, count(*)::BIGINT AS unique_n, sum(n)::BIGINT AS total,
             count(*) FILTER (WHERE n = 1)::BIGINT AS singletons FROM c GROUP BY book),
l AS (SELECT book, count(*)::BIGINT AS lines FROM corpus_lines GROUP BY book)
SELECT l.book, lines, coalesce(unique_n, 0)::BIGINT AS unique_n, coalesce(total, 0)::BIGINT AS total,
       coalesce(singletons, 0)::BIGINT AS singletons
FROM l LEFT JOIN b USING (book)"""

INVERTED_INDEX_BLOCKS_SQL = "WITH" + _TOKENS + """,
occ AS (SELECT line_id, unnest(t) AS word FROM toks)
SELECT word, (line_id // 100000)::BIGINT AS block, list(line_id ORDER BY line_id) AS line_ids
FROM occ GROUP BY word, line_id // 100000"""

BIGRAM_COLLOCATIONS_SQL = "WITH" + _PAIRS + """,
t AS (SELECT w1, w2, n, sum(n) OVER (PARTITION BY w1)::DOUBLE AS a, sum(n) OVER (PARTITION BY w2)::DOUBLE AS b,
        sum(n) OVER ()::DOUBLE AS t FROM bigrams),
s AS (SELECT w1, w2, n, a * b / t AS expected, 2 * (n * ln(n / (a * b / t))
        + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
        + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END) AS score
      FROM t WHERE n >= 2)
SELECT * FROM s WHERE n > expected AND score >= 10.83"""

BOOK_READABILITY_SQL = "WITH" + _NORMALIZED + r""",
ends AS (
  SELECT book, greatest(sum(len(regexp_extract_all(line, '[.!?]+'))), 1)::BIGINT AS sentences FROM corpus_lines GROUP BY book
),
spoken AS (
  SELECT book, count(*)::BIGINT AS words, sum(greatest(len(regexp_extract_all(word, '[aeiouy]+')), 1))::BIGINT AS syllables
  FROM nwords GROUP BY book
)
SELECT ends.book, sentences, coalesce(words, 0)::BIGINT AS words, coalesce(syllables, 0)::BIGINT AS syllables,
       206.835::DOUBLE - 1.015::DOUBLE * words / sentences - 84.6::DOUBLE * syllables / words AS score
FROM ends LEFT JOIN spoken ON ends.book IS NOT DISTINCT FROM spoken.book"""

BOOK_SENTENCES_SQL = r"""
WITH l AS (SELECT book, line_no, line_id, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS tokens FROM corpus_lines),
t AS (
  SELECT book, line_no, line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM l
  UNION ALL SELECT book, line_no, line_id, NULL, 0 FROM l WHERE len(tokens) = 0),
e AS (
  SELECT *, count(*) FILTER (token IS NULL OR regexp_matches(token, '[.!?]["''”’)\]]*$'))
            OVER (PARTITION BY book ORDER BY line_no, line_id, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS part FROM t)
SELECT book, row_number() OVER (PARTITION BY book ORDER BY part) AS sentence_no, first(line_id ORDER BY line_no, line_id) AS first_line,
       last(line_id ORDER BY line_no, line_id) AS last_line, count(*) AS words, string_agg(token, ' ' ORDER BY line_no, line_id, place) AS text
FROM e WHERE token IS NOT NULL GROUP BY book, part"""

CORPUS_SEARCH_SQL = "WITH" + _NORMALIZED + r""",
l AS (SELECT line_id, book, regexp_extract_all(text, '[a-z0-9]+') AS words FROM norm WHERE regexp_matches(text, '[a-z0-9]')),
q AS (SELECT * FROM (VALUES ('Then what would there have been?', ['then', 'what', 'would', 'there', 'have', 'been']),
                            ('no more', ['no', 'more']), ('CHAPTER 12', ['chapter', '12'])) v(phrase, asked)),
w AS (SELECT phrase, unnest(asked) AS word FROM q),
f AS (SELECT word, count(*) AS df FROM (SELECT DISTINCT word FROM w) d JOIN l ON list_contains(words, word) GROUP BY word),
s AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM l),
t AS (SELECT phrase, line_id, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf, len(list_filter(words, lambda x: x = word)) AS tf, len(words) / mean AS size
      FROM w JOIN f USING (word) JOIN l ON list_contains(words, word), s),
r AS (SELECT phrase, line_id, round(sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size))), 6) AS score FROM t GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, line_id)::INT AS rank FROM r)
SELECT phrase, rank, line_id, c.book, c.line, score FROM k JOIN corpus_lines c USING (line_id) WHERE rank <= 10"""
