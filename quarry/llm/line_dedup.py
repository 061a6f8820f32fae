"""Lines that many documents share: menus, notices, signatures.

Lines are told apart by 128 bits of hash. The hashes are dealt to tasks by range, with document and
position as further keys, so that even a line on a third of all documents spreads over many tasks. In
each task they lie in order of document and position, and one pass finds where a line stands in a
document for the first time. What comes back is small: for each document that loses lines, the runs of
lines to keep, which is its keep bitmap, run-length compressed. Texts take no part until the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import pin

WHITE = "\t\n\x0b\f\r "
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["_h1", "_h2"]
DOCUMENT = ["_id", "_text_hash"]
#: A line with more than this share of all shared lines is dealt with apart; there are fewer than 1 / HOT such lines.
HOT = 0.001


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    line = F.btrim(line, F.lit(WHITE))
    plain = F.length(line) == F.octet_length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """For each document that loses lines, ``keep`` as runs ``start, length`` of lines, counted from 0.

    A line goes if its key has ``min_chars`` code points or more and stands in ``min_docs`` documents or
    more; with ``keep_first`` its first place stays, by document id and position. Documents are known by
    ``_id`` and ``_text_hash``, so rows with the same id and text count as one document, and rows that
    share an id only, or have none, as different ones. Texts may be of any length.
    """
    identity = [F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text_hash")]
    key = F.col("_key")
    lines = docs.select(*identity, F.posexplode(text_lines(F.col(text_col))).alias("_at", "_line"))
    lines = lines.select(*DOCUMENT, "_at", line_key(F.col("_line")).alias("_key")).where(F.length(key) >= min_chars)
    lines = pin(lines.select(*DOCUMENT, "_at", F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit(1), key).alias("_h2")))

    dealt = lines.repartitionByRange(*HASH, *DOCUMENT).sortWithinPartitions(*HASH, *DOCUMENT, "_at")
    before = F.lag("_at").over(Window.partitionBy(*HASH, *DOCUMENT).orderBy("_at"))
    place = F.struct(*DOCUMENT, "_at")
    shared = dealt.withColumn("_first", before.isNull()).groupBy(*HASH).agg(
        F.count_if("_first").alias("_docs"), F.count(F.lit(1)).alias("_lines"), F.min(place).alias("_kept")
    )
    shared = pin(shared.where(F.col("_docs") >= min_docs))

    total = shared.agg(F.sum("_lines")).scalar()
    hot = F.broadcast(shared.where(F.col("_lines") > total * HOT))
    rest = shared.where(F.col("_lines") <= total * HOT)
    dropped = lines.join(hot, HASH).unionByName(lines.join(hot, HASH, "left_anti").join(rest, HASH))
    if keep_first:
        dropped = dropped.where(~place.eqNullSafe(F.col("_kept")))

    borders = F.concat(F.array(F.lit(-1)), F.sort_array(F.collect_set("_at")))
    gaps = dropped.groupBy(*DOCUMENT).agg(borders.alias("_gone"))
    ends = F.concat(F.slice("_gone", 2, F.size("_gone")), F.array(F.lit(None).cast("int")))
    runs = F.transform(
        F.arrays_zip(F.col("_gone").alias("a"), ends.alias("b")),
        # The last run has no length: it goes to the end of the text.
        lambda run: F.struct((run["a"] + 1).alias("start"), (run["b"] - run["a"] - 1).alias("length")),
    )
    kept = F.filter(runs, lambda run: run["length"].isNull() | (run["length"] > 0))
    return gaps.select(*DOCUMENT, kept.alias("keep"), (F.size("_gone") - 1).cast("long").alias("dropped"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """``docs`` with ``kept_text``, ``lines`` (before) and ``lines_dropped``; see ``keep_bitmaps`` for the rule.

    Every row comes back with all its columns; one that has a name of the three new ones is replaced. A text
    that is null and one that loses all its lines are empty in ``kept_text``. An empty table gives an empty one.
    """
    maps = keep_bitmaps(docs, id_col, text_col, **rule)
    same = docs[id_col].eqNullSafe(maps["_id"]) & (F.xxhash64(docs[text_col]) == maps["_text_hash"])
    old = [docs[c] for c in docs.columns if c not in ("kept_text", "lines", "lines_dropped")]
    joined = docs.join(maps, same, "left").select(
        F.struct(*old).alias("doc"),  # so that no column of the input clashes with those below
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        maps["keep"].alias("keep"),
        F.coalesce(maps["dropped"], F.lit(0)).cast("long").alias("lines_dropped"),
        F.inline(F.array(F.struct(text_lines(docs[text_col]).alias("lines")))),
    )
    lines = F.col("lines")
    kept = F.transform("keep", lambda run: F.slice(lines, run["start"] + 1, F.coalesce(run["length"], F.size(lines))))
    text = F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n"))
    return joined.select("doc.*", text.alias("kept_text"), F.size(lines).cast("long").alias("lines"), "lines_dropped")


#: What the job over ``documents`` returns, for a database that has the same table.
SHARED_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keys AS (
  SELECT *, translate(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
shared AS (SELECT key FROM keys WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (shared.key IS NULL), '')) AS kept_sha256
FROM keys LEFT JOIN shared USING (key) GROUP BY doc_id
"""
