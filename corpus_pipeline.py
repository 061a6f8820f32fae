"""A training corpus from raw documents, in stages that each keep their result.

``run(spark, folder)`` reads ``<folder>/documents.parquet``, drops texts without a recognisable language,
keeps one document of each group of near-duplicates, cuts out passages that stand earlier in the corpus,
mixes sources to their target weights, and encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import jobs, language, mixing, near_text, pieces, repeats
from quarry.session import scratch_dir

#: Below this share of belief in its best language a text counts as having none.
LEAST_SCORE = 0.5
#: Documents are compared by runs of so many words; shorter runs also match texts that only share phrases.
SHINGLE_WORDS = 5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found; texts without one go."""
    found = language.predict(docs, language.fit(docs))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once if its row is repeated."""
    groups = near_text.near_duplicates(docs, shingle_words=SHINGLE_WORDS)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier; documents with nothing left go.

    A cut through a character drops what is left of it.
    """
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")])
    row = F.struct(others.alias("others"), F.isnull("text").alias("missing"), F.col("n_chars"))
    found = repeats.remove_repeats(docs, carry=row, characters=True)
    cut = F.col("n_removed") > 0
    text = F.when(~F.col("carried.missing"), F.col("kept").cast("string"))
    rest = found.select("carried.*", cut.alias("cut"), text.alias("text")).where("not cut or length(trim(text)) > 0")
    n_chars = F.when(F.col("cut"), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return rest.select("others.*", "text", n_chars.alias("n_chars")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring domains, languages and sources to their weights; no document comes twice."""
    levels = [jobs.domain(), F.col("lang"), F.col("source")]
    return mixing.mix_sources(docs, levels, jobs.MIX, share=0.8, epochs=1).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn; each result is written below the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
