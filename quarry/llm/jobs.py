"""The operators of this package over whole tables, with the settings meant for production.

Each job reads ``<folder>/<table>.parquet`` and returns a digest of the operator's result: ids, counts
and hashes instead of texts, so results of large runs can be kept and compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    chat, html_text, language, licences, line_dedup, mixing, near_text, pieces, repeats, vectors, whitening,
)
from quarry.sources.tables import read_table

#: Share of the mix for text crawled at large and for chosen sources; languages and sources weigh alike.
MIX = {("crawl",): 0.4, ("chosen",): 0.6}
CRAWLED = ("src0",)


def chat_digest(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, told by hashes of what is read back from the output.

    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256`` the
    text that carries loss, escapes undone.
    """
    import hashlib

    import pyarrow as pa

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["text"]
                turns_ = chat.read_back(text)
                data = text.encode()
                loss = "".join(
                    chat.unescape(data[a:b].decode()) for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True)
                )
                whole = "".join(f"{role}\n{body}\n" for role, body in turns_)
                rows.append(
                    {
                        "conv_id": row["conv_id"],
                        "n_turns": len(turns_),
                        "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
                        "loss_chars": len(loss),
                        "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                        "formatted_chars": len(text),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    return chat.format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def licence_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def near_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their word pairs."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = read_table(spark, folder, "embeddings")
    return vectors.nearest(table, table.where("vec_id % 20 = 0"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all tokens, mixed by domain, language and source; a document may come up to four times."""
    docs = read_table(spark, folder, "documents").withColumn("domain", domain())
    mixed = mixing.mix_sources(docs, [F.col("domain"), F.col("lang"), F.col("source")], MIX)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_chars")


def domain():
    return F.when(F.col("source").isin(*CRAWLED), "crawl").otherwise("chosen")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    out = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), piece_model())


def piece_model() -> str:
    """The vocabulary file in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", language.held_out().alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    out = line_dedup.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select(
        "doc_id",
        F.col("lines").alias("n_lines"),
        F.col("lines_dropped").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four strongest whitened directions, a row for each."""
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    grid = whitening.on_grid(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    fit, blocks = whitening.fit_whitening(grid)
    if fit is None or not len(fit.values):
        return spark.createDataFrame([], columns)
    error = whitening.identity_error(fit, blocks)
    rows = whitening.whiten(grid, fit).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*[F.lit(float(v / fit.trace)) for v in fit.values]), F.col("at") + 1)
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
