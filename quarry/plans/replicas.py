"""Checksum manifests of stored files and verification of a replica against its origin.

The input holds one row per stored file (``store``, ``path``, ``content``, ...). Digests
are computed where the content lives; only ``(path, length, digests)`` rows take part in
the comparison shuffle, never the contents themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import pin, scratch_dir
from quarry.sources.tables import read_table

FILES = "stored_files"


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored files of all stores."""
    return read_table(spark, folder, FILES)


def file_manifest(files: DataFrame) -> DataFrame:
    """Per file: store, path, byte length and MD5 as 32 lower-case hex digits."""
    return files.select(
        "store",
        "path",
        F.octet_length("content").cast("bigint").alias("length"),
        F.md5("content").alias("md5"),
    )


def verify_manifest(files: DataFrame, origin: str = "origin", replica: str = "replica") -> DataFrame:
    """Label each path ``ok``, ``changed``, ``missing`` (origin only) or ``extra`` (replica only).

    The contents are read once: every file's length, MD5 and SHA-256 are computed where it
    is scanned, and only those small rows are grouped by path. Two files are identical
    when length and both digests agree.
    """
    digests = files.where(F.col("store").isin(origin, replica)).select(
        "path",
        (F.col("store") == origin).alias("_o"),
        F.octet_length("content").alias("_len"),
        F.md5("content").alias("_md5"),
        F.sha2("content", 256).alias("_sha"),
    )

    def side(flag, col):
        return F.max(F.when(F.col("_o") == flag, F.col(col)))

    per_path = digests.groupBy("path").agg(
        side(True, "_len").alias("ol"), side(True, "_md5").alias("origin_md5"), side(True, "_sha").alias("os"),
        side(False, "_len").alias("rl"), side(False, "_md5").alias("replica_md5"), side(False, "_sha").alias("rs"),
    )
    same = (F.col("ol") == F.col("rl")) & (F.col("origin_md5") == F.col("replica_md5")) & (F.col("os") == F.col("rs"))
    status = (
        F.when(F.col("replica_md5").isNull(), "missing")
        .when(F.col("origin_md5").isNull(), "extra")
        .when(same, "ok")
        .otherwise("changed")
    )
    return per_path.select("path", status.alias("status"), "origin_md5", "replica_md5")


def repair_replica(files: DataFrame, target: str, origin: str = "origin", replica: str = "replica") -> DataFrame:
    """Copy files that the replica lacks or holds with other content, and report every path.

    A store is a table of files; of several rows for a path the newest counts, then the one
    with the largest ``file_id``. The copies are written to ``target``, a new folder, as rows
    ``path, modified_at, content``; what the replica holds already stays as it is (see
    :func:`repaired`). They are read back, and a copy whose digest differs from the origin's
    is an error. Returns ``path``, ``action`` (``copied``, ``replaced``, ``kept``, or ``extra``
    for files of the replica alone), and ``length`` and ``md5`` of the file now in the replica.

    Only digests are grouped by path. Contents are read once for them and once for the copies.
    """
    newest = F.struct(
        "modified_at",
        "file_id",
        F.octet_length("content").cast("bigint").alias("length"),
        F.md5("content").alias("md5"),
        F.sha2("content", 256).alias("sha"),
    )
    found = files.where(F.col("store").isin(origin, replica)).select("path", "store", newest.alias("file"))
    both = found.groupBy("path").agg(
        F.max(F.when(F.col("store") == origin, F.col("file"))).alias("o"),
        F.max(F.when(F.col("store") == replica, F.col("file"))).alias("r"),
    )
    same = (F.col("o.length") == F.col("r.length")) & (F.col("o.md5") == F.col("r.md5")) & (F.col("o.sha") == F.col("r.sha"))
    action = F.when(F.isnull("o"), "extra").when(F.isnull("r"), "copied").when(same, "kept").otherwise("replaced")
    report = pin(both.select("path", action.alias("action"), F.coalesce("o", "r").alias("file")))

    wanted = report.where(F.col("action").isin("copied", "replaced")).select("path", "file.*")
    source = files.where(F.col("store") == origin).select("path", "file_id", "modified_at", "content")
    source.join(wanted, ["path", "file_id", "modified_at"], "left_semi").drop("file_id").write.parquet(target)
    copies = files.sparkSession.read.parquet(target).select("path", F.sha2("content", 256).alias("copy"))
    broken = wanted.join(copies, "path", "left").where(~F.col("copy").eqNullSafe(F.col("sha"))).count()
    if broken:
        raise RuntimeError(f"{broken} copies in {target} differ from their origin")
    return report.select("path", "action", "file.length", "file.md5")


def repaired(files: DataFrame, copies: DataFrame, replica: str = "replica") -> DataFrame:
    """The stores after a repair: copies take the place of the replica's files at their paths."""
    old = files.join(copies.select("path", F.lit(replica).alias("store")), ["path", "store"], "left_anti")
    new = copies.withColumns({"store": F.lit(replica), "file_id": F.lit(0).cast("bigint")})
    return old.unionByName(new)


def repair_replica_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_replica(stored_files(spark, folder), scratch_dir(spark, "replica-copies"))


def file_manifest_job(spark, folder):
    return file_manifest(stored_files(spark, folder))


def verify_manifest_job(spark, folder):
    return verify_manifest(stored_files(spark, folder))


FILE_MANIFEST_SQL = "SELECT store, path, octet_length(content)::BIGINT AS length, md5(content) AS md5 FROM stored_files"

VERIFY_MANIFEST_SQL = """
WITH o AS (SELECT path, md5(content) AS m, content FROM stored_files WHERE store = 'origin'),
     r AS (SELECT path, md5(content) AS m, content FROM stored_files WHERE store = 'replica')
SELECT coalesce(o.path, r.path) AS path,
       CASE WHEN r.path IS NULL THEN 'missing' WHEN o.path IS NULL THEN 'extra'
            WHEN o.content = r.content THEN 'ok' ELSE 'changed' END AS status,
       o.m AS origin_md5, r.m AS replica_md5
FROM o FULL OUTER JOIN r ON o.path = r.path"""

REPAIR_REPLICA_SQL = """
WITH newest AS (
  SELECT store, path, content FROM stored_files
  QUALIFY row_number() OVER (PARTITION BY store, path ORDER BY modified_at DESC, file_id DESC) = 1),
     o AS (SELECT path, content FROM newest WHERE store = 'origin'),
     r AS (SELECT path, content FROM newest WHERE store = 'replica')
SELECT coalesce(o.path, r.path) AS path,
       CASE WHEN o.path IS NULL THEN 'extra' WHEN r.path IS NULL THEN 'copied'
            WHEN o.content = r.content THEN 'kept' ELSE 'replaced' END AS action,
       octet_length(coalesce(o.content, r.content))::BIGINT AS length,
       md5(coalesce(o.content, r.content)) AS md5
FROM o FULL OUTER JOIN r ON o.path = r.path"""
