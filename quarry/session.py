"""Session-level helpers: where jobs keep durable intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or keep files between runs write below this folder, so that
    a lost executor never takes the only copy with it. The setting is read, never invented:
    a session without it cannot run such jobs.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        # getCheckpointDir returns "<dir>/<uuid>"; keep files beside it, not inside it.
        return path.rsplit("/", 1)[0]
    conf = spark.conf.get(CHECKPOINT_SETTING, None)
    if not conf:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable target."""
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)


def pin(df: DataFrame, free_disk: bool = False) -> DataFrame:
    """Materialise a DataFrame to reliable storage and cut its lineage.

    Used where later steps must see exactly the same rows and partition boundaries as
    earlier ones (for example gap-free numbering), even if executors are lost. With ``free_disk``
    Spark drops the shuffle files behind the rows at once, not when it next looks for unused ones.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if not free_disk:
        return df.checkpoint(eager=True)
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a DataFrame keeps the setting it was made under
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)


def output_dir(spark: SparkSession, name: str) -> str:
    """A stable output folder below the shared folder, for jobs that write files."""
    return f"{shared_dir(spark)}/quarry-output/{name}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/quarry-scratch/{name}-{uuid.uuid4().hex}"
