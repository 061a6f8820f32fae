"""Tab-separated count files: the on-disk form of word, bigram and frequency counts.

Each output line is ``field<TAB>field...`` with no header and no quoting (tokens may start
with a quote, which a CSV writer would escape). Rows sharing the leading key land in one
part file, and each part file is sorted by its key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, LongType, StringType, StructField, StructType

# Field layouts of the three count-file kinds.
WORD_COUNTS = StructType([StructField("word", StringType()), StructField("n", LongType())])
BIGRAM_COUNTS = StructType(
    [StructField("w1", StringType()), StructField("w2", StringType()), StructField("n", LongType())]
)
BIGRAM_FREQUENCIES = StructType(
    [StructField("w1", StringType()), StructField("w2", StringType()), StructField("value", FloatType())]
)
KINDS = {"word": WORD_COUNTS, "bigram": BIGRAM_COUNTS, "frequency": BIGRAM_FREQUENCIES}


def write_counts(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    files: int | None = None,
    cluster_on: str | None = None,
    replace: bool = False,
) -> None:
    """Write ``df`` as tab-separated part files at ``path``.

    An existing ``path`` is an error unless ``replace`` is set, in which case the earlier
    output there is replaced (the caller names a folder it owns).

    Rows are hash-partitioned on ``cluster_on`` (default: the first key) into ``files``
    part files (default: the session's shuffle partition count, so no single task writes
    everything), then sorted within each file by ``keys``.
    """
    spark = df.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cluster = cluster_on or keys[0]
    text = F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns]).alias("value")
    (
        df.repartition(files, cluster)
        .sortWithinPartitions(*keys)
        .select(text)
        .write.mode(_mode(replace))
        .text(path)
    )


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def read_count_lines(spark: SparkSession, path: str, fields: int) -> DataFrame:
    """Part files of a count folder split into ``fields`` strings per line.

    Files whose names start with ``_`` or ``.`` are skipped by the file source. A line with
    any other number of tab-separated fields fails the job.
    """
    parts = F.split(F.col("value"), "\t", -1)
    checked = F.when(
        F.size(parts) == fields, parts
    ).otherwise(F.raise_error(F.concat(F.lit(f"expected {fields} tab-separated fields: "), F.col("value"))))
    return spark.read.text(path).select(checked.alias("f"))


def _typed(field: str, dtype: DataType, raw) -> F.Column:
    if isinstance(dtype, StringType):
        return raw.alias(field)
    value = raw.try_cast(dtype)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {field}: "), F.coalesce(raw, F.lit("null"))))
    ).alias(field)


def read_counts(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Load a folder of count files: ``kind`` is ``word``, ``bigram`` or ``frequency``.

    Numbers that do not parse fail the job rather than turning into nulls.
    """
    schema = KINDS[kind]
    rows = read_count_lines(spark, path, len(schema.fields))
    return rows.select(
        *[_typed(f.name, f.dataType, F.col("f")[i]) for i, f in enumerate(schema.fields)]
    )


def write_map_lines(
    df: DataFrame, path: str, key: str, map_col: str, files: int | None = None, replace: bool = False
) -> None:
    """Write ``key<TAB>json(map)`` lines, clustered and sorted by ``key`` (``replace`` as in
    :func:`write_counts`)."""
    spark = df.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    extra = [c for c in df.columns if c not in (key, map_col)]
    fields = [F.col(key)] + [F.col(c).cast("string") for c in extra] + [F.to_json(F.col(map_col))]
    (
        df.repartition(files, key)
        .sortWithinPartitions(key)
        .select(F.concat_ws("\t", *fields).alias("value"))
        .write.mode(_mode(replace))
        .text(path)
    )


def read_map_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_map_lines`; the last field of ``schema`` is the map."""
    rows = read_count_lines(spark, path, len(schema.fields))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.col("f")[i]
        if i == len(schema.fields) - 1:
            cols.append(F.from_json(raw, f.dataType).alias(f.name))
        else:
            cols.append(_typed(f.name, f.dataType, raw))
    return rows.select(*cols)
