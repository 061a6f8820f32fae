"""Log reports over the access log read as a stream of files.

Lines are parsed as in the batch reports. A line delivered twice is dropped by its id and delivery
time (copies are exact). The memory of ids expires 72 hours behind the newest delivery of earlier
batches, and lines delivered before that are dropped with it, so files have to appear in order of
delivery to within 72 hours. The watermark never looks at the time written in a line, so one line
dated in the future or the past changes nothing for the others. Each micro-batch writes its own
sums, and the report adds them up.

Each job runs its query to completion (``availableNow``) with a checkpoint, writes through
the idempotent epoch sink, and returns the final table. Rerunning with the same checkpoint
after a stop resumes from the last committed batch: nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.weblog import event_instant, parse_log, utc_clock
from quarry.plans.weblog import RAW_SCHEMA
from quarry.streaming.sinks import epoch_writer, epochs

LATENESS = "72 hours"
BATCH_BYTES = 8 << 30


def read_stream(spark: SparkSession, source: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Parquet files of raw log lines appearing in ``source``, oldest first."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)


def accepted_events(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Accepted requests with the instant ``event_at``, each ``line_id`` once."""
    once = (
        lines.withColumn("delivered_at", F.col("received_at").cast("timestamp"))
        .withWatermark("delivered_at", lateness)
        .dropDuplicates(["line_id", "delivered_at"])
    )
    parsed = parse_log(once, keep=("line_id",), zone=True)
    return parsed.where("parsed").withColumn("event_at", event_instant(F.col("date_time"), F.col("zone")))


def _run(events: DataFrame, summarise: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> None:
    query = (
        events.writeStream.outputMode("append")
        .foreachBatch(epoch_writer(sink, summarise))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def status_counts_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Accepted requests per response code over all that has arrived."""
    events = accepted_events(read_stream(spark, source, bytes_per_batch))
    _run(events, lambda batch: batch.groupBy("response_code").agg(F.count(F.lit(1)).alias("n")), sink, checkpoint)
    counts = epochs(spark, sink, "response_code int, n bigint")
    return counts.groupBy("response_code").agg(F.sum("n").alias("n"))


def hourly_traffic_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Requests, distinct hosts and bytes per one-hour UTC event-time window.

    Batches keep one sum per window and host, so distinct hosts are exact over all of them.
    """

    def per_host(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(F.window("event_at", "1 hour").alias("w"), "host")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
            .select(utc_clock(F.col("w.start")).alias("window_start"), "host", "requests", "bytes")
        )

    _run(accepted_events(read_stream(spark, source, bytes_per_batch)), per_host, sink, checkpoint)
    sums = epochs(spark, sink, "window_start timestamp_ntz, host string, requests bigint, bytes bigint")
    hosts = sums.groupBy("window_start", "host").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return hosts.groupBy("window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )
