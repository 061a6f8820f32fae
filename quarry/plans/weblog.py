"""Web-server access-log analytics.

The raw table holds one row per delivered line (``line_id``, ``source``, ``received_at``,
``line``); a record delivered twice appears as two identical rows. Every report counts each
``line_id`` once and reads the requests the lenient parser accepts. Parsing is a narrow,
code-generated projection; de-duplication is one shuffle on ``line_id`` that carries only
the columns a report needs (Catalyst prunes the rest before the exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.weblog import FIELDS, LENIENT_PATTERN, STRICT_PATTERN, event_instant, parse_log, utc_clock
from quarry.operators.relational import top_k
from quarry.operators.sampling import sample_weighted
from quarry.operators.scan import running_totals
from quarry.session import output_dir, scratch_dir
from quarry.sources.tables import read_table

LOG = "log_lines"
AUDIT_SEED = 20260801
# Declared layout of the raw log table: one row per delivered line.
RAW_SCHEMA = "line_id bigint, source string, received_at timestamp_ntz, line string"
PARSED_COLUMNS = ["line_id", "line", "parsed", *FIELDS]


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log table, read with its declared schema."""
    return read_table(spark, folder, LOG, RAW_SCHEMA)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    A redelivered record is an exact copy, and everything derived from it is equal too,
    so ``distinct`` over the carried columns keeps one row per ``line_id``. Unlike keeping
    the first value per key, it runs as a hash aggregate with map-side de-duplication
    whatever the column types.
    """
    return lines.distinct()


def parse_lines(lines: DataFrame, pattern: str = LENIENT_PATTERN, keep: tuple[str, ...] = ("line_id", "line")) -> DataFrame:
    """Add ``parsed`` and the nine typed fields to each line."""
    return parse_log(lines, pattern, keep)


def parse_strict(lines: DataFrame) -> DataFrame:
    """Strict Common Log Format: a request with extra words or spaces is rejected."""
    return parse_lines(distinct_lines(lines), STRICT_PATTERN).select(*PARSED_COLUMNS)


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Lenient parsing: extra words and spaces in the request are tolerated."""
    return parse_lines(distinct_lines(lines), LENIENT_PATTERN).select(*PARSED_COLUMNS)


def requests(lines: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted requests, one per ``line_id``, with an ``hour`` of the line's own clock.

    Lines are parsed before de-duplication, so the exchange moves typed fields rather than
    raw text (copies parse identically) and rejected lines never reach it. With
    ``columns`` only those fields (``hour`` included on request) are carried through the
    de-duplication, which then stays a hash aggregate over a few narrow columns.
    """
    parsed = parse_lines(lines, LENIENT_PATTERN, keep=("line_id",)).where("parsed")
    parsed = parsed.withColumn("hour", F.hour("date_time"))
    if columns is not None:
        parsed = parsed.select("line_id", *columns)
    return distinct_lines(parsed)


def parse_report(lines: DataFrame) -> DataFrame:
    """Distinct lines read, accepted and rejected."""
    flags = distinct_lines(parse_lines(lines, keep=("line_id",)).select("line_id", "parsed"))
    return flags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("parsed").alias("ok"),
    ).select("total", "ok", (F.col("total") - F.col("ok")).alias("failed"))


def rejects(lines: DataFrame) -> DataFrame:
    """Raw text of every distinct line the lenient parser rejects."""
    parsed = parse_lines(lines, keep=("line_id", "line")).select("line_id", "line", "parsed")
    return distinct_lines(parsed.where(~F.col("parsed"))).select("line_id", "line")


def size_stats(reqs: DataFrame) -> DataFrame:
    """Integer mean (rounded down), minimum and maximum content size."""
    agg = reqs.agg(
        F.sum("content_size").alias("s"),
        F.count(F.lit(1)).alias("c"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    )
    return agg.select(
        F.when(F.col("c") > 0, F.expr("s div c")).cast("bigint").alias("avg_size"), "min_size", "max_size"
    )


def status_counts(reqs: DataFrame) -> DataFrame:
    """Requests per response code."""
    return reqs.groupBy("response_code").agg(F.count(F.lit(1)).alias("n"))


def status_share(reqs: DataFrame) -> DataFrame:
    """Requests per response code and their share of all requests.

    The total is a window over the aggregated counts, which hold at most one row per
    three-digit code, so the requests are read only once.
    """
    counts = status_counts(reqs)
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n").cast("double") / total)


def frequent_hosts(reqs: DataFrame, more_than: int = 10, limit: int = 20) -> DataFrame:
    """The first ``limit`` hosts by name among those with more than ``more_than`` requests."""
    counts = reqs.groupBy("host").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than)
    return counts.orderBy("host").limit(limit)


def top_hosts(reqs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts sending the most requests, ties by host descending; ranks 1..k."""
    counts = reqs.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.desc("n"), F.desc("host")]).select(F.col("rank").cast("int"), "host", "n")


def endpoint_hits(reqs: DataFrame) -> DataFrame:
    """Requests per endpoint, compared exactly."""
    return reqs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))


def top_endpoints(reqs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints, ties by endpoint descending; ranks 1..k."""
    return top_k(endpoint_hits(reqs), k, [F.desc("n"), F.desc("endpoint")]).select(
        F.col("rank").cast("int"), "endpoint", "n"
    )


def top_error_endpoints(reqs: DataFrame, k: int = 5) -> DataFrame:
    """Endpoints with the most responses other than 200 (so 302 and 304 count)."""
    return top_endpoints(reqs.where(F.col("response_code") != 200), k)


def unique_hosts(reqs: DataFrame) -> DataFrame:
    """Exact number of distinct hosts."""
    return reqs.agg(F.count_distinct("host").alias("hosts"))


def unique_hosts_approx(reqs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts (relative standard deviation ``rsd``)."""
    return reqs.agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))


def hourly_hosts(reqs: DataFrame) -> DataFrame:
    """Distinct hosts per hour of day, all days folded together."""
    return reqs.groupBy("hour").agg(F.count_distinct("host").alias("hosts")).orderBy("hour")


def hourly_hosts_approx(reqs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per hour of day."""
    return (
        reqs.groupBy("hour")
        .agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))
        .orderBy("hour")
    )


def hourly_requests_per_host(reqs: DataFrame) -> DataFrame:
    """Requests, distinct hosts and requests per host (rounded down) per hour of day."""
    return (
        reqs.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts"))
        .withColumn("avg", F.expr("requests div hosts"))
        .orderBy("hour")
    )


def not_found(reqs: DataFrame) -> DataFrame:
    """Requests answered with 404."""
    return reqs.where(F.col("response_code") == 404)


def not_found_count(reqs: DataFrame) -> DataFrame:
    """Number of requests answered with 404 (one row)."""
    return reqs.agg(F.count_if(F.col("response_code") == 404).alias("n"))


def not_found_endpoints(reqs: DataFrame, limit: int = 30) -> DataFrame:
    """The first ``limit`` distinct endpoints, by name, that answered 404."""
    return not_found(reqs).select("endpoint").distinct().orderBy("endpoint").limit(limit)


def top_not_found_endpoints(reqs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints most often answered with 404."""
    return top_endpoints(not_found(reqs), k)


def hourly_not_found(reqs: DataFrame) -> DataFrame:
    """404 responses per hour of day, ascending."""
    return not_found(reqs).groupBy("hour").agg(F.count(F.lit(1)).alias("n")).orderBy("hour")


def host_error_rates(reqs: DataFrame) -> DataFrame:
    """Per host: requests, responses of 400 and above, and their share."""
    return (
        reqs.groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response_code") >= 400).alias("errors"))
        .withColumn("share", F.col("errors").cast("double") / F.col("requests").cast("double"))
    )


def daily_traffic(reqs: DataFrame) -> DataFrame:
    """Per calendar day of the line's clock: requests, distinct hosts, bytes, 404s."""
    return (
        reqs.groupBy(F.to_date("date_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("host").alias("hosts"),
            F.sum("content_size").cast("bigint").alias("bytes"),
            F.count_if(F.col("response_code") == 404).alias("not_found"),
        )
        .orderBy("day")
    )


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Requests, distinct hosts and bytes per one-hour window of the UTC clock, where a
    line's instant is its clock time minus its zone offset (the batch form of the hourly
    stream report)."""
    parsed = parse_log(lines, keep=("line_id",), zone=True).where("parsed")
    start = F.date_trunc("hour", utc_clock(event_instant(F.col("date_time"), F.col("zone")))).cast("timestamp_ntz")
    events = distinct_lines(parsed.select("line_id", "host", "content_size", start.alias("window_start")))
    return events.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.sum("content_size").cast("bigint").alias("bytes"),
    )


def size_quantiles_approx(reqs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of size; rank error at most ``1 / accuracy``."""
    q = F.percentile_approx("content_size", [0.25, 0.5, 0.75, 0.99], accuracy)
    return reqs.agg(q.alias("q")).select(
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


# -- ingestion ------------------------------------------------------------------------------

INGESTED_COLUMNS = ["line_id", "source", "received_at", *FIELDS]


def ingest(lines: DataFrame, parsed_path: str, quarantine_path: str, replace: bool = False) -> DataFrame:
    """De-duplicate delivered lines, parse them, write accepted rows and quarantine rejects.

    With ``replace`` both outputs are replaced as a whole, so a rerun (or a restart after a
    failure) leaves exactly one copy of each line; without it existing outputs are an
    error. Returns the accepted table as read back.
    """
    mode = "overwrite" if replace else "errorifexists"
    spark = lines.sparkSession
    parsed = parse_lines(
        distinct_lines(lines), LENIENT_PATTERN, keep=("line_id", "source", "received_at", "line")
    )
    parsed.where("parsed").select(*INGESTED_COLUMNS).write.mode(mode).parquet(parsed_path)
    # Parsing again for the few rejects is cheaper than keeping the whole log on the executors.
    parsed.where(~F.col("parsed")).select("line_id", "source", "received_at", "line").write.mode(mode).parquet(
        quarantine_path
    )
    return spark.read.parquet(parsed_path)


STORED_PARSED = "line_id bigint, source string, received_at timestamp_ntz, host string, client_identd string, user_id string, \
date_time timestamp_ntz, method string, endpoint string, protocol string, response_code int, content_size bigint, delivery int"
STORED_REJECTS = "line_id bigint, source string, received_at timestamp_ntz, line string, delivery int"


def ingest_delivery(lines: DataFrame, delivery: int, parsed_path: str, quarantine_path: str) -> DataFrame:
    """Append the new lines of one delivery to the parsed table or the quarantine; return the parsed table.

    Lines that either table holds are left out, so a delivery that is loaded again, or once more
    after a stop half way, adds only what is missing. Earlier deliveries are not parsed again.
    """
    spark = lines.sparkSession
    tables = {parsed_path: STORED_PARSED, quarantine_path: STORED_REJECTS}
    for path, schema in tables.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(path)  # a first delivery finds no tables
    new = distinct_lines(lines)
    for path, schema in tables.items():
        new = new.join(spark.read.schema(schema).parquet(path).select("line_id"), "line_id", "left_anti")
    parsed = parse_lines(new, keep=("line_id", "source", "received_at", "line")).withColumn("delivery", F.lit(delivery))
    rejected = parsed.where(~F.col("parsed")).select("line_id", "source", "received_at", "line", "delivery")
    parsed.where("parsed").select(*INGESTED_COLUMNS, "delivery").write.mode("append").parquet(parsed_path)
    rejected.write.mode("append").parquet(quarantine_path)
    return spark.read.schema(STORED_PARSED).parquet(parsed_path)


# -- visits and stored counts ------------------------------------------------------------------

def sessions(lines: DataFrame, silence: int = 1800) -> DataFrame:
    """Visits: requests of one host with no more than ``silence`` seconds between neighbours."""
    parsed = parse_log(lines, keep=("line_id",), zone=True).where("parsed")
    instant = event_instant(F.col("date_time"), F.col("zone")).alias("instant")
    events = distinct_lines(parsed.select("line_id", "host", "endpoint", "content_size", instant))
    order = F.struct("instant", "line_id")
    # Session windows that touch are one, so requests exactly the gap apart share a visit.
    visits = events.groupBy("host", F.session_window("instant", f"{silence} seconds")).agg(
        F.min("instant").alias("start"),
        F.max("instant").alias("end"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("content_size").cast("bigint").alias("bytes"),
        F.min_by("endpoint", order).alias("entry_endpoint"),
        F.max_by("endpoint", order).alias("exit_endpoint"),
    )
    start, end = utc_clock(F.col("start")).alias("visit_start"), utc_clock(F.col("end")).alias("visit_end")
    return visits.select("host", start, end, "requests", "bytes", "entry_endpoint", "exit_endpoint")


def running_traffic(lines: DataFrame) -> DataFrame:
    """Every request with the number of requests and bytes up to and including it, in order of instant and id."""
    parsed = parse_log(lines, keep=("line_id",), zone=True).where("parsed")
    second = F.unix_seconds(event_instant(F.col("date_time"), F.col("zone"))).alias("second")
    events = distinct_lines(parsed.select("line_id", second, F.col("content_size").alias("bytes")))
    totals = running_totals(events, ["second", "line_id"], ["bytes"], position="requests")
    return totals.select("line_id", utc_clock(F.timestamp_seconds("second")).alias("instant"), "requests", "bytes")


def quota_reached(traffic: DataFrame, quota: int) -> DataFrame:
    """The request of ``running_traffic`` with which ``quota`` bytes were used up; no row if they never were."""
    return traffic.where(F.col("bytes") >= quota).orderBy("requests").limit(1)


def audit_sample(lines: DataFrame, k: int = 100, seed: int = AUDIT_SEED) -> DataFrame:
    """``k`` requests drawn in proportion to their response size, so that costly responses are well covered.

    Redelivered lines are told apart by their id while drawing, so the log is not shuffled.
    """
    parsed = parse_lines(lines, keep=("line_id",)).where("parsed")
    return sample_weighted(parsed.select("line_id", "host", "endpoint", "response_code", "content_size"), k, ["line_id"], "content_size", seed)


def write_daily_codes(reqs: DataFrame, path: str) -> None:
    """Store, per day of the lines' own clock and endpoint, a map from response code to requests."""
    counts = reqs.groupBy(F.to_date("date_time").alias("day"), "endpoint", "response_code").agg(F.count(F.lit(1)).alias("n"))
    codes = F.map_from_entries(F.collect_list(F.struct("response_code", "n"))).alias("codes")
    counts.groupBy("day", "endpoint").agg(codes).write.mode("errorifexists").parquet(path)


def add_up_codes(daily: DataFrame) -> DataFrame:
    """Per endpoint the sum of its stored daily maps, code by code, and how many there were."""
    entries = daily.select("endpoint", F.posexplode(F.map_entries("codes")).alias("at", "entry"))
    sums = entries.groupBy("endpoint", F.col("entry.key").alias("code")).agg(
        F.sum("entry.value").alias("n"), F.count_if(F.col("at") == 0).alias("days")
    )
    codes = F.map_from_entries(F.collect_list(F.struct("code", "n")))
    return sums.groupBy("endpoint").agg(F.sum("days").alias("days"), codes.alias("codes"))


# -- jobs over the log table -------------------------------------------------------------------

def _requests(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    return requests(raw_lines(spark, folder), columns)


def log_parse_strict_job(spark, folder):
    return parse_strict(raw_lines(spark, folder))


def log_parse_lenient_job(spark, folder):
    return parse_lenient(raw_lines(spark, folder))


def log_parse_report_job(spark, folder):
    return parse_report(raw_lines(spark, folder))


def log_rejects_job(spark, folder):
    return rejects(raw_lines(spark, folder))


def log_size_stats_job(spark, folder):
    return size_stats(_requests(spark, folder, ('content_size',)))


def log_status_counts_job(spark, folder):
    return status_counts(_requests(spark, folder, ('response_code',)))


def log_status_share_job(spark, folder):
    return status_share(_requests(spark, folder, ('response_code',)))


def log_frequent_hosts_job(spark, folder):
    return frequent_hosts(_requests(spark, folder, ('host',)))


def log_top_hosts_job(spark, folder):
    return top_hosts(_requests(spark, folder, ("host",)))


def log_endpoint_hits_job(spark, folder):
    return endpoint_hits(_requests(spark, folder, ('endpoint',)))


def log_top_endpoints_job(spark, folder):
    return top_endpoints(_requests(spark, folder, ('endpoint',)))


def log_top_error_endpoints_job(spark, folder):
    return top_error_endpoints(_requests(spark, folder, ('endpoint', 'response_code')))


def log_unique_hosts_job(spark, folder):
    return unique_hosts(_requests(spark, folder, ('host',)))


def log_unique_hosts_approx_job(spark, folder):
    return unique_hosts_approx(_requests(spark, folder, ('host',)))


def log_hourly_hosts_job(spark, folder):
    return hourly_hosts(_requests(spark, folder, ('hour', 'host')))


def log_hourly_hosts_approx_job(spark, folder):
    return hourly_hosts_approx(_requests(spark, folder, ('hour', 'host')))


def log_hourly_requests_per_host_job(spark, folder):
    return hourly_requests_per_host(_requests(spark, folder, ('hour', 'host')))


def log_404_count_job(spark, folder):
    return not_found_count(_requests(spark, folder, ('response_code',)))


def log_404_endpoints_job(spark, folder):
    return not_found_endpoints(_requests(spark, folder, ('endpoint', 'response_code')))


def log_top_404_endpoints_job(spark, folder):
    return top_not_found_endpoints(_requests(spark, folder, ('endpoint', 'response_code')))


def log_hourly_404_job(spark, folder):
    return hourly_not_found(_requests(spark, folder, ('hour', 'response_code')))


def log_host_error_rates_job(spark, folder):
    return host_error_rates(_requests(spark, folder, ('host', 'response_code')))


def log_daily_traffic_job(spark, folder):
    return daily_traffic(_requests(spark, folder, ('date_time', 'host', 'content_size', 'response_code')))


def log_hourly_traffic_job(spark, folder):
    return hourly_traffic(raw_lines(spark, folder))


def log_size_quantiles_approx_job(spark, folder):
    return size_quantiles_approx(_requests(spark, folder, ('content_size',)))


def log_ingest_job(spark, folder):
    return ingest(
        raw_lines(spark, folder),
        output_dir(spark, "log_ingest/parsed"),
        output_dir(spark, "log_ingest/quarantine"),
        replace=True,
    )


def log_sessions_job(spark, folder):
    return sessions(raw_lines(spark, folder))


def log_running_traffic_job(spark, folder):
    return running_traffic(raw_lines(spark, folder))


def log_sample_by_size_job(spark, folder):
    return audit_sample(raw_lines(spark, folder))


def log_endpoint_code_rollup_job(spark, folder):
    path = scratch_dir(spark, "daily-codes")
    write_daily_codes(_requests(spark, folder, ("date_time", "endpoint", "response_code")), path)
    return add_up_codes(spark.read.parquet(path))
