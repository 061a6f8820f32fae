import datetime as dt

from quarry.plans import weblog
from quarry.session import scratch_dir
from quarry.streaming import weblog as stream

SCHEMA = "line_id bigint, source string, received_at timestamp_ntz, line string"


def _line(host, clock, zone, code, size="10"):
    return f'{host} - - [{clock} {zone}] "GET /x HTTP/1.0" {code} {size}'


def _batches():
    t0 = dt.datetime(2026, 8, 1, 12, 0, 0)
    first = [
        (1, "s1", t0, _line("a", "01/Aug/2026:08:00:00", "-0400", 200)),
        (2, "s1", t0, _line("b", "01/Aug/2026:08:10:00", "-0400", 404, "-")),
        (3, "s2", t0, _line("a", "01/Aug/2026:14:20:00", "+0200", 200, "5")),
        (4, "s1", t0, "corrupt record"),
    ]
    second = [
        (2, "s1", t0, _line("b", "01/Aug/2026:08:10:00", "-0400", 404, "-")),  # redelivered copy
        (5, "s1", t0 + dt.timedelta(hours=80), _line("c", "04/Aug/2026:15:00:00", "-0400", 200)),
        (6, "s1", t0 + dt.timedelta(hours=80), _line("a", "01/Aug/2026:21:30:00", "-0400", 500)),  # 70 hours late
    ]
    return first, second


def test_stream_matches_batch_and_survives_restart(spark):
    first, second = _batches()
    source = scratch_dir(spark, "log-src")
    root = scratch_dir(spark, "log-run")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(source)
    partial = stream.status_counts_stream(spark, source, f"{root}/sink", f"{root}/ckpt")
    assert {r.response_code: r.n for r in partial.collect()} == {200: 2, 404: 1}
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    final = stream.status_counts_stream(spark, source, f"{root}/sink", f"{root}/ckpt")
    got = {r.response_code: r.n for r in final.collect()}
    batch = {r.response_code: r.n for r in weblog.status_counts(weblog.requests(spark.read.parquet(source))).collect()}
    assert got == batch == {200: 3, 404: 1, 500: 1}


def test_lines_with_absurd_times_do_not_hide_others(spark):
    # Made-up lines: one dated far ahead, one far back, one in a zone that does not exist, one in second 60.
    t0 = dt.datetime(2026, 8, 1, 12, 0, 0)
    first = [(1, "s", t0, _line("a", "01/Aug/2036:08:00:00", "-0400", 200)), (2, "s", t0, _line("a", "01/Jan/1970:08:00:00", "+0000", 404))]
    second = [(3, "s", t0, _line("b", "01/Aug/2026:08:00:00", "+9999", 500)), (4, "s", t0, _line("b", "01/Aug/2026:08:00:60", "+0000", 302))]
    source, root = scratch_dir(spark, "log-src"), scratch_dir(spark, "log-run")
    spark.createDataFrame(first, SCHEMA).write.parquet(source)
    stream.status_counts_stream(spark, source, f"{root}/sink", f"{root}/ckpt")
    stream.hourly_traffic_stream(spark, source, f"{root}/sink2", f"{root}/ckpt2")
    spark.createDataFrame(second, SCHEMA).write.mode("append").parquet(source)
    got = stream.status_counts_stream(spark, source, f"{root}/sink", f"{root}/ckpt").collect()
    assert {r.response_code: r.n for r in got} == {200: 1, 404: 1, 500: 1}
    hours = stream.hourly_traffic_stream(spark, source, f"{root}/sink2", f"{root}/ckpt2").collect()
    assert sum(r.requests for r in hours) == 3 and len(hours) == 3


def test_hourly_windows_use_utc_instants(spark):
    first, second = _batches()
    source = scratch_dir(spark, "log-src")
    root = scratch_dir(spark, "log-run")
    spark.createDataFrame(first + second, SCHEMA).coalesce(1).write.parquet(source)
    rows = stream.hourly_traffic_stream(spark, source, f"{root}/sink", f"{root}/ckpt").collect()
    got = {r.window_start: (r.requests, r.hosts, r.bytes) for r in rows}
    assert got == {
        dt.datetime(2026, 8, 1, 12): (3, 2, 15),
        dt.datetime(2026, 8, 2, 1): (1, 1, 10),
        dt.datetime(2026, 8, 4, 19): (1, 1, 10),
    }


def test_streams_over_the_log_match_sql(spark, sf001):
    from pyspark.sql import functions as F

    from quarry.plans import weblog_sql
    from tests.oracle import assert_same, duck

    source = scratch_dir(spark, "log-src")
    lines = weblog.raw_lines(spark, sf001)
    ordered = lines.withColumn("_t", F.unix_micros(F.col("received_at").cast("timestamp")))
    middle = ordered.approxQuantile("_t", [0.5], 0.0)[0]
    # Two files in delivery order, written one after the other.
    for part in [ordered.where(F.col("_t") <= middle), ordered.where(F.col("_t") > middle)]:
        part.drop("_t").coalesce(1).write.mode("append").parquet(source)
    con = duck(sf001)
    root = scratch_dir(spark, "log-run")
    counts = stream.status_counts_stream(spark, source, f"{root}/s1", f"{root}/c1")
    assert_same(counts, con, weblog_sql.LOG_STATUS_COUNTS_SQL)
    hourly = stream.hourly_traffic_stream(spark, source, f"{root}/s2", f"{root}/c2")
    assert_same(hourly, con, weblog_sql.LOG_HOURLY_TRAFFIC_SQL)


def test_hourly_windows_survive_restart(spark):
    first, second = _batches()
    source = scratch_dir(spark, "log-src")
    root = scratch_dir(spark, "log-run")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(source)
    stream.hourly_traffic_stream(spark, source, f"{root}/sink", f"{root}/ckpt").collect()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    rows = stream.hourly_traffic_stream(spark, source, f"{root}/sink", f"{root}/ckpt").collect()
    got = {r.window_start: (r.requests, r.hosts, r.bytes) for r in rows}
    assert got == {
        dt.datetime(2026, 8, 1, 12): (3, 2, 15),
        dt.datetime(2026, 8, 2, 1): (1, 1, 10),
        dt.datetime(2026, 8, 4, 19): (1, 1, 10),
    }
