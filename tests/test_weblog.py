import pytest

from quarry.plans import weblog, weblog_sql
from tests.oracle import assert_same, duck

CHECKED = [
    (weblog.log_parse_strict_job, weblog_sql.LOG_PARSE_STRICT_SQL),
    (weblog.log_parse_lenient_job, weblog_sql.LOG_PARSE_LENIENT_SQL),
    (weblog.log_parse_report_job, weblog_sql.LOG_PARSE_REPORT_SQL),
    (weblog.log_rejects_job, weblog_sql.LOG_REJECTS_SQL),
    (weblog.log_size_stats_job, weblog_sql.LOG_SIZE_STATS_SQL),
    (weblog.log_status_counts_job, weblog_sql.LOG_STATUS_COUNTS_SQL),
    (weblog.log_status_share_job, weblog_sql.LOG_STATUS_SHARE_SQL),
    (weblog.log_frequent_hosts_job, weblog_sql.LOG_FREQUENT_HOSTS_SQL),
    (weblog.log_top_hosts_job, weblog_sql.LOG_TOP_HOSTS_SQL),
    (weblog.log_endpoint_hits_job, weblog_sql.LOG_ENDPOINT_HITS_SQL),
    (weblog.log_top_endpoints_job, weblog_sql.LOG_TOP_ENDPOINTS_SQL),
    (weblog.log_top_error_endpoints_job, weblog_sql.LOG_TOP_ERROR_ENDPOINTS_SQL),
    (weblog.log_unique_hosts_job, weblog_sql.LOG_UNIQUE_HOSTS_SQL),
    (weblog.log_hourly_hosts_job, weblog_sql.LOG_HOURLY_HOSTS_SQL),
    (weblog.log_hourly_requests_per_host_job, weblog_sql.LOG_HOURLY_REQUESTS_PER_HOST_SQL),
    (weblog.log_404_count_job, weblog_sql.LOG_404_COUNT_SQL),
    (weblog.log_404_endpoints_job, weblog_sql.LOG_404_ENDPOINTS_SQL),
    (weblog.log_top_404_endpoints_job, weblog_sql.LOG_TOP_404_ENDPOINTS_SQL),
    (weblog.log_hourly_404_job, weblog_sql.LOG_HOURLY_404_SQL),
    (weblog.log_host_error_rates_job, weblog_sql.LOG_HOST_ERROR_RATES_SQL),
    (weblog.log_daily_traffic_job, weblog_sql.LOG_DAILY_TRAFFIC_SQL),
    (weblog.log_hourly_traffic_job, weblog_sql.LOG_HOURLY_TRAFFIC_SQL),
    (weblog.log_sessions_job, weblog_sql.LOG_SESSIONS_SQL),
    (weblog.log_running_traffic_job, weblog_sql.LOG_RUNNING_TRAFFIC_SQL),
    (weblog.log_endpoint_code_rollup_job, weblog_sql.LOG_ENDPOINT_CODE_ROLLUP_SQL),
    (weblog.log_ingest_job, weblog_sql.LOG_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def _parse(spark, lines, strict=False):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    return (weblog.parse_strict if strict else weblog.parse_lenient)(df).orderBy("line_id").collect()


def test_request_shapes(spark):
    base = 'h - - [01/Aug/2026:10:00:00 -0400] "{}" 200 5'
    reqs = ["GET /a HTTP/1.0", "GET /a", "GET /a b HTTP/1.0", "GET /a HTTP/1.0 ", "GET  /a HTTP/1.0", "GET", "-"]
    lenient = _parse(spark, [base.format(r) for r in reqs])
    got = [(r.method, r.endpoint, r.protocol) if r.parsed else None for r in lenient]
    assert got == [
        ("GET", "/a", "HTTP/1.0"),
        ("GET", "/a", ""),
        ("GET", "/a", "HTTP/1.0"),
        ("GET", "/a", "HTTP/1.0"),
        ("GET", "/a", "HTTP/1.0"),
        None,
        None,
    ]
    strict = _parse(spark, [base.format(r) for r in reqs], strict=True)
    assert [r.parsed for r in strict] == [True, True, False, False, False, False, False]


def test_bad_fields_are_rejected(spark):
    lines = [
        'h - - [01/Foo/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 5',
        'h - - [31/Feb/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 5',
        'h - - [01/Aug/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 x5',
        'h - - [01/Aug/2026:10:00:00 -0400] "GET /a HTTP/1.0" 304 -',
        'h - - [01/Aug/2026:10:00:00 +0200] "GET /a HTTP/1.0" 200 3000000000',
        "",
    ]
    rows = _parse(spark, lines)
    assert [r.parsed for r in rows] == [False, False, False, True, True, False]
    assert rows[3].content_size == 0 and rows[4].content_size == 3000000000
    assert rows[4].date_time.hour == 10


def test_parsed_plus_rejected_equals_distinct_lines(spark, sf001):
    lines = weblog.raw_lines(spark, sf001)
    rep = weblog.parse_report(lines).first()
    assert rep.total == lines.select("line_id").distinct().count()
    assert rep.ok + rep.failed == rep.total
    assert weblog.rejects(lines).count() == rep.failed


def test_approximations_within_bounds(spark, sf001):
    exact = weblog.log_unique_hosts_job(spark, sf001).first().hosts
    approx = weblog.log_unique_hosts_approx_job(spark, sf001).first().hosts
    assert abs(approx - exact) <= 0.05 * exact
    hourly = {r.hour: r.hosts for r in weblog.log_hourly_hosts_job(spark, sf001).collect()}
    for r in weblog.log_hourly_hosts_approx_job(spark, sf001).collect():
        assert abs(r.hosts - hourly[r.hour]) <= 0.05 * hourly[r.hour]
    sizes = sorted(r.content_size for r in weblog.requests(weblog.raw_lines(spark, sf001)).collect())
    q = weblog.log_size_quantiles_approx_job(spark, sf001).first()
    n = len(sizes)
    for value, p in [(q.p25, 0.25), (q.p50, 0.5), (q.p75, 0.75), (q.p99, 0.99)]:
        lo = sum(1 for s in sizes if s < value)
        hi = sum(1 for s in sizes if s <= value)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_dedup_exchange_carries_only_needed_fields(spark, sf001):
    plan = weblog.log_status_counts_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert all("line#" not in e and "host#" not in e and "endpoint#" not in e for e in exchanges)


def test_lines_starting_with_nul(spark):
    # Made-up corrupted lines: a leading NUL byte, with and without a valid record after it.
    rows = _parse(
        spark,
        [
            '\x00h - - [01/Aug/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 5',
            "\x00junk",
            'h - - [01/Aug/2026:10:00:00 -0400] "GET /\x00a HTTP/1.0" 200 5',
        ],
    )
    assert [r.parsed for r in rows] == [True, False, True]
    assert rows[0].host == "\x00h" and rows[2].endpoint == "/\x00a"


def test_deliveries_add_up_to_one_ingest(spark, odd, tmp_path):
    lines = weblog.raw_lines(spark, odd)
    whole = weblog.ingest(lines, f"{tmp_path}/p", f"{tmp_path}/q")
    parsed, quarantine = f"{tmp_path}/parsed", f"{tmp_path}/quarantine"
    first, rest = lines.where("line_id % 3 = 0"), lines.where("line_id % 5 != 0 or line_id % 3 = 0")
    for number, delivery in [(1, first), (2, rest), (2, rest), (3, lines)]:
        table = weblog.ingest_delivery(delivery, number, parsed, quarantine)
    got = sorted(map(repr, table.drop("delivery").collect()))
    assert got == sorted(map(repr, whole.collect()))
    rejected = sorted(map(repr, spark.read.parquet(quarantine).drop("delivery").collect()))
    assert rejected == sorted(map(repr, spark.read.parquet(f"{tmp_path}/q").collect()))
    assert table.where("delivery != case when line_id % 3 = 0 then 1 when line_id % 5 != 0 then 2 else 3 end").isEmpty()


def _log(spark, requests):
    """Made-up log lines of one host: id, second of the day and size."""
    line = 'h - - [01/Aug/2026:{:02}:{:02}:{:02} +0000] "GET /{} HTTP/1.0" 200 {}'
    rows = [(i, line.format(at // 3600, at // 60 % 60, at % 60, i, size)) for i, at, size in requests]
    return spark.createDataFrame(rows, "line_id bigint, line string")


def test_visits_part_after_more_than_thirty_minutes(spark):
    lines = _log(spark, [(1, 0, 1), (2, 1800, 1), (3, 3601, 1), (4, 5401, 1), (5, 5401, 1)])
    assert sorted((r.requests, r.entry_endpoint, r.exit_endpoint) for r in weblog.sessions(lines).collect()) == [(2, "/1", "/2"), (3, "/3", "/5")]


def test_moment_at_which_a_quota_is_used_up(spark):
    lines = _log(spark, [(5, 10, 100), (3, 20, 50), (9, 10, 7), (1, 30, "-"), (2, 40, 1)])
    traffic = weblog.running_traffic(lines.union(lines))
    assert [tuple(r)[::2] for r in traffic.orderBy("requests").collect()] == [(5, 1), (9, 2), (3, 3), (1, 4), (2, 5)]
    assert [r.bytes for r in traffic.orderBy("requests").collect()] == [100, 107, 157, 157, 158]
    assert [r.line_id for q in (0, 107, 108, 158, 159) for r in weblog.quota_reached(traffic, q).collect()] == [5, 9, 3, 2]
    assert weblog.running_traffic(lines.limit(0)).count() == 0
