"""DuckDB statements of the log reports, used to check them over the same tables."""

from quarry.functions.weblog import LENIENT_PATTERN, STRICT_PATTERN


def _parsed(pattern: str) -> str:
    g = {i: f"regexp_extract(line, '{pattern}', {i})" for i in range(1, 10)}
    ts = f"try_strptime(substr({g[4]}, 1, 20), '%d/%b/%Y:%H:%M:%S')"
    size = f"CASE WHEN {g[9]} = '-' THEN 0::BIGINT WHEN regexp_full_match({g[9]}, '[0-9]+') THEN try_cast({g[9]} AS BIGINT) END"
    ok = f"(regexp_matches(line, '{pattern}') AND {ts} IS NOT NULL AND {size} IS NOT NULL)"
    return f"""
d AS (SELECT DISTINCT line_id, line FROM log_lines),
p AS (
  SELECT line_id, line, {ok} AS parsed,
    CASE WHEN {ok} THEN {g[1]} END AS host,
    CASE WHEN {ok} THEN {g[2]} END AS client_identd,
    CASE WHEN {ok} THEN {g[3]} END AS user_id,
    CASE WHEN {ok} THEN {ts} END AS date_time,
    CASE WHEN {ok} THEN {g[5]} END AS method,
    CASE WHEN {ok} THEN {g[6]} END AS endpoint,
    CASE WHEN {ok} THEN {g[7]} END AS protocol,
    CASE WHEN {ok} THEN {g[8]}::INT END AS response_code,
    CASE WHEN {ok} THEN {size} END AS content_size
  FROM d
)"""


_LENIENT = _parsed(LENIENT_PATTERN)
_REQ = "WITH" + _LENIENT + ",\nr AS (SELECT *, hour(date_time)::INT AS hour FROM p WHERE parsed)\n"

LOG_PARSE_STRICT_SQL = "WITH" + _parsed(STRICT_PATTERN) + "\nSELECT * FROM p"
LOG_PARSE_LENIENT_SQL = "WITH" + _LENIENT + "\nSELECT * FROM p"
LOG_PARSE_REPORT_SQL = "WITH" + _LENIENT + """
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE parsed)::BIGINT AS ok,
       count(*) FILTER (WHERE NOT parsed)::BIGINT AS failed FROM p"""
LOG_REJECTS_SQL = "WITH" + _LENIENT + "\nSELECT line_id, line FROM p WHERE NOT parsed"
LOG_SIZE_STATS_SQL = _REQ + """
SELECT (sum(content_size) // count(*))::BIGINT AS avg_size, min(content_size) AS min_size,
       max(content_size) AS max_size FROM r"""
LOG_STATUS_COUNTS_SQL = _REQ + "SELECT response_code, count(*)::BIGINT AS n FROM r GROUP BY 1"
LOG_STATUS_SHARE_SQL = _REQ + """
SELECT response_code, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM r) AS share
FROM r GROUP BY 1"""
LOG_FREQUENT_HOSTS_SQL = _REQ + """
SELECT host, count(*)::BIGINT AS n FROM r GROUP BY host HAVING count(*) > 10 ORDER BY host LIMIT 20"""
LOG_ENDPOINT_HITS_SQL = _REQ + "SELECT endpoint, count(*)::BIGINT AS n FROM r GROUP BY 1"
_TOP = """
SELECT (row_number() OVER (ORDER BY n DESC, endpoint DESC))::INT AS rank, endpoint, n FROM (
  SELECT endpoint, count(*)::BIGINT AS n FROM r {where} GROUP BY 1) ORDER BY n DESC, endpoint DESC LIMIT {k}"""
LOG_TOP_ENDPOINTS_SQL = _REQ + _TOP.format(where="", k=10)
LOG_TOP_ERROR_ENDPOINTS_SQL = _REQ + _TOP.format(where="WHERE response_code <> 200", k=5)
LOG_TOP_404_ENDPOINTS_SQL = _REQ + _TOP.format(where="WHERE response_code = 404", k=10)
LOG_UNIQUE_HOSTS_SQL = _REQ + "SELECT count(DISTINCT host)::BIGINT AS hosts FROM r"
LOG_HOURLY_HOSTS_SQL = _REQ + "SELECT hour, count(DISTINCT host)::BIGINT AS hosts FROM r GROUP BY 1 ORDER BY 1"
LOG_HOURLY_REQUESTS_PER_HOST_SQL = _REQ + """
SELECT hour, count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS hosts,
       (count(*) // count(DISTINCT host))::BIGINT AS avg FROM r GROUP BY 1 ORDER BY 1"""
LOG_404_COUNT_SQL = _REQ + "SELECT count(*) FILTER (WHERE response_code = 404)::BIGINT AS n FROM r"
LOG_404_ENDPOINTS_SQL = _REQ + """
SELECT DISTINCT endpoint FROM r WHERE response_code = 404 ORDER BY endpoint LIMIT 30"""
LOG_HOURLY_404_SQL = _REQ + """
SELECT hour, count(*)::BIGINT AS n FROM r WHERE response_code = 404 GROUP BY 1 ORDER BY 1"""
LOG_HOST_ERROR_RATES_SQL = _REQ + """
SELECT host, count(*)::BIGINT AS requests, count(*) FILTER (WHERE response_code >= 400)::BIGINT AS errors,
       (count(*) FILTER (WHERE response_code >= 400))::DOUBLE / count(*) AS share FROM r GROUP BY 1"""
LOG_DAILY_TRAFFIC_SQL = _REQ + """
SELECT date_time::DATE AS day, count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS hosts,
       sum(content_size)::BIGINT AS bytes, count(*) FILTER (WHERE response_code = 404)::BIGINT AS not_found
FROM r GROUP BY 1 ORDER BY 1"""
LOG_INGEST_SQL = (
    "WITH" + _LENIENT + """,
src AS (SELECT DISTINCT line_id, source, received_at FROM log_lines)
SELECT p.line_id, source, received_at, host, client_identd, user_id, date_time, method, endpoint,
       protocol, response_code, content_size
FROM p JOIN src USING (line_id) WHERE parsed"""
)

LOG_HOURLY_TRAFFIC_SQL = "WITH" + _LENIENT + """,
z AS (SELECT line_id, regexp_extract(line, '\\[[^\\]]*\\s([+-]\\d{4})\\]', 1) AS zone FROM d),
e AS (
  SELECT r.*, date_time - (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
         * to_minutes(substr(zone, 2, 2)::INT * 60 + substr(zone, 4, 2)::INT) AS event_at
  FROM p r JOIN z USING (line_id) WHERE parsed
)
SELECT time_bucket(INTERVAL 1 HOUR, event_at) AS window_start, count(*)::BIGINT AS requests,
       count(DISTINCT host)::BIGINT AS hosts, sum(content_size)::BIGINT AS bytes
FROM e GROUP BY 1"""

LOG_TOP_HOSTS_SQL = _REQ + """
SELECT (row_number() OVER (ORDER BY n DESC, host DESC))::INT AS rank, host, n FROM (
  SELECT host, count(*)::BIGINT AS n FROM r GROUP BY 1) ORDER BY n DESC, host DESC LIMIT 10"""

LOG_ENDPOINT_CODE_ROLLUP_SQL = _REQ + """,
k AS (SELECT endpoint, response_code, count(*)::BIGINT AS n FROM r GROUP BY 1, 2),
d2 AS (SELECT endpoint, count(DISTINCT date_time::DATE)::BIGINT AS days FROM r GROUP BY 1)
SELECT endpoint, any_value(days) AS days, map_from_entries(list(struct_pack(k := response_code, v := n))) AS codes
FROM k JOIN d2 USING (endpoint) GROUP BY endpoint"""

LOG_SESSIONS_SQL = LOG_HOURLY_TRAFFIC_SQL.rsplit("SELECT time_bucket", 1)[0] + """,
g AS (SELECT *, event_at - lag(event_at) OVER (PARTITION BY host ORDER BY event_at, line_id) AS gap FROM e),
v AS (SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTE) OVER (PARTITION BY host ORDER BY event_at, line_id) AS visit FROM g)
SELECT host, min(event_at) AS visit_start, max(event_at) AS visit_end, count(*)::BIGINT AS requests, sum(content_size)::BIGINT AS bytes,
       first(endpoint ORDER BY event_at, line_id) AS entry_endpoint, last(endpoint ORDER BY event_at, line_id) AS exit_endpoint
FROM v GROUP BY host, visit"""

LOG_RUNNING_TRAFFIC_SQL = LOG_HOURLY_TRAFFIC_SQL.rsplit("SELECT time_bucket", 1)[0] + """
SELECT line_id, event_at AS instant, count(*) OVER sofar::BIGINT AS requests, sum(content_size) OVER sofar::BIGINT AS bytes
FROM e WINDOW sofar AS (ORDER BY event_at, line_id)"""
