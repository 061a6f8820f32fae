"""DuckDB statements of the service-call reports, used to check them over the same tables."""

_D = "try_strptime({c}, '%m/%d/%Y')"
_DT = "try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')"
_CALLS = "(SELECT DISTINCT ON (row_id) * FROM service_calls)"
_DAYS = f"""
c AS (SELECT *, {_D.format(c='call_date')} AS day FROM {_CALLS}),
cd AS (SELECT * FROM c WHERE day IS NOT NULL)"""

_PREPARED_COLUMNS = """call_number, unit_id, incident_number, call_type,
  {d_call} AS call_date_ts, {d_watch} AS watch_date_ts,
  {received} AS received_dttm_ts, {entry} AS entry_dttm_ts, {dispatch} AS dispatch_dttm_ts,
  {response} AS response_dttm_ts, {on_scene} AS on_scene_dttm_ts, {transport} AS transport_dttm_ts,
  {hospital} AS hospital_dttm_ts, call_final_disposition, {available} AS available_dttm_ts,
  address, city, zipcode_of_incident, battalion, station_area, box, original_priority, priority,
  final_priority, als_unit, call_type_group, number_of_alarms, unit_type, unit_sequence_in_call_dispatch,
  fire_prevention_district, supervisor_district, neighborhood_district, location, row_id""".format(
    d_call=_D.format(c="call_date"),
    d_watch=_D.format(c="watch_date"),
    received=_DT.format(c="received_dttm"),
    entry=_DT.format(c="entry_dttm"),
    dispatch=_DT.format(c="dispatch_dttm"),
    response=_DT.format(c="response_dttm"),
    on_scene=_DT.format(c="on_scene_dttm"),
    transport=_DT.format(c="transport_dttm"),
    hospital=_DT.format(c="hospital_dttm"),
    available=_DT.format(c="available_dttm"),
)

CALLS_PREPARE_SQL = f"SELECT {_PREPARED_COLUMNS} FROM {_CALLS}"
CALLS_TYPES_SQL = "SELECT DISTINCT call_type FROM service_calls WHERE call_type IS NOT NULL"
CALLS_BY_TYPE_SQL = f"SELECT call_type, count(*)::BIGINT AS n FROM {_CALLS} GROUP BY 1"
CALLS_YEARS_SQL = f"""
SELECT DISTINCT year({_D.format(c='call_date')})::INT AS year FROM service_calls
WHERE {_D.format(c='call_date')} IS NOT NULL ORDER BY 1"""
CALLS_RECENT_DAYS_SQL = f"""
SELECT DISTINCT dayofyear(d)::INT AS day_of_year
FROM (SELECT {_D.format(c='call_date')} AS d FROM service_calls)
WHERE year(d) = 2016 AND dayofyear(d) >= 180 ORDER BY 1"""
CALLS_PER_DAY_SQL = "WITH" + _DAYS + """
SELECT dayofyear(day)::INT AS day_of_year, count(*)::BIGINT AS n FROM cd
WHERE year(day) = 2016 AND dayofyear(day) >= 180 GROUP BY 1 ORDER BY 1"""
CALLS_TOP_NEIGHBORHOODS_SQL = "WITH" + _DAYS + """,
g AS (SELECT neighborhood_district, count(neighborhood_district)::BIGINT AS n FROM cd
      WHERE year(day) = 2015 GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, neighborhood_district DESC NULLS LAST))::INT AS rank,
       neighborhood_district, n
FROM g ORDER BY n DESC, neighborhood_district DESC NULLS LAST LIMIT 15"""
CALLS_MATCHED_COUNT_SQL = "WITH" + _DAYS + """
SELECT count(*)::BIGINT AS all_rows,
       count(*) FILTER (WHERE year(day) = 2015 AND c.neighborhood_district = 'Harbor Flats')::BIGINT AS selected
FROM c JOIN fire_incidents f USING (incident_number)"""
CALLS_TOP_SITUATIONS_SQL = "WITH" + _DAYS + """,
g AS (SELECT primary_situation, count(*)::BIGINT AS n FROM cd JOIN fire_incidents f USING (incident_number)
      WHERE year(day) = 2015 AND cd.neighborhood_district = 'Harbor Flats' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, primary_situation DESC NULLS LAST))::INT AS rank,
       primary_situation, n
FROM g ORDER BY n DESC, primary_situation DESC NULLS LAST LIMIT 10"""
CALLS_PER_UNIT_TYPE_YEAR_SQL = "WITH" + _DAYS + """
SELECT unit_type, year(day)::INT AS year, count(*)::BIGINT AS dispatches,
       count(DISTINCT call_number)::BIGINT AS calls
FROM cd GROUP BY 1, 2"""

_MINUTES = f"""
m AS (
  SELECT call_type,
         date_diff('second', {_DT.format(c='received_dttm')}, {_DT.format(c='on_scene_dttm')})::DOUBLE / 60.0 AS minutes
  FROM {_CALLS}
),
mm AS (SELECT * FROM m WHERE minutes IS NOT NULL)"""
CALLS_RESPONSE_MINUTES_SQL = "WITH" + _MINUTES + """
SELECT call_type, count(*)::BIGINT AS n, quantile_cont(minutes, 0.5) AS median,
       quantile_cont(minutes, 0.9) AS p90, avg(minutes) AS mean
FROM mm GROUP BY 1"""

_PROFILE_COLUMNS = [
    "call_number",
    "incident_number",
    "zipcode_of_incident",
    "final_priority",
    "number_of_alarms",
    "unit_sequence_in_call_dispatch",
    "exposure_number",
    "suppression_units",
    "civilian_injuries",
    "fire_fatalities",
    "estimated_property_loss",
]
CALLS_YEAR_PROFILE_SQL = (
    "WITH"
    + _DAYS
    + """,
j AS (SELECT cd.*, f.exposure_number, f.suppression_units, f.civilian_injuries, f.fire_fatalities, f.estimated_property_loss FROM cd JOIN fire_incidents f USING (incident_number) WHERE year(day) = 2016)
"""
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM j"""
        for c in _PROFILE_COLUMNS
    )
)

CALLS_SCHEMA_SQL = """
WITH d AS (SELECT row_number() OVER () AS position, column_name, column_type
           FROM (DESCRIBE SELECT * FROM service_calls))
SELECT position::INT AS position,
       CASE WHEN column_name IN ('call_date', 'watch_date') OR column_name LIKE '%_dttm'
            THEN column_name || '_ts' ELSE column_name END AS name,
       CASE WHEN column_name IN ('call_date', 'watch_date') OR column_name LIKE '%_dttm' THEN 'timestamp_ntz'
            WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'BOOLEAN' THEN 'boolean' WHEN column_type = 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type
FROM d"""

CALLS_RESPONSE_BY_DISTRICT_SQL = "WITH" + _DAYS + f""",
m AS (SELECT neighborhood_district, year(day)::INT AS year,
        date_diff('second', {_DT.format(c='received_dttm')}, {_DT.format(c='on_scene_dttm')}) / 60.0::DOUBLE AS minutes FROM cd)
SELECT neighborhood_district, year, count(*)::BIGINT AS n, quantile_cont(minutes, 0.5) AS median,
       quantile_cont(minutes, 0.9) AS p90 FROM m WHERE minutes IS NOT NULL GROUP BY 1, 2"""

CALLS_INCIDENT_RECONCILE_SQL = f"""
WITH c AS (SELECT incident_number, count(DISTINCT call_number) AS calls, count(*) AS dispatches,
             list_sort(list(DISTINCT call_type) FILTER (WHERE call_type IS NOT NULL)) AS types FROM {_CALLS} GROUP BY 1),
f AS (SELECT incident_number, count(*) AS exposures FROM fire_incidents GROUP BY 1)
SELECT incident_number, CASE WHEN exposures IS NULL THEN 'no_report' WHEN calls IS NULL THEN 'no_call' ELSE 'matched' END AS status,
       coalesce(calls, 0)::BIGINT AS calls, coalesce(dispatches, 0)::BIGINT AS dispatches,
       coalesce(exposures, 0)::BIGINT AS exposures, coalesce(types, []) AS call_types
FROM c FULL JOIN f USING (incident_number)"""

CALLS_PEAK_DISPATCHES_SQL = f"""
WITH r AS (SELECT battalion, {_DT.format(c='dispatch_dttm')} AS a, {_DT.format(c='available_dttm')} AS b FROM {_CALLS}),
v AS (SELECT * FROM r WHERE a < b),
t AS (SELECT x.battalion, x.a, (SELECT count(*) FROM v y WHERE y.battalion IS NOT DISTINCT FROM x.battalion
        AND y.a <= x.a AND x.a < y.b) AS load FROM (SELECT DISTINCT battalion, a FROM v) x),
p AS (SELECT battalion, max(load) AS peak FROM t GROUP BY 1)
SELECT p.battalion, p.peak::BIGINT AS peak,
       (SELECT min(a) FROM t WHERE t.battalion IS NOT DISTINCT FROM p.battalion AND load = p.peak) AS first_at,
       (SELECT count(*) FROM v WHERE v.battalion IS NOT DISTINCT FROM p.battalion)::BIGINT AS dispatches FROM p"""

CALLS_REPORT_PACK_SQL = "WITH" + _DAYS + """
SELECT 'total' AS report, NULL::VARCHAR AS item, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'call_type', call_type, count(*) FROM c GROUP BY call_type
UNION ALL SELECT 'day_of_year', dayofyear(day)::VARCHAR, count(*) FROM cd
          WHERE year(day) = 2016 AND dayofyear(day) >= 180 GROUP BY 2
UNION ALL (SELECT 'neighborhood', neighborhood_district, count(neighborhood_district) AS n FROM cd WHERE year(day) = 2015
           GROUP BY 2 ORDER BY n DESC, neighborhood_district DESC NULLS LAST LIMIT 15)"""

_DISPATCHES = f"""
v AS (SELECT * FROM (SELECT row_id, unit_id, unit_type, {_DT.format(c='dispatch_dttm')} AS a, {_DT.format(c='available_dttm')} AS b
                     FROM {_CALLS}) WHERE a < b)"""

CALLS_UNIT_CONFLICTS_SQL = "WITH" + _DISPATCHES + """
SELECT x.row_id, x.unit_id, x.a AS started_at, first(y.row_id ORDER BY y.b DESC, y.row_id) AS blocking_row_id,
       date_diff('second', x.a, least(x.b, max(y.b)))::BIGINT AS overlap_seconds
FROM v x JOIN v y ON y.unit_id = x.unit_id AND (y.a, y.row_id) < (x.a, x.row_id) AND y.b > x.a
GROUP BY x.row_id, x.unit_id, x.a, x.b"""

CALLS_HOURLY_WORKLOAD_SQL = "WITH" + _DISPATCHES + """,
h AS (SELECT *, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS t FROM v),
s AS (SELECT unit_type, hour(t)::INT AS hour, sum(date_diff('second', greatest(a, t), least(b, t + INTERVAL 1 HOUR)))::BIGINT AS busy_seconds
      FROM h GROUP BY 1, 2)
SELECT *, busy_seconds::DOUBLE / sum(busy_seconds) OVER (PARTITION BY unit_type) AS share FROM s WHERE busy_seconds > 0"""

#: Outcomes of the default rule; the wording of its errors is left open.
CALLS_RULE_OUTCOMES_SQL = f"""
SELECT row_id, CASE WHEN a IS NULL OR b IS NULL THEN 'failed' WHEN b - a > INTERVAL 1 HOUR THEN 'kept' ELSE 'dropped' END AS outcome
FROM (SELECT row_id, {_DT.format(c='dispatch_dttm')} AS a, {_DT.format(c='available_dttm')} AS b FROM {_CALLS})"""

_REPORTED = ["exposure_number", "address AS incident_address", "incident_date", "alarm_dttm", "arrival_dttm", "close_dttm",
             "primary_situation", "action_taken_primary", "property_use", "neighborhood_district AS incident_neighborhood_district",
             "battalion AS incident_battalion", "suppression_units", "civilian_injuries", "fire_fatalities", "estimated_property_loss"]
CALLS_WITH_INCIDENTS_SQL = f"""
SELECT c.*, {', '.join('f.' + c for c in _REPORTED)}
FROM ({CALLS_PREPARE_SQL}) c JOIN fire_incidents f USING (incident_number)"""
