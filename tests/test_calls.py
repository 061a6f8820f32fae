import datetime as dt
import random

import pytest

from quarry.plans import calls, calls_sql
from tests.oracle import assert_same, duck

CHECKED = [
    (calls.calls_prepare_job, calls_sql.CALLS_PREPARE_SQL),
    (calls.calls_schema_job, calls_sql.CALLS_SCHEMA_SQL),
    (calls.calls_types_job, calls_sql.CALLS_TYPES_SQL),
    (calls.calls_by_type_job, calls_sql.CALLS_BY_TYPE_SQL),
    (calls.calls_years_job, calls_sql.CALLS_YEARS_SQL),
    (calls.calls_recent_days_job, calls_sql.CALLS_RECENT_DAYS_SQL),
    (calls.calls_per_day_job, calls_sql.CALLS_PER_DAY_SQL),
    (calls.calls_top_neighborhoods_job, calls_sql.CALLS_TOP_NEIGHBORHOODS_SQL),
    (calls.calls_matched_count_job, calls_sql.CALLS_MATCHED_COUNT_SQL),
    (calls.calls_top_situations_job, calls_sql.CALLS_TOP_SITUATIONS_SQL),
    (calls.calls_per_unit_type_year_job, calls_sql.CALLS_PER_UNIT_TYPE_YEAR_SQL),
    (calls.calls_response_minutes_job, calls_sql.CALLS_RESPONSE_MINUTES_SQL),
    (calls.calls_response_by_district_job, calls_sql.CALLS_RESPONSE_BY_DISTRICT_SQL),
    (calls.calls_incident_reconcile_job, calls_sql.CALLS_INCIDENT_RECONCILE_SQL),
    (calls.calls_peak_dispatches_job, calls_sql.CALLS_PEAK_DISPATCHES_SQL),
    (calls.calls_report_pack_job, calls_sql.CALLS_REPORT_PACK_SQL),
    (calls.calls_year_profile_job, calls_sql.CALLS_YEAR_PROFILE_SQL),
    (calls.calls_unit_conflicts_job, calls_sql.CALLS_UNIT_CONFLICTS_SQL),
    (calls.calls_hourly_workload_job, calls_sql.CALLS_HOURLY_WORKLOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_call_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_date_text_shapes(spark):
    from pyspark.sql import functions as F

    from quarry.functions.calendar import us_date, us_datetime

    df = spark.createDataFrame(
        [("07/04/2016 09:05:12 AM",), ("7/4/2016 9:05:12 PM",), ("00/00/0000 00:00:00 AM",),
         ("02/31/2016 12:00:00 AM",), ("12/31/2016 12:30:00 PM",), ("1/2/2016",), (None,), ("13:00",)],
        "s string",
    )
    got = [(r.d, r.t) for r in df.select(us_date(F.col("s")).alias("d"), us_datetime(F.col("s")).alias("t")).collect()]
    assert got[0][1] == dt.datetime(2016, 7, 4, 9, 5, 12)
    assert got[1][1] == dt.datetime(2016, 7, 4, 21, 5, 12)
    assert got[2] == (None, None) and got[3] == (None, None)
    assert got[4][1] == dt.datetime(2016, 12, 31, 12, 30)
    assert got[5][0] == dt.datetime(2016, 1, 2)
    assert got[6] == (None, None) and got[7] == (None, None)


def test_schema_report(spark, sf001):
    rows = calls.calls_schema_job(spark, sf001).orderBy("position").collect()
    assert len(rows) == 34
    assert rows[4].name == "call_date_ts" and rows[4].data_type == "timestamp_ntz"
    assert rows[0].data_type == "bigint" and rows[24].data_type == "boolean"


def test_approx_quantiles_within_rank_error(spark, sf001):
    mins = calls.response_minutes(calls.raw_calls(spark, sf001))
    values = {}
    for r in mins.collect():
        values.setdefault(r.call_type, []).append(r.minutes)
    for r in calls.calls_response_quantiles_approx_job(spark, sf001).collect():
        v = sorted(values[r.call_type])
        n = len(v)
        assert r.n == n
        for x, q in [(r.median, 0.5), (r.p90, 0.9)]:
            lo = sum(1 for s in v if s < x)
            hi = sum(1 for s in v if s <= x)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _dispatches(spark, rows):
    """A call table of made-up dispatches: id, unit, first and last minute of a year."""
    def text(minute):
        return (dt.datetime(2016, 1, 1) + dt.timedelta(minutes=minute)).strftime("%m/%d/%Y %I:%M:%S %p")

    table = [(i, u, "type", text(a), text(b)) for i, u, a, b in rows]
    return spark.createDataFrame(table, "row_id string, unit_id string, unit_type string, dispatch_dttm string, available_dttm string")


def test_conflicts_of_a_unit_spread_over_tasks(spark):
    rng = random.Random(6)
    rows = [(f"r{i}", rng.choice(["E1"] * 8 + ["E2", "M3"]), a := rng.randrange(3000), a + rng.choice([0, 5, 5, 30, 900])) for i in range(400)]
    want = set()
    for i, unit, a, b in rows:
        earlier = [(y, j) for j, u, x, y in rows if u == unit and x < y and (x, j) < (a, i) and y > a]
        if a < b and earlier:
            end, blocking = min(earlier, key=lambda e: (-e[0], e[1]))
            want.add((i, unit, dt.datetime(2016, 1, 1) + dt.timedelta(minutes=a), blocking, 60 * (min(b, end) - a)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = calls.unit_conflicts(_dispatches(spark, rows))
        assert {tuple(r) for r in found.collect()} == want
        assert {tuple(r) for r in found.coalesce(1).collect()} == want
        assert calls.unit_conflicts(_dispatches(spark, [])).collect() == []
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_workload_of_short_and_long_dispatches(spark):
    day = 24 * 60
    rows = [("a", "u", 22 * 60 + 50, 24 * 60 + 10), ("b", "u", 30, 30 + 3 * day), ("c", "u", 90, 90), ("d", "u", 59, 60)]
    got = {r.hour: r.busy_seconds for r in calls.hourly_workload(_dispatches(spark, rows)).collect()}
    want = dict.fromkeys(range(24), 3 * 3600)
    want[22] += 600
    want[23] += 3600
    want[0] += 600 + 60
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_outcomes_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    checked = calls.calls_rule_check_job(spark, folder)
    assert_same(checked.select("row_id", "outcome"), duck(folder), calls_sql.CALLS_RULE_OUTCOMES_SQL)
    assert checked.where("(outcome = 'failed') != (length(coalesce(error, '')) > 0)").isEmpty()


def test_a_failing_rule_spoils_no_other_row(spark, tmp_path):
    rows = _dispatches(spark, [(str(i), "u", i, i + 5) for i in range(9)])

    def rule(call):
        number = int(call.row_id)
        if number == 4:
            raise KeyError
        return 10 / (number - 7) > 0

    got = {r.row_id: (r.outcome, r.error) for r in calls.check_rule(rows, f"{tmp_path}/out", rule).collect()}
    assert got.pop("4") == ("failed", "KeyError") and got.pop("7") == ("failed", "division by zero")
    assert got == {str(i): ("kept" if i > 7 else "dropped", None) for i in range(9) if i not in (4, 7)}
    kept = spark.read.parquet(f"{tmp_path}/out/outcome=kept").drop("error")
    assert kept.collect() == rows.where("row_id = '8'").collect()
    with pytest.raises(Exception, match="row_id '7'"):
        calls.check_rule(rows.where("row_id != '4'"), f"{tmp_path}/strict", rule, strict=True)


def test_wide_table_from_a_headed_export(spark, tmp_path):
    # An invented export: columns in another order, and a text with commas, quotes, blanks and a line break.
    odd = ' a, "b"\n c '
    names = [f.name for f in calls.INCIDENT_SCHEMA][::-1]
    values = {"incident_number": "7", "exposure_number": "1", "address": odd, "battalion": "B09", "estimated_property_loss": "5"}
    quoted = ",".join('"' + values.get(c, "\\N").replace('"', '""') + '"' for c in names)
    header = ",".join(c.replace("_", " ").title() for c in names)
    (tmp_path / "fires.csv").write_text(f"{header}\n{quoted}\n")
    fires = calls.read_incidents(spark, str(tmp_path / "fires.csv"), "\\N")
    assert fires.schema == calls.INCIDENT_SCHEMA
    row = fires.first()
    assert (row.address, row.incident_number, row.property_use) == (odd, 7, None)
    rows = spark.createDataFrame([("a", 7, "B01"), ("a", 7, "B01"), ("b", 8, "B01")], "row_id string, incident_number long, battalion string")
    wide = calls.store_with_incidents(rows, fires.union(fires), f"{tmp_path}/wide")
    assert wide.columns[:5] == ["row_id", "incident_number", "battalion", "exposure_number", "address"]
    assert [(r.row_id, r.battalion, r.incident_battalion) for r in wide.collect()] == [("a", "B01", "B09")] * 2
