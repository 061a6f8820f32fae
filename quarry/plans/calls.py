"""Emergency-service call reporting: typed loading, calendar reports, and reports over
the join of calls (one row per dispatched unit) with fire incident reports.

A call row exported twice appears as two identical rows with the same ``row_id``; every
report counts it once. Joins to incidents aggregate each side by ``incident_number``
first where the report only needs counts, so a busy incident becomes one row before
the shuffle instead of many.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions.calendar import us_date, us_datetime, year_range
from quarry.operators.quantiles import counted_quantiles
from quarry.operators.relational import derive_once, inner_join, share_of_total, tidy_columns, top_k
from quarry.operators.scan import scan_rows
from quarry.operators.stats import describe_columns
from quarry.operators.udfs import checked_filter
from quarry.session import pin, scratch_dir
from quarry.sources.catalog import materialize
from quarry.sources.tables import read_table

CALLS = "service_calls"
INCIDENTS = "fire_incidents"

DATE_COLUMNS = ["call_date", "watch_date"]
DATETIME_COLUMNS = [
    "received_dttm",
    "entry_dttm",
    "dispatch_dttm",
    "response_dttm",
    "on_scene_dttm",
    "transport_dttm",
    "hospital_dttm",
    "available_dttm",
]

# Declared layout of the service-call export, in file order.
EXPORT_SCHEMA = StructType(
    [
        StructField("call_number", LongType()),
        StructField("unit_id", StringType()),
        StructField("incident_number", LongType()),
        StructField("call_type", StringType()),
        StructField("call_date", StringType()),
        StructField("watch_date", StringType()),
        StructField("received_dttm", StringType()),
        StructField("entry_dttm", StringType()),
        StructField("dispatch_dttm", StringType()),
        StructField("response_dttm", StringType()),
        StructField("on_scene_dttm", StringType()),
        StructField("transport_dttm", StringType()),
        StructField("hospital_dttm", StringType()),
        StructField("call_final_disposition", StringType()),
        StructField("available_dttm", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("zipcode_of_incident", IntegerType()),
        StructField("battalion", StringType()),
        StructField("station_area", StringType()),
        StructField("box", StringType()),
        StructField("original_priority", StringType()),
        StructField("priority", StringType()),
        StructField("final_priority", IntegerType()),
        StructField("als_unit", BooleanType()),
        StructField("call_type_group", StringType()),
        StructField("number_of_alarms", IntegerType()),
        StructField("unit_type", StringType()),
        StructField("unit_sequence_in_call_dispatch", IntegerType()),
        StructField("fire_prevention_district", StringType()),
        StructField("supervisor_district", StringType()),
        StructField("neighborhood_district", StringType()),
        StructField("location", StringType()),
        StructField("row_id", StringType()),
    ]
)

# Tidy names and types of the incident export.
INCIDENT_SCHEMA = StructType(
    [
        StructField("incident_number", LongType()),
        StructField("exposure_number", IntegerType()),
        StructField("address", StringType()),
        StructField("incident_date", StringType()),
        StructField("alarm_dttm", StringType()),
        StructField("arrival_dttm", StringType()),
        StructField("close_dttm", StringType()),
        StructField("primary_situation", StringType()),
        StructField("action_taken_primary", StringType()),
        StructField("property_use", StringType()),
        StructField("neighborhood_district", StringType()),
        StructField("battalion", StringType()),
        StructField("suppression_units", IntegerType()),
        StructField("civilian_injuries", IntegerType()),
        StructField("fire_fatalities", IntegerType()),
        StructField("estimated_property_loss", LongType()),
    ]
)

# Numeric columns of the joined calls and incidents, in report order.
PROFILE_COLUMNS = [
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


def raw_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The service-call table as exported, repeated rows included."""
    return read_table(spark, folder, CALLS)


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The fire incident table (one row per incident and exposure)."""
    return read_table(spark, folder, INCIDENTS)


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per ``row_id``.

    Rows exported twice are identical copies, so ``distinct`` over the carried columns
    (``row_id`` among them) keeps one per ``row_id`` as a hash aggregate with map-side
    de-duplication. Reports project the columns they need, and apply their date and
    district filters, before calling it, so only those rows cross the shuffle.
    """
    return calls.distinct()


def prepare(calls: DataFrame) -> DataFrame:
    """Replace the two date and eight date-time texts with ``<name>_ts`` timestamps, in place."""
    out = []
    for c in calls.columns:
        if c in DATE_COLUMNS:
            out.append(us_date(F.col(c)).alias(c + "_ts"))
        elif c in DATETIME_COLUMNS:
            out.append(us_datetime(F.col(c)).alias(c + "_ts"))
        else:
            out.append(F.col(c))
    return calls.select(*out)


def call_day(calls: DataFrame) -> DataFrame:
    """Add ``day`` = the call date as a timestamp; unreadable dates are dropped.

    The date is parsed once per row; filters on it (readability, a year) stay above the
    parse instead of repeating it.
    """
    return derive_once(calls, day=us_date(F.col("call_date"))).where(F.col("day").isNotNull())


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position, name and SQL type name of each column of ``df``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, data_type string")


def call_types(calls: DataFrame) -> DataFrame:
    """Distinct non-null call types, compared exactly."""
    return calls.select("call_type").where(F.col("call_type").isNotNull()).distinct()


def calls_by_type(calls: DataFrame) -> DataFrame:
    """Dispatch rows per call type (null is its own group), largest first."""
    return (
        distinct_calls(calls.select("row_id", "call_type"))
        .groupBy("call_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "call_type")
    )


def call_years(calls: DataFrame) -> DataFrame:
    """Distinct calendar years of readable call dates, ascending."""
    return (
        call_day(calls.select("call_date"))
        .select(F.year("day").alias("year"))
        .distinct()
        .orderBy("year")
    )


def _recent(calls: DataFrame, year: int, from_day: int) -> DataFrame:
    days = call_day(calls).where(year_range(F.col("day"), year))
    return days.withColumn("day_of_year", F.dayofyear("day")).where(F.col("day_of_year") >= from_day)


def recent_days(calls: DataFrame, year: int = 2016, from_day: int = 180) -> DataFrame:
    """Distinct days of year on or after ``from_day`` with a call in ``year``."""
    return _recent(calls.select("call_date"), year, from_day).select("day_of_year").distinct().orderBy(
        "day_of_year"
    )


def calls_per_day(calls: DataFrame, year: int = 2016, from_day: int = 180) -> DataFrame:
    """Call rows per day of year from ``from_day`` on in ``year``."""
    rows = distinct_calls(_recent(calls.select("row_id", "call_date"), year, from_day))
    return (
        rows.groupBy("day_of_year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("day_of_year")
    )


def top_neighborhoods(calls: DataFrame, year: int = 2015, k: int = 15) -> DataFrame:
    """Districts with the most calls in ``year``; ``n`` counts non-null districts, so the
    null group scores 0. Ties by district descending, null last."""
    in_year = call_day(calls.select("row_id", "call_date", "neighborhood_district")).where(
        year_range(F.col("day"), year)
    )
    counts = (
        distinct_calls(in_year)
        .groupBy("neighborhood_district")
        .agg(F.count("neighborhood_district").alias("n"))
    )
    return top_k(counts, k, [F.desc("n"), F.desc_nulls_last("neighborhood_district")]).select(
        F.col("rank").cast("int"), "neighborhood_district", "n"
    )


def _selected(year: int, district: str):
    return year_range(F.col("day"), year) & (F.col("neighborhood_district") == district)


def matched_count(
    calls: DataFrame, fires: DataFrame, year: int = 2015, district: str = "Harbor Flats"
) -> DataFrame:
    """Rows of the calls-to-incidents join, overall and for one call year and district.

    Each side is reduced to counts per ``incident_number`` before the join, so the join
    moves one row per incident and its output is a sum of products.
    """
    rows = distinct_calls(calls.select("row_id", "incident_number", "call_date", "neighborhood_district"))
    per_call = (
        rows.withColumn("day", us_date(F.col("call_date")))
        .groupBy("incident_number")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.count_if(F.coalesce(_selected(year, district), F.lit(False))).alias("s"),
        )
    )
    per_fire = fires.groupBy("incident_number").agg(F.count(F.lit(1)).alias("f"))
    joined = per_call.join(per_fire, "incident_number")
    return joined.agg(
        F.coalesce(F.sum(F.col("c") * F.col("f")), F.lit(0)).cast("bigint").alias("all_rows"),
        F.coalesce(F.sum(F.col("s") * F.col("f")), F.lit(0)).cast("bigint").alias("selected"),
    )


def top_situations(
    calls: DataFrame, fires: DataFrame, year: int = 2015, district: str = "Harbor Flats", k: int = 10
) -> DataFrame:
    """Commonest ``primary_situation`` among joined rows of one call year and district.

    The call filter runs before the join; calls are then counted per incident, so the
    join sees one row per selected incident.
    """
    chosen = call_day(calls.select("row_id", "incident_number", "call_date", "neighborhood_district")).where(
        _selected(year, district)
    )
    per_call = (
        distinct_calls(chosen)
        .groupBy("incident_number")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    joined = per_call.join(fires.select("incident_number", "primary_situation"), "incident_number")
    counts = joined.groupBy("primary_situation").agg(F.sum("c").cast("bigint").alias("n"))
    return top_k(counts, k, [F.desc("n"), F.desc_nulls_last("primary_situation")]).select(
        F.col("rank").cast("int"), "primary_situation", "n"
    )


def year_profile(calls: DataFrame, fires: DataFrame, year: int = 2016) -> DataFrame:
    """Profile of the numeric columns of joined calls and incidents for one call year."""
    needed = ["row_id", "call_date"] + [c for c in PROFILE_COLUMNS if c in calls.columns]
    rows = distinct_calls(call_day(calls.select(*needed)).where(year_range(F.col("day"), year)))
    joined = rows.join(fires.select("incident_number", *[c for c in PROFILE_COLUMNS if c not in calls.columns]), "incident_number")
    return describe_columns(joined, PROFILE_COLUMNS, {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def response_minutes(calls: DataFrame) -> DataFrame:
    """Minutes from receipt to arrival on scene per distinct call row (readable rows only),
    with the row's ``row_id``."""
    rows = distinct_calls(calls.select("row_id", "call_type", "received_dttm", "on_scene_dttm"))
    start = us_datetime(F.col("received_dttm"))
    end = us_datetime(F.col("on_scene_dttm"))
    minutes = F.timestamp_diff("SECOND", start, end).cast("double") / 60.0
    return derive_once(rows, minutes=minutes).select("row_id", "call_type", "minutes").where(
        F.col("minutes").isNotNull()
    )


def response_profile(calls: DataFrame) -> DataFrame:
    """Per call type: count, exact median and 90th percentile, and mean of response minutes."""
    mins = response_minutes(calls)
    means = mins.groupBy("call_type").agg(F.avg("minutes").alias("mean"))
    qs = counted_quantiles(mins, ["call_type"], "minutes", {"median": 0.5, "p90": 0.9})
    same = qs["call_type"].eqNullSafe(means["call_type"])
    return qs.join(means, same).select(qs["call_type"], "n", "median", "p90", "mean")


def response_by_district(calls: DataFrame) -> DataFrame:
    """Per neighbourhood district and call year: rows, exact median and 90th percentile of response minutes."""
    columns = ["row_id", "neighborhood_district", "call_date", "received_dttm", "on_scene_dttm"]
    taken = F.timestamp_diff("SECOND", us_datetime(F.col("received_dttm")), us_datetime(F.col("on_scene_dttm")))
    rows = derive_once(call_day(distinct_calls(calls.select(*columns))), minutes=taken.cast("double") / 60.0)
    rows = rows.select("neighborhood_district", F.year("day").alias("year"), "minutes")
    return counted_quantiles(rows, ["neighborhood_district", "year"], "minutes", {"median": 0.5, "p90": 0.9})


def reconcile_incidents(calls: DataFrame, fires: DataFrame) -> DataFrame:
    """Per incident of either table whether the other has it too, with the size of both sides.

    Each side is reduced to one row per incident before they meet.
    """
    rows = distinct_calls(calls.select("row_id", "incident_number", "call_number", "call_type"))
    per_call = rows.groupBy("incident_number").agg(
        F.count_distinct("call_number").alias("calls"),
        F.count(F.lit(1)).alias("dispatches"),
        F.sort_array(F.collect_set("call_type")).alias("call_types"),
    )
    per_fire = fires.groupBy("incident_number").agg(F.count(F.lit(1)).alias("exposures"))
    status = F.when(F.col("exposures").isNull(), "no_report").when(F.col("dispatches").isNull(), "no_call")
    return per_call.join(per_fire, "incident_number", "full").select(
        "incident_number",
        status.otherwise("matched").alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("calls", "dispatches", "exposures")],
        F.coalesce("call_types", F.array().cast("array<string>")).alias("call_types"),
    )


def peak_dispatches(calls: DataFrame) -> DataFrame:
    """Per battalion the most dispatches under way at once, and when that was first reached.

    Starts and ends are netted per battalion and second, so the running sum passes over
    moments, not over dispatches.
    """
    rows = distinct_calls(calls.select("row_id", "battalion", "dispatch_dttm", "available_dttm"))
    times = {"start": us_datetime(F.col("dispatch_dttm")), "stop": us_datetime(F.col("available_dttm"))}
    rows = derive_once(rows, **times).where(F.col("start") < F.col("stop"))
    ends = F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("stop").alias("moment"), F.lit(-1).alias("step")),
    )
    moments = rows.select("battalion", F.inline(ends)).groupBy("battalion", "moment").agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("started")
    )
    load = F.sum("change").over(Window.partitionBy("battalion").orderBy("moment"))
    return moments.withColumn("load", load).groupBy("battalion").agg(
        F.max("load").alias("peak"),
        F.min_by("moment", F.struct(-F.col("load"), F.col("moment"))).alias("first_at"),
        F.sum("started").alias("dispatches"),
    )


def dispatches(calls: DataFrame, *columns: str) -> DataFrame:
    """Distinct dispatches that were under way for some time, with ``start`` and ``stop``."""
    rows = distinct_calls(calls.select("row_id", *columns, "dispatch_dttm", "available_dttm"))
    times = {"start": us_datetime(F.col("dispatch_dttm")), "stop": us_datetime(F.col("available_dttm"))}
    return derive_once(rows, **times).where(F.col("start") < F.col("stop")).select("row_id", *columns, "start", "stop")


def _replay(last, rows):
    """Conflicts among dispatches in order of unit and start.

    ``last`` is the first and last unit seen so far, and the last unit's dispatch that ends last: its end,
    then its id, the smaller of two that end together.
    """
    carried = [] if last is None else [(last[1], 0, last[2], last[3])]
    rows = pd.concat([pd.DataFrame(carried, columns=["unit_id", "start", "stop", "row_id"]), rows], ignore_index=True)
    by_end = rows.sort_values(["stop", "row_id"], ascending=[True, False]).index.to_numpy()
    unit = (rows["unit_id"] != rows["unit_id"].shift()).cumsum().to_numpy() * len(rows)
    latest = np.maximum.accumulate(np.argsort(by_end) + unit) - unit  # place, by end, of each unit's latest so far
    end = rows.iloc[by_end[latest[-1]]]
    state = (rows["unit_id"].iloc[0] if last is None else last[0], end["unit_id"], int(end["stop"]), end["row_id"])

    later = np.flatnonzero(unit[1:] == unit[:-1]) + 1
    own, blocking = rows.iloc[later].reset_index(drop=True), rows.iloc[by_end[latest[later - 1]]].reset_index(drop=True)
    found = pd.DataFrame(
        {
            "row_id": own["row_id"],
            "unit_id": own["unit_id"],
            "start": own["start"],
            "blocking_row_id": blocking["row_id"],
            "overlap_seconds": np.minimum(own["stop"], blocking["stop"]) - own["start"],
        }
    )
    return state, found[found["overlap_seconds"] > 0]


def _replay_on(before, own):
    """The state after two stretches of dispatches, each replayed by itself."""
    if not before[1] == own[0] == own[1]:
        return before[0], *own[1:]
    return before[0], own[1], *min(before[2:], own[2:], key=lambda end: (-end[0], end[1]))


def unit_conflicts(calls: DataFrame) -> DataFrame:
    """Dispatches that begin while their unit is still on an earlier one, with the one that ends last.

    All units are replayed as one sequence, cut anywhere, so a unit with very many dispatches needs no
    task of its own.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = [F.timestamp_diff("SECOND", epoch, F.col(c)).alias(c) for c in ("start", "stop")]
    rows = dispatches(calls, "unit_id").select("unit_id", *seconds, "row_id")
    schema = "row_id string, unit_id string, start long, blocking_row_id string, overlap_seconds long"
    found = scan_rows(rows, ["unit_id", "start", "row_id"], _replay, _replay_on, schema)
    started_at = F.timestamp_add("SECOND", F.col("start"), epoch).alias("started_at")
    return found.select("row_id", "unit_id", started_at, "blocking_row_id", "overlap_seconds")


def over_an_hour(call: Row) -> bool:
    """Whether a unit was taken for more than an hour; an error if either time is missing or no real time."""
    start, stop = (datetime.strptime(call[c] or "", "%m/%d/%Y %I:%M:%S %p") for c in ("dispatch_dttm", "available_dttm"))
    return stop - start > timedelta(hours=1)


def check_rule(calls: DataFrame, path: str, rule: Callable[[Row], bool] = over_an_hour, strict: bool = False) -> DataFrame:
    """Sort the calls by a user's rule into the folders ``outcome=kept``, ``=dropped`` and ``=failed`` below ``path``.

    Rows keep all their columns; failed ones have the rule's message as ``error``. Returns the written table.
    See ``checked_filter`` for ``strict``.
    """
    checked_filter(distinct_calls(calls), rule, "row_id", strict).write.partitionBy("outcome").parquet(path)
    spark = calls.sparkSession
    schema = StructType([*calls.schema.fields, StructField("error", StringType()), StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(path)


def hourly_workload(calls: DataFrame) -> DataFrame:
    """Seconds that units of each type were under way in each hour of the day, and each hour's share.

    Whole days add the same to every hour, so a dispatch gives at most 24 rows however long it takes.
    """
    rows = dispatches(calls, "unit_type")
    first = F.date_trunc("hour", F.col("start")).cast("timestamp_ntz")
    reach = F.timestamp_diff("SECOND", first, F.col("stop"))
    hours = F.sequence(F.lit(0), F.least(F.floor((reach - 1) / 3600), F.lit(23)).cast("int"))
    rows = rows.select("unit_type", F.hour("start").alias("from"), F.timestamp_diff("SECOND", first, F.col("start")).alias("late"),
                       reach.alias("reach"), F.explode(hours).alias("at"))
    rest = F.col("reach") - F.col("at") * 3600  # seconds from the beginning of this hour to the end
    days = F.floor(rest / 86400)
    seconds = days * 3600 + F.least(rest - days * 86400, F.lit(3600)) - F.when(F.col("at") == 0, F.col("late")).otherwise(0)
    sums = rows.groupBy("unit_type", ((F.col("from") + F.col("at")) % 24).alias("hour")).agg(F.sum(seconds).alias("busy_seconds"))
    return share_of_total(sums.where("busy_seconds > 0"), "busy_seconds", ["unit_type"])


# Reports of the pack, each over the shared table {calls}.
REPORTS = [
    "SELECT 'total' AS report, CAST(NULL AS STRING) AS item, count(*) AS n FROM {calls}",
    "SELECT 'call_type', call_type, count(*) FROM {calls} GROUP BY call_type",
    """SELECT 'day_of_year', CAST(dayofyear(day) AS STRING), count(*) FROM {calls}
       WHERE year(day) = 2016 AND dayofyear(day) >= 180 GROUP BY dayofyear(day)""",
    """SELECT 'neighborhood', neighborhood_district, n FROM (
         SELECT neighborhood_district, count(neighborhood_district) AS n FROM {calls} WHERE year(day) = 2015
         GROUP BY neighborhood_district ORDER BY n DESC, neighborhood_district DESC NULLS LAST LIMIT 15)""",
]


def report_pack(calls: DataFrame, name: str = "prepared_calls") -> DataFrame:
    """Four reports in SQL over one prepared table, which is shared as view ``name`` while they run."""
    spark = calls.sparkSession
    rows = distinct_calls(calls.select("row_id", "call_type", "call_date", "neighborhood_district"))
    prepared = rows.select("call_type", "neighborhood_district", us_date(F.col("call_date")).alias("day"))
    with materialize(prepared) as shared:
        shared.createOrReplaceTempView(name)
        try:
            return pin(spark.sql(" UNION ALL ".join(f"({r.format(calls=name)})" for r in REPORTS)))
        finally:
            spark.catalog.dropTempView(name)


def response_quantiles_approx(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per call type: exact count, and median and 90th percentile with rank error
    at most ``1 / accuracy``."""
    mins = response_minutes(calls)
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return mins.groupBy("call_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "call_type", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")
    )


def per_unit_type_year(calls: DataFrame) -> DataFrame:
    """Dispatches and distinct calls per unit type and call year."""
    rows = distinct_calls(call_day(calls.select("row_id", "unit_type", "call_date", "call_number")))
    return (
        rows.groupBy("unit_type", F.year("day").alias("year"))
        .agg(F.count(F.lit(1)).alias("dispatches"), F.count_distinct("call_number").alias("calls"))
    )


# -- loading the export ------------------------------------------------------------------

def read_export(spark: SparkSession, path: str, null_mark: str = "", multi_line: bool = False) -> DataFrame:
    """Read the CSV export with its header, applying the declared schema by position.

    Quotes inside quoted fields are doubled, as in RFC 4180. A row that does not fit the
    schema fails the job instead of turning into nulls. ``null_mark`` and ``multi_line`` are as in
    ``read_csv_typed``.
    """
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", null_mark)
        .option("multiLine", multi_line)
        .csv(path)
    )


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    files: int | None = None,
    null_mark: str = "",
    multi_line: bool = False,
) -> DataFrame:
    """Load the export, de-duplicate, convert the ten date-time texts, write Parquet and
    read the written table back. Fails if ``parquet_path`` already exists.

    ``files`` fixes the number of output files; by default there is one per task, so the
    write stays as parallel as the read.
    """
    prepared = prepare(distinct_calls(read_export(spark, csv_path, null_mark, multi_line)))
    if files:
        prepared = prepared.repartition(files)
    prepared.write.mode("errorifexists").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def read_incidents(spark: SparkSession, path: str, null_mark: str = "") -> DataFrame:
    """The incident export, whose headers are words such as ``Incident Number``, with tidy names and declared types.

    Columns are found by their headers, in any order. Line breaks within quotes belong to their text.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("nullValue", null_mark).option("multiLine", True).csv(path)
    tidy = tidy_columns(raw, {c: "_".join(c.lower().split()) for c in raw.columns})
    return tidy.select(*[F.col(f.name).cast(f.dataType) for f in INCIDENT_SCHEMA])


def store_with_incidents(calls: DataFrame, fires: DataFrame, path: str) -> DataFrame:
    """Write each prepared call with each report of its incident to ``path`` as one wide table, and read it back.

    Columns that both have get the prefix ``incident_`` for the report's.
    """
    prepared = prepare(distinct_calls(calls))
    joined = inner_join(prepared, fires, "incident_number", prefix="incident_")
    added = [c for c in joined.columns if c not in prepared.columns]
    joined.select(*prepared.columns, *added).write.parquet(path)
    return calls.sparkSession.read.parquet(path)


def inferred_schema(spark: SparkSession, csv_path: str) -> DataFrame:
    """Column positions, names and the types Spark infers from the values of a CSV file."""
    df = spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(csv_path)
    return schema_table(spark, df)


# -- jobs over the tables ----------------------------------------------------------------------

def calls_prepare_job(spark, folder):
    return prepare(distinct_calls(raw_calls(spark, folder)))


def calls_schema_job(spark, folder):
    return schema_table(spark, prepare(raw_calls(spark, folder)))


def calls_types_job(spark, folder):
    return call_types(raw_calls(spark, folder))


def calls_by_type_job(spark, folder):
    return calls_by_type(raw_calls(spark, folder))


def calls_years_job(spark, folder):
    return call_years(raw_calls(spark, folder))


def calls_recent_days_job(spark, folder):
    return recent_days(raw_calls(spark, folder))


def calls_per_day_job(spark, folder):
    return calls_per_day(raw_calls(spark, folder))


def calls_top_neighborhoods_job(spark, folder):
    return top_neighborhoods(raw_calls(spark, folder))


def calls_matched_count_job(spark, folder):
    return matched_count(raw_calls(spark, folder), incidents(spark, folder))


def calls_top_situations_job(spark, folder):
    return top_situations(raw_calls(spark, folder), incidents(spark, folder))


def calls_year_profile_job(spark, folder):
    return year_profile(raw_calls(spark, folder), incidents(spark, folder))


def calls_response_minutes_job(spark, folder):
    return response_profile(raw_calls(spark, folder))


def calls_response_quantiles_approx_job(spark, folder):
    return response_quantiles_approx(raw_calls(spark, folder))


def calls_per_unit_type_year_job(spark, folder):
    return per_unit_type_year(raw_calls(spark, folder))


def calls_response_by_district_job(spark, folder):
    return response_by_district(raw_calls(spark, folder))


def calls_incident_reconcile_job(spark, folder):
    return reconcile_incidents(raw_calls(spark, folder), incidents(spark, folder))


def calls_peak_dispatches_job(spark, folder):
    return peak_dispatches(raw_calls(spark, folder))


def calls_unit_conflicts_job(spark, folder):
    return unit_conflicts(raw_calls(spark, folder))


def calls_rule_check_job(spark, folder):
    return check_rule(raw_calls(spark, folder), scratch_dir(spark, "rule-check")).select("row_id", "outcome", "error")


def calls_hourly_workload_job(spark, folder):
    return hourly_workload(raw_calls(spark, folder))


def calls_report_pack_job(spark, folder):
    return report_pack(raw_calls(spark, folder))
