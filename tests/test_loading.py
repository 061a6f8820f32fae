import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import calls, plant
from quarry.session import scratch_dir
from quarry.sources import countfiles
from quarry.sources.delimited import read_csv_typed, write_delimited

HEADER = ",".join(f.name for f in calls.EXPORT_SCHEMA.fields)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write(path, text):
    path = _local(path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_export_to_parquet_round_trip(spark):
    # Made-up export rows: quotes, embedded commas, empty and non-ASCII fields, a repeat.
    row1 = (
        '1,E1,10,Medical Aid,07/04/2016,07/03/2016,07/04/2016 09:05:12 AM,7/4/2016 9:06:00 AM,,,,,,'
        '"Code 2, Transport",00/00/0000 00:00:00 AM,"12 ""Main"" St",Zürich,94110,B01,01,1234,3,3,2,true,,1,ENGINE,1,,,Mission,'
        '"(37.1, -122.4)",1-E1'
    )
    row2 = '2,M5,11,FIRE,13/01/2016,,,,,,,,,,,,,,,,,,,,,,,,,,,,,2-M5'
    folder = scratch_dir(spark, "export")
    _write(f"{folder}/part-0.csv", "\n".join([HEADER, row1, row2, row1]) + "\n")
    out = scratch_dir(spark, "export-parquet")
    rows = {r.row_id: r for r in calls.csv_to_parquet(spark, folder, out).collect()}
    assert len(rows) == 2
    r = rows["1-E1"]
    assert r.call_final_disposition == "Code 2, Transport" and r.address == '12 "Main" St' and r.city == "Zürich"
    assert r.received_dttm_ts.hour == 9 and r.entry_dttm_ts.minute == 6 and r.available_dttm_ts is None
    assert r.als_unit is True and r.call_type_group is None and r.location == "(37.1, -122.4)"
    assert rows["2-M5"].call_date_ts is None
    try:
        calls.csv_to_parquet(spark, folder, out)
        raise AssertionError("an existing target must fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "path" in str(e).lower()


def test_sheets_read_with_declared_schema(spark):
    root = scratch_dir(spark, "sheets")
    _write(f"{root}/source_file=sheet1.tsv/a.tsv", "AT\tV\tAP\tRH\tPE\n1.5\t2\t3\t4\t5\n\t2\t3\t4\t5\n")
    _write(f"{root}/source_file=sheet2.tsv/b.tsv", "AT\tV\tAP\tRH\tPE\n1.5\t2\t3\t4\t5\n")
    rows = sorted(plant.read_sheets(spark, root).collect(), key=lambda r: (r.source_file, r.at is None))
    assert [r.source_file for r in rows] == ["sheet1.tsv", "sheet1.tsv", "sheet2.tsv"]
    assert rows[1].at is None and rows[0].at == 1.5


def test_count_files_reject_malformed_lines(spark):
    root = scratch_dir(spark, "counts")
    _write(f"{root}/part-00000", "a\t1\nb\t2\n")
    _write(f"{root}/_SUCCESS", "")
    _write(f"{root}/_ignored", "not\ta\tcount\n")
    assert {r.word: r.n for r in countfiles.read_counts(spark, root, "word").collect()} == {"a": 1, "b": 2}
    _write(f"{root}/part-00001", "c\tx\n")
    try:
        countfiles.read_counts(spark, root, "word").collect()
        raise AssertionError("a non-integer count must fail")
    except Exception as e:
        assert "malformed" in str(e)
    root2 = scratch_dir(spark, "counts")
    _write(f"{root2}/part-00000", "a\tb\t1\n")
    try:
        countfiles.read_counts(spark, root2, "word").collect()
        raise AssertionError("a wrong field count must fail")
    except Exception as e:
        assert "expected 2" in str(e)


def test_count_files_layout(spark, sf001):
    from quarry.plans import text

    root = scratch_dir(spark, "bigrams")
    back = text.write_bigram_counts(text.corpus(spark, sf001), root, files=4)
    files = sorted(f for f in os.listdir(_local(root)) if f.startswith("part-"))
    seen = {}
    for name in files:
        with open(os.path.join(_local(root), name), encoding="utf-8") as f:
            keys = [tuple(line.rstrip("\n").split("\t")[:2]) for line in f]
        assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1].encode("utf-8")))
        for w1, _ in keys:
            assert seen.setdefault(w1, name) == name
    assert back.count() == text.bigram_count(text.corpus(spark, sf001)).count()
    freq_root = scratch_dir(spark, "freq")
    text.write_bigram_frequencies(text.corpus(spark, sf001), freq_root, files=3)
    tot = countfiles.read_counts(spark, freq_root, "frequency").where(F.col("w2") != "").groupBy("w1").agg(F.sum("value").alias("s"))
    assert tot.where(F.abs(F.col("s") - 1) > 1e-5).count() == 0


def test_table_export_loads_like_prepared_calls(spark, sf001):
    from quarry.plans import calls_sql
    from quarry.sources.delimited import write_delimited
    from quarry.sources.tables import read_table
    from tests.oracle import assert_same, duck

    csv = scratch_dir(spark, "calls-csv")
    write_delimited(read_table(spark, sf001, "service_calls"), csv)
    loaded = calls.csv_to_parquet(spark, csv, scratch_dir(spark, "calls-parquet"))
    con = duck(sf001)
    assert_same(loaded, con, calls_sql.CALLS_PREPARE_SQL)
    sheets = scratch_dir(spark, "sheets")
    write_delimited(read_table(spark, sf001, "plant_readings"), sheets, sep="\t", partition_by=["source_file"])
    assert_same(plant.read_sheets(spark, sheets), con, plant.PLANT_LOAD_SQL)


def test_inferred_incident_schema(spark, sf001):
    from quarry.sources.delimited import write_delimited
    from quarry.sources.tables import read_table

    csv = scratch_dir(spark, "incidents-csv")
    write_delimited(read_table(spark, sf001, "fire_incidents"), csv)
    types = {r.name: r.data_type for r in calls.inferred_schema(spark, csv).collect()}
    assert types["incident_number"] == "bigint"
    assert types["exposure_number"] == "int"
    assert types["primary_situation"] == "string"
    assert list(types)[:2] == ["incident_number", "exposure_number"]


def test_ingest_rerun_replaces_and_splits_every_line(spark, sf001):
    from quarry.plans import weblog

    lines = weblog.raw_lines(spark, sf001)
    root = scratch_dir(spark, "ingest")
    first = weblog.ingest(lines, f"{root}/parsed", f"{root}/quarantine").count()
    with pytest.raises(Exception):
        weblog.ingest(lines, f"{root}/parsed", f"{root}/quarantine")
    again = weblog.ingest(lines, f"{root}/parsed", f"{root}/quarantine", replace=True).count()
    rejected = spark.read.parquet(f"{root}/quarantine").count()
    assert first == again
    assert again + rejected == lines.select("line_id").distinct().count()


def test_csv_text_comes_back_unchanged(spark):
    # Made-up values with spaces at the ends, quotes, backslashes and the difference of empty and null.
    values = [" pad ", "", None, 'say ""no""', "back\\slash\\", "a,b", "line\nbreak"]
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v string")
    path = scratch_dir(spark, "csv-text")
    write_delimited(rows.coalesce(1), path, null_mark="\\N")
    back = read_csv_typed(spark, path, rows.schema, null_mark="\\N", multi_line=True)
    assert [r.v for r in back.orderBy("k").collect()] == values
