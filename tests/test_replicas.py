import os
import tempfile

import pytest

from quarry.plans import replicas
from quarry.session import scratch_dir
from quarry.sources.binary import read_files
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd", "tiny"])
def test_manifests_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    assert_same(replicas.file_manifest_job(spark, folder), con, replicas.FILE_MANIFEST_SQL)
    assert_same(replicas.verify_manifest_job(spark, folder), con, replicas.VERIFY_MANIFEST_SQL)


def test_statuses_on_built_rows(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "origin", "same.txt", t, b"abc"),
        (2, "replica", "same.txt", t, b"abc"),
        (3, "origin", "flip.bin", t, b"\x00\x01"),
        (4, "replica", "flip.bin", t, b"\x00\x02"),
        (5, "origin", "gone", t, b""),
        (6, "replica", "new", t, b"x"),
        (7, "origin", "half", t, b"abcd"),
        (8, "replica", "half", t, b"ab"),
        (9, "origin", "Same.txt", t, b"abc"),
    ]
    df = spark.createDataFrame(rows, "file_id long, store string, path string, modified_at timestamp_ntz, content binary")
    got = {r.path: r.status for r in replicas.verify_manifest(df).collect()}
    assert got == {"same.txt": "ok", "flip.bin": "changed", "gone": "missing", "new": "extra", "half": "changed", "Same.txt": "missing"}
    empty = [r for r in replicas.file_manifest(df).collect() if r.path == "gone"][0]
    assert empty.md5 == "d41d8cd98f00b204e9800998ecf8427e" and empty.length == 0


@pytest.mark.parametrize("which", ["odd", "tiny"])
def test_repair_brings_the_replica_in_line(spark, request, which):
    folder = request.getfixturevalue(which)
    files = replicas.stored_files(spark, folder)
    target = scratch_dir(spark, "copies")
    assert_same(replicas.repair_replica(files, target), duck(folder), replicas.REPAIR_REPLICA_SQL)
    after = replicas.repaired(files, spark.read.parquet(target))
    again = replicas.repair_replica(after, scratch_dir(spark, "copies"))
    assert {r.action for r in again.select("action").distinct().collect()} <= {"kept", "extra"}


def test_binary_folder_reader(spark):
    root = tempfile.mkdtemp(prefix="quarry-files-")
    os.makedirs(os.path.join(root, "sub dir"))
    with open(os.path.join(root, "sub dir", "a é.txt"), "wb") as f:
        f.write(b"hello")
    with open(os.path.join(root, "b.bin"), "wb") as f:
        f.write(bytes(range(256)))
    got = {r.path: bytes(r.content) for r in read_files(spark, root).collect()}
    assert got == {"sub dir/a é.txt": b"hello", "b.bin": bytes(range(256))}
